"""The factor catalogue: each of the 57 daily factors and the style it belongs to.

Styles follow the six used by the long-short and exposure reports, plus
``none`` for factors outside any style.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.factors import HORIZONS

SUFFIXES = list(HORIZONS.values())

# Factor families in storage order: (factor ids, style).
FAMILIES = [
    (["ep", "bp", "sp", "ncfp", "ocfp", "dp"], "none"),
    (["sales_growth_q", "sales_growth_ttm", "profit_growth_q", "profit_growth_ttm",
      "operationcashflow_growth_ttm", "sales_growth_3y", "profit_growth_3y", "operationcashflow_growth_3y"], "growth"),
    (["roe_q", "roe_ttm", "roa_q", "roa_ttm", "grossprofitmargin_q", "grossprofitmargin_ttm",
      "operationcashflowratio_q", "operationcashflowratio_ttm", "profitmargin_ttm", "assetturnover_ttm"], "quality"),
    (["cashration", "currentratio", "equitymultiplier"], "quality"),
    (["ln_capital"], "size"),
    ([f"relative_strength_{s}" for s in SUFFIXES] + ["ln_price"], "momentum"),
    ([f"std_{s}" for s in SUFFIXES] + [f"high_low_{s}" for s in SUFFIXES] + ["h_alpha", "beta_consistence"],
     "volatility"),
    ([f"turnover_{s}" for s in SUFFIXES], "heat"),
    ([f"weighted_strength_{s}" for s in SUFFIXES], "momentum"),
    (["close_bak"], "none"),
]

FACTOR_STYLE = {fid: style for ids, style in FAMILIES for fid in ids}
FACTOR_IDS = list(FACTOR_STYLE)


def factor_catalog(spark: SparkSession) -> DataFrame:
    """The catalogue as a small DataFrame ``(factor_id, style)``."""
    return spark.createDataFrame(list(FACTOR_STYLE.items()), "factor_id string, style string")
