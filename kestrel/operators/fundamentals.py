"""Point-in-time fundamentals and the factors built on them.

Reports are bitemporal: ``report_period`` is the quarter a report describes,
``ann_date`` the day it became public. A factor on session ``d`` may use only
reports announced on or before ``d``. The as-of join is a union of probe rows
and report rows sorted per symbol, with the latest report carried forward as
one struct, so a NULL measure is never filled from an older report and no
range join multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import positive_ln, safe_div, years_back
from kestrel.operators.panel import latest_by, sessions
from kestrel.operators.rolling import rolling

# The eighteen report measures, in the order the reports table stores them.
REPORT_MEASURES = [
    "sales_growth_qoq", "revenue_growth_yoy", "profit_growth_q_yoy", "recurring_profit_growth_yoy",
    "ocf_growth_yoy", "roe_q", "roe", "roa_q", "roa", "gross_margin_q", "gross_margin",
    "recurring_profit_share", "asset_turnover", "assets_to_equity", "cash_ratio", "current_ratio",
    "recurring_profit", "free_cash_flow",
]


def listed_universe(calendar: DataFrame, listings: DataFrame, start=None, end=None) -> DataFrame:
    """One row per (session, symbol) listed on it: ``list_date <= d < delist_date``.

    Each listing expands to the calendar days of its listed span (bounded by
    ``start`` and ``end`` when given), then an equi-join keeps the sessions.
    This avoids a nested-loop interval join; the session table is bounded by
    the calendar.
    """
    days = sessions(calendar)
    if start is not None:
        days = days.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.where(F.col("trade_date") <= F.lit(end).cast("date"))
    lo = days.select(F.min("trade_date")).scalar()
    hi = days.select(F.max("trade_date")).scalar()
    span = listings.select("symbol", "list_date", "delist_date")
    first = F.greatest(F.col("list_date"), lo)
    last = F.least(F.coalesce(F.date_sub("delist_date", 1), hi), hi)
    expanded = span.where(first <= last).select(
        "symbol", F.explode(F.sequence(first, last)).alias("trade_date"))
    return expanded.join(days.select("trade_date"), "trade_date").select("trade_date", "symbol")


def latest_reports(reports: DataFrame, measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """One report per (symbol, ann_date): latest period, then greatest roe, then roa.

    NULL sorts lowest. Any remaining tie is broken by the other measures.
    """
    order = ["report_period", "roe", "roa"]
    rest = [m for m in measures if m not in order]
    announced = reports.where(F.col("ann_date").isNotNull())
    picked = latest_by(announced.select("symbol", "ann_date", *order, *rest), ["symbol", "ann_date"], order + rest)
    return picked.select("symbol", "ann_date", "report_period", *measures)


def asof_reports(probes: DataFrame, reports: DataFrame, probe_date: str = "trade_date",
                 measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """For each probe ``(symbol, probe_date, ...)``, the latest report announced on or before it.

    Reports sort before probes on the same date. Probes with no report get
    NULL measures. Extra probe columns pass through.
    """
    extra = [c for c in probes.columns if c not in ("symbol", probe_date)]
    reps = latest_reports(reports, measures)
    fields = ["report_period", *measures]
    rep_rows = reps.select(
        "symbol", F.col("ann_date").alias("_at"), F.lit(0).alias("_kind"),
        F.struct(*fields).alias("_rep"), *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in extra])
    probe_rows = probes.select(
        "symbol", F.col(probe_date).alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(rep_rows.schema["_rep"].dataType).alias("_rep"), *extra)
    w = (Window.partitionBy("symbol").orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = rep_rows.unionByName(probe_rows).withColumn("_cur", F.last("_rep", ignorenulls=True).over(w))
    return carried.where(F.col("_kind") == 1).select(
        "symbol", F.col("_at").alias(probe_date), *extra, *[F.col(f"_cur.{f}").alias(f) for f in fields])


def asof_fundamentals(calendar: DataFrame, listings: DataFrame, reports: DataFrame,
                      start=None, end=None, measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """Per session in [start, end] and listed symbol: the as-of report's measures."""
    probes = listed_universe(calendar, listings, start, end)
    out = asof_reports(probes, reports, "trade_date", measures)
    return out.select("trade_date", "symbol", "report_period", *measures)


def growth_factors(asof: DataFrame) -> DataFrame:
    """Growth factors renamed from the as-of report."""
    return asof.select(
        "trade_date", "symbol",
        F.col("sales_growth_qoq").alias("sales_growth_q"),
        F.col("revenue_growth_yoy").alias("sales_growth_ttm"),
        F.col("profit_growth_q_yoy").alias("profit_growth_q"),
        F.col("recurring_profit_growth_yoy").alias("profit_growth_ttm"),
        F.col("ocf_growth_yoy").alias("operationcashflow_growth_ttm"),
    )


# Three-year growth factor ids and the report measure each compounds.
GROWTH_3Y = {
    "sales_growth_3y": "revenue_growth_yoy",
    "profit_growth_3y": "recurring_profit_growth_yoy",
    "operationcashflow_growth_3y": "ocf_growth_yoy",
}


def growth_3y(calendar: DataFrame, listings: DataFrame, reports: DataFrame, start=None, end=None) -> DataFrame:
    """Compound growth from as-of values now, one and two calendar years back.

    ``100 * (prod(1 + g/100) ^ (1/3) - 1)``; NULL if any ``g`` is NULL or the
    product is negative. All three look-backs run in one as-of pass.
    """
    measures = list(GROWTH_3Y.values())
    listed = listed_universe(calendar, listings, start, end)
    probes = None
    for k in range(3):
        p = listed.select("symbol", years_back(F.col("trade_date"), k).alias("probe_date"),
                          F.col("trade_date").alias("session"), F.lit(k).alias("back"))
        probes = p if probes is None else probes.unionByName(p)
    found = asof_reports(probes, reports, "probe_date", measures)
    grouped = found.groupBy(F.col("session").alias("trade_date"), "symbol").agg(
        *[F.max(F.when(F.col("back") == k, F.col(m))).alias(f"{m}_{k}") for m in measures for k in range(3)],
        *[F.count(F.when(F.col("back") == k, F.col(m))).alias(f"{m}_n{k}") for m in measures for k in range(3)],
    )
    cols = []
    for fid, m in GROWTH_3Y.items():
        prod = ((1 + F.col(f"{m}_0") / 100) * (1 + F.col(f"{m}_1") / 100) * (1 + F.col(f"{m}_2") / 100))
        complete = (F.col(f"{m}_n0") > 0) & (F.col(f"{m}_n1") > 0) & (F.col(f"{m}_n2") > 0)
        cols.append(F.when(complete & (prod >= 0), 100 * (F.pow(prod, F.lit(1.0 / 3.0)) - 1)).alias(fid))
    return grouped.select("trade_date", "symbol", *cols)


def value_factors(valuations_panel: DataFrame) -> DataFrame:
    """Earnings, book and sales yields and two cash-flow ratios over market value."""
    v = valuations_panel
    return v.select(
        "trade_date", "symbol",
        safe_div(F.lit(1.0), F.col("pe_ttm")).alias("ep"),
        safe_div(F.lit(1.0), F.col("pb")).alias("bp"),
        safe_div(F.lit(1.0), F.col("ps_ttm")).alias("sp"),
        safe_div(F.col("pcf_net_ttm"), F.col("market_value")).alias("ncfp"),
        safe_div(F.col("pcf_op_ttm"), F.col("market_value")).alias("ocfp"),
    )


def quality_factors(asof: DataFrame, valuations_panel: DataFrame) -> DataFrame:
    """ROE, ROA, margins, cash-flow ratios and asset turnover per listed stock and day."""
    val = valuations_panel.select("symbol", "trade_date", "pcf_op_ttm", "pcf_op_lyr")
    j = asof.join(val, ["symbol", "trade_date"], "left")
    return j.select(
        "trade_date", "symbol",
        F.col("roe_q"), F.col("roe").alias("roe_ttm"), F.col("roa_q"), F.col("roa").alias("roa_ttm"),
        F.col("gross_margin_q").alias("grossprofitmargin_q"), F.col("gross_margin").alias("grossprofitmargin_ttm"),
        F.col("recurring_profit_share").alias("profitmargin_ttm"),
        F.col("asset_turnover").alias("assetturnover_ttm"),
        safe_div(F.col("pcf_op_lyr"), F.col("roa_q")).alias("operationcashflowratio_q"),
        safe_div(F.col("pcf_op_ttm"), F.col("roa")).alias("operationcashflowratio_ttm"),
    )


def leverage_size_factors(asof: DataFrame, valuations_panel: DataFrame, prices_panel: DataFrame) -> DataFrame:
    """Cash ratio, current ratio, equity multiplier, log market value, log price, adjusted close."""
    val = valuations_panel.select("symbol", "trade_date", "market_value")
    px = prices_panel.select("symbol", "trade_date", "adj_close")
    j = asof.join(val, ["symbol", "trade_date"], "left").join(px, ["symbol", "trade_date"], "left")
    return j.select(
        "trade_date", "symbol",
        F.col("cash_ratio").alias("cashration"), F.col("current_ratio").alias("currentratio"),
        F.col("assets_to_equity").alias("equitymultiplier"),
        positive_ln(F.col("market_value")).alias("ln_capital"),
        positive_ln(F.col("adj_close")).alias("ln_price"),
        F.col("adj_close").alias("close_bak"),
    )


def dividend_yield(valuations_panel: DataFrame, dividends: DataFrame) -> DataFrame:
    """``dp``: paid cash dividends with ex-date in the trailing calendar year over market value.

    Range join by year buckets: each paid dividend is joined to valuation rows
    of its own and the following year only, then the exact window is applied,
    so a stock's dividend history is never multiplied against all its days.
    """
    paid = (dividends.dropDuplicates().where((F.col("progress") == 3) & F.col("ex_date").isNotNull())
            .select("symbol", "ex_date", (F.col("cash_per_share") * F.col("base_shares")).alias("cash")))
    buckets = paid.select("*", F.explode(F.array(F.year("ex_date"), F.year("ex_date") + 1)).alias("bucket"))
    val = valuations_panel.select("symbol", "trade_date", "market_value", F.year("trade_date").alias("bucket"))
    start = F.add_months(F.col("trade_date"), -12)
    hits = (val.join(buckets, ["symbol", "bucket"], "left")
            .withColumn("cash", F.when(F.col("ex_date").between(start, F.col("trade_date")), F.col("cash"))))
    total = hits.groupBy("symbol", "trade_date").agg(F.first("market_value").alias("market_value"),
                                                     F.sum("cash").alias("total"))
    return total.select("trade_date", "symbol", safe_div(F.col("total"), F.col("market_value")).alias("dp"))


def market_model(prices_panel: DataFrame, index_prices: DataFrame, calendar: DataFrame, as_of,
                 index_code: str = "IX0300.SH", days: int = 249) -> DataFrame:
    """Per stock: OLS of ``days`` daily returns on the index's, missing returns as 0.

    ``h_alpha`` is the intercept; ``beta_consistence`` is the slope times the
    population deviation of the residuals. Only per-symbol sums of ``y``,
    ``y*y`` and ``x*y`` are aggregated; the index's sums are one row.
    """
    sess = sessions(calendar)
    last_no = sess.where(F.col("trade_date") <= F.lit(as_of).cast("date")).select(F.max("session_no")).scalar()
    window = (sess.where((F.col("session_no") > last_no - days) & (F.col("session_no") <= last_no))
              .select("trade_date", (F.col("session_no") == last_no).alias("is_last")))
    idx = latest_by(index_prices.where(F.col("index_code") == index_code)
                    .select("index_code", "trade_date", "close", "pre_close"), ["index_code", "trade_date"], ["close"])
    x = (window.join(idx, "trade_date", "left")
         .select("trade_date", "is_last",
                 F.coalesce(safe_div(F.col("close"), F.col("pre_close")) - 1, F.lit(0.0)).alias("x")))
    xs = x.agg(F.count("*").alias("n"), F.sum("x").alias("sx"), F.var_pop("x").alias("var_x"))
    y = (prices_panel.select("symbol", "trade_date", "close", "pre_close")
         .join(F.broadcast(x), "trade_date")
         .select("symbol", "x", "is_last",
                 F.coalesce(safe_div(F.col("close"), F.col("pre_close")) - 1, F.lit(0.0)).alias("y")))
    per = (y.groupBy("symbol")
           .agg(F.max(F.col("is_last").cast("int")).alias("on_last"), F.sum("y").alias("sy"),
                F.sum(F.col("y") * F.col("y")).alias("syy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
           .where(F.col("on_last") == 1))
    n = xs.select(F.col("n").cast("double")).scalar()
    var_x = xs.select("var_x").scalar()
    sx = xs.select("sx").scalar()
    cov = F.col("sxy") / n - (sx / n) * (F.col("sy") / n)
    b = F.when(var_x > 0, cov / var_x)
    a = (F.col("sy") - b * sx) / n
    var_y = F.col("syy") / n - F.pow(F.col("sy") / n, 2)
    resid = F.greatest(var_y - b * b * var_x, F.lit(0.0))
    return per.select("symbol", a.alias("h_alpha"), (b * F.sqrt(resid)).alias("beta_consistence"))


def benchmark_series(index_prices: DataFrame, calendar: DataFrame, as_of, index_code: str = "IX0300.SH",
                     days: int = 250) -> DataFrame:
    """One index's distinct rows over the last ``days`` sessions ending at ``as_of``."""
    sess = sessions(calendar)
    last_no = sess.where(F.col("trade_date") <= F.lit(as_of).cast("date")).select(F.max("session_no")).scalar()
    window = sess.where((F.col("session_no") > last_no - days) & (F.col("session_no") <= last_no)).select("trade_date")
    rows = index_prices.where(F.col("index_code") == index_code).select(
        "index_code", "trade_date", "close", "pre_close").distinct()
    return rows.join(window, "trade_date", "left_semi").select("index_code", "trade_date", "close", "pre_close")


def rolling_market_model(prices_panel: DataFrame, index_prices: DataFrame, calendar: DataFrame,
                         index_code: str = "IX0300.SH", days: int = 249, span: tuple | None = None) -> DataFrame:
    """:func:`market_model` for every panel row at once, or those on the dates from ``span[0]`` to ``span[1]``: the
    regression over the ``days`` sessions ending at each row's session.

    A stock's missing sessions count as zero returns, so its rolling sums of ``y``, ``y*y`` and ``x*y`` over its present rows are exact; the
    index side is a window over the (calendar-sized) session table.
    """
    sess = sessions(calendar)
    idx = latest_by(index_prices.where(F.col("index_code") == index_code)
                    .select("index_code", "trade_date", "close", "pre_close"), ["index_code", "trade_date"], ["close"])
    x = sess.join(idx, "trade_date", "left").select(
        "trade_date", "session_no", F.coalesce(safe_div(F.col("close"), F.col("pre_close")) - 1, F.lit(0.0)).alias("x"))
    wg = Window.orderBy("session_no").rangeBetween(1 - days, 0)
    xstats = x.select("trade_date", "x", F.count("*").over(wg).alias("n"), F.sum("x").over(wg).alias("sx"),
                      F.var_pop("x").over(wg).alias("var_x"))
    rows = (prices_panel.select("symbol", "trade_date", "session_no", "close", "pre_close")
            .join(xstats, "trade_date")
            .withColumn("y", F.coalesce(safe_div(F.col("close"), F.col("pre_close")) - 1, F.lit(0.0))))
    rows = rows.withColumns({"yy": F.col("y") * F.col("y"), "xy": F.col("x") * F.col("y")})
    rows = rolling(rows, {f"s{c}": ("sum", c, days) for c in ("y", "yy", "xy")}, keep=["n", "sx", "var_x"], span=span)
    n = F.col("n").cast("double")
    cov = F.col("sxy") / n - (F.col("sx") / n) * (F.col("sy") / n)
    b = F.when(F.col("var_x") > 0, cov / F.col("var_x"))
    a = (F.col("sy") - b * F.col("sx")) / n
    var_y = F.col("syy") / n - F.pow(F.col("sy") / n, 2)
    resid = F.greatest(var_y - b * b * F.col("var_x"), F.lit(0.0))
    return rows.select("trade_date", "symbol", a.alias("h_alpha"), (b * F.sqrt(resid)).alias("beta_consistence"))
