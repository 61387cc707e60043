"""Daily rating job: label stocks by forward-return quintile, fit boosted trees, rate today.

For session ``d``: the factor table is computed for the last ``T + N + 1``
sessions; features are each factor's cross-sectional percentile rank (a
missing rank is 0.5); the ``N`` latest sessions whose ``T``-session forward
return is known on ``d`` are labelled (top quintile 1, bottom 0); a
gradient-boosted tree classifier is fitted on them and scores the stocks
listed on ``d``. Prices after ``d`` are never read, so a rerun for a past day
gives the same ratings.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import cross_section as xs
from kestrel.operators import factors as fx
from kestrel.operators.catalog import FACTOR_IDS, FACTOR_STYLE
from kestrel.operators.panel import price_panel
from kestrel.plans.market import PRICE_COLUMNS, factor_table, session_dates
from kestrel.session import checkpoint_dir, scratch_path
from kestrel.sources import sinks
from kestrel.sources.tables import Tables

FEATURES = [f for f in FACTOR_IDS if f != "close_bak"]
STYLE_FACTORS = [f for f, s in FACTOR_STYLE.items() if s != "none"]


def rating_model(seed: int = 42) -> GBTClassifier:
    """Boosted trees with logistic loss: depth 4, rate 0.05, row sample 0.8, column sample 0.9, 100 rounds."""
    return GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, stepSize=0.05,
                         subsamplingRate=0.8, featureSubsetStrategy="0.9", maxIter=100, seed=seed)


def daily_rating(spark: SparkSession, root: str, as_of=None, horizon: int = 2, labelled: int = 2,
                 output: str | None = None, seed: int = 42) -> DataFrame:
    """Ratings ``(trade_date, symbol, score, ln_capital)`` for the stocks listed on ``as_of``.

    Also appends the day's ratings, its normalised style factors and a success
    flag under ``output`` (each day's partition replaced on a rerun).
    """
    t = Tables(spark, root)
    d = session_dates(t, as_of)[1]
    first = session_dates(t, d, back=horizon + labelled)[0]
    kept: list = []
    # Ranks, features, sizes and styles all read the factors: they are worked out once and stored.
    stored = scratch_path(spark, "rated_factors")
    factor_table(t, first, d, kept=kept).write.parquet(stored)
    for df in kept:
        df.unpersist()
    factors = spark.read.parquet(stored)
    ranks = xs.pct_rank(factors.where(F.col("factor_id").isin(*FEATURES)))
    wide = ranks.groupBy("trade_date", "symbol").pivot("factor_id", FEATURES).agg(F.first("rank"))
    present = (factors.where(F.col("value").isNotNull() & F.col("factor_id").isin(*FEATURES))
               .select("trade_date", "symbol").distinct())
    wide = wide.join(present, ["trade_date", "symbol"], "left_semi").fillna(0.5, subset=FEATURES)

    train_last = session_dates(t, d, back=horizon + 1)[0]
    train_first = first
    # Forward returns look ahead only, so prices before the first labelled session are not read.
    prices = t.prices.where(F.col("trade_date").between(F.lit(train_first), F.lit(d))).select(
        "symbol", "trade_date", *PRICE_COLUMNS)
    returns = fx.forward_return(price_panel(prices, t.calendar), horizon)
    labels = xs.quantile_label(returns.where(F.col("trade_date").between(F.lit(train_first), F.lit(train_last))))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # The boosted trees revisit their input every round: cut the lineage first.
    checkpoint_dir(spark)
    train = assembler.transform(wide.join(labels.select("trade_date", "symbol", "label"), ["trade_date", "symbol"])
                                ).select("features", F.col("label").cast("double")).checkpoint()
    today = assembler.transform(wide.where(F.col("trade_date") == F.lit(d))).checkpoint()

    model = rating_model(seed).fit(train)
    scored = model.transform(today).select("trade_date", "symbol",
                                           vector_to_array("probability")[1].alias("score"))
    cap = factors.where((F.col("trade_date") == F.lit(d)) & (F.col("factor_id") == "ln_capital")).select(
        "symbol", F.when(F.col("value") < 0, F.lit(1.0)).otherwise(F.col("value")).alias("ln_capital"))
    ratings = scored.join(cap, "symbol", "left").select("trade_date", "symbol", "score", "ln_capital")

    out = (output or scratch_path(spark, "daily_rating")).rstrip("/")
    sinks.replace_partitions(ratings, f"{out}/ratings", ["trade_date"])
    style = xs.zscore_clip(factors.where((F.col("trade_date") == F.lit(d)) & F.col("factor_id").isin(*STYLE_FACTORS)))
    sinks.replace_partitions(style, f"{out}/normalised_factors", ["trade_date"])
    sinks.append_status(spark, f"{out}/load_status", "daily_rating", d)
    return spark.read.parquet(f"{out}/ratings").where(F.col("trade_date") == F.lit(d)).select(
        "trade_date", "symbol", "score", "ln_capital")
