"""Price patterns: match each stock's recent closes to stored shape templates.

A window is a stock's newest 20 non-zero closes, oldest first, as relative
deviations from its mean. Similarity is a Euclidean-distance ratio taken on the
whole window and on shorter recent suffixes (20, 10, 5 and the last 2 points).

Templates are packed into rows of about a thousand. Every window meets every
pack, scores its templates inside one vectorised expression, and keeps one best
match per pack; the best of those is the stock's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 20
TEMPLATES_PER_PACK = 1_000


def scales(n: int = WINDOW) -> list[int]:
    """Suffix lengths compared: n, then halved while longer than 2, then the last 2."""
    out, length = [], n
    while length > 2:
        out.append(length)
        length //= 2
    return out + [2]


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def normalize(x: Column) -> Column:
    """``(x - mean) / mean``; a zero mean skips the division. Equal values give exact zeros."""
    mean = _sum(x) / F.size(x)
    centred = F.transform(x, lambda v: F.when(mean == 0, v - mean).otherwise((v - mean) / mean))
    return F.when(F.array_max(x) == F.array_min(x), F.transform(x, lambda v: F.lit(0.0))).otherwise(centred)


def od_similarity(a: Column, b: Column) -> Column:
    """``1 - |a - b| / |abs(a) + abs(b)|`` (Euclidean norms); NULL when both are zero vectors."""
    num = _sum(F.zip_with(a, b, lambda p, q: (p - q) * (p - q)))
    den = _sum(F.zip_with(a, b, lambda p, q: (F.abs(p) + F.abs(q)) * (F.abs(p) + F.abs(q))))
    return F.when(den > 0, 1 - F.sqrt(num) / F.sqrt(den))


def scale_similarities(a: Column, b: Column, n: int = WINDOW) -> list[Column]:
    """Similarity on each suffix of :func:`scales`."""
    return [od_similarity(F.slice(a, n - k + 1, k), F.slice(b, n - k + 1, k)) for k in scales(n)]


def scores_from_similarities(d: Column, m: int) -> tuple[Column, Column]:
    """``(score, flag)`` from the array ``d`` of ``m`` scale similarities.

    Score: ``(d[0] + sum(d) - min(d[1:])) / m``, NULL if any similarity is.
    Flag: mean >= 0.5, ``d[0] > 0.65`` and the sum of values under 0.6 at most ``m/2``.
    """
    total = F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v)
    first = F.element_at(d, 1)
    score = (first + total - F.array_min(F.slice(d, 2, m - 1))) / F.lit(float(m))
    weak = F.aggregate(d, F.lit(0.0), lambda acc, v: acc + F.when(v < 0.6, v).otherwise(F.lit(0.0)))
    flag = (total / m >= 0.5) & (first > 0.65) & (weak <= m / 2)
    return score, flag


def multiscale_score(a: Column, b: Column, n: int = WINDOW) -> Column:
    """Multiscale similarity of two windows (see :func:`scores_from_similarities`)."""
    return scores_from_similarities(F.array(*scale_similarities(a, b, n)), len(scales(n)))[0]


def _scored(windows: DataFrame, templates: DataFrame, n: int) -> DataFrame:
    m = len(scales(n))
    sims = F.transform("_templates", lambda t: F.struct(
        t["shape_no"].alias("shape_no"), F.array(*scale_similarities(F.col("norm"), t["points"], n)).alias("d")))
    staged = windows.crossJoin(template_packs(templates, n)).withColumn("_sims", sims).drop("_templates")

    def finish(s):
        score, flag = scores_from_similarities(s["d"], m)
        return F.struct(score.alias("score"), s["shape_no"].alias("shape_no"), flag.alias("matched"))

    return staged.withColumn("_scores", F.transform("_sims", finish)).drop("_sims")


def _window_agg(n: int, order: str, value: str) -> list[Column]:
    """Aggregates building a window: closes oldest first and their normalised form.

    Normalising inside the aggregate keeps the array work out of the scoring
    expressions, which reference the result many times.
    """
    pts = F.sort_array(F.collect_list(F.struct(order, value)))
    mean = F.avg(value)
    closes = F.transform(pts, lambda s: s[value])
    centred = F.transform(pts, lambda s: F.when(mean == 0, s[value] - mean).otherwise((s[value] - mean) / mean))
    norm = F.when(F.max(value) == F.min(value), F.transform(pts, lambda s: F.lit(0.0))).otherwise(centred)
    return [closes.alias("closes"), norm.alias("norm"), F.count("*").alias("_n")]


def price_windows(panel: DataFrame, n: int = WINDOW) -> DataFrame:
    """Per symbol: newest ``n`` non-zero closes, oldest first, with the latest date.

    Symbols whose newest close is 0, or with fewer than ``n`` non-zero closes,
    drop. The row-number filter is planned as a per-symbol top-k, so no
    symbol's whole history is collected.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    rows = panel.select("symbol", "trade_date", "close").where(F.col("close").isNotNull())
    rows = rows.withColumn("_first", F.row_number().over(newest) == 1)
    bad = rows.where(F.col("_first") & (F.col("close") == 0)).select("symbol")
    nz = rows.where(F.col("close") != 0).join(bad, "symbol", "left_anti")
    top = nz.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    win = top.groupBy("symbol").agg(F.max("trade_date").alias("as_of"), *_window_agg(n, "trade_date", "close"))
    return win.where(F.col("_n") == n).drop("_n")


def template_packs(templates: DataFrame, n: int = WINDOW, size: int = TEMPLATES_PER_PACK) -> DataFrame:
    """The template table ``(shape_no, points)`` as rows ``_templates`` of about ``size`` templates each.

    Templates without exactly ``n`` points, none of them NULL, drop.
    """
    whole = templates.where((F.size("points") == n) & ~F.exists("points", lambda v: v.isNull()))
    packs = whole.count() // size + 1
    one = F.struct(F.col("shape_no").cast("bigint").alias("shape_no"), F.col("points").cast("array<double>").alias("points"))
    return (whole.groupBy(F.pmod(F.xxhash64("shape_no"), F.lit(packs)).alias("_pack"))
            .agg(F.collect_list(one).alias("_templates")).drop("_pack"))


def shape_scores(windows: DataFrame, templates: DataFrame, n: int = WINDOW) -> DataFrame:
    """One row per (symbol, template): multiscale similarity and the match flag."""
    out = _scored(windows, templates, n).select("symbol", "as_of", "closes", F.explode("_scores").alias("s"))
    return out.select("symbol", "as_of", "closes", "s.shape_no", "s.score", "s.matched")


def best_shape(windows: DataFrame, templates: DataFrame, n: int = WINDOW) -> DataFrame:
    """Per symbol, the template with the greatest defined score; ties to the highest number."""
    scored = _scored(windows, templates, n)
    best = scored.select("symbol", "as_of", "closes",
                         F.array_max(F.filter("_scores", lambda s: s["score"].isNotNull())).alias("b"))
    per_stock = best.where(F.col("b").isNotNull()).groupBy("symbol", "as_of", "closes").agg(F.max("b").alias("b"))
    return per_stock.select(
        "symbol", "as_of", "closes", F.col("b.shape_no").cast("int").alias("shape_no"), "b.score", "b.matched")


def shape_forecast(best: DataFrame, stats: DataFrame, calendar: DataFrame, horizon: int = 5) -> DataFrame:
    """Five-session forecast per stock from its best template's statistics.

    High and low dates are truncated 0-based offsets into the ``horizon``
    sessions after the window's last date; the four bands are the last close
    plus the template's amplitudes. An up-chance below 0.45 reads as down
    with ``1 - p``, above 0.55 as up with ``p``, otherwise flat with ``p``.
    """
    days = calendar.select("trade_date").distinct()
    # The next sessions are found once per distinct window end date (a handful), not per stock.
    ends = best.select("as_of").distinct()
    ahead = (ends.join(days, F.col("trade_date") > F.col("as_of"))
             .withColumn("k", F.row_number().over(Window.partitionBy("as_of").orderBy("trade_date")) - 1)
             .where(F.col("k") < horizon)
             .groupBy("as_of").agg(F.sort_array(F.collect_list(F.struct("k", "trade_date"))).alias("_d")))
    j = best.join(stats, "shape_no").join(ahead, "as_of", "left")
    close = F.element_at(F.col("closes"), -1)
    p = F.col("up_chance")

    def day(offset: str) -> Column:
        i = F.col(offset).cast("int")
        return F.when((i >= 0) & (i < F.size(F.col("_d"))), F.element_at(F.col("_d.trade_date"), i + 1))

    return j.select(
        F.col("as_of").alias("trade_date"), "symbol", close.alias("close"),
        day("high_offset").alias("high_date"), (close + F.col("max_amp_high")).alias("high_upper"),
        (close + F.col("max_amp_low")).alias("high_lower"),
        day("low_offset").alias("low_date"), (close + F.col("min_amp_high")).alias("low_upper"),
        (close + F.col("min_amp_low")).alias("low_lower"),
        F.when(p < 0.45, "down").when(p > 0.55, "up").otherwise("flat").alias("direction"),
        F.when(p < 0.45, 1 - p).otherwise(p).alias("probability"),
        "shape_no", F.col("score").alias("similarity"))


def parse_price_lines(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """``code:p0,p1,...`` lines to ``(symbol, prices)``; lines without a colon are quarantined.

    Items that do not parse as numbers become NULL, in line order.
    """
    has_colon = F.instr(F.col(column), ":") > 0
    good = lines.where(has_colon).select(
        F.trim(F.substring_index(F.col(column), ":", 1)).alias("symbol"),
        F.transform(F.split(F.expr(f"substring({column}, instr({column}, ':') + 1)"), ","),
                    lambda v: F.trim(v).try_cast("double")).alias("prices"))
    bad = lines.where(~has_colon | F.col(column).isNull())
    return good, bad


def windows_from_lines(parsed: DataFrame, n: int = WINDOW) -> DataFrame:
    """Windows from parsed price lines (newest first): drop a line whose newest price is 0,
    remove other zeros, require ``n`` prices, keep the newest ``n`` oldest first."""
    keep = parsed.where(F.element_at(F.col("prices"), 1) != 0).withColumn("_line", F.monotonically_increasing_id())
    nz = keep.select("_line", "symbol", F.posexplode(F.filter("prices", lambda v: v.isNotNull() & (v != 0)))
                     .alias("_k", "close"))
    recent = nz.where(F.col("_k") < n).withColumn("_age", -F.col("_k"))
    win = recent.groupBy("_line", "symbol").agg(*_window_agg(n, "_age", "close"))
    return win.where(F.col("_n") == n).select("symbol", F.lit(None).cast("date").alias("as_of"), "closes", "norm")
