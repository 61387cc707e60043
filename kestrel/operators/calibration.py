"""How well price templates foretell: every past window of every stock against what followed it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.patterns import WINDOW, scales
from kestrel.session import checkpoint_dir, ship_package

AHEAD = 5
#: Templates that are matched in one pass over the windows, a few megabytes of them.
TEMPLATE_BLOCK = 10_000
#: Numbers in one temporary table of the matching.
CELLS = 4_000_000


def past_windows(panel: DataFrame, n: int = WINDOW, ahead: int = AHEAD) -> DataFrame:
    """Every ``n`` consecutive non-zero closes of a stock with ``ahead`` more: ``closes``, ``up``, ``high_at`` and ``low_at``.

    ``up`` is 1 if the last of the following closes is above the window's last; the places count from 0, earliest on ties.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    rows = panel.where("close != 0").select(
        F.collect_list("close").over(days.rowsBetween(1 - n, 0)).alias("closes"),
        F.collect_list("close").over(days.rowsBetween(1, ahead)).alias("later"))
    place = lambda best: (F.array_position("later", best("later")) - 1).cast("int")
    return rows.where((F.size("closes") == n) & (F.size("later") == ahead)).select(
        "closes", (F.element_at("later", -1) > F.element_at("closes", -1)).cast("int").alias("up"),
        place(F.array_max).alias("high_at"), place(F.array_min).alias("low_at"))


def similarities(windows: np.ndarray, templates: np.ndarray) -> np.ndarray:
    """Multiscale similarity of each window of closes to each template; NaN where it is undefined."""
    mean = windows.mean(axis=1, keepdims=True)
    flat = windows.max(axis=1, keepdims=True) == windows.min(axis=1, keepdims=True)
    a = np.where(flat, 0.0, (windows - mean) / np.where(mean == 0, 1.0, mean))[:, None, ::-1]
    b = templates[None, :, ::-1]
    # Newest first, running sums give the norms of every recent stretch at once.
    stretches = [k - 1 for k in scales(windows.shape[1])]
    apart = np.cumsum((a - b) ** 2, axis=2)[:, :, stretches]
    size = np.cumsum((np.abs(a) + np.abs(b)) ** 2, axis=2)[:, :, stretches]
    with np.errstate(invalid="ignore", divide="ignore"):
        d = 1 - np.sqrt(apart) / np.sqrt(size)
    return (d[:, :, 0] + d.sum(axis=2) - d[:, :, 1:].min(axis=2)) / len(stretches)


def match_windows(windows: DataFrame, numbers: np.ndarray, points: np.ndarray) -> DataFrame:
    """``windows`` with the ``score`` and ``shape_no`` of the most similar template, ties to the highest number."""
    order = np.argsort(-numbers)
    numbers, points = numbers[order], points[order]
    rows = max(CELLS // points.size, 1)

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), rows):
                part = frame.iloc[start:start + rows]
                scores = similarities(np.stack(part["closes"].to_numpy()), points)
                best = np.where(np.isnan(scores), -np.inf, scores).argmax(axis=1)
                score = scores[np.arange(len(part)), best]
                found = part.drop(columns="closes").assign(score=score, shape_no=numbers[best])
                yield found[~np.isnan(score)]

    return windows.mapInPandas(match, "window long, up int, high_at int, low_at int, score double, shape_no long")


def pattern_calibration(panel: DataFrame, shapes: DataFrame) -> DataFrame:
    """For each template the windows nearest to it, how often they rose, and the squared error of its ``up_chance``.

    Templates without exactly 20 known points match nothing. Templates pass through the driver in blocks; windows do not.
    """
    ship_package(panel.sparkSession)
    checkpoint_dir(panel.sparkSession)
    # Stored, so that every block of templates sees the same windows under the same numbers.
    windows = past_windows(panel).select(F.monotonically_increasing_id().alias("window"), "closes", "up", "high_at", "low_at").checkpoint()
    whole = shapes.where((F.size("points") == WINDOW) & ~F.exists("points", lambda v: v.isNull())).select("shape_no", "points")
    found, block = [], []

    def matched() -> DataFrame:
        return match_windows(windows, np.array([r.shape_no for r in block]), np.array([r.points for r in block], dtype=float))

    for row in whole.toLocalIterator():
        block.append(row)
        if len(block) == TEMPLATE_BLOCK:
            found.append(matched())
            block = []
    if block:
        found.append(matched())
    stats = shapes.select("shape_no", "up_chance")
    if not found:
        zero = [F.lit(None).cast("double").alias(c) for c in ("up_share", "brier", "high_mean", "low_mean")]
        return stats.select("shape_no", F.lit(0).cast("long").alias("windows"), *zero)
    best = found[0]
    if len(found) > 1:
        for more in found[1:]:
            best = best.unionByName(more)
        best = best.groupBy("window").agg(F.max(F.struct("score", "shape_no", "up", "high_at", "low_at")).alias("b")).select("b.*")
    per_shape = best.groupBy("shape_no").agg(F.count("*").alias("windows"), F.avg("up").alias("up_share"),
                                             F.avg("high_at").alias("high_mean"), F.avg("low_at").alias("low_mean"))
    chance, share = F.col("up_chance"), F.col("up_share")
    # The outcome is 0 or 1, so its mean settles the mean squared error.
    return stats.join(per_shape, "shape_no", "left").select(
        "shape_no", F.coalesce("windows", F.lit(0)).alias("windows"), "up_share",
        (chance * chance - 2 * chance * share + share).alias("brier"), "high_mean", "low_mean")
