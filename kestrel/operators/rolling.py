"""Aggregates of each stock's last sessions, for several lengths at once.

A window function goes through its whole frame again for every row. Here a
stock's rows are laid out by session once, and only the rows asked for are
worked out, so a job for one day does the work of one day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kestrel.session import ship_package

#: What an absent value counts as in each function.
ABSENT = {"sum": 0.0, "std": 0.0, "max": -np.inf, "min": np.inf}


def _aggregate(function: str, values: np.ndarray, known: np.ndarray, starts: np.ndarray, n: int) -> pa.Array:
    """``function`` of the ``known`` among the ``n`` values from each start on."""
    frames = lambda a: np.lib.stride_tricks.sliding_window_view(a, n)[starts]
    count = frames(known).sum(1)
    rows = frames(np.where(known, values, ABSENT[function]))
    if function == "std":
        off = np.where(frames(known), rows - (rows.sum(1) / np.maximum(count, 1))[:, None], 0.0)
        return pa.array(np.sqrt((off * off).sum(1) / np.maximum(count - 1, 1)), mask=count < 2)
    return pa.array({"sum": np.sum, "max": np.max, "min": np.min}[function](rows, axis=1), mask=count < 1)


def rolling(panel: DataFrame, measures: dict[str, tuple[str, str, int]], position: str = "session_no",
            keep: Sequence[str] = (), span: tuple | None = None) -> DataFrame:
    """``trade_date, symbol, keep...`` and for each measure ``name: (function, column, n)`` the sum, sample deviation
    (``std``), max or min of the column over the symbol's rows at the ``n`` positions up to the row's.

    NULL without values (a deviation needs two) and for rows without a position. A symbol has at most one row at each
    position. ``span`` keeps only the rows from its first to its last date.
    """
    ship_package(panel.sparkSession)
    given = ["trade_date", "symbol", *keep]
    columns = sorted({column for _, column, _ in measures.values()})
    longest = max(n for _, _, n in measures.values())
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in panel.select(*given).schema), *(f"`{m}` double" for m in measures)])

    def of_symbol(rows: pa.Table) -> pa.Table:
        at = rows[position].to_numpy().astype(float)
        placed = ~np.isnan(at)
        dates = rows["trade_date"].to_numpy()
        wanted = np.ones(len(at), bool) if span is None else (dates >= np.datetime64(span[0])) & (dates <= np.datetime64(span[1]))
        out = rows.select(given).filter(pa.array(wanted))
        if not placed.any() or not wanted.any():
            return pa.table([*out.columns, *(pa.nulls(len(out), pa.float64()) for _ in measures)], [*given, *measures])
        # Room before the first row, so that every frame is whole.
        at = np.where(placed, at - at[placed].min(), 0).astype(int) + longest - 1
        laid = {}
        for c in columns:
            known = placed & rows[c].is_valid().to_numpy()
            values, there = np.zeros(at.max() + 1), np.zeros(at.max() + 1, bool)
            values[at[known]], there[at[known]] = rows[c].to_numpy()[known], True
            laid[c] = values, there
        ends, unplaced = at[wanted], pa.array(~placed[wanted])
        results = [_aggregate(function, *laid[c], ends - n + 1, n) for function, c, n in measures.values()]
        return pa.table([*out.columns, *(pc.if_else(unplaced, None, r) for r in results)], [*given, *measures])

    return panel.select(*dict.fromkeys([*given, position, *columns])).groupBy("symbol").applyInArrow(of_symbol, schema)
