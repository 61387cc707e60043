"""Time-series stock factors over the daily panel.

Every function takes a panel from :mod:`kestrel.operators.panel` (partitioned
by symbol, with ``session_no``) and returns wide factor columns keyed by
``(trade_date, symbol)``. Windows count calendar sessions: a frame of ``n``
sessions ending at ``t`` is ``rangeBetween(1 - n, 0)`` on ``session_no``, and
a stock's missing sessions are simply absent from the frame. Where a function
takes ``span``, it returns only the rows from the first to the last of two dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import safe_div
from kestrel.operators.panel import at_offset, symbol_sessions, sessions, to_long
from kestrel.operators.rolling import rolling

# Look-back lengths in sessions and the suffix each factor id carries.
HORIZONS = {20: "1m", 40: "2m", 60: "3m", 120: "6m", 240: "12m"}
# Decimal type for order-independent sums of doubles that are rounded afterwards.
EXACT = "decimal(38,18)"
# Decimal type of their running totals: one digit less, so that differences stay exact.
TOTAL = "decimal(37,18)"


def _on_session(expr: F.Column) -> F.Column:
    return F.when(F.col("session_no").isNotNull(), expr)


def relative_strength(panel: DataFrame, horizons: dict[int, str] = HORIZONS) -> DataFrame:
    """``adj_close[t] / adj_close[t - n] - 1`` for each look-back ``n``."""
    cols = [
        _on_session(safe_div(F.col("adj_close"), at_offset("adj_close", n)) - 1).alias(f"relative_strength_{s}")
        for n, s in horizons.items()
    ]
    return panel.select("trade_date", "symbol", *cols)


def high_low_ratio(panel: DataFrame, horizons: dict[int, str] = HORIZONS, span: tuple | None = None) -> DataFrame:
    """Highest high over lowest low in the ``n`` sessions ending at ``t``, unadjusted."""
    ends = {f"{f}_{s}": (f, c, n) for n, s in horizons.items() for f, c in (("max", "high"), ("min", "low"))}
    return rolling(panel, ends, span=span).select("trade_date", "symbol", *[
        safe_div(F.col(f"max_{s}"), F.col(f"min_{s}")).alias(f"high_low_{s}") for s in horizons.values()])


def daily_return(panel: DataFrame, price: str = "adj_close") -> DataFrame:
    """Adds ``r = price[t] / price[t-1] - 1`` with ``t-1`` the previous calendar session."""
    return panel.withColumn("r", _on_session(safe_div(F.col(price), at_offset(price, 1)) - 1))


def return_std(panel: DataFrame, horizons: dict[int, str] = HORIZONS, span: tuple | None = None) -> DataFrame:
    """Sample deviation of daily returns over the ``n`` sessions ending at ``t``.

    NULL with fewer than two returns in the frame; not annualised.
    """
    return rolling(daily_return(panel), {f"std_{s}": ("std", "r", n) for n, s in horizons.items()}, span=span)


def daily_turnover(prices_panel: DataFrame, valuations_panel: DataFrame) -> DataFrame:
    """Adds ``turnover = volume / float_shares`` and an ``infinite`` flag.

    Both panels are partitioned by symbol, so the join on (symbol, trade_date)
    adds no shuffle. A zero float with volume is an infinite day; 0 / 0 is NULL.
    """
    val = valuations_panel.select("symbol", "trade_date", "float_shares")
    joined = prices_panel.join(val, ["symbol", "trade_date"], "left")
    vol, flt = F.col("volume"), F.col("float_shares")
    return joined.withColumns({
        "turnover": F.when(flt != 0, vol / flt),
        "infinite": (flt == 0) & vol.isNotNull() & (vol != 0),
    })


def turnover_sum(prices_panel: DataFrame, valuations_panel: DataFrame,
                 horizons: dict[int, str] = HORIZONS) -> DataFrame:
    """Summed daily turnover over the ``n`` sessions ending at ``t``, to 4 decimals.

    NULL when the frame holds an infinite day or no value. The sum is taken in
    exact decimal arithmetic, so the rounded value does not depend on the order
    in which a frame's days are added.
    """
    daily = daily_turnover(prices_panel, valuations_panel)
    # Exact running totals: a frame's sum is the total at its end less the total before it.
    so_far = symbol_sessions().rangeBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("total", F.struct(
        F.coalesce(F.sum(F.col("turnover").cast(EXACT)).over(so_far), F.lit(0)).cast(TOTAL).alias("turnover"),
        F.count("turnover").over(so_far).alias("n"), F.count_if(F.col("infinite")).over(so_far).alias("infinite")))
    cols = []
    for n, s in horizons.items():
        before = F.last("total").over(symbol_sessions().rangeBetween(Window.unboundedPreceding, -n))
        within = lambda c: F.col(f"total.{c}") - F.coalesce(before[c], F.lit(0).cast(TOTAL if c == "turnover" else "long"))
        cols.append(_on_session(F.when((within("infinite") == 0) & (within("n") > 0),
                                       F.round(within("turnover"), 4).cast("double"))).alias(f"turnover_{s}"))
    return daily.select("trade_date", "symbol", *cols)


def active_sessions(valuations_panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions on which some stock has a non-NULL, non-zero turn, renumbered ``active_no``."""
    traded = (valuations_panel.where(F.col("turn").isNotNull() & (F.col("turn") != 0))
              .select("trade_date").distinct())
    days = sessions(calendar).join(traded, "trade_date", "left_semi")
    return days.select("trade_date", F.row_number().over(Window.orderBy("trade_date")).cast("int").alias("active_no"))


def weighted_strength(prices_panel: DataFrame, valuations_panel: DataFrame, calendar: DataFrame,
                      horizons: dict[int, str] = HORIZONS, span: tuple | None = None) -> DataFrame:
    """``100 * sum(r * turn) / sum(turn) / n`` over the last ``n`` active sessions.

    Daily returns use the full calendar; the frame counts only sessions on
    which some stock traded (non-zero turn).
    """
    with_r = daily_return(prices_panel).select("symbol", "trade_date", "r")
    turn = valuations_panel.select("symbol", "trade_date", "turn")
    rows = (with_r.join(turn, ["symbol", "trade_date"], "left")
            .join(active_sessions(valuations_panel, calendar), "trade_date"))
    both = F.col("r").isNotNull() & F.col("turn").isNotNull()
    rows = rows.withColumns({"rt": F.when(both, F.col("r") * F.col("turn")), "tw": F.when(both, F.col("turn"))})
    sums = {f"{c}_{s}": ("sum", c, n) for n, s in horizons.items() for c in ("rt", "tw")}
    return rolling(rows, sums, "active_no", span=span).select("trade_date", "symbol", *[
        (F.lit(100.0) * safe_div(F.col(f"rt_{s}"), F.col(f"tw_{s}")) / F.lit(float(n))).alias(f"weighted_strength_{s}")
        for n, s in horizons.items()])


def forward_return(panel: DataFrame, horizon: int = 2, price: str = "adj_close") -> DataFrame:
    """``price[t + T + 1] / price[t + 1] - 1``: entry at the next session, NULL rows dropped."""
    ahead = F.first(price).over(symbol_sessions().rangeBetween(horizon + 1, horizon + 1))
    entry = F.first(price).over(symbol_sessions().rangeBetween(1, 1))
    out = panel.select("trade_date", "symbol", _on_session(safe_div(ahead, entry) - 1).alias("ret"))
    return out.where(F.col("ret").isNotNull())


def level_factors(prices_panel: DataFrame) -> DataFrame:
    """``ln_price`` and ``close_bak`` from the adjusted close."""
    adj = F.col("adj_close")
    return prices_panel.select("trade_date", "symbol",
                               F.when(adj > 0, F.ln(adj)).alias("ln_price"), adj.alias("close_bak"))


def long_factors(wide: DataFrame, keys: Sequence[str] = ("trade_date", "symbol")) -> DataFrame:
    """Every non-key column of a wide factor frame as long rows."""
    return to_long(wide, list(keys), [c for c in wide.columns if c not in keys])
