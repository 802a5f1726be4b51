"""Joining county-level tables onto county-month rows.

County-level tables (hazard attributes, home-value changes) have one row per
county, so they are far smaller than the county-month panel, but they still grow
with the number of counties. They are broadcast only after their row count has
been measured against a byte budget; beyond it the join stays a shuffled join on
the integer county code, and both county joins then share one partitioning of
the panel.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.periods import period_index
from panelwright.operators.broadcast import (
    DEFAULT_BROADCAST_BYTES,
    broadcast_if_small,
    broadcast_within_bound,
    checked_broadcast,
)
from panelwright.operators.prices import change_at

__all__ = [
    "DEFAULT_BROADCAST_BYTES",
    "attach_attributes",
    "attach_price_change",
    "checked_broadcast",
    "bounded_broadcasts",
    "checked_broadcasts",
    "join_price_change",
    "join_price_change_long",
]


def checked_broadcasts(sides: list[tuple[DataFrame, int]],
                       budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> list[tuple[DataFrame, bool]]:
    """``broadcast_if_small`` for several sides, their counts run as concurrent
    jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(sides))) as pool:
        futures = [pool.submit(broadcast_if_small, df, rb, budget_bytes) for df, rb in sides]
        return [f.result() for f in futures]


def bounded_broadcasts(sides: list[tuple[DataFrame, DataFrame, int]],
                       budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> list[tuple[DataFrame, bool]]:
    """For each (side, source, row bytes): broadcast the side when the source's
    row count bounds it within the budget. Counting a Parquet source reads only
    file metadata, and the counts run as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(sides))) as pool:
        counts = [pool.submit(src.count) for _, src, _ in sides]
        bounds = [c.result() for c in counts]
    return [broadcast_within_bound(df, bound, rb, budget_bytes)
            for (df, _, rb), bound in zip(sides, bounds)]


def attribute_row_bytes(attributes: DataFrame) -> int:
    return 16 + 8 * (len(attributes.columns) - 1)


def level_row_bytes(periods: int) -> int:
    return 24 + 9 * periods


def attach_attributes(panel: DataFrame, attributes: DataFrame,
                      budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left join of county attributes (fips INT plus value columns, one row per
    county) onto panel rows; counties without a row get NULLs, never 0."""
    side = checked_broadcast(attributes, attribute_row_bytes(attributes), budget_bytes)
    return panel.join(side, "fips", "left")


def attach_price_change(panel: DataFrame, levels: DataFrame, first_period: int,
                        periods: int, budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add ``price_change`` for each panel row's county and month.

    ``levels`` is (fips INT, levels ARRAY<DOUBLE>) with element ``i`` the level
    of period ``first_period + i``; months outside the array and counties
    without a row get NULL.
    """
    side = checked_broadcast(levels, level_row_bytes(periods), budget_bytes)
    return join_price_change(panel, side, first_period)


def join_price_change(panel: DataFrame, levels_side: DataFrame,
                      first_period: int) -> DataFrame:
    """The price-change join on an already checked levels side."""
    joined = panel.join(levels_side, "fips", "left")
    offset = period_index("year", "month") - F.lit(first_period)
    return joined.withColumn("price_change", change_at(F.col("levels"), offset)).drop("levels")


def join_price_change_long(panel: DataFrame, changes_long: DataFrame) -> DataFrame:
    """The price-change join when the county level arrays are too large to
    broadcast: the long (fips, year, month, price_change) table joins on the
    full county-month key, which the panel is already partitioned on after the
    measure aggregation, so only the price side is shuffled, not the panel.

    The hint is needed: Spark estimates the long table by the wide file, which has
    hundreds of months in a row, and would broadcast it through the driver."""
    return panel.join(changes_long.hint("merge"), ["fips", "year", "month"], "left")
