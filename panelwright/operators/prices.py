"""The wide home-value table: county keys, month levels and monthly change.

The table has one row per county and one column per month end. It is kept wide:
a county's levels become one array (one element per month of a dense calendar
grid). The panel joins that array by county and reads the month's level and the
previous month's level by position, so the 309-fold unpivot is never built for
the join; rows are only exploded when a long table is asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.keys import (
    KEY_OK,
    county_code_from_parts,
    county_key_status,
    county_text,
)
from panelwright.functions.periods import month_columns, period_month, period_year
from panelwright.operators.broadcast import checked_broadcast

STATE_PART = "StateCodeFIPS"
COUNTY_PART = "MunicipalCodeFIPS"
REASON_DUPLICATE = "duplicate_key"


@dataclass
class PriceGrid:
    """Month levels per accepted county.

    ``levels`` has (county INT, levels ARRAY<DOUBLE>); ``levels[i]`` is the level
    of period ``first_period + i``; months without a column are NULL.
    """

    levels: DataFrame
    first_period: int
    periods: int


def within_months(home: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """``home`` without the month-end columns outside (year, month) ``first`` to
    ``last``."""
    outside = [c.name for c in month_columns(home.columns).values() if not first <= (c.year, c.month) <= last]
    return home.drop(*outside)


def padded_county_key(home: DataFrame) -> DataFrame:
    """RegionID, the 5-character key built from the two code parts, and whether
    it could be built ('ok', 'missing', 'too_wide'). The key is NULL unless ok."""
    status = county_key_status(STATE_PART, COUNTY_PART)
    code = county_code_from_parts(STATE_PART, COUNTY_PART)
    return home.select(
        "RegionID",
        F.when(status == F.lit(KEY_OK), county_text(code)).alias("fips"),
        status.alias("status"),
    )


def _level_array(columns: list[str]) -> tuple[Column, int, int]:
    found = month_columns(columns)
    if not found:
        raise ValueError("no month-end value columns (value_YYYY_MM_DD) found")
    first, last = min(found), max(found)
    elems = [
        F.col(found[p].name).cast("double") if p in found else F.lit(None).cast("double")
        for p in range(first, last + 1)
    ]
    return F.array(*elems), first, last - first + 1


def keyed_home_values(home: DataFrame) -> tuple[DataFrame, int, int]:
    """Every row with its key status, integer county code and level array."""
    levels, first, n = _level_array(home.columns)
    keyed = home.select(
        "RegionID",
        county_key_status(STATE_PART, COUNTY_PART).alias("status"),
        county_code_from_parts(STATE_PART, COUNTY_PART).alias("county"),
        levels.alias("levels"),
    )
    return keyed, first, n


def price_grid(home: DataFrame) -> PriceGrid:
    """Accepted counties and their month levels.

    Rows with a missing or too-wide key part are dropped, and so is every row of
    a key shared by several rows: the county is ambiguous. One aggregation on
    the key does both the uniqueness check and the pick, with partial
    aggregation before the shuffle.
    """
    keyed, first, n = keyed_home_values(home)
    grouped = (keyed.where(F.col("status") == F.lit(KEY_OK))
               .groupBy("county")
               .agg(F.count(F.lit(1)).alias("_rows"), F.first("levels").alias("levels")))
    accepted = grouped.where(F.col("_rows") == 1).select(
        F.col("county").alias("fips"), "levels")
    return PriceGrid(accepted, first, n)


def rejected_home_values(home: DataFrame) -> DataFrame:
    """Rows of the home-value table the panel does not use, with the reason:
    'missing' or 'too_wide' key parts, or 'duplicate_key'."""
    keyed = home.select(
        F.col("RegionID").alias("row_id"),
        county_key_status(STATE_PART, COUNTY_PART).alias("status"),
        county_code_from_parts(STATE_PART, COUNTY_PART).alias("county"),
    )
    bad = keyed.where(F.col("status") != F.lit(KEY_OK)).select(
        "row_id", F.lit(None).cast("string").alias("fips"), F.col("status").alias("reason"))
    ok = keyed.where(F.col("status") == F.lit(KEY_OK))
    # Keys shared by several rows are few; broadcasting them (size checked)
    # keeps a key shared by very many rows from landing in one join task.
    shared = ok.groupBy("county").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    shared = checked_broadcast(shared.select("county"), 16)
    dup = ok.join(shared, "county", "left_semi").select(
        "row_id", county_text("county").alias("fips"), F.lit(REASON_DUPLICATE).alias("reason"))
    return bad.unionByName(dup).select(
        F.lit("home_values").alias("source"), "row_id", "fips", "reason")


def pct_change(cur: Column, prev: Column) -> Column:
    """((cur - prev) / prev) * 100; NULL when either is NULL or prev is 0."""
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def change_at(levels: Column, offset: Column) -> Column:
    """Change into grid position ``offset`` from the position before it; NULL
    outside the grid. Adjacent positions are adjacent calendar months, so a NULL
    level gives NULL for its own month and the next; no gap is bridged."""
    return pct_change(F.get(levels, offset), F.get(levels, offset - 1))


def _explode_levels(grid: PriceGrid) -> DataFrame:
    return grid.levels.select("fips", "levels", F.posexplode("levels").alias("_pos", "_level"))


def _period_columns(pos: Column, first_period: int) -> list[Column]:
    period = pos + F.lit(first_period)
    return [period_year(period).alias("year"), period_month(period).alias("month")]


def price_change_long(home: DataFrame) -> DataFrame:
    """One row per accepted county and month after the first: (fips, year,
    month, price_change), NULL changes included."""
    grid = price_grid(home)
    rows = _explode_levels(grid).where(F.col("_pos") >= 1)
    return rows.select(
        county_text("fips").alias("fips"),
        *_period_columns(F.col("_pos"), grid.first_period),
        change_at(F.col("levels"), F.col("_pos")).alias("price_change"))


def price_levels_long(home: DataFrame) -> DataFrame:
    """One row per accepted county and month-end column: (fips, year, month,
    price_level), NULL and 0 kept as they are."""
    grid = price_grid(home)
    return _explode_levels(grid).select(
        county_text("fips").alias("fips"),
        *_period_columns(F.col("_pos"), grid.first_period),
        F.col("_level").alias("price_level"))


def price_changes_long_int(grid: PriceGrid) -> DataFrame:
    """(fips INT, year, month, price_change) for every accepted county and
    month after the first, NULL changes included."""
    rows = _explode_levels(grid).where(F.col("_pos") >= 1)
    return rows.select("fips", *_period_columns(F.col("_pos"), grid.first_period),
                       change_at(F.col("levels"), F.col("_pos")).alias("price_change"))


def price_change_keys(home: DataFrame) -> DataFrame:
    """(fips INT, year, month) of every accepted county and month of change,
    whatever the value."""
    grid = price_grid(home)
    rows = _explode_levels(grid).where(F.col("_pos") >= 1)
    return rows.select("fips", *_period_columns(F.col("_pos"), grid.first_period))
