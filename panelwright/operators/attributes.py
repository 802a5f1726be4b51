"""Static county attributes from the county hazard table.

The table should hold one row per county but some counties arrive twice (an
older release). A county with several rows is ambiguous, so its attributes are
NULL rather than a guess, and joining it never multiplies panel rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.keys import county_text
from panelwright.functions.nulls import nan_to_null, zero_if_missing
from panelwright.operators.broadcast import checked_broadcast
from panelwright.sources.schemas import DROUGHT_COLUMN, EVENT_COLUMNS, FLOOD_COLUMN

ATTRIBUTE_COLUMNS = ["total_events", "drought_severity", "flood_risk_score"]
HAZARD_INPUT_COLUMNS = ["STCOFIPS", *EVENT_COLUMNS, DROUGHT_COLUMN, FLOOD_COLUMN]


def event_total():
    """Sum of the 18 hazard event counts, NULL and NaN as 0, truncated toward
    zero to an integer (a county with no counts gets 0)."""
    return reduce(add, [zero_if_missing(c) for c in EVENT_COLUMNS]).cast("int")


def county_attributes(hazards: DataFrame) -> DataFrame:
    """One row per distinct STCOFIPS: (fips INT, rows, total_events,
    drought_severity, flood_risk_score); values NULL when ``rows`` > 1."""
    per_row = hazards.select(
        F.col("STCOFIPS").alias("fips"),
        event_total().alias("total_events"),
        nan_to_null(DROUGHT_COLUMN).alias("drought_severity"),
        nan_to_null(FLOOD_COLUMN).alias("flood_risk_score"),
    )
    grouped = per_row.groupBy("fips").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.first(c).alias(c) for c in ATTRIBUTE_COLUMNS],
    )
    single = F.col("rows") == 1
    return grouped.select(
        "fips", "rows", *[F.when(single, F.col(c)).alias(c) for c in ATTRIBUTE_COLUMNS])


def unique_county_attributes(hazards: DataFrame) -> DataFrame:
    """The attributes of counties with exactly one row: what the panel joins."""
    return county_attributes(hazards).where(F.col("rows") == 1).drop("rows")


def rejected_county_hazards(hazards: DataFrame) -> DataFrame:
    """County keys of the hazard table the panel does not use, with the reason."""
    counts = hazards.groupBy("STCOFIPS").agg(F.count(F.lit(1)).alias("rows"))
    shared = checked_broadcast(counts.where("rows > 1").select("STCOFIPS"), 16)
    dup = hazards.select("OID_", "STCOFIPS").join(shared, "STCOFIPS", "left_semi")
    return dup.select(
        F.lit("county_hazards").alias("source"),
        F.col("OID_").alias("row_id"),
        county_text("STCOFIPS").alias("fips"),
        F.lit("duplicate_key").alias("reason"),
    )


def duplicate_county_rows(hazards: DataFrame, home: DataFrame) -> DataFrame:
    """(source, fips, rows) for every county key occurring in more than one row
    of the county hazard table or the home-value table."""
    h = (hazards.groupBy("STCOFIPS").agg(F.count(F.lit(1)).alias("rows"))
         .where("rows > 1")
         .select(F.lit("county_hazards").alias("source"),
                 county_text("STCOFIPS").alias("fips"), "rows"))
    both_present = F.col("StateCodeFIPS").isNotNull() & F.col("MunicipalCodeFIPS").isNotNull()
    # Parts are padded, never truncated, so an over-wide part still has a key.
    key = F.concat(F.format_string("%02d", "StateCodeFIPS"),
                   F.format_string("%03d", "MunicipalCodeFIPS"))
    v = (home.where(both_present)
         .groupBy(key.alias("fips")).agg(F.count(F.lit(1)).alias("rows"))
         .where("rows > 1")
         .select(F.lit("home_values").alias("source"), "fips", "rows"))
    return h.unionByName(v)


__all__ = [
    "ATTRIBUTE_COLUMNS",
    "HAZARD_INPUT_COLUMNS",
    "county_attributes",
    "duplicate_county_rows",
    "event_total",
    "rejected_county_hazards",
    "unique_county_attributes",
]
