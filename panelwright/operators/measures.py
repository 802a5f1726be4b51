"""Monthly measure tables: clean, de-duplicate and align.

Each measure table has one reading per (fips, year, month), but feeds re-send
rows, so a key may arrive many times (one county's feed can be a third of a
table). Copies are exact, so any copy is the reading.

All four tables are combined with one ``union`` and one ``groupBy`` on
(fips, year, month) instead of four de-duplications followed by three joins:

* one shuffle in total, partitioned on the full key, so a hot county is spread
  over its months rather than landing in one task;
* partial aggregation runs before the shuffle, so re-sent copies collapse on the
  map side;
* hash aggregation only; no sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.nulls import nan_to_null
from panelwright.sources.schemas import MEASURES

MEASURE_KEYS = ["fips", "year", "month"]
BASE_MEASURE = "avg_temperature"


def _typed_null() -> Column:
    return F.lit(None).cast("double")


def clean_measures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per measure and distinct (fips, year, month) of its table.

    ``value`` is the reading with NaN as NULL, ``date`` is kept as delivered and
    ``repeats`` is how many source rows carried the key.
    """
    parts = []
    for name, df in tables.items():
        value_col = MEASURES[name]
        parts.append(df.select(
            F.lit(value_col).alias("measure"),
            "fips", "year", "month", "date",
            nan_to_null(value_col).alias("value"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("measure", *MEASURE_KEYS).agg(
        F.max("date").alias("date"),
        F.max("value").alias("value"),
        F.count(F.lit(1)).alias("repeats"),
    ).select("measure", *MEASURE_KEYS, "date", "value", "repeats")


def align_measures(tables: dict[str, DataFrame], base: str = BASE_MEASURE) -> DataFrame:
    """One row per distinct (fips, year, month) of the ``base`` table, with every
    measure's reading for that county-month (NULL when its table lacks the key
    or the reading is NULL/NaN). Keys found only in other tables are dropped.

    ``fips`` stays the integer county code; rendering it as text is left to the
    caller so later joins compare integers.
    """
    names = list(tables)
    value_cols = [MEASURES[n] for n in names]
    parts = []
    for name, df in tables.items():
        own = MEASURES[name]
        parts.append(df.select(
            *MEASURE_KEYS,
            *[(nan_to_null(own) if v == own else _typed_null()).alias(v) for v in value_cols],
            F.lit(name == base).alias("_in_base"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aligned = union.groupBy(*MEASURE_KEYS).agg(
        *[F.max(v).alias(v) for v in value_cols],
        F.bool_or("_in_base").alias("_in_base"),
    )
    ordered = [MEASURES[n] for n in MEASURES if n in tables]
    return aligned.where(F.col("_in_base")).select(*MEASURE_KEYS, *ordered)


def monthly_anomalies(aligned: DataFrame, value_col: str = "avg_temp_f") -> DataFrame:
    """Each county-month's reading beside the county's normal for that calendar
    month (mean over all years with a reading) and the difference.

    One window partitioned by (fips, month): a partition holds at most one row
    per year, so it stays small however many counties there are.
    """
    normal_window = Window.partitionBy("fips", "month")
    return aligned.select(
        *MEASURE_KEYS, value_col,
        F.avg(value_col).over(normal_window).alias("normal"),
        F.count(value_col).over(normal_window).alias("years"),
    ).withColumn("anomaly", F.col(value_col) - F.col("normal"))
