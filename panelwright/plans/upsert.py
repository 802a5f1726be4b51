"""Keeping a stored panel current with newly arrived measure rows.

The panel is stored partitioned by year. A batch of measure rows (any of the
four tables, new or late) is merged by key: for every county-month it touches,
each measure the batch delivers replaces the stored reading, the others are
kept, and the county attributes and home-value change are attached again. Only
the years the batch touches are rewritten (dynamic partition overwrite), so the
cost follows the batch, not the whole panel. Re-applying a batch rewrites the
same rows with the same values: a no-op in content.

A county-month enters the panel with its average temperature. Readings of other
measures that arrive earlier wait in a table beside the panel until it comes, so
the order of delivery does not matter.

A new release of home values may restate any past level, so it is compared with
every stored label; again only the years that differ are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from panelwright.functions.keys import county_text
from panelwright.functions.nulls import nan_to_null
from panelwright.operators.attributes import ATTRIBUTE_COLUMNS
from panelwright.operators.measures import BASE_MEASURE, MEASURE_KEYS
from panelwright.operators.prices import price_changes_long_int, price_grid, rejected_home_values
from panelwright.plans.panel import PanelInputs, build_panel, to_panel_schema, with_attributes, with_price_change
from panelwright.sources.schemas import LABEL, MEASURES, PANEL_KEYS, PANEL_SCHEMA
from panelwright.sources.sinks import read_table, replace_years, write_by_year, write_table


BASE_VALUE = MEASURES[BASE_MEASURE]
# Panel columns that come from the county tables.
JOINED = [*ATTRIBUTE_COLUMNS, LABEL]
WAITING_SCHEMA = StructType([
    *[StructField(k, IntegerType()) for k in MEASURE_KEYS],
    *[StructField(v, DoubleType()) for v in MEASURES.values()]])


def _waiting_path(path: str) -> str:
    return f"{path}-waiting"


def _waiting_rows(rows: DataFrame) -> DataFrame:
    """Readings to keep until their county-month arrives; a row without a whole
    key can never meet one."""
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in WAITING_SCHEMA]).dropna(
        subset=MEASURE_KEYS)


def store_panel(inputs: PanelInputs, path: str) -> DataFrame:
    """Build the panel from ``inputs`` and store it partitioned by year in a
    new folder ``path``."""
    write_by_year(build_panel(inputs), path, "errorifexists")
    delivered = _delivered(inputs.measures)
    write_by_year(_waiting_rows(delivered.where(~F.col(f"_has_{BASE_VALUE}"))), _waiting_path(path),
                  "errorifexists")
    return read_stored_panel(inputs.hazards.sparkSession, path)


def read_stored_panel(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PANEL_SCHEMA, column_order=PANEL_SCHEMA.names)


def _delivered(batch: dict[str, DataFrame]) -> DataFrame:
    """Per county-month of the batch its readings, and which measures it has."""
    values = [MEASURES[n] for n in MEASURES]
    parts = []
    for name, df in batch.items():
        own = MEASURES[name]
        parts.append(df.select(
            *MEASURE_KEYS,
            *[(nan_to_null(own) if v == own else F.lit(None).cast("double")).alias(v)
              for v in values],
            *[F.lit(v == own).alias(f"_has_{v}") for v in values]))
    return reduce(DataFrame.unionByName, parts).groupBy(*MEASURE_KEYS).agg(
        *[F.max(v).alias(v) for v in values],
        *[F.bool_or(f"_has_{v}").alias(f"_has_{v}") for v in values])


def _merged_rows(stored: DataFrame, waiting: DataFrame, batch: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Every stored, waiting and delivered county-month once, each measure from the batch
    when delivered there, else from the stored or waiting row. ``_in_panel`` tells whether
    it has had its average temperature, ``_delivered`` whether the batch touches it, and
    ``_kept_<column>`` holds what the stored row had joined. ``labels`` are the home-value
    changes by county-month.

    All rows meet in one aggregation. They are dealt by ranges of year and county, as the
    table is stored, so one shuffle serves the aggregation and the write."""
    values = list(MEASURES.values())
    of_stored = {**{f"_old_{v}": F.col(v) for v in values}, **{f"_kept_{c}": F.col(c) for c in JOINED}, "_stored": F.lit(True)}
    parts = [stored.select(*MEASURE_KEYS, *[c.alias(name) for name, c in of_stored.items()]),
             waiting.select(*MEASURE_KEYS, *[F.col(v).alias(f"_waiting_{v}") for v in values], F.lit(True).alias("_waits")),
             labels.select(*MEASURE_KEYS, LABEL)]
    for name, df in batch.items():
        own = MEASURES[name]
        parts.append(df.select(*MEASURE_KEYS, nan_to_null(own).alias(own), F.lit(True).alias(f"_has_{own}")))
    delivered = [MEASURES[name] for name in batch]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    rows = rows.repartitionByRange("year", "fips").groupBy(*MEASURE_KEYS).agg(*[F.max(c).alias(c) for c in rows.columns if c not in MEASURE_KEYS])

    def value(v: str) -> Column:
        # A waiting row whose county-month has arrived since is spent.
        before = F.when(F.col("_stored"), F.col(f"_old_{v}")).otherwise(F.col(f"_waiting_{v}"))
        return F.when(F.col(f"_has_{v}"), F.col(v)).otherwise(before) if v in delivered else before

    arrived = [F.col("_stored"), *[F.col(f"_has_{v}") for v in delivered if v == BASE_VALUE]]
    known = F.coalesce("_stored", "_waits", *[f"_has_{v}" for v in delivered])
    return rows.where(known).select(
        *MEASURE_KEYS, LABEL, F.coalesce(*arrived, F.lit(False)).alias("_in_panel"),
        F.coalesce(*[F.col(f"_has_{v}") for v in delivered], F.lit(False)).alias("_delivered"),
        *[value(v).alias(v) for v in values], *[f"_kept_{c}" for c in JOINED])


def merge_measure_batch(spark: SparkSession, path: str, staging: str,
                        batch: dict[str, DataFrame], hazards: DataFrame,
                        home: DataFrame) -> DataFrame:
    """Merge a batch of measure rows into the panel stored at ``path``.

    ``staging`` (a new folder) receives the rewritten years first, because a
    folder cannot be read and overwritten by the same job. Only the stored
    panel's partitions for the touched years are then replaced.
    """
    years = sorted({r["year"] for r in reduce(
        DataFrame.unionByName, [df.select("year") for df in batch.values()]
    ).distinct().collect()})
    if not years:
        return read_stored_panel(spark, path)
    touched = read_stored_panel(spark, path).where(F.col("year").isin(years))
    waiting = read_table(spark, _waiting_path(path), WAITING_SCHEMA).where(F.col("year").isin(years))
    labels = price_changes_long_int(price_grid(home)).where(F.col("year").isin(years))
    merged = _merged_rows(touched.withColumn("fips", F.col("fips").cast("int")), waiting, batch, labels)
    joined = with_attributes(merged, hazards)
    rewritten = joined.withColumns(
        {c: F.when(F.col("_delivered"), F.col(c)).otherwise(F.col(f"_kept_{c}")) for c in JOINED})
    write_table(rewritten.select(*MEASURE_KEYS, *MEASURES.values(), *JOINED, "_in_panel"), staging, ["year"])
    staged = spark.read.parquet(staging)
    replace_years(to_panel_schema(staged.where("_in_panel")), path)
    replace_years(_waiting_rows(staged.where("not _in_panel")), _waiting_path(path))
    return read_stored_panel(spark, path)


def merge_home_value_release(spark: SparkSession, path: str, staging: str, home: DataFrame) -> DataFrame:
    """Bring the labels of the panel stored at ``path`` in line with a new release of
    home values, and report every label that changed.

    Returns (fips, year, month, change, before, after); ``change`` is 'added', 'withdrawn'
    or 'revised', and NaN counts as no label. ``staging`` (a new folder) receives the
    changes, the release's rejected county keys and the rewritten years. A release applied
    again changes nothing."""
    write_table(rejected_home_values(home), f"{staging}/rejected_keys")
    stored = read_stored_panel(spark, path)
    labels = stored.select(F.col("fips").cast("int").alias("fips"), "year", "month", F.col(LABEL).alias("before"))
    restated = with_price_change(labels, home).filter(~F.col("before").eqNullSafe(F.col(LABEL)))
    restated = write_table(restated.select(county_text("fips").alias("fips"), "year", "month", "before", F.col(LABEL).alias("after")),
                           f"{staging}/restated")
    years = [r["year"] for r in restated.select("year").distinct().collect()]
    if years:
        touched = stored.filter(F.col("year").isin(years)).drop(LABEL).withColumn("fips", F.col("fips").cast("int"))
        write_by_year(to_panel_schema(with_price_change(touched, home)), f"{staging}/panel", "errorifexists")
        replace_years(read_stored_panel(spark, f"{staging}/panel"), path)
    before, after = nan_to_null("before"), nan_to_null("after")
    change = F.when(before.isNull(), "added").when(after.isNull(), "withdrawn").otherwise("revised")
    return restated.filter(~before.eqNullSafe(after)).select(
        *PANEL_KEYS, change.alias("change"), before.alias("before"), after.alias("after"))
