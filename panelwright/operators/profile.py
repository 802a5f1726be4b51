"""Data-quality reports over the sources and the panel.

Each report is one or two aggregations; per-column results are computed in a
single pass and turned into rows with ``inline`` over an array of structs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from panelwright.functions.nulls import nan_to_null
from panelwright.operators.measures import BASE_MEASURE, MEASURE_KEYS
from panelwright.sources.schemas import LABEL, MEASURES


def null_profile(panel: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    """(column_name, rows, nulls, labelled_nulls) for each of ``columns``."""
    labelled = F.col(label).isNotNull()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNull() & labelled).alias(f"l{i}"))
    one = panel.agg(*aggs)
    packed = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"l{i}").alias("labelled_nulls"))
        for i, c in enumerate(columns)
    ])
    return one.select("rows", F.inline(packed)).select(
        "column_name", "rows", "nulls", "labelled_nulls")


def source_match_report(measures: dict[str, DataFrame], hazard_counties: DataFrame,
                        price_keys: DataFrame) -> DataFrame:
    """How well each source covers the base (average temperature) county-months.

    ``measures`` are the four measure tables, ``hazard_counties`` has ``fips``
    (INT), ``price_keys`` has (fips INT, year, month). The key-level sources
    are combined by one union and one aggregation on the county-month key.
    """
    names = [n for n in MEASURES if n in measures]
    flags = names + ["home_values"]
    parts = []
    for name in names:
        parts.append(measures[name].select(
            *MEASURE_KEYS, *[F.lit(f == name).alias(f) for f in flags]))
    parts.append(price_keys.select(
        *MEASURE_KEYS, *[F.lit(f == "home_values").alias(f) for f in flags]))
    keys = reduce(DataFrame.unionByName, parts).groupBy(*MEASURE_KEYS).agg(
        *[F.bool_or(f).alias(f) for f in flags])
    base = F.col(BASE_MEASURE)
    others = [f for f in flags if f != BASE_MEASURE]
    # Everything below works on one row per county.
    per_county = keys.groupBy("fips").agg(
        F.count_if(base).alias("base_keys"),
        *[F.count_if(base & F.col(f)).alias(f"m_{f}") for f in others],
        *[F.count_if(~base & F.col(f)).alias(f"u_{f}") for f in others])
    hz = hazard_counties.select("fips").distinct().withColumn("_h", F.lit(True))
    has_base = F.coalesce(F.col("base_keys"), F.lit(0)) > 0
    totals = per_county.join(hz, "fips", "full").agg(
        F.sum("base_keys").alias("base_keys"),
        *[F.sum(f"{kind}_{f}").alias(f"{kind}_{f}") for f in others for kind in "mu"],
        F.sum(F.when(F.col("_h"), F.col("base_keys"))).alias("m_county_hazards"),
        F.count_if(F.col("_h") & ~has_base).alias("u_county_hazards")).na.fill(0)
    packed = F.array(*[
        F.struct(F.lit(f).alias("source"), F.col(f"m_{f}").alias("matched"),
                 F.col(f"u_{f}").alias("unmatched_source_keys"))
        for f in [*others, "county_hazards"]])
    return totals.select("base_keys", F.inline(packed)).select(
        "source", F.col("base_keys").cast("bigint"), F.col("matched").cast("bigint"),
        F.col("unmatched_source_keys").cast("bigint"))


def hazard_names(hazard_info: DataFrame) -> DataFrame:
    """(prefix, hazard): each prefix of the metadata with its first name."""
    return (hazard_info
            .select(F.upper(F.trim("Prefix")).alias("prefix"), F.trim("Hazard").alias("hazard"),
                    "OID_")
            .where(F.col("prefix").isNotNull())
            .groupBy("prefix")
            .agg(F.min_by("hazard", "OID_").alias("hazard")))


def hazard_prefix_check(spark: SparkSession, hazard_info: DataFrame,
                        county_columns: list[str]) -> DataFrame:
    """Compare the hazard list of the metadata with the ``<prefix>_EVNTS``
    columns of the county table: one row per prefix found on either side."""
    info = hazard_names(hazard_info).withColumn("in_info", F.lit(True))
    suffix = "_EVNTS"
    prefixes = sorted({c[: -len(suffix)] for c in county_columns if c.endswith(suffix)})
    cols = spark.createDataFrame(
        [(p, True) for p in prefixes],
        StructType([StructField("prefix", StringType(), False),
                    StructField("has_events_column", BooleanType(), False)]))
    return info.join(cols, "prefix", "full").select(
        "prefix", "hazard",
        F.coalesce("in_info", F.lit(False)).alias("in_info"),
        F.coalesce("has_events_column", F.lit(False)).alias("has_events_column"))


def label_correlations(panel: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """(feature, rows, correlation): Pearson correlation of each feature with
    the label over rows where both are present (NaN as missing), one pass."""
    y = nan_to_null(label)
    aggs = []
    for i, c in enumerate(features):
        x = nan_to_null(c)
        both = x.isNotNull() & y.isNotNull()
        aggs.append(F.count_if(both).alias(f"n{i}"))
        aggs.append(F.corr(F.when(both, x), F.when(both, y)).alias(f"r{i}"))
    one = panel.agg(*aggs)
    packed = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").cast("bigint").alias("rows"),
                 F.col(f"r{i}").alias("correlation"))
        for i, c in enumerate(features)
    ])
    return one.select(F.inline(packed))
