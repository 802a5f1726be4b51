"""Panel-building jobs: each reads a source folder and returns a DataFrame.

Every job takes ``(spark, source_dir)``. Jobs whose output is a stored table
write it under the session's storage root (see ``panelwright.config``) and
return it re-read from storage. The panel itself is built once per session and
source folder and then shared by the jobs that start from it.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import job_folder
from panelwright.functions.keys import county_text
from panelwright.operators import attributes as attr_ops
from panelwright.operators import measures as measure_ops
from panelwright.operators import prices as price_ops
from panelwright.operators import profile as profile_ops
from panelwright.operators.features import labelled_rows
from panelwright.plans import panel as panel_plan
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import (
    MEASURES,
    PANEL_KEYS,
    PANEL_SCHEMA,
    month_end_column_names,
    required_columns,
    source_schemas,
)
from panelwright.sources.sinks import (
    read_csv_folder,
    read_table,
    write_by_year,
    write_csv_folder,
    write_table,
)

_lock = threading.Lock()
_built: set[str] = set()


def _sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    return Sources(spark, source_dir, fmt)


# -- the panel ------------------------------------------------------------

def write_rejected_keys(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """County keys of the hazard and home-value tables the panel refuses, with
    the reason, written as a table."""
    src = _sources(spark, source_dir, fmt)
    hz = src.read("county_hazards", ["OID_", "STCOFIPS"])
    home = src.read("home_values", ["RegionID", "StateCodeFIPS", "MunicipalCodeFIPS"])
    rejected = attr_ops.rejected_county_hazards(hz).unionByName(
        price_ops.rejected_home_values(home))
    return write_table(rejected, job_folder(spark, source_dir, "rejected_keys"), replace=True)


def build_panel(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                months: tuple[tuple[int, int], tuple[int, int]] | None = None) -> DataFrame:
    """Build the county-by-month panel, write it (and the rejected county keys)
    as tables, and return the stored panel.

    Sources are Parquet or headed CSV (``fmt``), whose columns are matched by name.
    With ``months``, the first and last (year, month), labels come from those month-end
    levels alone; otherwise from all that the home-value table has."""
    chosen = ["-".join(f"{y}{m:02d}" for y, m in months)] if months else ["all-months"]
    path = job_folder(spark, source_dir, "panel", *chosen)
    with _lock:
        if path not in _built:
            src = _sources(spark, source_dir, fmt)
            with ThreadPoolExecutor(max_workers=4) as pool:
                list(pool.map(src.require, (*MEASURES, "county_hazards")))
                src.require("home_values", [price_ops.STATE_PART, price_ops.COUNTY_PART, *month_end_column_names(*months)] if months else None)
                inputs = panel_plan.PanelInputs.read(src)
                if months:
                    inputs.home_values = price_ops.within_months(inputs.home_values, *months)
                rejected = pool.submit(write_rejected_keys, spark, source_dir, fmt)
                write_table(panel_plan.build_panel(inputs), path, replace=True)
                rejected.result()
            _built.add(path)
    return read_table(spark, path, PANEL_SCHEMA, column_order=PANEL_SCHEMA.names)


def labelled_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel rows carrying a price-change label, written as a table."""
    path = job_folder(spark, source_dir, "labelled_panel")
    return write_table(labelled_rows(build_panel(spark, source_dir)), path, replace=True)


def panel_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` panel rows with the smallest (fips, year, month)."""
    return build_panel(spark, source_dir).orderBy(*PANEL_KEYS).limit(n)


def panel_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per panel column, overall and on labelled rows."""
    cols = [c for c in PANEL_SCHEMA.names if c not in PANEL_KEYS]
    return profile_ops.null_profile(build_panel(spark, source_dir), cols)


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each stage of preparing the model's data."""
    panel = build_panel(spark, source_dir)
    counts = panel.agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_if(F.nanvl(F.col("price_change"), F.lit(None).cast("double")).isNotNull())
        .alias("labelled_rows"),
    )
    # One fifth rounded up, in integer arithmetic.
    validation = F.expr("(labelled_rows + 4) div 5").cast("bigint")
    return counts.select(
        F.col("panel_rows").cast("bigint"), F.col("labelled_rows").cast("bigint"),
        (F.col("labelled_rows") - validation).cast("bigint").alias("training_rows"),
        validation.alias("validation_rows"))


def feature_label_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each climate and hazard feature moves with the monthly
    home-value change: Pearson correlation over panel rows with both values."""
    features = [c for c in PANEL_SCHEMA.names if c not in (*PANEL_KEYS, "price_change")]
    return profile_ops.label_correlations(build_panel(spark, source_dir), features)


def panel_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the panel to a folder split by year and read it back with the
    panel's schema (what the modelling job receives)."""
    path = job_folder(spark, source_dir, "panel_by_year")
    write_by_year(build_panel(spark, source_dir), path, "overwrite")
    return read_table(spark, path, PANEL_SCHEMA, column_order=PANEL_SCHEMA.names)


def panel_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the panel as headed CSV files and read them back with the panel's
    declared schema, so keys keep their leading zeros."""
    path = job_folder(spark, source_dir, "panel_csv")
    write_csv_folder(build_panel(spark, source_dir), path, replace=True)
    return read_csv_folder(spark, path, PANEL_SCHEMA, line_breaks=False)


# -- pieces of the panel ---------------------------------------------------

def temperature_price_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county-month's average temperature beside its home-value change."""
    src = _sources(spark, source_dir)
    avg = src.read("avg_temperature", ["fips", "date", "year", "month", "avg_temp_f"])
    return panel_plan.temperature_price_slice(avg, src.read("home_values"))


def climate_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four monthly measures aligned on average temperature's county-months."""
    src = _sources(spark, source_dir)
    return panel_plan.climate_panel({n: src.read(n) for n in MEASURES})


def temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county-month's average temperature against the county's normal for
    that calendar month: (fips, year, month, avg_temp_f, normal, years,
    anomaly). Repeated readings count once; NaN readings are missing."""
    avg = _sources(spark, source_dir).read(
        "avg_temperature", ["fips", "date", "year", "month", "avg_temp_f"])
    aligned = measure_ops.align_measures({"avg_temperature": avg})
    return measure_ops.monthly_anomalies(aligned).select(
        county_text("fips").alias("fips"), "year", "month", "avg_temp_f", "normal",
        F.col("years").cast("bigint"), "anomaly")


def clean_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four measure tables as one long de-duplicated table, written out."""
    src = _sources(spark, source_dir)
    cleaned = measure_ops.clean_measures({n: src.read(n) for n in MEASURES})
    return write_table(cleaned, job_folder(spark, source_dir, "clean_measures"), replace=True)


def county_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county: row count, total events, drought frequency, flood risk."""
    hz = _sources(spark, source_dir).read("county_hazards", attr_ops.HAZARD_INPUT_COLUMNS)
    return attr_ops.county_attributes(hz).select(
        county_text("fips").alias("fips"), F.col("rows").cast("bigint"),
        "total_events", "drought_severity", "flood_risk_score")


def attach_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """County hazard attributes repeated on every average-temperature month."""
    src = _sources(spark, source_dir)
    return panel_plan.attributes_by_month(
        src.read("avg_temperature"),
        src.read("county_hazards", attr_ops.HAZARD_INPUT_COLUMNS))


def padded_county_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5-character county key of each home-value row and its status."""
    home = _sources(spark, source_dir).read(
        "home_values", ["RegionID", "StateCodeFIPS", "MunicipalCodeFIPS"])
    return price_ops.padded_county_key(home)


def price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly percentage change of home values per accepted county; the rows
    refused for their key are written beside it."""
    src = _sources(spark, source_dir)
    home = src.read("home_values")
    write_table(price_ops.rejected_home_values(home),
                job_folder(spark, source_dir, "rejected_home_values"), replace=True)
    return price_ops.price_change_long(home)


def price_levels_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """One home-value level per accepted county and month end."""
    return price_ops.price_levels_long(_sources(spark, source_dir).read("home_values"))


# -- source checks -----------------------------------------------------------

def duplicate_county_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """County keys occurring more than once in the county-level sources."""
    src = _sources(spark, source_dir)
    return attr_ops.duplicate_county_rows(
        src.read("county_hazards", ["STCOFIPS"]),
        src.read("home_values", ["StateCodeFIPS", "MunicipalCodeFIPS"]))


def source_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage of the average-temperature county-months by every other source."""
    src = _sources(spark, source_dir)
    measures = {n: src.read(n, ["fips", "year", "month"]) for n in MEASURES}
    hz = src.read("county_hazards", ["STCOFIPS"]).select(F.col("STCOFIPS").alias("fips"))
    keys = price_ops.price_change_keys(src.read("home_values"))
    return profile_ops.source_match_report(measures, hz, keys)


def hazard_prefix_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hazards of the metadata table against the county table's event columns."""
    src = _sources(spark, source_dir)
    return profile_ops.hazard_prefix_check(
        spark, src.read("hazard_info"), src.delivered_columns("county_hazards"))


def load_sources(spark: SparkSession, source_dir: str, strict: bool = True) -> DataFrame:
    """Read all eight sources with their declared schemas and report rows,
    delivered columns and missing required columns per source. With ``strict``
    a missing required column fails the job."""
    src = _sources(spark, source_dir)
    req = required_columns()
    reports = []
    for name in source_schemas():
        delivered = src.delivered_columns(name)
        missing = [c for c in req[name] if c not in set(delivered)]
        if strict and missing:
            src.require(name)
        declared = [c for c in src.schema(name).names if c in set(delivered)]
        counted = src.read(name, declared[:1] or None).agg(
            F.count(F.lit(1)).alias("rows"))
        reports.append(counted.select(
            F.lit(name).alias("source"), F.col("rows").cast("bigint"),
            F.lit(len(delivered)).cast("int").alias("columns"),
            F.lit(len(missing)).cast("int").alias("missing_required")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

