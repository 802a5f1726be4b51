"""The panel from other deliveries of the same tables: CSV files, and releases with
other months."""

import os

import pytest
from pyspark.sql import functions as F

from duck import assert_same_rows, run_sql
from panelwright.plans import panel_jobs, panel_sql
from panelwright.sources.readers import MissingColumnsError
from panelwright.sources.schemas import MEASURES
from panelwright.sources.sinks import write_csv_folder

TABLES = (*MEASURES, "county_hazards", "home_values")


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


def test_panel_from_csv_files(spark, source, scratch):
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        columns = [F.when(~F.isnan(c), F.col(c)).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
        df = df.select(F.lit("x,\"y\"").alias("note"), *reversed(columns))
        if name == "home_values":  # named by date alone
            df = df.toDF(*(c.removeprefix("value_").replace("_", "-") if c.startswith("value_") else c for c in df.columns))
        if name == "max_temperature":
            df = df.withColumn("fips", F.lpad(F.col("fips").cast("string"), 5, "0"))
        write_csv_folder(df.repartition(3), f"{scratch}/{name}.csv")
    assert_same_rows(panel_jobs.build_panel(spark, scratch, fmt="csv"), run_sql(source, panel_sql.BUILD_PANEL_SQL))


def test_missing_csv_column_is_named(spark, source, scratch):
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet").limit(1)
        write_csv_folder(df.drop("DRGT_AFREQ"), f"{scratch}/{name}.csv")
    with pytest.raises(MissingColumnsError, match="county_hazards.*DRGT_AFREQ"):
        panel_jobs.build_panel(spark, scratch, fmt="csv")


def test_panel_of_chosen_months(spark, source, scratch):
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "home_values":
            newer = F.col("value_2025_10_31") * 1.5
            df = df.select(newer.alias("value_2025_11_30"), "*")
        df.write.parquet(f"{scratch}/{name}.parquet")
    keys = ["fips", "year", "month"]
    every = panel_jobs.build_panel(spark, source).toPandas().sort_values(keys).reset_index(drop=True)
    same = panel_jobs.build_panel(spark, scratch, months=((2000, 1), (2025, 10)))
    assert_same_rows(same, every)
    got = panel_jobs.build_panel(spark, scratch, months=((2015, 1), (2025, 11))).toPandas().sort_values(keys).reset_index(drop=True)
    period = got.year * 12 + got.month
    inside = (period > 2015 * 12 + 1) & (period <= 2025 * 12 + 10)
    assert got.price_change[inside].equals(every.price_change[inside]) and inside.any()
    newest = got.price_change[period == 2025 * 12 + 11].dropna()
    assert len(newest) and all(abs(x - 50) < 1e-9 for x in newest)
    assert got.price_change[~inside & (period != 2025 * 12 + 11)].isna().all()
    # Months that are not chosen by name are found all the same.
    found = panel_jobs.build_panel(spark, scratch).filter("year = 2025 and month = 11 and price_change is not null")
    assert found.count() == len(newest)
    with pytest.raises(MissingColumnsError, match="value_2025_12_31"):
        panel_jobs.build_panel(spark, scratch, months=((2015, 1), (2025, 12)))
