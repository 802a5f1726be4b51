"""Forecasts of the coming year's home-value growth from the past year.

A same-month model explains a change that has already happened. Here a row's inputs end
with its month and its target lies in the twelve months after it. The latest months are
held out, and a year before them is left unused: its targets would overlap theirs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.keys import county_text
from panelwright.functions.nulls import nan_to_null
from panelwright.functions.periods import period_index
from panelwright.operators.attributes import ATTRIBUTE_COLUMNS
from panelwright.operators.features import standardized
from panelwright.operators.metrics import prediction, regression_metrics
from panelwright.operators.split import validation_size
from panelwright.operators.training import TrainResult
from panelwright.operators.trends import beside_levels, growth_between
from panelwright.plans.forecast_jobs import ForecastRun
from panelwright.plans.model_jobs import ModelSettings
from panelwright.plans.panel_jobs import build_panel
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import LABEL, MEASURES, PANEL_KEYS
from panelwright.sources.sinks import write_table

YEAR = 12
GROWTH_INPUTS = ["past_growth", *ATTRIBUTE_COLUMNS, *MEASURES.values()]


def growth_rows(panel: DataFrame, home: DataFrame) -> DataFrame:
    """Every panel row whose county has a home-value level then and a year earlier, with
    past_growth, next_growth (NULL without a level a year later), the county's hazards and
    each measure's mean over the twelve months up to the row's."""
    last_year = Window.partitionBy("fips").orderBy(period_index("year", "month")).rangeBetween(1 - YEAR, 0)
    rows = panel.select(
        F.col("fips").cast("int").alias("fips"), "year", "month", *(F.col(c).cast("double").alias(c) for c in ATTRIBUTE_COLUMNS),
        *(F.avg(nan_to_null(c)).over(last_year).alias(c) for c in MEASURES.values()))
    levels, at = F.col("levels"), F.col("at")
    grown = beside_levels(rows, home).withColumns({
        "past_growth": growth_between(levels, at - YEAR, at), "next_growth": growth_between(levels, at, at + YEAR)})
    return grown.filter("past_growth is not null").select(
        county_text("fips").alias("fips"), "year", "month", *GROWTH_INPUTS, "next_growth")


def growth_parts(rows: DataFrame, settings: ModelSettings = ModelSettings()) -> Column:
    """'open' where the coming year's growth is not known yet; of the other rows' months the
    latest are 'test', those a year or more before them 'train', and the rest 'gap'."""
    period, is_open = period_index("year", "month"), F.col("next_growth").isNull()
    # As many values as the record has months.
    months = sorted(r[0] for r in rows.filter(~is_open).select(period).distinct().collect())
    if not months:
        return F.lit("open")
    test = months[-validation_size(len(months), settings.validation_fraction)]
    return F.when(is_open, "open").when(period >= test, "test").when(period <= test - YEAR, "train").otherwise("gap")


class GrowthRun(ForecastRun):
    """A forecast run whose network learns the coming year's growth."""

    features = GROWTH_INPUTS
    inputs = GROWTH_INPUTS

    def _store(self, result: TrainResult) -> None:
        # The best epoch is chosen by rows held out, so the last one is stored.
        super()._store(replace(result, best=result.last))


def next_year_growth_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every county-month's forecast of the growth of home values in the year after it, by a
    network trained on months long enough before the test months.

    The model is stored with its medians and scales, and its error on the test rows (mse,
    rmse, mae, r2) as the table ``test_error`` beside the forecasts. Without rows to train
    on there is no forecast."""
    settings = ModelSettings()
    run = GrowthRun(spark, source_dir, settings, "next-year-growth")
    rows = write_table(growth_rows(build_panel(spark, source_dir), Sources(spark, source_dir).read("home_values")),
                       run.folder("rows"), replace=True)
    rows = write_table(rows.withColumn("part", growth_parts(rows, settings)), run.folder("parts"), replace=True)
    columns = [*PANEL_KEYS, "part", "past_growth", "next_growth"]
    first_test = rows.filter("part = 'test'").agg(F.min(period_index("year", "month"))).first()[0]
    if rows.filter("part = 'train'").isEmpty():
        return rows.select(*columns, F.lit(None).cast("double").alias("forecast"))
    run.rows = rows.filter("part in ('train', 'test')").withColumnRenamed("next_growth", LABEL)
    run.side = F.when(period_index("year", "month") >= first_test, "validation").otherwise("train")
    network = prediction(run.trained().last, standardized(run.scaler(), GROWTH_INPUTS))
    forecast = write_table(run.filled(rows, ("part", "next_growth")).select(*columns, network.alias("forecast")),
                           run.folder("forecast"), replace=True)
    write_table(regression_metrics(forecast.filter("part = 'test'"), "next_growth", "forecast"), run.folder("test_error"), replace=True)
    return forecast
