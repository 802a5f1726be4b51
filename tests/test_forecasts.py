"""Splits by counties and months, and the error measured on them."""

import hashlib
import math
import os

import numpy as np
import pytest

from panelwright.operators.split import group_split, time_split
from panelwright.plans import forecast_jobs, model_jobs
from panelwright.plans.model_jobs import ModelSettings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_splits_hold_out_whole_counties_and_months(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    got = forecast_jobs.county_month_forecast_split(spark, source).toPandas()
    labelled = model_jobs.model_run(spark, source).labelled().select("fips", "year", "month").toPandas()
    keys = ["fips", "year", "month"]
    assert got[keys].sort_values(keys).values.tolist() == labelled.sort_values(keys).values.tolist()
    counties = sorted(got.fips.unique(), key=lambda f: hashlib.md5(f"42|{f}".encode()).hexdigest())
    held_out = set(counties[:-(-len(counties) // 5)])
    assert (got.county_split == np.where(got.fips.isin(held_out), "validation", "train")).all()
    months = sorted(set(zip(got.year, got.month)))
    latest = set(months[-(-(-len(months) // 5)):])
    assert (got.time_split == ["validation" if m in latest else "train" for m in zip(got.year, got.month)]).all()


def test_splits_of_few_groups(spark):
    one = spark.createDataFrame([("01001", 1), ("01001", 2)], "fips string, period int")
    assert {r[0] for r in one.select(group_split(one, ["fips"])).collect()} == {"validation"}
    assert [r[0] for r in one.orderBy("period").select(time_split(one, one.period)).collect()] == ["train", "validation"]
    none = one.limit(0)
    assert none.select(group_split(none, ["fips"]), time_split(none, none.period)).count() == 0


def test_errors_on_unseen_counties_and_months(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    got = {r.split: r for r in forecast_jobs.forecast_holdout_error(spark, source).collect()}
    split = forecast_jobs.county_month_forecast_split(spark, source).toPandas()
    labels = model_jobs.model_run(spark, source).labelled().select("fips", "year", "month", "price_change").toPandas()
    rows = split.merge(labels, on=["fips", "year", "month"])
    assert set(got) == {"county", "time"}
    for name, r in got.items():
        train, held_out = (rows.price_change[rows[f"{name}_split"] == side] for side in ("train", "validation"))
        assert (r.training_rows, r.validation_rows) == (len(train), len(held_out))
        assert math.isclose(r.baseline_mse, ((held_out - train.mean()) ** 2).mean(), rel_tol=1e-9)
        assert math.isclose(r.rmse, math.sqrt(r.mse)) and r.mae <= r.rmse
        assert math.isclose(r.r2, 1 - r.mse / held_out.var(ddof=0), rel_tol=1e-9)
        assert r.train_mse <= 1.1 * train.var(ddof=0)


def test_statistics_come_from_training_rows_only(spark, data_dir):
    from pyspark.sql import functions as F

    source = os.path.join(data_dir, "sf0.001")
    # Floods are known only where rows are held out.
    side = F.when(F.col("year") > 2010, "validation").otherwise("train")
    labelled = model_jobs.model_run(spark, source).labelled()
    labelled = labelled.withColumn("flood_risk_score", F.when(side == "validation", F.col("flood_risk_score")))
    run = forecast_jobs.ForecastRun(spark, source, ModelSettings(epochs=1), "forecast-test", labelled, side)
    rows = labelled.withColumn("side", side).toPandas()
    train = rows[rows.side == "train"]
    medians = run.medians()
    assert medians["flood_risk_score"] == (0.0, 0)
    assert math.isclose(medians["avg_temp_f"][0], train.avg_temp_f.median())
    mean, scale = run.scaler()["precip_inches"]
    filled = train.precip_inches.fillna(train.precip_inches.median())
    assert math.isclose(mean, filled.mean(), rel_tol=1e-9) and math.isclose(scale, filled.std(ddof=0), rel_tol=1e-9)
    features = np.array([r.features for part in run.feature_rows() for r in part.select("features").collect()])
    assert (features[:, 7] == 0).all() and np.isfinite(features).all()


def test_nothing_to_train_on(spark, data_dir):
    from pyspark.sql import functions as F

    source = os.path.join(data_dir, "sf0.001")
    labelled = model_jobs.model_run(spark, source).labelled()
    run = forecast_jobs.ForecastRun(spark, source, ModelSettings(), "forecast-none", labelled, F.lit("validation"))
    assert run.errors() == (0, labelled.count(), *[None] * 6)
