"""Scenarios and feature importance against NumPy over the same stored model."""

import os

import numpy as np
import pytest

from panelwright.operators.mlp import predict
from panelwright.plans import model_jobs, panel_jobs, scenario_jobs
from panelwright.sources.schemas import MODEL_INPUTS


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def inputs(rows, model):
    rows = rows.assign(sea_level_change=0.0)[MODEL_INPUTS].astype(float)
    return rows.fillna({**model.medians, "sea_level_change": 0.0})


def outputs(filled, model):
    scaler = np.array([model.scaler[c] for c in MODEL_INPUTS])
    return predict(model.params, (filled.to_numpy() - scaler[:, 0]) / scaler[:, 1])


def test_warming_scenario(spark, source):
    model = model_jobs.model_run(spark, source).model()
    panel = panel_jobs.build_panel(spark, source).toPandas()
    filled = inputs(panel, model)
    panel["observed"] = outputs(filled, model)
    for column in scenario_jobs.TEMPERATURES:
        filled[column] += 3.6
    panel["warmer"] = outputs(filled, model)
    want = panel.groupby("fips").agg(rows=("fips", "size"), observed=("observed", "mean"), warmer=("warmer", "mean"))
    got = scenario_jobs.warming_scenario(spark, source).toPandas().set_index("fips").loc[want.index]
    assert (got.rows == want.rows).all()
    assert np.allclose(got[["observed", "warmer"]], want[["observed", "warmer"]], atol=1e-10)
    assert np.allclose(got.effect, want.warmer - want.observed, atol=1e-10) and (got.effect != 0).any()
    assert scenario_jobs.warming_scenario(spark, source, 0.0).filter("effect != 0").count() == 0


def test_feature_importance(spark, source):
    run = model_jobs.model_run(spark, source)
    model = run.model()
    places = model_jobs.validation_batches(spark, source)
    rows = run.labelled().join(places, ["fips", "year", "month"]).orderBy("position").toPandas()
    filled = inputs(rows, model)
    got = {r.input: r for r in scenario_jobs.feature_importance(spark, source).collect()}
    assert set(got) == {*MODEL_INPUTS, "climate", "hazards"}
    mse = ((outputs(filled, model) - rows.price_change) ** 2).mean()
    for name, r in got.items():
        moved = filled.copy()
        for column in scenario_jobs.INPUT_GROUPS.get(name, [name]):
            moved[column] = np.roll(filled[column], -1)
        shuffled = ((outputs(moved, model) - rows.price_change) ** 2).mean()
        assert np.allclose([r.mse, r.shuffled_mse, r.increase], [mse, shuffled, shuffled - mse], atol=1e-9)
    assert got["sea_level_change"].increase == 0


def test_actual_beside_predicted(spark, source):
    result = model_jobs.model_run(spark, source)
    rows = result.labelled().join(model_jobs.validation_batches(spark, source), ["fips", "year", "month"]).toPandas()
    stored = result.model()
    last = type(stored)(result.trained().last, stored.medians, stored.scaler)
    want = rows.assign(predicted=outputs(inputs(rows, stored), last)).set_index(["fips", "year", "month"]).sort_index()
    got = model_jobs.actual_vs_predicted(spark, source).toPandas().set_index(["fips", "year", "month"]).sort_index()
    assert got.index.equals(want.index) and (got.actual == want.price_change).all()
    assert np.allclose(got.predicted, want.predicted, atol=1e-10)
    assert set(got.line_min) == {want.price_change.min()} and set(got.line_max) == {want.price_change.max()}


def test_scoring_never_trains(spark, source, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scenario_jobs.score_with_model(spark, source, f"{scratch}/no-model", f"{scratch}/scores")
