"""Metrics, batch losses, the stored model and the report operators, on rows
built here."""

import math

import numpy as np

from panelwright.operators.metrics import regression_metrics
from panelwright.operators.profile import null_profile
from panelwright.operators.training import batch_mean_loss
from panelwright.plans.model_store import StoredModel, load_model, parameter_frame, save_model
from panelwright.operators.mlp import init_params


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert math.isclose(r.mse, 14 / 3) and math.isclose(r.rmse, math.sqrt(14 / 3))
    assert math.isclose(r.mae, 2.0) and math.isclose(r.r2, -6.0)


def test_r2_null_for_constant_label(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert regression_metrics(df, "y", "p").first().r2 is None


def test_batch_mean_loss_weighs_batches_equally(spark):
    rows = [(0, i, 1.0) for i in range(32)] + [(1, 32, 9.0)]
    df = spark.createDataFrame(rows, "batch long, position long, se double")
    loss, batches = batch_mean_loss(df)
    assert batches == 2 and math.isclose(loss, 5.0)
    assert math.isclose(df.groupBy().avg("se").first()[0], 41 / 33)


def test_model_table_round_trip_is_exact(spark, scratch):
    p = init_params(3) * np.pi
    model = StoredModel(p, {"avg_temp_f": 1.5}, {"avg_temp_f": (0.25, 2.0)})
    save_model(spark, f"{scratch}/model", model)
    back = load_model(spark, f"{scratch}/model")
    assert np.array_equal(back.params, p)
    assert back.medians == model.medians and back.scaler == model.scaler
    frame = parameter_frame(p)
    assert len(frame) == 2689
    assert set(frame.tensor) == {"w1", "b1", "w2", "b2", "w3", "b3"}
    assert frame[frame.tensor == "w1"].row.max() == 63 and frame[frame.tensor == "w1"].col.max() == 7


def test_null_profile(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (None, None)], "a double, price_change double")
    got = {r.column_name: (r.rows, r.nulls, r.labelled_nulls)
           for r in null_profile(df, ["a", "price_change"]).collect()}
    assert got == {"a": (3, 2, 1), "price_change": (3, 2, 0)}


def test_label_correlations_match_numpy(spark):
    from panelwright.operators.profile import label_correlations

    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    rows = [(float(a) if i % 7 else None, float(b) if i % 11 else float("nan"))
            for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "a double, price_change double")
    got = label_correlations(df, ["a"]).first()
    keep = [(a, b) for a, b in rows if a is not None and not math.isnan(b)]
    want = np.corrcoef(np.array(keep).T)[0, 1]
    assert got.rows == len(keep) and math.isclose(got.correlation, want, rel_tol=1e-9)
