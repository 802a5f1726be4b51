"""Standardised model inputs against NumPy."""

import numpy as np
import pandas as pd

from panelwright.operators.features import feature_vector, fit_scaler


def test_scaler_and_features_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"a": rng.normal(50, 9, 500), "b": rng.exponential(2, 500), "constant": 4.0})
    df = spark.createDataFrame(rows)
    stats = fit_scaler(df, list(rows))
    mean, std = rows.mean().to_numpy(), rows.std(ddof=0).to_numpy()
    std[2] = 1.0  # a constant input is centred only
    assert np.allclose([stats[c] for c in rows], np.stack([mean, std], axis=1), rtol=1e-12)
    got = df.select("a", feature_vector(stats, list(rows)).alias("x")).toPandas().sort_values("a")
    expected = (rows.sort_values("a").to_numpy() - mean) / std
    assert np.allclose(np.stack(got["x"]), expected, atol=1e-12)
