"""Hold-out error and report tables, each a single aggregation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.operators.mlp import LAYER_SIZES, predict


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: rows, mse, rmse, mae and r2 = 1 - SSE / SST over ``df``; r2 is
    NULL when the label does not vary."""
    e = F.col(pred) - F.col(label)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop(label).alias("var"),
    )
    sst = F.col("var") * F.col("rows")
    return stats.select(
        F.col("rows").cast("bigint").alias("rows"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(sst != 0, sst))).alias("r2"),
    )


def value_range(df: DataFrame, col: str) -> DataFrame:
    """One row: the least and greatest value of ``col``."""
    return df.agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


def prediction(params: np.ndarray, inputs: list[Column],
               sizes: tuple[int, ...] = LAYER_SIZES) -> Column:
    """The network's output for each row, dropout off, as a vectorised column.

    The parameters (a few thousand doubles) travel in the function's closure;
    rows arrive in Arrow batches.
    """
    weights = np.asarray(params, dtype=np.float64).copy()
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf("double")
    def mlp_output(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        return pd.Series(predict(weights, x, sizes))

    return mlp_output(*inputs)


def feature_elements(col: str = "features", width: int = LAYER_SIZES[0]) -> list[Column]:
    return [F.col(col)[i] for i in range(width)]
