"""The stored model: parameters plus the statistics that prepare its inputs.

One small table ``(kind, name, row, col, value)``:

* ``param``: a network tensor (w1, b1, w2, b2, w3, b3) element; biases use col 0
* ``median``: the fill value of a feature
* ``mean`` / ``scale``: the standardisation of a model input

Scoring jobs load it instead of needing the training run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from panelwright.operators.mlp import LAYER_SIZES, parameter_count, tensor_shapes
from panelwright.sources.sinks import find_table

MODEL_SCHEMA = StructType([
    StructField("kind", StringType(), False),
    StructField("name", StringType(), False),
    StructField("row", IntegerType(), False),
    StructField("col", IntegerType(), False),
    StructField("value", DoubleType(), True),
])

PARAMETER_SCHEMA = StructType([
    StructField("tensor", StringType(), False),
    StructField("row", IntegerType(), False),
    StructField("col", IntegerType(), False),
    StructField("value", DoubleType(), True),
])


@dataclass
class StoredModel:
    params: np.ndarray
    medians: dict[str, float]
    scaler: dict[str, tuple[float, float]]


def parameter_frame(params: np.ndarray, sizes: tuple[int, ...] = LAYER_SIZES) -> pd.DataFrame:
    """(tensor, row, col, value) for every parameter in flat order."""
    parts, pos = [], 0
    for name, shape in tensor_shapes(sizes):
        n = int(np.prod(shape))
        rows, cols = (np.divmod(np.arange(n), shape[1]) if len(shape) == 2
                      else (np.arange(n), np.zeros(n, dtype=int)))
        parts.append(pd.DataFrame({"tensor": name, "row": rows.astype(np.int32),
                                   "col": cols.astype(np.int32),
                                   "value": params[pos:pos + n]}))
        pos += n
    return pd.concat(parts, ignore_index=True)


def parameters_df(spark: SparkSession, params: np.ndarray) -> DataFrame:
    return spark.createDataFrame(parameter_frame(params), PARAMETER_SCHEMA)


def save_model(spark: SparkSession, path: str, model: StoredModel,
               replace: bool = False) -> None:
    p = parameter_frame(model.params).rename(columns={"tensor": "name"})
    p.insert(0, "kind", "param")
    stats = [("median", f, 0, 0, v) for f, v in model.medians.items()]
    for f, (mean, scale) in model.scaler.items():
        stats += [("mean", f, 0, 0, mean), ("scale", f, 0, 0, scale)]
    s = pd.DataFrame(stats, columns=["kind", "name", "row", "col", "value"])
    s[["row", "col"]] = s[["row", "col"]].astype(np.int32)
    pdf = pd.concat([p, s], ignore_index=True)
    spark.createDataFrame(pdf, MODEL_SCHEMA).coalesce(1).write.mode(
        "overwrite" if replace else "errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str,
               sizes: tuple[int, ...] = LAYER_SIZES) -> StoredModel:
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    offsets, pos = {}, 0
    for name, shape in tensor_shapes(sizes):
        offsets[name] = (pos, shape)
        pos += int(np.prod(shape))
    params = np.full(parameter_count(sizes), np.nan)
    medians, means, scales = {}, {}, {}
    for r in rows:
        if r["kind"] == "param":
            start, shape = offsets[r["name"]]
            width = shape[1] if len(shape) == 2 else 1
            params[start + r["row"] * width + r["col"]] = r["value"]
        elif r["kind"] == "median":
            medians[r["name"]] = r["value"]
        elif r["kind"] == "mean":
            means[r["name"]] = r["value"]
        elif r["kind"] == "scale":
            scales[r["name"]] = r["value"]
    if np.isnan(params).any():
        raise ValueError(f"stored model at {path} lacks parameters")
    return StoredModel(params, medians, {f: (means[f], scales[f]) for f in means})


def find_model(spark: SparkSession, path: str) -> StoredModel | None:
    """The model at ``path``, or None where none has been stored."""
    saved = find_table(spark, path, MODEL_SCHEMA)
    return None if saved is None or saved.isEmpty() else load_model(spark, path)
