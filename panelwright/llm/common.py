"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import storage_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with all columns but the ``used`` ones renamed, so that they clash with no
    column that an operator adds; and what gives a result the columns of ``docs`` again,
    with those that are ``added``."""
    names = {c: c if c in used else f"kept_column_{k}" for k, c in enumerate(docs.columns)}

    def restored(result: DataFrame, *added: str) -> DataFrame:
        return result.select(*(F.col(name).alias(c) for c, name in names.items()), *added)

    return docs.toDF(*names.values()), restored


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage that driver and executors share."""
    return f"{storage_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: later steps recompute
    nothing, and a lost executor costs only the step it was running."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
