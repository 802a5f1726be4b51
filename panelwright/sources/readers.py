"""Reading the named sources.

A source folder holds one file (or folder of files) per named table,
``<folder>/<name>.parquet`` by default. Every read applies the declared schema
and selects only the columns the job needs, so the Parquet scan prunes the rest
(the county table has 507 columns; the panel needs 21).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelwright.functions.periods import month_columns
from panelwright.sources.schemas import TEXT_WITH_BREAKS, required_columns, source_schemas


class MissingColumnsError(ValueError):
    """A source lacks a column a later job needs."""


class Sources:
    """The named tables of one source folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 paths: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._paths = dict(paths or {})
        self._schemas = source_schemas()
        self._delivered: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        if name in self._paths:
            return self._paths[name]
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def schema(self, name: str) -> StructType:
        """The declared columns, and for home values every month-end column that the
        file has, known by the date in its name."""
        declared = self._schemas[name]
        if name != "home_values":
            return declared
        later = [c for c in self.delivered_columns(name) if month_columns([c]) and c not in declared.names]
        return StructType([*declared, *(StructField(c, DoubleType()) for c in later)])

    def delivered_columns(self, name: str) -> list[str]:
        """Column names as delivered in the file (footer metadata only), read
        once per source."""
        if name not in self._delivered:
            if self.fmt == "csv":
                header = self.spark.read.option("header", True).csv(self.path(name)).columns
                # Month-end columns may be named by their date alone.
                cols = [re.sub(r"^(\d{4})-(\d\d)-(\d\d)$", r"value_\1_\2_\3", c) for c in header]
            else:
                cols = self.spark.read.format(self.fmt).load(self.path(name)).columns
            self._delivered[name] = cols
        return self._delivered[name]

    def read(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """The table with its declared schema, reduced to ``columns`` if given."""
        schema = self.schema(name)
        reader = self.spark.read.schema(schema)
        if self.fmt == "csv":
            reader = self.spark.read.schema(in_file_order(schema, self.delivered_columns(name)))
            df = (reader.option("header", True).option("mode", "FAILFAST")
                  # Spark splits files without line breaks inside values among tasks.
                  .option("multiLine", name in TEXT_WITH_BREAKS).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False)
                  .csv(self.path(name)))
            df = df.select([F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in schema])
        else:
            df = reader.format(self.fmt).load(self.path(name))
        if columns is not None:
            df = df.select(*list(columns))
        return df

    def require(self, name: str, columns: Iterable[str] | None = None) -> None:
        """Fail if the delivered file lacks a required column of ``name``, or one of
        ``columns`` instead where given."""
        have = set(self.delivered_columns(name))
        missing = [c for c in (required_columns()[name] if columns is None else columns) if c not in have]
        if missing:
            raise MissingColumnsError(f"{name} lacks required columns: {missing[:10]}")


def in_file_order(schema: StructType, header: Iterable[str]) -> StructType:
    """The declared types in the order of a CSV file's header, as Spark matches CSV
    columns by position. Columns that are not declared are text."""
    declared = {f.name: f for f in schema}
    return StructType([declared.get(name, StructField(name, StringType())) for name in header])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_value: str = "", line_breaks: bool = True) -> DataFrame:
    """Read headed CSV. With a schema nothing is inferred, so text keys keep
    their leading zeros; without one, types are inferred as a plain scan would.
    Without ``line_breaks`` inside values, tasks share the reading of a large file."""
    reader = (spark.read.option("header", True).option("multiLine", line_breaks)
              .option("escape", '"').option("nullValue", null_value)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        typed = reader.schema(in_file_order(schema, reader.csv(path).columns))
        return typed.option("mode", "FAILFAST").csv(path).select(*schema.names)
    return reader.option("inferSchema", True).csv(path)
