"""Writing tables and reading them back.

Every job output is written as a table and re-read from storage: the re-read
DataFrame has a short lineage (a lost executor recomputes from the files, not
from the whole job) and a known schema. A write never appends to what is
there: jobs replace (``replace=True``) only the folders they create under the
storage root, so a rerun does not add a second copy; for any other path an
existing folder is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet", replace: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and return it re-read. With ``replace`` an
    earlier table at ``path`` is replaced; otherwise an existing one is an error."""
    writer = df.write.mode(_mode(replace)).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return read_table(df.sparkSession, path, df.schema, fmt=fmt,
                      column_order=df.columns)


def write_by_year(df: DataFrame, path: str, mode: str) -> None:
    """Write a county-month table partitioned into year folders.

    Rows are first range-partitioned on (year, fips), so each task holds a
    contiguous key range and writes into one or two year folders: the file
    count stays near tasks + years instead of tasks x years, and sampling the
    ranges keeps tasks balanced however the rows are spread over years."""
    df.repartitionByRange("year", "fips").write.mode(mode).partitionBy("year").parquet(path)


def replace_years(df: DataFrame, path: str) -> None:
    """Replace the years that ``df`` has in the table at ``path``, and no others. ``df`` was
    read from a table written by year: its files hold one year each, so they are copied
    without another shuffle."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet", column_order: Sequence[str] | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if column_order is not None:
        df = df.select(*column_order)
    return df


def find_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None where nothing was ever written. Any other
    failure to read it is an error."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_csv_folder(df: DataFrame, path: str, replace: bool = False) -> None:
    """Headed CSV files, NULL as an empty field; doubles are written in a form
    that reads back bit-identical. Read back with ``nullValue`` empty, an empty
    string also comes back as NULL."""
    (df.write.mode(_mode(replace))
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("escape", '"')
       .csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV files with a declared schema: no column is inferred, so a
    zero-padded key stays text, and an empty field comes back as NULL. Without
    ``line_breaks`` inside values, tasks share the reading of a large file."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("escape", '"')
            .option("multiLine", line_breaks)
            .option("mode", "FAILFAST")
            .csv(path))
