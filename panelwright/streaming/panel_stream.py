"""Structured Streaming variants of the panel jobs.

Average-temperature readings arrive as a stream of files (late and re-sent rows
included); the other sources are static reference tables. The stream is
de-duplicated on (fips, year, month) with streaming ``dropDuplicates``: its
state, kept in the checkpoint, remembers every key already written, so a re-sent
copy is dropped however late it comes. No watermark is used, because a key first
seen late must still be added; the state is bounded by the number of distinct
county-months, the size of the sink itself.

Sinks are Parquet folders written by the file sink, whose commit log makes each
micro-batch land exactly once; restarting from the checkpoint resumes after the
last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelwright.functions.nulls import nan_to_null
from panelwright.operators.attributes import HAZARD_INPUT_COLUMNS
from panelwright.operators.joins import join_price_change_long
from panelwright.operators.measures import MEASURE_KEYS
from panelwright.operators.prices import price_changes_long_int, price_grid
from panelwright.plans.panel import to_panel_schema, with_attributes
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import MEASURES, measure_schema

BASE = "avg_temperature"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
ROW_COUNTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB (on local disk, snapshotted to the
    checkpoint) rather than on the JVM heap, unless the session chose a
    provider already. The store doesn't count its rows unless the session asks
    for it, as that costs a second look-up of every new key."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(ROW_COUNTING, None) is None:
        spark.conf.set(ROW_COUNTING, "false")


def stream_path(path: str) -> str:
    """A file source needs a folder or a pattern; a single file becomes a
    pattern matching only itself."""
    if os.path.isfile(path) and path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def measure_stream(spark: SparkSession, path: str, name: str = BASE,
                   files_per_trigger: int | None = None) -> DataFrame:
    """A measure table read as a stream of files, NaN readings as NULL."""
    value = MEASURES[name]
    reader = spark.readStream.schema(measure_schema(value))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.parquet(stream_path(path))
    return raw.select("fips", "date", "year", "month", nan_to_null(value).alias(value))


def deduplicated(stream: DataFrame) -> DataFrame:
    """One row per (fips, year, month): the first copy to arrive."""
    return stream.dropDuplicates(MEASURE_KEYS)


def static_measures(sources: Sources) -> DataFrame:
    """The three non-base measure tables aligned on their own keys (one
    aggregation over their union), for joining onto streamed keys."""
    names = [n for n in MEASURES if n != BASE]
    values = [MEASURES[n] for n in names]
    parts = []
    for n in names:
        own = MEASURES[n]
        parts.append(sources.read(n, ["fips", "year", "month", own]).select(
            *MEASURE_KEYS,
            *[(nan_to_null(own) if v == own else F.lit(None).cast("double")).alias(v)
              for v in values]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*MEASURE_KEYS).agg(*[F.max(v).alias(v) for v in values])


def panel_stream(sources: Sources, stream: DataFrame) -> DataFrame:
    """Streamed average-temperature rows completed into panel rows.

    The static measures and the monthly home-value changes are joined on the key that
    the stream's state is partitioned on, so the streamed rows are shuffled once. A
    persisted copy of them would have to be shuffled again."""
    keys = deduplicated(stream).select(*MEASURE_KEYS, "avg_temp_f")
    with_measures = keys.join(static_measures(sources), MEASURE_KEYS, "left")
    with_attrs = with_attributes(with_measures, sources.read("county_hazards", HAZARD_INPUT_COLUMNS))
    changes = price_changes_long_int(price_grid(sources.read("home_values")))
    return to_panel_schema(join_price_change_long(with_attrs, changes))


def write_stream(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append to a Parquet sink, processing everything available, then stop."""
    return (df.writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start())


def run_to_completion(build, sink: str, checkpoint: str, restarts: int = 1) -> None:
    """Run the stream until the available input is consumed, then restart it
    from its checkpoint ``restarts`` times (a restart after a stop must neither
    lose nor repeat rows)."""
    for _ in range(1 + restarts):
        query = write_stream(build(), sink, checkpoint)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
