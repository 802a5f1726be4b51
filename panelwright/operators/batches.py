"""Shards and mini-batches for data-parallel training.

Each training row belongs to one shard, chosen by a hash of its key and the
seed, so shard membership does not depend on how the input is partitioned.
Every epoch a row's place within its shard comes from a hash of (row hash,
epoch): the order changes between epochs but is the same on every rerun.

The shard count follows from the row count alone, so the trained model does not
depend on the cluster. A single shard is plain serial mini-batch training.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one shard trains on per epoch, at most.
SHARD_ROWS = 16_384


def shard_count(rows: int, shard_rows: int = SHARD_ROWS) -> int:
    return max(1, math.ceil(rows / shard_rows))


def row_hash(seed: int, keys: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def shard_of(hash_col: Column, n_shards: int) -> Column:
    return F.pmod(hash_col, F.lit(n_shards)).cast("int")


def epoch_order(hash_col: Column, epoch: Column | int) -> Column:
    e = epoch if isinstance(epoch, Column) else F.lit(epoch)
    return F.xxhash64(hash_col, e)


def assign_batches(train: DataFrame, keys: list[str], epochs: int, seed: int,
                   n_shards: int, batch_size: int = 32) -> DataFrame:
    """One row per epoch (1..epochs) and training row: (epoch, *keys, shard, batch).

    Within an (epoch, shard) rows are ordered by the epoch hash and cut into
    batches of ``batch_size``; only the last may be smaller. The window is
    partitioned by (epoch, shard), a bounded group.
    """
    h = row_hash(seed, keys)
    base = train.select(*keys, h.alias("_h"), shard_of(h, n_shards).alias("shard"))
    per_epoch = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    w = Window.partitionBy("epoch", "shard").orderBy("_order", "_h")
    return (per_epoch
            .withColumn("_order", epoch_order(F.col("_h"), F.col("epoch")))
            .withColumn("batch", F.floor((F.row_number().over(w) - 1) / batch_size).cast("bigint"))
            .select(F.col("epoch").cast("int"), *keys, "shard", "batch"))
