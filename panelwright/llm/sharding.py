"""Shard documents by extendible hashing.

Every document has a place in a 62-bit hash space. A shard is all documents
whose hash starts with the same bits; only a shard above the byte limit is split
on its next bit. Shards of unevenly sized documents therefore differ in depth,
and a document keeps its shard when others are added elsewhere.

The shard's name is its bits, such as ``0110`` (empty when one shard holds
everything). A null text counts 0 bytes. Rows are never split: one document
above the limit gets a shard of its own. Rows that repeat an id share the first
40 bits and are told apart by the rest, so even a much repeated id is divided.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import stored, table

SHARD_BYTES = 8 * 1024 * 1024
HASH_BITS = 62
_ID_BITS = 40
# Directory rows broadcast at most (about 60 bytes each).
BROADCAST_ROWS = 500_000


def hash_place(key: Column) -> Column:
    """Place in the hash space: 40 bits of the key, 22 that tell repeats apart."""
    low = HASH_BITS - _ID_BITS
    return (F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 64 - _ID_BITS), low)
            .bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id(), F.lit(1)), 64 - low)))


def _prefix(place: Column | str, bits: Column | int) -> Column:
    place = F.col(place) if isinstance(place, str) else place
    return F.call_function("shiftright", place, F.lit(HASH_BITS) - bits)


def _bits(prefix: Column, depth: Column) -> Column:
    return F.when(depth == 0, "").otherwise(F.lpad(F.bin(prefix), depth, "0"))


def directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Shard of each directory cell, from rows (place, bytes).

    Cells are the hash prefixes of one length; their summed sizes give the size
    of every shorter prefix. A shard is the shortest prefix within the limit.
    Cells that are still too large are divided further in the next pass. Returns
    (prefix length, rows (cell, shard)) for each pass.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth, found, parts = 0, sizes, []
    step = max(1, math.ceil(math.log2(max(total / limit, 1))) + 4)
    while True:
        top, depth = depth, min(HASH_BITS, depth + step)
        cells = stored(found.groupBy(_prefix("place", depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")), "shard-cells")
        levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth"))
        nodes = levels.groupBy("depth", F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("depth"))
                               .alias("node")).agg(F.sum("bytes").alias("bytes"))
        # The longest prefix that is too large decides: one more bit is enough.
        last = F.lit(depth) if depth == HASH_BITS else F.lit(depth + 1)
        large = nodes.filter(F.col("bytes") > limit).select(F.col("depth").alias("d"), F.col("node").alias("n"))
        path = cells.select("cell", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("d")).select(
            "cell", "d", F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("d")).alias("n"))
        deepest = path.join(large, ["d", "n"]).groupBy("cell").agg(F.max("d").alias("deepest"))
        shard_depth = F.least(F.coalesce(F.col("deepest") + 1, F.lit(top)), last)
        cells = stored(cells.join(deepest, "cell", "left").withColumn("depth", shard_depth), "shard-directory")
        done = cells.filter(F.col("depth") <= depth)
        parts.append((depth, done.select("cell", _bits(
            F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("depth")), F.col("depth")).alias("shard"))))
        # A single row cannot be divided; it keeps its whole cell.
        whole = cells.filter((F.col("depth") > depth) & (F.col("rows") == 1))
        parts[-1] = (depth, parts[-1][1].union(whole.select("cell", _bits(F.col("cell"), F.lit(depth)))))
        open_cells = cells.filter((F.col("depth") > depth) & (F.col("rows") > 1)).select("cell")
        if open_cells.isEmpty():
            return parts
        found = found.join(open_cells, _prefix("place", depth) == F.col("cell"), "left_semi")
        step = 8


def with_shards(docs: DataFrame, place: str, parts: list[tuple[int, DataFrame]]) -> DataFrame:
    """``docs`` with the column ``shard`` looked up by its hash place."""
    names = []
    for depth, cells in parts:
        cell, name = f"_cell_{depth}", f"_shard_{depth}"
        side = cells.select(F.col("cell").alias(cell), F.col("shard").alias(name))
        side = F.broadcast(side) if side.count() <= BROADCAST_ROWS else side
        docs = docs.join(side, _prefix(place, depth) == F.col(cell), "left").drop(cell)
        names.append(name)
    return docs.withColumn("shard", F.coalesce(*names)).drop(*names)


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the column ``shard``: its hash bits, at most ``limit``
    bytes of text a shard. An existing column ``shard`` is replaced.

    Places are stored with their rows: computed again, repeats of an id could change
    places with each other."""
    placed = stored(docs.drop("shard").withColumn("_place", hash_place(F.col(key))), "shard-places")
    sizes = placed.select(F.col("_place").alias("place"), F.coalesce(
        F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    return with_shards(placed, "_place", directory(sizes, limit)).drop("_place")


def write_shards(docs: DataFrame, folder: str) -> None:
    """One folder per shard; a shard fits one task by its byte limit. The shard
    with no bits is written as ``all``."""
    named = docs.withColumn("shard", F.when(F.col("shard") == "", "all").otherwise(F.col("shard")))
    named.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and text size of every document: doc_id, n_bytes, shard."""
    docs = table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", hash_place(F.col("doc_id")).alias("place"), F.coalesce(
        F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")), "shard-sizes")
    return with_shards(sizes, "place", directory(sizes, SHARD_BYTES)).select(
        "doc_id", F.col("bytes").alias("n_bytes"), "shard")
