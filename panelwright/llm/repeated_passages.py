"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere
else, in the same document or another. This is what the longest common prefixes of
a suffix array tell; the array is built blockwise, so that no task ever sorts more
than one bucket of suffixes:

1. A cover of the text: from each string's start, the smallest hash among the next
   positions marks a cover sample. Equal strings have their sample at the same
   distance, which is the property that a difference cover is used for; choosing
   samples by content needs one in a hundred positions instead of one in twelve.
2. Samples are ranked by what follows them. A sample whose rank is its own cannot
   lie in a repeated string, which settles most of the corpus. Suffixes that share
   a sample are settled together where their whole surroundings have one rank:
   long ties are never compared.
3. Only the suffixes that are left, near the ends of repeated passages, are dealt
   into buckets and sorted, one bucket at a time.

Matches never cross documents. Text is handled as UTF-8 bytes, so what is kept can
be cut inside a character. Null is empty, and texts shorter than ``length`` stay
whole. Repeated rows are copies of each other like any other texts. Strings are
compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.bytehash import BLOCK_BYTES, SpanHasher, U, as_bytes, mix, row_blocks
from panelwright.llm.common import stored, table

PASSAGE_BYTES = 400
# Suffixes sorted in one bucket.
BUCKET_SUFFIXES = 2_000_000
_GRAM = 16


def _blocks(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, position in it, bytes, row offsets). A long text comes in
    blocks that overlap so that each string starts in exactly one."""
    data, offsets = as_bytes(column)
    for row, stop in row_blocks(offsets):
        start, end = int(offsets[row]), int(offsets[stop])
        if end - start <= 2 * BLOCK_BYTES:
            yield row, 0, data[start:end], offsets[row:stop + 1] - start
            continue
        for at in range(start, end - length + 1, BLOCK_BYTES):
            reach = min(at + BLOCK_BYTES + length - 1, end)
            yield row, at - start, data[at:reach], np.array([0, reach - at])


def _samples(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same cover sample: first and last start,
    rank of what follows the sample, rank of the whole surroundings."""
    starts, window = len(data) - length + 1, length // 2
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U),) * 2
    hashed = SpanHasher(data)
    gram = hashed.every(_GRAM)
    least = gram >> U(32) << U(32) | np.arange(len(gram), dtype=U)
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sample = (least[:starts] & U(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(starts, bool)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        whole[max(start, stop - length + 1):stop] = False
    edge = np.ones(starts + 1, bool)
    edge[1:-1] = (sample[1:] != sample[:-1]) | (whole[1:] != whole[:-1])
    cuts = np.flatnonzero(edge)
    first, last = cuts[:-1], cuts[1:] - 1
    first, last = first[whole[first]], last[whole[first]]
    at = sample[first]
    return first, last, hashed(at, at + length - window + 1), mix(hashed(first, last + length) + (at - first).astype(U))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Rows (row_key, first, last, follows, around) of all cover samples."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for row, base, data, offsets in _blocks(batch.column("text"), length):
                first, last, follows, around = _samples(data, offsets, length)
                own = np.searchsorted(offsets, first, side="right") - 1
                shift = base - offsets[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + own]), pa.array(first + shift), pa.array(last + shift),
                     pa.array(follows.view(np.int64)), pa.array(around.view(np.int64))],
                    ["row_key", "first", "last", "follows", "around"])

    return docs.select("row_key", "text").mapInArrow(
        find, "row_key long, first long, last long, follows long, around long")


def _ranked(docs: DataFrame, length: int) -> DataFrame:
    """Per text (row_key), its runs of starts that are all repeated, and those
    still to be sorted. Of runs with equal surroundings one speaks for all."""
    runs, speaker = _runs(docs, length), F.xxhash64("row_key", "first")
    around = runs.groupBy("follows", "around").agg(F.count("*").alias("copies"), F.min(speaker).alias("speaker"))
    shared = (around.groupBy("follows").agg(F.sum("copies").alias("all"), F.count("*").alias("kinds"))
              .filter("all > 1").select("follows", "kinds"))
    ranks = around.join(shared, "follows").filter("copies > 1 or kinds > 1").drop("follows")
    found = runs.join(ranks, "around").select(
        "row_key", "first", "last", (F.col("copies") > 1).alias("repeated"),
        ((F.col("kinds") > 1) & (speaker == F.col("speaker"))).alias("open")).filter("repeated or open")
    run = F.struct("first", "last")
    return found.groupBy("row_key").agg(F.collect_set(F.when(F.col("repeated"), run)).alias("repeated"),
                                        F.collect_set(F.when(F.col("open"), run)).alias("open"))


def _same(suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order, the places in it where a new suffix begins, and whether each
    sorted suffix equals a neighbour."""
    order = np.argsort(suffix, kind="stable")
    new = np.ones(len(suffix) + 1, bool)
    new[1:-1] = suffix[order][1:] != suffix[order][:-1]
    return order, np.flatnonzero(new[:-1]), ~(new[:-1] & new[1:])


def _sorted_suffixes(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Rows (row_key, start) of repeated strings among the open runs."""
    fields = ["bucket", "suffix", "row_key", "start", "known_key", "known_start"]

    def pack(suffix: np.ndarray, key: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        order, new, repeated = _same(suffix)
        known, one = order[repeated], order[new]
        cut = np.searchsorted(suffix[one], [U(-(-(k << 64) // buckets)) for k in range(1, buckets)])
        cut = np.concatenate([[0], cut, [len(one)]]).astype(int)
        share = np.linspace(0, len(known), buckets + 1).astype(int)
        columns = [[x[at[k]:at[k + 1]].tobytes() for k in range(buckets)] for x, at in (
            (suffix[one], cut), (key[one], cut), (start[one], cut), (key[known], share), (start[known], share))]
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *map(pa.array, columns)], fields)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            data, offsets = as_bytes(batch.column("text"))
            for row, (key, runs) in enumerate(zip(batch.column("row_key").to_pylist(), batch.column("open").to_pylist())):
                if not runs:
                    continue
                first, last = np.array([[r["first"], r["last"]] for r in runs]).T
                parts = [data[offsets[row] + a:offsets[row] + b + length] for a, b in zip(first, last)]
                stops = np.cumsum([len(p) for p in parts])
                count = last - first + 1
                at = np.arange(count.sum()) + np.repeat(stops - [len(p) for p in parts] - (np.cumsum(count) - count), count)
                suffix = SpanHasher(np.concatenate(parts)).every(length)[at]
                start = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
                held.append((suffix, np.full(len(at), key), start))
                size += len(at)
                if size >= BUCKET_SUFFIXES:
                    yield pack(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield pack(*map(np.concatenate, zip(*held)))

    def sort(bucket: pa.Table) -> pa.Table:
        suffix, key, start, known_key, known_start = (
            np.frombuffer(b"".join(bucket.column(name).to_pylist()), U if name == "suffix" else np.int64)
            for name in fields[1:])
        order, _, repeated = _same(suffix)
        found = order[repeated]
        return pa.table({"row_key": np.concatenate([key[found], known_key]),
                         "start": np.concatenate([start[found], known_start])})

    dealt = texts.select("row_key", "text", "open").mapInArrow(
        deal, "bucket int, suffix binary, row_key binary, start binary, known_key binary, known_start binary")
    return dealt.groupBy("bucket").applyInArrow(sort, "row_key long, start long")


def _removed(runs: list[dict], starts: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of the maximal removed stretches."""
    first = np.array([r["first"] for r in runs] + starts, np.int64)
    stop = np.array([r["last"] for r in runs] + starts, np.int64) + length
    order = np.argsort(first, kind="stable")
    first, stop = first[order], np.maximum.accumulate(stop[order])
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > stop[:-1]
    cuts = np.flatnonzero(new)
    return first[cuts], stop[np.append(cuts[1:], len(first)) - 1] if len(cuts) else stop


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans
    (maximal removed stretches) and kept, the remaining bytes."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    ranked = stored(_ranked(docs, length), "repeated-runs")
    size = F.aggregate("open", F.lit(0).cast("long"), lambda n, r: n + r.last - r.first + 1)
    suffixes = ranked.agg(F.sum(size)).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(suffixes / BUCKET_SUFFIXES))
    texts = docs.join(ranked, "row_key", "left")
    starts = _sorted_suffixes(texts.filter(F.size("open") > 0), length, buckets)
    starts = starts.groupBy("row_key").agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = as_bytes(batch.column("text"))
            rows = []
            for row, (runs, own) in enumerate(zip(batch.column("repeated").to_pylist(), batch.column("starts").to_pylist())):
                text = data[offsets[row]:offsets[row + 1]]
                first, stop = _removed(runs or [], own or [], length)
                ends = [0, *stop.tolist()], [*first.tolist(), len(text)]
                rows.append((len(text), int((stop - first).sum()), len(first),
                             b"".join(text[a:b].tobytes() for a, b in zip(*ends))))
            size, removed, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(starts, "row_key", "left").select("doc_id", "text", "repeated", "starts").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
