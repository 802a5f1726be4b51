"""Exact similarity join of documents on the Jaccard distance of word shingles.

The distance is a metric on shingle sets, and the join divides that space until
each region fits one task:

1. The shingle space is cut into parts, more of them than two linked sets can
   differ in, so linked sets are equal on several parts. A part of a set is a
   pivot; documents equal to it there form its region. Set sizes are distances
   from the empty set: documents near the edge of a size class are replicated
   into the next one, by the triangle inequality.
2. Regions that share documents are joined into areas; no link leaves an area.
3. Inside an area, documents with too few shared shingles drop out. The others
   are joined recursively: pivots among them create Voronoi regions, documents
   within twice the link distance of a border are replicated across it, and
   small regions are compared pair by pair. Pairs that are already connected are
   not compared again.

Areas too large for one task are divided first: sets too few of whose shingles
occur in any other set have no links, and without them the areas fall apart. What
stays too large is cut into blocks, and each pair of blocks is a task. Every link
is found: nothing is capped or sampled.

A text with fewer words than a shingle is one shingle; a text without words (or
null) has an empty set and is linked with nothing. Rows with equal texts are
linked, also when they repeat an id or have none, and links lead on through them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.bytehash import U, mix, word_hashes
from panelwright.llm.common import set_aside, stored, table
from panelwright.llm.components import components

# Shingles compared in one task, and part signatures sorted in one.
AREA_SHINGLES = 4_000_000
SORTED_SIGNATURES = 1_000_000
# Rows naming the texts to compare that are broadcast at most (24 bytes each);
# beyond that the texts are shuffled to them.
BROADCAST_MEMBERS = 2_000_000
# Ratio of neighbouring size classes, and parts for each possible difference.
_CLASS_RATIO, _PARTS = 1.3, 1.5
# Regions of at most so many documents are compared pair by pair.
_SMALL_REGION, _PIVOTS = 64, 8


@dataclass(frozen=True)
class Likeness:
    """Sets are linked when ``100 * |both| >= percent * |either|``."""

    words: int = 5
    percent: int = 80

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The set that stands for each text."""
        return shingle_sets(column, self.words)

    def linked(self, both: np.ndarray, either: np.ndarray) -> np.ndarray:
        return 100 * both >= self.percent * either


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each row's distinct shingles."""
    for _, hashes, counts in word_hashes(column):
        stops = np.cumsum(counts)
        for start, stop in zip(stops - counts, stops):
            own = hashes[start:stop]
            if stop - start < words:
                whole = U(stop - start)
                for word in own:
                    whole = mix(np.array([whole]) * U(31) + word)[0]
                yield np.array([whole][:stop - start], U)
                continue
            n = stop - start - words + 1
            shingle = own[:n]
            for k in range(1, words):
                shingle = mix(shingle) + own[k:k + n]
            yield np.unique(mix(shingle))


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = np.array([shingles.sum(), np.bitwise_xor.reduce(mix(shingles + U(1)))], U)
    return int(mix(mix(total[:1]) + total[1:]).view(np.int64)[0])


def _size_classes() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, math.ceil(bounds[-1] * _CLASS_RATIO)))
    return np.array(bounds)


_CLASSES = _size_classes()


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts; two linked sets have at least one in common.

    Sets linked within a size class differ in at most ``most`` shingles, so of
    ``parts`` parts they agree on all but ``most``. Ordered alike (fullest parts
    first), their first ``most + 1`` parts must then meet.
    """
    n, found = len(shingles), []
    size_class = int(np.searchsorted(_CLASSES, n, side="right")) - 1
    while not found or _CLASSES[size_class] * percent <= n * 100:
        largest = int(_CLASSES[size_class + 1]) - 1
        most = 2 * (100 - percent) * largest // (100 + percent)
        parts = max(most + 1, math.ceil(_PARTS * most))
        part = ((shingles >> U(32)) * U(parts) >> U(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        size, content = np.zeros(parts, np.int64), np.zeros(parts, U)
        size[part[first]] = np.diff(first, append=n)
        content[part[first]] = np.add.reduceat(mix(shingles + U(size_class)), first)
        content = mix(content + np.arange(parts, dtype=U) * U(0x9E3779B97F4A7C15) + U(size_class))
        found.append(content[np.lexsort((content, -size))[:most + 1]])
        size_class += 1
    return np.concatenate(found)


def _stars(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct signatures with their smallest node, and edges from that node to
    all others with the same signature."""
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    new = np.ones(len(node), bool)
    new[1:] = signature[1:] != signature[:-1]
    first = np.flatnonzero(new)
    centre = np.repeat(node[first], np.diff(first, append=len(node)))
    edges = np.stack([centre, node])[:, centre != node]
    return signature[first], node[first], np.unique(edges, axis=1)


def _areas(docs: DataFrame, likeness: Likeness, signatures: int) -> DataFrame:
    """Rows (node, root) of sets joined by equal parts, directly or in steps."""
    buckets = max(1, math.ceil(signatures / SORTED_SIGNATURES))
    buckets = max(buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    names = ["bucket", "signature", "node", "a", "b"]

    def batch_of(signature: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        signature, node, edges = _stars(signature, node)
        cut = np.searchsorted(signature, [U(-(-(k << 64) // buckets)) for k in range(1, buckets)])
        cut = np.concatenate([[0], cut, [len(node)]]).astype(int)
        share = np.linspace(0, edges.shape[1], buckets + 1).astype(int)
        columns = [[x[at[k]:at[k + 1]].tobytes() for k in range(buckets)]
                   for x, at in ((signature, cut), (node, cut), (edges[0], share), (edges[1], share))]
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *map(pa.array, columns)], names)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, node, held = [], [], 0
        for batch in batches:
            for shingles in likeness.sets(batch.column("text")):
                if len(shingles):
                    signature.append(part_signatures(shingles, likeness.percent))
                    node.append(np.full(len(signature[-1]), set_key(shingles)))
                    held += len(signature[-1])
                if held >= SORTED_SIGNATURES:
                    yield batch_of(np.concatenate(signature), np.concatenate(node))
                    signature, node, held = [], [], 0
        if held:
            yield batch_of(np.concatenate(signature), np.concatenate(node))

    def meet(bucket: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)

        _, _, edges = _stars(joined("signature", U), joined("node", np.int64))
        a, b = np.unique(np.concatenate([edges, np.stack([joined("a", np.int64), joined("b", np.int64)])], axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    signed = docs.select("text").mapInArrow(sign, "bucket int, signature binary, node binary, a binary, b binary")
    return components(signed.groupBy("bucket").applyInArrow(meet, "a long, b long"))


def _shared_shingles(texts: DataFrame, likeness: Likeness, shingles: int) -> DataFrame:
    """Rows (node, shared): how many shingles of each set occur in another one too."""
    buckets = max(1, math.ceil(shingles / SORTED_SIGNATURES))
    buckets = max(buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def batch_of(sets: list[np.ndarray]) -> pa.RecordBatch:
        node = np.repeat([set_key(s) for s in sets], [len(s) for s in sets])
        shingle = np.concatenate(sets)
        bucket = ((shingle >> U(32)) * U(buckets) >> U(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at = np.searchsorted(bucket[order], np.arange(buckets + 1))
        columns = [[x[at[k]:at[k + 1]].tobytes() for k in range(buckets)] for x in (shingle[order], node[order])]
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *map(pa.array, columns)],
                                          ["bucket", "shingle", "node"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for own in likeness.sets(batch.column("text")):
                if len(own):
                    sets.append(own)
                    held += len(own)
                if held >= SORTED_SIGNATURES:
                    yield batch_of(sets)
                    sets, held = [], 0
        if held:
            yield batch_of(sets)

    def count(bucket: pa.Table) -> pa.Table:
        shingle, node = (np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)
                         for name, kind in (("shingle", U), ("node", np.int64)))
        order = np.lexsort((node, shingle))
        shingle, node = shingle[order], node[order]
        # Rows with equal texts bring a set more than once.
        new = np.ones(len(node), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
        shingle, node = shingle[new], node[new]
        _, times = np.unique(shingle, return_counts=True)
        node, shared = np.unique(node[np.repeat(times, times) > 1], return_counts=True)
        return pa.table({"node": node, "shared": shared})

    dealt = texts.select("text").mapInArrow(deal, "bucket int, shingle binary, node binary")
    found = dealt.groupBy("bucket").applyInArrow(count, "node long, shared long")
    return found.groupBy("node").agg(F.sum("shared").alias("shared"))


def _divided(docs: DataFrame, members: DataFrame, likeness: Likeness) -> DataFrame:
    """``members`` (node, row_key, n, root) with areas too large for one task divided:
    sets without links leave them, and the others form areas anew."""
    before = math.inf
    while True:
        sizes = members.groupBy("root").agg(F.sum("n").alias("shingles")).filter(F.col("shingles") > AREA_SHINGLES)
        # Each of them holds millions of shingles, so they are few.
        large = {r["root"]: r["shingles"] for r in sizes.collect()}
        total = sum(large.values())
        if not large or total > before / 2:
            return members
        before, is_large = total, F.col("root").isin(list(large))
        inside = members.filter(is_large).drop("root")
        shared = _shared_shingles(_texts_of(docs, inside), likeness, total)
        inside = stored(inside.join(shared, "node").filter(likeness.linked(F.col("shared"), F.col("n"))).drop("shared"),
                        "area-candidates")
        left = inside.agg(F.sum("n")).first()[0] or 0
        areas = _with_roots(_areas(_texts_of(docs, inside), likeness, _signatures(left, likeness)))
        members = stored(members.filter(~is_large).unionByName(inside.join(areas, "node")), "area-members")


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``members`` stand for."""
    keys = members.select("row_key")
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_MEMBERS else keys
    return docs.join(keys, "row_key", "left_semi")


def _signatures(shingles: int, likeness: Likeness) -> int:
    """About as many part signatures as sets with so many ``shingles`` have."""
    return int(shingles * 2 * (100 - likeness.percent) / (100 + likeness.percent) * 2)


def _with_roots(areas: DataFrame) -> DataFrame:
    return areas.union(areas.select(F.col("root").alias("node"), "root").distinct())


class _Area:
    """Joins the sets of one area; ``label`` ends equal for connected sets."""

    def __init__(self, sets: list[np.ndarray], likeness: Likeness):
        self.likeness = likeness
        self.size = np.array([len(s) for s in sets])
        self.label = np.arange(len(sets))
        # Shingles are numbered from 0, in half the memory of their hashes.
        hashes = np.concatenate(sets)
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.items = np.zeros(len(order), np.int32)
        self.items[order[1:]] = np.cumsum(hashes[1:] != hashes[:-1], dtype=np.int32)
        self.start = np.concatenate([[0], np.cumsum(self.size)]).astype(np.int32)
        self.marked = np.zeros(self.items.max() + 1, np.int64)

    def _gather(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of ``docs`` one after another, and where each starts."""
        size = self.size[docs]
        first = np.cumsum(size) - size
        at = np.repeat((self.start[docs] - first).astype(np.int32), size)
        at += np.arange(len(at), dtype=np.int32)
        return self.items[at], first

    def candidates(self) -> np.ndarray:
        """Sets that share enough shingles with the others to be linked."""
        docs = np.arange(len(self.size))
        while len(docs):
            items, first = self._gather(docs)
            shared = np.add.reduceat((np.bincount(items) > 1)[items], first, dtype=np.int64)
            keep = self.likeness.linked(shared, self.size[docs])
            if keep.all():
                break
            docs = docs[keep]
        return docs

    def _common(self, pivot: int, docs: np.ndarray) -> np.ndarray:
        own = self.items[self.start[pivot]:self.start[pivot + 1]]
        self.marked[own] = 1
        items, first = self._gather(docs)
        both = np.add.reduceat(self.marked[items], first)
        self.marked[own] = 0
        return both

    def _link(self, pivot: int, docs: np.ndarray) -> np.ndarray:
        """Connect a pivot with the ``docs`` it is linked to; their distances."""
        both = self._common(pivot, docs)
        either = self.size[docs] + self.size[pivot] - both
        linked = docs[self.likeness.linked(both, either)]
        labels = np.unique(self.label[np.append(linked, pivot)])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]
        return 1 - both / either

    def _compare(self, docs: np.ndarray) -> None:
        docs = docs[np.argsort(self.size[docs], kind="stable")]
        for k, doc in enumerate(docs[:-1]):
            reach = np.searchsorted(self.size[docs], self.size[doc] * 100 // self.likeness.percent, side="right")
            others = docs[k + 1:reach]
            others = others[self.label[others] != self.label[doc]]
            if len(others):
                self._link(doc, others)

    def join(self, docs: np.ndarray) -> None:
        if len(docs) <= _SMALL_REGION:
            self._compare(docs)
            return
        pivots = docs[np.linspace(0, len(docs) - 1, _PIVOTS).astype(int)]
        distance = np.stack([self._link(p, docs) for p in pivots])
        window = distance.min(axis=0) + 2 * (1 - self.likeness.percent / 100) + 1e-9
        regions = [docs[d <= window] for d in distance]
        if max(map(len, regions)) > 0.8 * len(docs):
            self._compare(docs)
            return
        for region in regions:
            self.join(region)


def linked_sets(sets: list[np.ndarray], likeness: Likeness) -> np.ndarray:
    """For each non-empty set the position of the first set it is connected to."""
    area = _Area(sets, likeness)
    area.join(area.candidates())
    _, first, group = np.unique(area.label, return_index=True, return_inverse=True)
    return first[group]


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, and component_id,
    the smallest doc_id that links lead to."""
    ship_package(docs.sparkSession)
    # Texts are found again by their id and content.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s)) for s in likeness.sets(batch.column("text"))]
            size, key = (pa.array(x, pa.int64()) for x in (zip(*sets) if sets else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), size, key],
                                             ["doc_id", "row_key", "n_shingles", "node"])

    sets = stored(docs.mapInArrow(measure, f"doc_id {doc_id}, row_key long, n_shingles long, node long"), "shingle-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    areas = _with_roots(_areas(docs, likeness, _signatures(total, likeness)))

    # One text for each distinct set of an area, dealt out in blocks.
    members = stored(sets.groupBy("node").agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row_key"), F.first("n_shingles").alias("n"))
                     .join(areas, "node"), "area-members")
    members = _divided(docs, members, likeness)
    sizes = members.groupBy("root").agg(F.sum("n").alias("shingles"))
    half = AREA_SHINGLES // 2
    blocks = F.when(F.col("shingles") <= AREA_SHINGLES, 1).otherwise(F.ceil(F.col("shingles") / half)).cast("int")
    tasks = max(1, math.ceil((sizes.agg(F.sum("shingles")).first()[0] or 0) / half),
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit("")))\
        .otherwise(F.transform(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")),
                               lambda other: F.concat_ws("-", F.least(other, "block"), F.greatest(other, "block"))))
    dealt = (members.join(sizes, "root").withColumn("blocks", blocks).withColumn("block", block)
             .select("row_key", "node", F.explode(pairs).alias("pair"), "root", "shingles"))
    # Small areas share tasks; a large one, or a pair of blocks, is a task of its own.
    area = F.xxhash64("root", "pair")
    task = F.when(F.col("shingles") > half, area).otherwise(F.pmod(area, F.lit(tasks)))
    dealt = stored(dealt.select("row_key", "node", area.alias("area"), task.alias("task")), "area-tasks")
    dealt = F.broadcast(dealt) if dealt.count() <= BROADCAST_MEMBERS else dealt

    def join_areas(task: pa.Table) -> pa.Table:
        sets, nodes = [], task.column("node").to_numpy()
        for chunk in task.column("text").chunks:
            sets.extend(likeness.sets(chunk))
        area = task.column("area").to_numpy()
        order, found = np.argsort(area, kind="stable"), []
        for same in np.split(order, np.flatnonzero(np.diff(area[order])) + 1):
            # An equal key can bring a text of another set along.
            same = [k for k in same if len(sets[k]) and set_key(sets[k]) == nodes[k]]
            if len(same) > 1:
                first = linked_sets([sets[k] for k in same], likeness)
                found.append(np.stack([nodes[same], nodes[np.array(same)[first]]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    # Equal texts without an id have one key: one of them is enough.
    texts = docs.filter("doc_id is not null").union(docs.filter("doc_id is null").dropDuplicates(["row_key"]))
    links = texts.join(dealt, "row_key").select("task", "area", "node", "text").groupBy("task").applyInArrow(
        join_areas, "a long, b long")
    classes = components(links)
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    grouped = sets.join(classes, "node", "left").select("doc_id", "n_shingles", group.alias("class"))
    least = grouped.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with
    the smallest doc_id. Rows without an id or without words stay, and rows that
    repeat an id count as one document and stay or go together."""
    docs, restored = set_aside(docs, "doc_id", "text")
    groups = near_duplicates(docs, likeness)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return restored(docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), Likeness(words=3, percent=90))
