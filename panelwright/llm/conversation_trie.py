"""The prefix tree of all conversations: which openings they share, and how much text
a cache of shared openings saves.

A node is a distinct sequence of first turns; conversations that begin with it are its
members. Tasks hold a batch of conversations each in a z-fast trie: a node is found by
the hash of its longest turn sequence whose length is the most even one on its edge, so
a binary search over lengths finds where a conversation leaves the trie in a few steps.
Edges are then expanded to one row per turn with sums over the members, and Spark adds
up the rows of all tasks. An opening that many conversations share is thus one row per
task before anything is shuffled.

A subtree's totals need no walk down the tree. Each node is owned by its smallest
member, so each conversation owns the last stretch of its own path, and totals over
distinct nodes are sums over members of what they own.

Turns count as equal if role and text are; null is empty. Turns come by ``turn``, null
first, and equal places by content. Repeated rows are turns of their own. Other columns
are ignored. Without conversations the result is empty. A task holds 24 bytes for each
turn of a conversation, never its text.
"""

from __future__ import annotations

import hashlib
import itertools
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.common import stored

# Turns a task holds in its trie before it hands their sums on.
BATCH_TURNS = 400_000
_KEY_BYTES = 16
_ROOT = bytes(_KEY_BYTES)
_NODE_ROWS = 50_000

_SCHEMA = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words_before", pa.int64()),
    ("n_convs", pa.int64()), ("words", pa.int64()), ("longest", pa.int64()), ("first", pa.int64()),
    ("first_words", pa.int64()), ("first_owned", pa.int64()), ("owned", pa.int64()), ("leaves", pa.int64()),
    ("ends", pa.string())])


def most_even(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class _Node:
    """The end of an edge: the first ``depth`` turns of ``path``, a conversation as the
    keys of its prefixes and the words before each turn."""

    __slots__ = ("path", "depth", "parent", "sums", "ends")

    def __init__(self, path: tuple[list[bytes], list[int]], depth: int, parent: _Node | None):
        self.path, self.depth, self.parent, self.sums, self.ends = path, depth, parent, None, []


def _added(a: tuple | None, b: tuple | None) -> tuple | None:
    """Sums over the members of two nodes: their number, words, longest length, the
    first one's (id, words, owned words), owned words, and leaves."""
    if a is None or b is None:
        return a or b
    return a[0] + b[0], a[1] + b[1], max(a[2], b[2]), min(a[3], b[3]), a[4] + b[4], a[5] + b[5]


class ConversationTrie:
    """Compacted trie of conversations, whose nodes are hashed by the key of their
    handle: the prefix of the most even length on their edge."""

    def __init__(self) -> None:
        self.root = _Node(([_ROOT], [0, 0]), 0, None)
        self.handles: dict[bytes, _Node] = {}
        self.edges: dict[bytes, _Node] = {}  # by the key of their first turn
        self.turns = 0

    def _hang(self, node: _Node, parent: _Node) -> None:
        """Put the edge of ``node`` under ``parent``."""
        node.parent = parent
        keys = node.path[0]
        self.edges[keys[parent.depth + 1]] = node
        self.handles[keys[most_even(parent.depth, node.depth)]] = node

    def exit_node(self, keys: list[bytes]) -> _Node:
        """The deepest node whose edge the conversation enters."""
        low, high, node = 0, len(keys) - 1, self.root
        while low < high:
            middle = most_even(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            else:
                node, low = found, found.depth
        # The conversation may end or leave before the handle of the next edge.
        if node.depth < len(keys) and keys[node.depth] == node.path[0][node.depth]:
            onward = self.edges.get(keys[node.depth + 1]) if node.depth + 1 < len(keys) else None
            return onward or node
        return node

    def insert(self, keys: list[bytes], before: list[int], sums: tuple, conv_id: int) -> None:
        node, length = self.exit_node(keys), len(keys) - 1
        reach = min(length, node.depth)
        # Equal keys mean equal prefixes, so the shared ones come first.
        shared = bisect_left(range(reach + 1), True, key=lambda d: keys[d] != node.path[0][d]) - 1
        if shared < node.depth:
            upper = _Node(node.path, shared, None)
            del self.handles[node.path[0][most_even(node.parent.depth, node.depth)]]
            self._hang(upper, node.parent)
            self._hang(node, upper)
            node = upper
        if shared < length:
            leaf = _Node((keys, before), length, None)
            self._hang(leaf, node)
            node = leaf
            self.turns += length
        self.turns += 1
        node.sums = _added(node.sums, sums)
        node.ends.append(conv_id)

    def expanded(self) -> Iterator[tuple]:
        """A row for each turn on each edge, and the root."""
        for node in sorted(self.edges.values(), key=lambda n: -n.depth):
            node.parent.sums = _added(node.parent.sums, node.sums)
            keys, before = node.path
            for depth in range(node.parent.depth + 1, node.depth + 1):
                yield self._row(node, keys[depth], keys[depth - 1], depth, before[depth])
        if self.root.sums:
            yield self._row(self.root, _ROOT, None, 0, 0)

    @staticmethod
    def _row(node: _Node, key: bytes, parent: bytes | None, depth: int, before: int) -> tuple:
        n, words, longest, first, owned, leaves = node.sums
        ends = ",".join(map(str, node.ends)) if node.ends and depth == node.depth else None
        return key, parent, depth, before, n, words, longest, *first, owned, leaves, ends


def _trie_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the tries of a task, whose input is sorted by conversation; the first row
    of each has no turn."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "words", "owned", "leaf")))

    def nodes() -> Iterator[tuple]:
        trie = ConversationTrie()
        for conv_id, turns in itertools.groupby(rows(), key=lambda row: row[0]):
            owned, leaf = next(turns)[3:]
            keys, before = [_ROOT], [0, 0]
            for _, content, words, _, _ in turns:
                keys.append(hashlib.blake2b(keys[-1] + content, digest_size=_KEY_BYTES).digest())
                before.append(before[-1] + words)
            total = before.pop()
            trie.insert(keys, before, (1, total, len(keys) - 1, (conv_id, total, owned), owned, leaf), conv_id)
            if trie.turns > BATCH_TURNS:
                yield from trie.expanded()
                trie = ConversationTrie()
        yield from trie.expanded()

    made = nodes()
    while held := list(itertools.islice(made, _NODE_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _SCHEMA)], schema=_SCHEMA)


def _node_rows(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """Rows of all tasks' tries for ``turns`` and the first row of each conversation.
    Each task has a range of ids, so its lists of members follow one another."""
    rows = heads.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                        F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("words"), "owned", "leaf")
    zero = F.lit(0).cast("long")
    rows = rows.unionByName(turns.select("conv_id", F.lit(1).alias("part"), "turn", "content", "words",
                                         zero.alias("owned"), zero.alias("leaf")))
    return (rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "part", "turn", "content")
            .mapInArrow(_trie_rows, "node binary, parent binary, depth long, words_before long, n_convs long, words long, "
                                    "longest long, first long, first_words long, first_owned long, owned long, leaves long, ends string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, which come in order."""
    open_node, digest = None, None

    def row(node: bytes, hexdigest: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([hexdigest])], ["node", "ends_sha256"])

    for batch in batches:
        done = []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
            if node != open_node:
                if digest:
                    done.append((open_node, digest.hexdigest()))
                open_node, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if digest:
        yield row(open_node, digest.hexdigest())


def _content(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, _KEY_BYTES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text):

    conv_id (its smallest member), depth, parent_conv_id (the parent's conv_id), n_convs
    (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens (words
    of the subtree's turns that members share, counted once for each member but one), and
    ends_sha256 (of the ids of members that end here, ascending and comma-joined).

    ``conversations`` (conv_id) lists conversations that may have no turns at all; those
    count as members of the root."""
    spark = turns.sparkSession
    ship_package(spark)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    turns = stored(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        _content(F.col("role"), F.col("text")).alias("content"), words.alias("words")), "conversation-turns")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    rows = stored(_node_rows(turns, ids.distinct().select("conv_id", zero.alias("owned"), zero.alias("leaf"))), "trie-rows")

    first = F.min(F.struct("first", "first_words"))
    nodes = stored(rows.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words_before").alias("words_before"),
        F.sum("n_convs").alias("n_convs"), F.sum("words").alias("words"), F.max("longest").alias("longest"), first.alias("first"))
        .select("*", F.col("first.first").alias("conv_id"), F.col("first.first_words").alias("first_words")).drop("first"), "trie-nodes")

    # What each conversation owns: words from its first own node on, and its leaf.
    top = F.min(F.struct("depth", "words_before"))["words_before"]
    owners = nodes.groupBy("conv_id").agg((F.first("first_words") - top).alias("owned"),
                                          F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    heads = ids.distinct().join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("owned", zero).alias("owned"), F.coalesce("leaf", zero).alias("leaf"))
    below = _node_rows(turns, heads).groupBy("node").agg(
        F.sum("owned").alias("owned"), F.sum("leaves").alias("n_leaves"),
        F.min(F.struct("first", "first_owned"))["first_owned"].alias("first_owned"))

    ends = (rows.filter("ends is not null").select("node", "first", "ends").repartition("node")
            .sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string"))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Words from a node on: of all members, less those of distinct nodes.
    from_here = F.col("words") - F.col("n_convs") * F.col("words_before")
    distinct = F.col("owned") - F.col("first_owned") + F.col("first_words") - F.col("words_before")
    return (nodes.join(below, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                    "n_leaves", (from_here - distinct).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
