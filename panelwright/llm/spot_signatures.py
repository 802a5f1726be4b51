"""Fingerprint documents by spot signatures.

A spot is a common word such as "the"; its signature is that word with the next
two content words after it. Common words are spread evenly over running prose but
rare in menus and lists, so the signatures describe a document's actual content and
survive changes around it. The fingerprint is the set of all signatures; two
documents are as alike as the Jaccard similarity of their sets.

Tables, lists and texts in other languages hold few of the listed common words.
Where ``GAP_WORDS`` words in a row have none, the one with the smallest hash is a
spot as well. That depends on these words alone, so edits elsewhere do not move it,
and every content word of a text is part of some signature. In scripts without blanks
between words each character counts as a word.

The start and the end of a text are spots too, and a text with fewer than two content
words is one signature as a whole, so only texts without words (or null) have an empty
fingerprint. An empty fingerprint is like another empty one and unlike all others.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelwright.config import ship_package
from panelwright.llm.bytehash import BLOCK_BYTES, U, mix, word_hashes
from panelwright.llm.jaccard_join import Likeness

# Frequent short words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au dans de du elle est et il la le les pas pour que qui sur un une "
    "con del el en es la las lo los no para por se su una y").split()

# With at most three, the signatures, each with two words after its spot, leave out none.
GAP_WORDS = 3

# Characters of scripts without blanks between words, and their punctuation.
_UNSPACED = r"([\x{3000}-\x{30FF}\x{FF00}-\x{FFEF}\p{Han}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

# Bytes between words: ASCII other than letters and digits.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_common = np.sort(next(word_hashes(pa.array([" ".join(COMMON_WORDS)]), _GAPS))[1])


def _spots(words: np.ndarray, common: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Marks the common words, and the least of each run of ``GAP_WORDS`` words of a
    text without one."""
    spots, runs = common.copy(), len(words) - GAP_WORDS + 1
    if runs < 1:
        return spots
    rank = np.where(common, U(0), mix(words) | U(1))
    least = rank[:runs]
    for k in range(1, GAP_WORDS):
        least = np.minimum(least, rank[k:k + runs])
    inside = row[:runs] == row[GAP_WORDS - 1:]
    for k in range(GAP_WORDS):
        spots[k:k + runs] |= inside & (rank[k:k + runs] == least)
    return spots


def spot_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 32-bit signatures of each text."""
    column = pc.replace_substring_regex(column, _UNSPACED, r" \1 ")
    for _, words, counts in word_hashes(column, _GAPS):
        rows = np.arange(len(counts))
        row = np.repeat(rows, counts)
        common = _common[np.searchsorted(_common[:-1], words)] == words
        spots, content = _spots(words, common, row), words[~common]
        held = np.bincount(row[~common], minlength=len(rows))
        stop = np.cumsum(held)
        # A spot is followed by the content words after those already passed, itself
        # included. The start of a text has the first two, its end the last two.
        full = held >= 2
        ends = np.repeat(np.arange(2, dtype=U), full.sum())
        of = np.concatenate([row[spots], rows[full], rows[full]])
        passed = np.concatenate([np.cumsum(~common)[spots], (stop - held)[full], stop[full] - 2])
        fits = passed < stop[of] - 1
        of, passed, spot = of[fits], passed[fits], np.concatenate([words[spots], ends])[fits]
        signature = mix(mix(mix(spot) + content[passed]) + content[passed + 1])
        # Texts with fewer content words as a whole.
        first = np.cumsum(counts) - counts
        place = (np.arange(len(words)) - first[row] + 1).astype(U)
        sums = np.concatenate([np.zeros(1, U), np.cumsum(words * place, dtype=U)])
        short = ~full & (counts > 0)
        whole = mix(sums[(first + counts)[short]] - sums[first[short]])
        of, signature = np.concatenate([of, rows[short]]), np.concatenate([signature, whole])
        key = np.sort(of.astype(U) << U(32) | signature >> U(32))
        key = key[np.diff(key, prepend=~key[:1]) != 0]
        yield from np.split(key & U(0xFFFFFFFF), np.searchsorted(key, rows[1:].astype(U) << U(32)))


@dataclass(frozen=True)
class SpotLikeness(Likeness):
    """Lets ``near_duplicates`` group documents by their spot signatures: sets are
    partitioned by length, and only partitions that can match are compared."""

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        for spots in spot_sets(column):
            yield np.sort(mix(spots + U(1)))


def _encoded(texts: pa.Array) -> list[str]:
    return [base64.b64encode(s.astype("<u4").tobytes()).decode() for s in spot_sets(texts)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column of ``columns`` replaced by its fingerprint
    under the given name: the signatures in base64, four bytes each, ascending."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in columns]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(c) for c in kept]
            for text in columns:
                arrays.append(pa.array(_encoded(batch.column(text)), pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, [*kept, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*kept, *columns).mapInArrow(
        fingerprint, ", ".join([*fields, *(f"`{name}` string" for name in columns.values())]))


def fingerprint_likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 without comparing them when
    their lengths alone keep it below ``least``."""
    if a == b:
        return 1.0
    short, long = sorted((len(a), len(b)))
    if short == 0 or short + 2 < least * long:
        return 0.0
    x, y = (np.frombuffer(base64.b64decode(f), "<u4") for f in (a, b))
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) by ascending doc_id within each task, where each row's next
    document follows it: the first one of a task's range also ends the range before
    (``copy`` is 1), and that of the first range the last. Ids are cut into as many ranges
    as a shuffle has tasks."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    cuts = F.array(*(F.lit(c) for c in sorted(set(cuts)))) if cuts else F.array().cast("array<bigint>")
    part = F.coalesce(F.size(F.filter(cuts, lambda c: c <= F.col("doc_id"))), F.lit(0))
    first = F.min(F.struct(F.coalesce(F.col("doc_id"), F.lit(-2**63)).alias("order"), "doc_id"))["doc_id"]
    firsts = docs.groupBy(part.alias("part")).agg(first.alias("first")).orderBy("part").collect()
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.alias("part"), F.lit(0).alias("copy"))
    before = spark.createDataFrame([(row["first"], firsts[k - 1]["part"]) for k, row in enumerate(firsts)], "first long, before int")
    copies = own.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first"))).select(
        "doc_id", "text", F.col("before").alias("part"), F.lit(1).alias("copy"))
    return own.unionByName(copies).repartitionByRange(parts, "part").sortWithinPartitions("part", "copy", "doc_id", "text")


def likeness_in_order(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """How fingerprints follow an edit, and tell neighbours apart. ``edit`` makes a new
    version of each text from it and the next one by ascending doc_id (the first one after
    the last). Per row of ``docs`` (doc_id, text): doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, and the likeness of its fingerprint to the edited
    text's (near_edited) and the next text's (near_next).

    A task goes through its texts once and holds about a megabyte of them. Rows with the
    same id, or none, follow each other by text."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def made(rows: list[tuple], texts: list[str]) -> pa.RecordBatch:
        own, edited = texts[:-1], [edit(a, b) for a, b in zip(texts, texts[1:])]
        marks, edited_marks = _encoded(pa.array(texts)), _encoded(pa.array(edited, pa.string()))
        columns = zip(*((doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), mark, new_mark,
                         fingerprint_likeness(mark, new_mark), fingerprint_likeness(mark, following))
                        for (doc_id, copy), text, new, mark, new_mark, following
                        in zip(rows, own, edited, marks, edited_marks, marks[1:]) if not copy))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts, size = [], [], 0
        for batch in batches:
            for doc_id, copy, text in zip(batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist(), batch.column("text")):
                text = text.as_py()
                rows.append((doc_id, copy))
                texts.append(text)
                size += len(text)
                if size > BLOCK_BYTES and len(texts) > 1:
                    if not all(copy for _, copy in rows[:-1]):
                        yield made(rows, texts)
                    rows, texts, size = rows[-1:], texts[-1:], len(text)
        if not all(copy for _, copy in rows[:-1]):
            yield made(rows, texts)

    doc_id = docs.select("doc_id").schema[0].dataType
    schema = pa.schema(list(zip(names, [to_arrow_type(doc_id), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])))
    return _in_order(docs).select("doc_id", "copy", "text").mapInArrow(
        compare, f"doc_id {doc_id.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def likeness(a: Column | str, b: Column | str) -> Column:
    """``fingerprint_likeness`` of two columns."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return compare(a, b)
