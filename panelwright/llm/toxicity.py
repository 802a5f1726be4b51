"""Find toxic documents, and the sentences that make them so.

Only whole documents carry labels, so sentences are scored by multiple-instance
learning: a sentence has a probability from a linear model of its character
5-grams, and a document is toxic if at least one sentence is (noisy-or). The model
is fitted on document labels through that rule and then points at sentences.

Which 5-grams matter is counted over every labelled training document in Spark.
The weights are fitted on the driver from at most ``SAMPLE_DOCUMENTS`` of them,
each reduced to the few informative 5-grams of its sentences.

A null or empty text has no sentence and scores 0. Documents with labels but no
text, and labels without a document, are left out of training. With no training
labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.bytehash import LOWER, U, text_pieces
from panelwright.llm.common import set_aside, table

GRAM = 5
SLOT_BITS = 20
FEATURES = 4096  # at most 2 ** _FEATURE_BITS
SAMPLE_DOCUMENTS = 20_000
THRESHOLD = 0.5
# Labels broadcast at most (16 bytes each); beyond that the texts are shuffled to
# them.
BROADCAST_LABELS = 2_000_000
# A 5-gram counts as informative from this chi-square value on, which chance
# reaches in about one of 30 million.
LEAST_CHI_SQUARE = 30.0
# It must also be this much more frequent in one class: toxic documents that are
# longer on average hold more of every common 5-gram, which marks no sentence.
LEAST_RATIO = 2.0
_FEATURE_BITS = 12
_STEPS, _RATE, _SHRINK = 400, 0.1, 1e-6

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True
# Letters, digits and bytes beyond ASCII count; everything else is a blank.
_PLAIN = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in LOWER], np.uint8)


@dataclass
class ToxicityModel:
    """Slots of the informative 5-grams, their weights, and a sentence's bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash slot of the 5-gram that starts at each byte (the last four of a row: 0).
    Bytes after the last offset belong to its row, but start no 5-gram here."""
    plain = _PLAIN[data].astype(U)
    gram = np.zeros(len(data), U)
    n = len(data) - GRAM + 1
    if n > 0:
        for k in range(GRAM):
            gram[:n] |= plain[k:k + n] << U(8 * k)
    ends = np.append(offsets[1:-1], len(data))
    for k in range(1, GRAM):
        at = ends - k
        gram[at[at >= 0]] = 0
    gram = gram[:offsets[-1]]
    return (gram * U(0x9E3779B97F4A7C15) >> U(64 - SLOT_BITS)).astype(np.int64)


def _hits(data: np.ndarray, offsets: np.ndarray, feature_of: np.ndarray):
    """Sentences per row, and the distinct (row, sentence, feature) triples in
    order; sentences count from 0 in each row."""
    end = _ENDS[data[:offsets[-1]]]
    last = end & ~np.concatenate([end[1:], [False]])
    before = np.concatenate([[0], np.cumsum(last)])
    full = np.diff(offsets) > 0
    open_end = np.zeros(len(full), bool)
    open_end[full] = ~end[offsets[1:][full] - 1]
    sentences = np.maximum(np.diff(before[offsets]) + open_end, full)
    feature = feature_of[_slots(data, offsets)]
    at = np.flatnonzero(feature >= 0)
    row = np.searchsorted(offsets, at, side="right") - 1
    # One number for each triple: a batch has fewer than 2**20 rows, a piece of
    # text fewer than 2**31 sentences.
    key = np.unique((row << 31 | before[at] - before[offsets[row]]) << _FEATURE_BITS | feature[at])
    place = key >> _FEATURE_BITS
    return sentences, (place >> 31, place & (1 << 31) - 1, key & (1 << _FEATURE_BITS) - 1)


def _lookup(slots: np.ndarray) -> np.ndarray:
    feature_of = np.full(1 << SLOT_BITS, -1, np.int32)
    feature_of[slots] = np.arange(len(slots))
    return feature_of


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each 5-gram slot."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        toxic = np.asarray(batch.column("toxic")).astype(np.int64)
        last, before = -1, np.zeros(0, np.int64)
        for row, data, offsets in text_pieces(batch.column("text"), _ENDS, GRAM - 1):
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            seen = np.unique(rows << SLOT_BITS | _slots(data, offsets))
            if row == last:  # the same text goes on
                seen = np.setdiff1d(seen, before, assume_unique=True)
                before = np.concatenate([before, seen])
            else:
                last, before = row, seen
            label = toxic[row + (seen >> SLOT_BITS)]
            slot = seen & (1 << SLOT_BITS) - 1
            for y in (0, 1):
                counts[y] += np.bincount(slot[label == y], minlength=1 << SLOT_BITS)
    slot = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[1][slot]), pa.array(counts[0][slot])],
                                     ["slot", "toxic", "clean"])


def _informative(training: DataFrame) -> np.ndarray:
    """The slots that tell toxic from clean documents best."""
    totals = training.groupBy("toxic").count().collect()
    totals = {r["toxic"]: r["count"] for r in totals}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    toxic = (F.sum("toxic") + 0.5) / (n_toxic + 1)
    clean = (F.sum("clean") + 0.5) / (n_clean + 1)
    both = (F.sum("toxic") + F.sum("clean") + 1) / (n_toxic + n_clean + 2)
    chance = F.pow(toxic - clean, F.lit(2)) / (both * (1 - both)) * (n_toxic * n_clean / max(n_toxic + n_clean, 1))
    counts = training.select("text", "toxic").mapInArrow(_gram_counts, "slot long, toxic long, clean long")
    best = (counts.groupBy("slot").agg(((toxic - clean) * F.log(toxic / clean)).alias("gain"), chance.alias("chi_square"),
                                         F.greatest(toxic / clean, clean / toxic).alias("ratio"))
            .filter((F.col("chi_square") >= LEAST_CHI_SQUARE) & (F.col("ratio") >= LEAST_RATIO))
            .orderBy(F.desc("gain"), "slot").limit(FEATURES))
    return np.array([r.slot for r in best.collect()], np.int64)


class _Bag:
    """Some labelled documents with the features of their sentences."""

    def __init__(self, row: Row):
        doc, sentence, self.feature = (np.frombuffer(x, np.int32) for x in (row.doc, row.sentence, row.feature))
        # Triples come in order, so a sentence's features stand together.
        new = (np.diff(doc, prepend=-1) != 0) | (np.diff(sentence, prepend=-1) != 0)
        self.group, self.doc = np.cumsum(new, dtype=np.int32) - 1, doc[new]
        self.toxic = np.frombuffer(row.toxic, np.int32) > 0
        listed = np.bincount(self.doc, minlength=len(self.toxic))
        self.plain = np.maximum(np.frombuffer(row.sentences, np.int32) - listed, 0)

    def gradient(self, theta: np.ndarray) -> np.ndarray:
        """Of the negative log-likelihood, summed over the documents."""
        n, bias = len(self.toxic), theta[-1]
        z = bias + np.bincount(self.group, theta[self.feature], minlength=len(self.doc))
        clean = np.bincount(self.doc, _softplus(z), minlength=n) + self.plain * _softplus(bias)
        # By the sum of softplus: 1 for clean documents, -(1 - p) / p for toxic ones.
        pull = np.where(self.toxic, -1.0 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-3), 1.0)
        at_sentence = pull[self.doc] / (1 + np.exp(-z))
        of_bias = at_sentence.sum() + (pull * self.plain).sum() / (1 + np.exp(-bias))
        return np.append(np.bincount(self.feature, at_sentence[self.group], minlength=len(theta) - 1), of_bias)


def _fit(bags: list[_Bag], features: int) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the likelihood of the document labels."""
    docs = sum(len(bag.toxic) for bag in bags)
    theta = np.zeros(features + 1)
    theta[-1] = -6.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, _STEPS + 1):
        gradient = sum(bag.gradient(theta) for bag in bags) / docs
        gradient[:-1] += _SHRINK * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    ship_package(docs.sparkSession)
    labels = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    labels = F.broadcast(labels) if labels.count() <= BROADCAST_LABELS else labels
    training = docs.select("doc_id", "text").filter("text != ''").join(labels, "doc_id").cache()
    slots = _informative(training)
    if not len(slots):
        training.unpersist()
        return ToxicityModel(slots, np.zeros(0), -50.0)
    feature_of = slots

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup(feature_of)
        for batch in batches:
            count, found = np.zeros(batch.num_rows, np.int64), []
            for row, data, offsets in text_pieces(batch.column("text"), _ENDS, GRAM - 1):
                sentences, (hit_row, sentence, feature) = _hits(data, offsets, lookup)
                found.append((hit_row + row, sentence + count[row + hit_row], feature))
                count[row:row + len(sentences)] += sentences
            columns = [np.asarray(batch.column("toxic")), count, *map(np.concatenate, zip(*found))]
            yield pa.RecordBatch.from_arrays([pa.array([c.astype(np.int32).tobytes()]) for c in columns],
                                             ["toxic", "sentences", "doc", "sentence", "feature"])

    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = training.select("doc_id").orderBy(order).limit(sample)
    rows = (training.join(chosen.distinct(), "doc_id", "left_semi").select("text", "toxic")
            .mapInArrow(bags, "toxic binary, sentences binary, doc binary, sentence binary, feature binary"))
    weights, bias = _fit([_Bag(row) for row in rows.toLocalIterator()], len(slots))
    training.unpersist()
    return ToxicityModel(slots, weights, bias)


def score_documents(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """``keep`` columns of every document with its ``score`` from 0 to 1 and
    ``worst_sentence`` (0 is the first; null without a sentence)."""
    ship_package(docs.sparkSession)
    slots, weights, bias = model.slots, model.weights, model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup(slots)
        for batch in batches:
            rows = batch.num_rows
            clean, count = np.zeros(rows), np.zeros(rows, np.int64)
            worst, top = np.zeros(rows, np.int64), np.full(rows, -np.inf)
            for row, data, offsets in text_pieces(batch.column("text"), _ENDS, GRAM - 1):
                sentences, (hit_row, sentence, feature) = _hits(data, offsets, lookup)
                n = len(sentences)
                first = np.flatnonzero((np.diff(hit_row, prepend=-1) != 0) | (np.diff(sentence, prepend=-1) != 0))
                z = bias + (np.add.reduceat(weights[feature], first) if len(first) else np.zeros(0))
                at = hit_row[first]
                plain = np.maximum(sentences - np.bincount(at, minlength=n), 0)
                clean[row:row + n] += np.bincount(at, _softplus(z), minlength=n) + plain * _softplus(bias)
                order = np.lexsort((z, at))
                best = order[np.flatnonzero(np.diff(at[order], append=n))]
                best = best[z[best] > top[row + at[best]]]
                top[row + at[best]] = z[best]
                worst[row + at[best]] = count[row + at[best]] + sentence[first[best]]
                count[row:row + n] += sentences
            arrays = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(-np.expm1(-clean)), pa.array(worst, mask=count == 0)],
                [*keep, "score", "worst_sentence"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        score, f"{fields}, score double, worst_sentence long")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction of every document by a model that has not seen the
    labels of the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_documents(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_sentence")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model fitted on ``labels`` does not reject."""
    docs, restored = set_aside(docs, "doc_id", "text")
    scored = score_documents(docs, fit_toxicity(docs, labels), docs.columns)
    return restored(scored.filter(F.col("score") < THRESHOLD))
