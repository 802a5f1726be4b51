"""Tell the language of documents by character language models.

Each language has an interpolated Kneser-Ney model of its letters: how likely the next
one is after the last four, mixed with shorter contexts, where a sequence weighs by how
many different letters it follows. A document gets the language whose model needs the
fewest bits per letter.

Sequences of letters are counted over every labelled training text in Spark, and so are
the models' statistics. Scoring holds the ``MODEL_GRAMS`` most frequent sequences in
arrays sorted by hash; rarer ones are scored by their shorter contexts.

Some texts fit no known language. From a bounded sample of training documents each
language learns how far its texts stray from its average, and ``known`` is false for a
text that strays further than nearly all of them.

Letters are lower-cased and all else is a gap between words. Null texts and texts without
letters are ``und`` with score 0, and so is every text if there was nothing to learn
from. Repeated rows count each time in training and are scored alike. Other columns are
kept if asked for.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.bytehash import U, mix
from panelwright.llm.common import stored, table

ORDER = 5
# Sequences of all lengths and languages in a model.
MODEL_GRAMS = 1_000_000
# Documents that are left out of the counts and set the limits of ``known``, at most a
# tenth of each language, and the share of them that is known.
CALIBRATION_DOCUMENTS = 5_000
KNOWN_SHARE = 0.995
# So much above a language's average bits, as a share, a text of any length is known.
KNOWN_EXCESS = 0.1
# Languages with fewer documents know no limit.
_LEAST_DOCUMENTS = 50
UNKNOWN = "und"
# Letters whose evidence makes up a score; more would make each score 0 or 1.
SCORE_LETTERS = 20
_DISCOUNT = 0.75
_SLICE_BYTES = 1 << 20
_HELD_GRAMS = 2_000_000
# A letter is a number of 12 bits, 0 is a gap, and a sequence holds them side by side.
_BITS = 12
_OWN_LETTERS = 1 << _BITS - 1


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter as a number. Those of the larger scripts, from
    U+0800 on, share 2,048 numbers."""
    letters = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = ord(chr(code).lower()[0])
            letters[code] = lower if lower < _OWN_LETTERS else _OWN_LETTERS + lower % _OWN_LETTERS
    return letters


def _shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` letters of longer sequences."""
    return grams & U((1 << _BITS * order) - 1)


def letter_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter, and the gap after each word, the sequence of ``ORDER`` letters
    that ends there, and the places where each text begins and ends. Words are a single
    gap apart, and only gaps come before a text."""
    start = " " * (ORDER - 1)
    data = np.frombuffer("".join(f"{start}{t} " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    first = np.cumsum([0, *(len(t) + ORDER for t in texts)])
    letters = _letters()[data]
    keep = letters > 0
    keep[1:] |= keep[:-1]
    predicted = keep.copy()
    for k in range(ORDER - 1):
        keep[first[:-1] + k] = True
    letters, predicted = letters[keep], predicted[keep]
    grams = letters[ORDER - 1:].copy()
    for back in range(1, ORDER):
        grams |= letters[ORDER - 1 - back:len(letters) - back] << U(_BITS * back)
    kept = np.concatenate([[0], np.cumsum(predicted)])
    stop = np.concatenate([[0], np.cumsum(keep)])[first]
    return grams[predicted[ORDER - 1:]], kept[stop]


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) for runs of rows of about a megabyte. A longer text is a run
    of its own."""
    size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)) if len(column) else []
    row = 0
    while row < len(column):
        done = size[row - 1] if row else 0
        stop = max(int(np.searchsorted(size, done + _SLICE_BYTES, side="right")), row + 1)
        yield row, [t or "" for t in column.slice(row, stop - row).to_pylist()]
        row = stop


def _counted(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    grams, place = np.unique(np.concatenate(grams), return_inverse=True)
    return [grams], [np.bincount(place, np.concatenate(counts)).astype(np.int64)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence of ``ORDER`` letters occurs in each language."""
    held: dict[str, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for _, texts in _slices(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                grams, counts = held.setdefault(lang, ([], []))
                for to, part in zip((grams, counts), np.unique(letter_sequences(texts)[0], return_counts=True)):
                    to.append(part)
                if sum(map(len, grams)) > _HELD_GRAMS:
                    held[lang] = _counted(grams, counts)
    for lang, parts in held.items():
        (grams,), (counts,) = _counted(*parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                                         ["lang", "gram", "n"])


@dataclass
class LanguageModels:
    """All languages' models: for each sequence the log-probability of its last letter
    after the others, and the weight of the shorter context behind it, by language.
    Sequences are sorted by hash, and ``starts`` finds those with the same first bits."""

    languages: list[str]
    hashes: np.ndarray
    log_p: np.ndarray
    log_weight: np.ndarray
    log_rest: np.ndarray  # of a letter never seen
    limits: dict[str, tuple[float, float]]

    def __post_init__(self) -> None:
        bits = max(len(self.hashes), 2).bit_length() + 1
        self.shift = U(64 - bits)
        counts = np.bincount((self.hashes >> self.shift).astype(np.int64), minlength=1 << bits)
        self.starts = (np.cumsum(counts) - counts).astype(np.int32)
        self.most = int(counts.max())

    def _find(self, grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the sequences of ``order`` letters, and which of them are known."""
        hashes, last = _hashed(grams, order), len(self.hashes) - 1
        at = np.minimum(self.starts[hashes >> self.shift], last)
        found = self.hashes[at] == hashes
        left = np.flatnonzero(~found)
        for _ in range(self.most - 1):
            at[left] = np.minimum(at[left] + 1, last)
            same = self.hashes[at[left]] == hashes[left]
            found[left[same]] = True
            left = left[~same]
        return at, found

    def extended(self, grams: np.ndarray, order: int, log_p: np.ndarray) -> LanguageModels:
        """These models with further sequences of ``order`` letters."""
        hashes = np.concatenate([self.hashes, _hashed(grams, order)])
        by_hash = np.argsort(hashes)
        log_weight = np.concatenate([self.log_weight, np.zeros_like(log_p, np.float32)])
        return LanguageModels(self.languages, hashes[by_hash], np.concatenate([self.log_p, log_p.astype(np.float32)])[by_hash],
                              log_weight[by_hash], self.log_rest, self.limits)

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of the last letters of ``grams`` after the ``order`` - 1 before, by language."""
        at, found = self._find(grams, order)
        total = self.log_p[at]
        left = np.flatnonzero(~found)
        if len(left):
            missed = grams[left]
            if order == 1:
                total[left] = self.log_rest
            else:
                total[left] = self.log_probabilities(_shorter(missed, order - 1), order - 1)
                at, found = self._find(missed >> U(_BITS), order - 1)
                total[left[found]] += self.log_weight[at[found]]
        return total


def _hashed(grams: np.ndarray, order: int) -> np.ndarray:
    return mix(grams | U(order << _BITS * ORDER))


def _statistics(counts: DataFrame) -> DataFrame:
    """Rows (lang, order, gram, seen, share) for sequences of every length ``order``: how
    often one was seen, and the discounted share of its last letter after the others."""
    levels, level = [], counts.select("lang", "gram", "n", F.col("n").alias("seen"))
    for order in range(ORDER, 0, -1):
        level = stored(level, "letter-sequences")
        levels.append(level.withColumn("order", F.lit(order)).withColumn("context", F.shiftright("gram", _BITS)))
        # A shorter sequence weighs by the different letters before it.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << _BITS * (order - 1)) - 1))
        level = level.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))
    grams = functools.reduce(DataFrame.unionByName, levels)
    totals = grams.groupBy("lang", "order", "context").agg(F.sum("n").alias("total"))
    return grams.join(totals, ["lang", "order", "context"]).select(
        "lang", "order", "gram", "seen", ((F.col("n") - _DISCOUNT) / F.col("total")).alias("share"))


def fit_languages(docs: DataFrame, size: int = MODEL_GRAMS, sample: int = CALIBRATION_DOCUMENTS) -> LanguageModels:
    """Models of every language in ``docs`` (doc_id, text, lang)."""
    ship_package(docs.sparkSession)
    training = docs.filter("lang is not null and text is not null").select(
        "doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = training.groupBy("lang").count().filter(F.col("count") >= _LEAST_DOCUMENTS).collect()
    order = F.xxhash64("doc_id", F.lit("calibration"))
    aside = (training.filter(F.col("lang").isin([r["lang"] for r in sizes]) & (F.pmod(order, F.lit(10)) == 0))
             .select("doc_id").orderBy(order).limit(sample).distinct())
    aside = F.broadcast(stored(aside, "calibration-documents"))
    counts = (training.join(aside, "doc_id", "left_anti").select("text", "lang")
              .mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    statistics = stored(_statistics(counts), "letter-statistics")
    models = _models(statistics.orderBy(F.desc("seen"), "order", "lang", "gram").limit(size).toArrow())
    if models.languages:
        scored = score_languages(training.join(aside, "doc_id", "left_semi"), models, ["lang"])
        own = stored(scored.filter("lang = lang_pred"), "calibration-scores")
        mean = own.groupBy("lang").agg((F.sum(F.col("bits") * F.col("n_letters")) / F.sum("n_letters")).alias("mean"))
        astray = (F.col("bits") - F.col("mean")) * F.sqrt("n_letters")
        limits = own.join(mean, "lang").groupBy("lang", "mean").agg(F.percentile(astray, F.lit(KNOWN_SHARE)).alias("astray"))
        models.limits.update({r["lang"]: (r["mean"], r["astray"]) for r in limits.collect()})
    return models


def _models(kept: pa.Table) -> LanguageModels:
    """Sorted arrays from the kept sequences, shorter ones first: each one's share plus
    its context's weight times the share after the shorter context."""
    languages = pc.unique(kept.column("lang")).sort().to_pylist()
    lang = pc.index_in(kept.column("lang"), pa.array(languages, pa.string())).to_numpy()
    order, share = kept.column("order").to_numpy(), kept.column("share").to_numpy()
    grams = kept.column("gram").to_numpy().view(U)
    letters = len(np.unique(grams[order == 1])) + 1
    nothing = np.zeros((1, len(languages)), np.float32)
    models = LanguageModels(languages, np.zeros(1, U), nothing, nothing.copy(), nothing[0], {})
    for k in range(1, ORDER + 1):
        at = order == k
        if not at.any():
            break
        own, place = np.unique(grams[at], return_inverse=True)
        shares = np.zeros((len(own), len(languages)))
        shares[place, lang[at]] = share[at]
        # What the kept sequences leave of a context goes to the shorter one.
        context, of = np.unique(own >> U(_BITS), return_inverse=True)
        spent = np.stack([np.bincount(of, s, minlength=len(context)) for s in shares.T], axis=1)
        weight = np.maximum(1 - spent, 1e-9)
        shorter = 1 / letters
        if k > 1:
            shorter = 2.0 ** models.log_probabilities(_shorter(own, k - 1), k - 1)
            # Gaps before a text are contexts, though no sequence ends there.
            only_context = context[~models._find(context, k - 1)[1]]
            models = models.extended(only_context, k - 1, models.log_probabilities(only_context, k - 1))
            models.log_weight[models._find(context, k - 1)[0]] = np.log2(weight)
        else:
            models.log_rest = np.log2(weight[0] / letters).astype(np.float32)
        models = models.extended(own, k, np.log2(shares + weight[of] * shorter))
    return models


def score_languages(docs: DataFrame, models: LanguageModels, keep: list[str]) -> DataFrame:
    """``keep`` columns of every document with lang_pred, its ``score`` from 0 to 1,
    ``bits`` per letter in that language, n_letters (gaps after words included) and
    ``known``, whether the text is like that language's texts."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wide = np.array([*models.languages, UNKNOWN]), len(models.languages)
        mean, astray = (np.array([models.limits.get(x, (0.0, np.inf))[k] for x in names]) for k in (0, 1))
        for batch in batches:
            bits, count = np.zeros((batch.num_rows, max(wide, 1))), np.zeros(batch.num_rows, np.int64)
            for first, texts in _slices(batch.column("text")) if wide else ():
                grams, cuts = letter_sequences(texts)
                full = np.flatnonzero(np.diff(cuts))
                if len(full):
                    bits[first + full] = -np.add.reduceat(models.log_probabilities(grams), cuts[full], dtype=np.float64)
                    count[first + full] = np.diff(cuts)[full]
            bits /= np.maximum(count, 1)[:, None]
            best, seen = bits.argmin(1), count > 0
            least = bits[np.arange(len(bits)), best]
            chances = 2.0 ** ((least[:, None] - bits) * np.minimum(count, SCORE_LETTERS)[:, None])
            best = np.where(seen, best, wide)
            excess = least - mean[best]
            known = seen & ((excess * np.sqrt(count) <= astray[best]) | (excess <= KNOWN_EXCESS * mean[best]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names[best].tolist(), pa.string()), pa.array(np.where(seen, 1 / chances.sum(1), 0.0)),
                 pa.array(least), pa.array(count), pa.array(known)], [*keep, "lang_pred", "score", "bits", "n_letters", "known"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        score, f"{fields}, lang_pred string, score double, bits double, n_letters long, known boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by models that have not seen the held-out fifth."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    models = fit_languages(docs.filter(~held_out))
    return score_languages(docs, models, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known")
