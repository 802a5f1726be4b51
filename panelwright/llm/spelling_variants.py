"""Group the spelling variants of a corpus: rare words that one letter turns into a
much more frequent word.

Two words are near if one inserted, deleted or replaced letter makes them equal. That
is so exactly if the lengths of their common beginning and common end add up to the
longer word's length less one. Words are laid out as padded matrices of code points,
and a tile compares all words of a group at once by that rule.

Near words agree everywhere but at one letter, so only words that share what lies
outside a stretch of that letter are compared: first outside one half of the word,
then, where more than ``GROUP_WORDS`` words share that, outside ever shorter
stretches. Around a single letter at most an alphabet of words is left, so every group
ends up small, whatever the words, and none is left out. Each near pair meets in one
group only.

Null and empty texts have no words. Repeated rows count each time. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.config import ship_package
from panelwright.llm.common import stored
from panelwright.operators.broadcast import broadcast_within_bound

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# How many times as frequent as a variant its form is.
FORM_RATIO = 5
# Words compared in one tile at most, beyond the neighbours at a single letter.
GROUP_WORDS = 1024
# Distinct words a task holds before it hands their counts on.
_HELD_WORDS = 300_000
_TASK_ROWS = 250_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Rows (word, n): how often each run of at least ``least_letters`` letters occurs
    in ``text``, with A-Z lower-cased."""
    ship_package(docs.sparkSession)
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # In bytes, lower() changes A-Z alone.
                counts.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > _HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _stretches(words: DataFrame, longer: str, start: str, stop: str) -> DataFrame:
    """``words`` with both halves of a stretch of letters, and as ``group`` what lies
    outside each. ``longer`` is the length of the longer word of a pair."""
    middle = f"({start} + {stop}) div 2"
    halves = words.select("word", "n", F.expr(f"{longer} AS longer"), F.expr(
        f"inline(array(struct({start} AS start, {middle} AS stop), struct({middle} AS start, {stop} AS stop)))"))
    return halves.filter("start < stop").withColumn("group", F.expr(
        "concat_ws(' ', longer, start, substring(word, 1, start), right(word, longer - stop))"))


def _groups(words: DataFrame) -> DataFrame:
    """Rows (word, n, longer, start, stop, group) of words to compare in groups."""
    # Each word is the longer or equal one of some pairs and the shorter one of others.
    lengths = words.select("word", "n", F.expr("explode(array(length(word), length(word) + 1)) AS longer"))
    open_groups, ready = stored(_stretches(lengths, "longer", "0", "longer"), "stretches"), []
    while True:
        crowded = stored(open_groups.filter("stop - start > 1").groupBy("group").count()
                         .filter(F.col("count") > GROUP_WORDS).select("group"), "crowded-stretches")
        many = crowded.count()
        if not many:
            ready.append(open_groups)
            break
        crowded, _ = broadcast_within_bound(crowded, many, 100)
        ready.append(open_groups.join(crowded, "group", "left_anti"))
        open_groups = stored(_stretches(open_groups.join(crowded, "group", "left_semi"), "longer", "start", "stop"),
                             "stretches")
    found = ready[0]
    for more in ready[1:]:
        found = found.unionByName(more)
    return found


def _matrix(parts: list[str]) -> np.ndarray:
    """Code points of each part in a row, padded with zeros."""
    return np.array(parts, dtype=f"<U{max(map(len, parts), default=1) or 1}").view(np.uint32).reshape(len(parts), -1)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading letters each row of ``a`` shares with each row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        if not same.any():
            break
        length += same
    return length


def near_in_tile(forward: np.ndarray, backward: np.ndarray, is_longer: np.ndarray, width: int) -> np.ndarray:
    """Which words of a group (columns) are near each of its longer ones (rows), by
    the letters of their stretch in both directions."""
    prefix = _agreement(forward[is_longer, :width], forward[:, :width])
    suffix = _agreement(backward[is_longer, :width], backward[:, :width])
    # Pairs that agree on the whole stretch are equal, or differ in a later one.
    return (prefix < width) & (prefix + suffix >= width - 1)


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) that has near words: n_near, their
    number, and ``nearest`` (n, word), the most frequent one (the first of equals)."""
    ship_package(words.sparkSession)

    def compare(task: pa.Table) -> pa.Table:
        task = task.sort_by([("group", "ascending"), ("n", "descending"), ("word", "ascending")])
        word, n = task.column("word").to_pylist(), task.column("n").to_numpy()
        longer, start, stop = (task.column(c).to_numpy() for c in ("longer", "start", "stop"))
        length = np.array([len(w) for w in word])
        group = task.column("group").combine_chunks().dictionary_encode().indices.to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(word)]])
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            is_longer = length[a:b] == longer[a]
            if b - a < 2 or not is_longer.any():
                continue
            i, j, own = start[a], stop[a], word[a:b]
            forward = _matrix([w[i:j] for w in own])
            backward = _matrix([w[i:len(w) - longer[a] + j][::-1] for w in own])
            near = near_in_tile(forward, backward, is_longer, j - i)
            # Words come by falling frequency, so the first near one is the most frequent.
            rows = np.flatnonzero(near.any(1))
            found.append((a + np.flatnonzero(is_longer)[rows], near[rows].sum(1), a + near[rows].argmax(1)))
            columns = np.flatnonzero(near.any(0) & ~is_longer)
            found.append((a + columns, near[:, columns].sum(0), a + np.flatnonzero(is_longer)[near[:, columns].argmax(0)]))
        of, count, best = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
        return pa.table({"word": pa.array([word[k] for k in of], pa.string()), "n_near": count, "best_n": n[best],
                         "best": pa.array([word[k] for k in best], pa.string())})

    groups = _groups(words)
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups.count() // _TASK_ROWS)
    found = (groups.groupBy(F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("task"))
             .applyInArrow(compare, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("nearest")).select(
        "word", "n_near", F.struct((-F.col("nearest.n")).alias("n"), "nearest.word").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for ``forms`` (word, form): where following forms ends. Each
    round doubles the steps taken, and a form is several times as frequent as its
    variant, so there are few rounds."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Each word that ``docs`` (text) hold at least ``least_count`` times: word, n,
    n_near (its near words), ``form`` and form_n, the most frequent near word if that is
    ``ratio`` times as frequent (else null), and ``root``, where forms of forms end."""
    words = stored(word_counts(docs, least_letters).filter(F.col("n") >= least_count), "word-counts")
    near = near_words(words)
    is_form = F.col("nearest.n") >= ratio * F.col("n")
    marked = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("nearest.word")).alias("form"), F.when(is_form, F.col("nearest.n")).alias("form_n")), "word-forms")
    roots = _roots(marked.filter("form is not null"))
    return marked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
