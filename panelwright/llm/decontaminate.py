"""Find and remove benchmark passages in training documents.

Benchmark texts are cut into windows of consecutive words. The hashed windows
form the small side of a hash join against every word window of every document;
a match is verified word by word. Everything runs as DataFrame expressions.

Words are runs of letters and digits with A-Z lower-cased; any character beyond
ASCII belongs to a word. A benchmark item with fewer words than a window counts
as one shorter window. Texts that are null or hold no word contain nothing and
match nothing. Every text is judged by its own hits, also where documents repeat an
id or have none; a benchmark row without an id still marks words but is not counted
as an item.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.common import set_aside, table

WINDOW_WORDS = 13
# A document is contaminated when benchmark words make up at least one part in
# this many of its words.
CONTAMINATED_PART = 20
# Windows broadcast at most: about 200 bytes each. Beyond that Spark shuffles
# both sides on the window hash.
BROADCAST_WINDOWS = 250_000

_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Every character outside _GAP. Java matches these ranges several times faster than
# the negation of the others.
_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def _lower_ascii(text: Column) -> Column:
    """A-Z to lower case only. Pure ASCII text takes the fast built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_extract_all(_lower_ascii(text), F.lit(f"[{_WORD}]+"), F.lit(0))


def text_key(text: Column | str = "text") -> Column:
    """Tells apart the texts of documents that repeat an id or have none."""
    return F.unhex(F.sha2(text, 256))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per (item_id, window): its words, their number and their hash."""
    items = (benchmark.select("item_id", words(F.col("text")).alias("words"))
             .withColumn("length", F.least(F.size("words"), F.lit(window)))
             .filter("length > 0"))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (items.select("item_id", "length", "words", F.explode(starts).alias("start"))
            .select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .withColumn("hash", F.xxhash64("window")).distinct())


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every place where a benchmark window occurs in a document: doc_id,
    text_key, start (word index from 0), stop and item_id."""
    windows = benchmark_windows(benchmark, window).cache()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    small = windows.count() <= BROADCAST_WINDOWS

    def hashes(length: int) -> Column:
        """Hash of each run of ``length`` words."""
        last = F.size("words") - length
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(1), F.greatest(last, F.lit(0)) + 1),
            lambda i: F.xxhash64(F.slice("words", i, length)))).otherwise(F.array().cast("array<bigint>"))

    scans = [F.struct(F.lit(n).alias("length"), hashes(n).alias("hashes")) for n in lengths or [window]]
    places = (docs.select("doc_id", text_key().alias("text_key"), words(F.col("text")).alias("words"))
              .select("doc_id", "text_key", "words", F.explode(F.array(*scans)).alias("scan"))
              .select("doc_id", "text_key", "words", F.col("scan.length").alias("n"),
                      F.posexplode("scan.hashes").alias("start", "h")))
    # Hashes alone are looked up for every place: words are only cut out and compared
    # where a hash is known.
    known, side = windows.select(F.col("hash").alias("h")).distinct(), windows
    if small:
        known, side = F.broadcast(known), F.broadcast(side)
    same = ((F.col("n") == F.col("length"))
            & (F.slice("words", F.col("start") + 1, F.col("n")) == F.col("window")))
    return places.join(known, "h", "left_semi").join(side, same).select(
        "doc_id", "text_key", "start", (F.col("start") + F.col("n")).alias("stop"), "item_id")


def covered_words(spans: Column) -> Column:
    """Words covered by an array of (start, stop) spans, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), zero, lambda a, s: F.struct(
        (a.n + F.greatest(s.stop - F.greatest(s.start, a.reach), F.lit(0))).alias("n"),
        F.greatest(a.reach, s.stop).alias("reach")), lambda a: a.n)


def _verdicts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``contamination`` with the text_key of each document."""
    found = find_hits(docs, benchmark, window).groupBy(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    counts = docs.select("doc_id", text_key().alias("text_key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(covered_words(F.col("spans")), F.lit(0)).cast("long")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return (counts.join(found, same, "left")
            .select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words"))))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a benchmark
    window), item_ids (sorted as text), spans of hit words, and contaminated."""
    return _verdicts(docs, benchmark, window).drop("text_key")


def _same_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("hit_id")) & (text_key() == F.col("hit_key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    docs, restored = set_aside(docs, "doc_id", "text")
    bad = _verdicts(docs, benchmark).filter("contaminated").select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    return restored(docs.join(bad, _same_document(), "left_anti"))


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with every benchmark word, and the punctuation after it,
    taken out of ``text``; all other columns are unchanged."""
    docs, restored = set_aside(docs, "doc_id", "text")
    found = _verdicts(docs, benchmark).filter("n_hit > 0").select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
        F.col("spans").alias("hit_spans")).dropDuplicates(["hit_id", "hit_key"])
    word_and_gap = F.regexp_extract_all("text", F.lit(f"([^{_GAP}]+[{_GAP}]*)"), F.lit(1))
    head = F.regexp_extract("text", f"^([{_GAP}]*)", 1)
    kept = F.filter(word_and_gap, lambda w, i: ~F.exists("hit_spans", lambda s: (s.start <= i) & (i < s.stop)))
    return restored(docs.join(found, _same_document(), "left").withColumn(
        "text", F.when(F.col("hit_spans").isNull(), F.col("text")).otherwise(F.concat(head, F.array_join(kept, "")))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats the benchmark and which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
