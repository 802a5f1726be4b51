"""Mix sources towards target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as delivered), then normalised. The exponent is
bisected: the largest one whose weights reach the target entropy, raised if
needed until no source is repeated more often than the limit.

The mix has as many tokens as the corpus. Each source spends its token budget on
permutations of its blocks of documents: whole passes first, then the first
blocks of one more permutation, the last of them in part. A source is short of
its budget by less than one document.

Tokens are estimated as white-space-separated words. A null source is a source of
its own, a document without words costs nothing, and a corpus without words is
returned as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelwright.llm.common import set_aside, stored, table

# Entropy of the weights to reach, as a part of the most that the sources allow.
TARGET_ENTROPY = 0.95
# No source is seen more often than this.
MOST_REPEATS = 4.0
# Blocks a source is permuted in.
BLOCKS = 1024
# Exponents tried in one pass over the source table, and passes.
_GRID, _PASSES = 16, 6


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def _largest_exponent(shares: DataFrame, value: Callable[[Column], Column],
                      holds: Callable[[float], bool]) -> float:
    """The largest exponent in [0, 1] for which ``holds(value)`` is true, given
    that it holds below some point and not above it. Each pass evaluates a grid
    inside the interval the last one left."""
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        grid = [low + (high - low) * k / _GRID for k in range(_GRID + 1)]
        row = shares.agg(*[value(F.lit(a)).alias(f"v{k}") for k, a in enumerate(grid)]).first()
        good = [k for k, v in enumerate(row) if holds(v)]
        if not good or good[-1] == _GRID:
            return grid[good[-1]] if good else low
        low, high = grid[good[-1]], grid[good[-1] + 1]
    return low


def fit_exponent(shares: DataFrame, entropy: float = TARGET_ENTROPY, repeats: float = MOST_REPEATS) -> float:
    """Exponent for rows (share): shares above 0 that sum to 1."""
    sources = shares.count()
    most = F.log(F.lit(float(max(sources, 1))))

    def entropy_part(a: Column) -> Column:
        powers = F.pow("share", a)
        total = F.sum(powers)
        return (F.log(total) - F.sum(powers * a * F.log("share")) / total) / most

    def worst_repeat(a: Column) -> Column:
        return F.max(F.pow("share", a - 1)) / F.sum(F.pow("share", a))

    if sources < 2:
        return 1.0
    by_entropy = _largest_exponent(shares, entropy_part, lambda v: v >= entropy)
    # Repeats fall as the exponent rises: keep the smallest one within the limit.
    too_often = _largest_exponent(shares, worst_repeat, lambda v: v > repeats)
    row = shares.agg(worst_repeat(F.lit(by_entropy))).first()
    return by_entropy if row[0] <= repeats else min(1.0, too_often + _GRID ** -_PASSES)


def source_weights(sizes: DataFrame, entropy: float = TARGET_ENTROPY, repeats: float = MOST_REPEATS) -> DataFrame:
    """Per source with tokens: tokens, share, weight and passes (how often the
    mix goes over it), from rows (source, tokens)."""
    sums = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "source-tokens")
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    shares = sums.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    exponent = fit_exponent(shares, entropy, repeats)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    return (shares.withColumn("weight", F.pow("share", F.lit(exponent)) / norm)
            .withColumn("passes", F.col("weight") / F.col("share")))


def _block(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit("block")), F.lit(BLOCKS))


def _turn(doc_id: str) -> Column:
    """Order of documents inside a block of the last, partial pass."""
    return F.xxhash64(F.col(doc_id), F.lit("turn"))


def block_plan(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """What the mix takes of each block: ``whole`` passes over all of it, and of
    the partial pass the documents whose turn is at most ``last_turn``."""
    budget = F.round((F.col("passes") - F.floor("passes")) * F.col("source_tokens"), 6)
    blocks = (sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
              .join(weights.select("source", F.col("tokens").alias("source_tokens"), "passes"), "source", "left"))
    order = Window.partitionBy("source").orderBy(F.xxhash64("source", "block"), "block")
    blocks = (blocks.withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
              .withColumn("left", F.coalesce(budget, F.lit(0.0)) - F.col("before"))
              .withColumn("whole", F.coalesce(F.floor("passes"), F.lit(1))))
    cut = blocks.filter("left > 0 and left < tokens").select("source", "block", "left")
    inside = Window.partitionBy("source", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    reach = (sizes.join(cut, ["source", "block"]).withColumn("sum", F.sum("tokens").over(inside))
             .filter(F.col("sum") <= F.col("left")).groupBy("source", "block").agg(F.max("turn").alias("reach")))
    all_turns = F.when((F.col("left") > 0) & (F.col("left") >= F.col("tokens")), F.lit(2**63 - 1))
    return (blocks.join(reach, ["source", "block"], "left")
            .select("source", "block", "whole", F.coalesce(all_turns, "reach").alias("last_turn")))


def mix(docs: DataFrame, entropy: float = TARGET_ENTROPY, repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` in the mix, each row as often as it is drawn, with the columns
    ``mix_pass`` (0 for the first time) and ``mix_order``: sorting by both gives
    every pass as one random permutation of the blocks of all sources."""
    docs, restored = set_aside(docs.drop("mix_pass", "mix_order"), "doc_id", "text", "source")
    source = F.coalesce(F.col("source").cast("string"), F.lit("\x00 no source"))
    sizes = stored(docs.select(source.alias("source"), word_count(F.col("text")).alias("tokens"),
                               _block("doc_id").alias("block"), _turn("doc_id").alias("turn")), "mix-sizes")
    plan = stored(block_plan(sizes, source_weights(sizes, entropy, repeats)), "mix-plan").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "whole", "last_turn")
    times = F.col("whole") + F.when(_turn("doc_id") <= F.col("last_turn"), 1).otherwise(0)
    drawn = docs.join(plan, (source == F.col("_source")) & (_block("doc_id") == F.col("_block")))
    drawn = (drawn.withColumn("_times", times).filter("_times > 0")
             .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), (F.col("_times") - 1).cast("int"))))
             .withColumn("mix_order", F.xxhash64("_source", "_block", "mix_pass")))
    return restored(drawn, "mix_pass", "mix_order")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: doc_id, source, n_words, mix_pass, mix_order."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "source", word_count(F.col("text")).alias("n_words"), "mix_pass", "mix_order")
