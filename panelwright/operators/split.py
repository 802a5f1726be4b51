"""Reproducible train/validation split by key digest.

A row's digest is the lower-case hex MD5 of ``'<seed>|<fips>|<year>|<month>'``.
The validation set is the ``ceil(fraction * n)`` rows with the smallest digests,
so it depends only on the keys, never on row order or partitioning.

Finding the cut needs no global sort. Digests are uniform, so histograms over
successive 4-hex-digit chunks of the digest narrow the cut to one prefix: each
pass counts only the rows under the current prefix (at most 65,536 groups reach
the driver) and a pass or two suffices at any realistic size. Validation
positions (rank by digest) come from per-bucket offsets plus a window inside
each digest-prefix bucket, the prefix sized so a bucket stays bounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.broadcast import checked_broadcast

CHUNK = 4
DIGEST_HEX = 32
BUCKET_CHARS = 4


def split_digest(seed: int, keys: list[str]) -> Column:
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def validation_size(n: int, fraction: float | Fraction = Fraction(1, 5)) -> int:
    """ceil(fraction * n), computed exactly."""
    frac = Fraction(fraction).limit_denominator(10**9)
    return -((-frac.numerator * n) // frac.denominator)


@dataclass
class DigestCut:
    """Rows whose digest is among the ``k`` smallest satisfy
    ``substring(digest, 1, len(prefix)) <= prefix``."""

    k: int
    prefix: str

    def selects(self, digest: Column) -> Column:
        if self.k == 0:
            return F.lit(False)
        return F.substring(digest, 1, len(self.prefix)) <= F.lit(self.prefix)


def smallest_digests(df: DataFrame, digest_col: str, k: int) -> DigestCut:
    """The cut selecting the ``k`` rows with the smallest digests (digests unique)."""
    if k <= 0:
        return DigestCut(0, "")
    prefix, rank = "", k
    while len(prefix) < DIGEST_HEX:
        under = df.where(F.startswith(F.col(digest_col), F.lit(prefix))) if prefix else df
        chunk = F.substring(F.col(digest_col), len(prefix) + 1, CHUNK)
        hist = sorted(
            (r["chunk"], r["n"])
            for r in under.groupBy(chunk.alias("chunk")).agg(F.count(F.lit(1)).alias("n")).collect()
        )
        seen = 0
        for value, n in hist:
            if rank <= seen + n:
                prefix += value
                rank -= seen
                if rank == n:
                    return DigestCut(k, prefix)
                break
            seen += n
        else:
            raise ValueError(f"fewer than {k} rows to choose from")
    raise ValueError("split keys are not unique: equal digests")


def split_cut(df: DataFrame, keys: list[str], seed: int = 42,
              fraction: float | Fraction = Fraction(1, 5)) -> tuple[DigestCut, int]:
    """The cut between validation and training rows, and the row count. ``df``
    should be persisted or re-read from storage: a few passes go over it."""
    digests = df.select(split_digest(seed, keys).alias("digest"))
    n = digests.count()
    return smallest_digests(digests, "digest", validation_size(n, fraction)), n


def with_split(df: DataFrame, keys: list[str], seed: int, cut: DigestCut) -> DataFrame:
    """``df`` with ``digest`` and ``split`` columns: a projection, no join."""
    split = F.when(cut.selects(F.col("digest")), F.lit("validation")).otherwise(F.lit("train"))
    return df.withColumn("digest", split_digest(seed, keys)).withColumn("split", split)


def assign_split(df: DataFrame, keys: list[str], seed: int = 42,
                 fraction: float | Fraction = Fraction(1, 5)) -> tuple[DataFrame, int, int]:
    """``df`` with ``digest`` and ``split`` ('train' / 'validation') columns,
    plus the row count and validation count. ``df`` should be persisted or
    re-read from storage: the cut is found by a few passes over it."""
    cut, n = split_cut(df, keys, seed, fraction)
    return with_split(df, keys, seed, cut), n, cut.k


def group_split(df: DataFrame, keys: list[str], seed: int = 42,
                fraction: float | Fraction = Fraction(1, 5)) -> Column:
    """'train' or 'validation' for whole groups of rows: those groups are held out whose
    ``keys`` have the smallest digests. The column needs no join."""
    cut, _ = split_cut(df.select(*keys).distinct(), keys, seed, fraction)
    return F.when(cut.selects(split_digest(seed, keys)), F.lit("validation")).otherwise(F.lit("train"))


def time_split(df: DataFrame, period: Column, fraction: float | Fraction = Fraction(1, 5)) -> Column:
    """'train' or 'validation' by time: the latest ``fraction`` of the distinct values of
    ``period`` is held out. There are only as many of them as months in the record."""
    periods = sorted(r[0] for r in df.select(period).distinct().collect())
    held_out = validation_size(len(periods), fraction)
    if not held_out:
        return F.lit("train")
    return F.when(period >= periods[-held_out], F.lit("validation")).otherwise(F.lit("train"))


def digest_positions(rows: DataFrame, digest_col: str = "digest",
                     bucket_rows: int = 1 << 20) -> DataFrame:
    """``rows`` with ``position``: the 0-based rank of its digest among ``rows``.

    Rows are bucketed by a digest prefix long enough that a bucket holds about
    ``bucket_rows`` rows at most (digests are uniform). Each bucket's offset is
    a running count over the bucket histogram (one small window, one row per
    bucket), joined back to the rows; ranks inside a bucket come from a window
    partitioned on the bucket. No step gathers the rows in one task or on the
    driver.
    """
    n = rows.count()
    chars = max(BUCKET_CHARS, math.ceil(math.log(max(2, n / bucket_rows), 16)))
    keyed = rows.withColumn("_bucket", F.substring(F.col(digest_col), 1, chars))
    hist = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0))
                          .cast("bigint").alias("_offset"))
    offsets = checked_broadcast(offsets, 16 + 2 * chars)
    w = Window.partitionBy("_bucket").orderBy(digest_col)
    return (keyed.join(offsets, "_bucket")
            .withColumn("position", F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_bucket", "_offset"))
