"""Medians of feature columns.

Exact medians use distributed selection instead of Spark's exact ``median``
aggregate, whose buffer holds every distinct value of a column in one task.
Each pass histograms the values still in play into a fixed number of
value-range buckets (one aggregation, partial before the shuffle), brings the
small histogram to the driver, and keeps only the bucket holding the wanted
rank. A bucket's range is narrowed to the actual least and greatest value it
holds, so every pass strictly shrinks the candidate set and a few passes isolate
the value. Only ``buckets`` rows per target ever reach the driver.

The approximate variant is one ``percentile_approx`` pass with a stated rank
error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from panelwright.functions.nulls import nan_to_null

DEFAULT_BUCKETS = 4096
_INF = float("inf")


class EmptyFeatureError(ValueError):
    """A feature has no non-missing value to take a median of."""


def stack_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature INT, value DOUBLE) for every non-missing value of ``columns``;
    ``feature`` is the column's position in ``columns``."""
    packed = F.array(*[
        F.struct(F.lit(i).alias("feature"), nan_to_null(c).alias("value"))
        for i, c in enumerate(columns)
    ])
    return (df.select(F.inline(packed))
            .where(F.col("value").isNotNull()))


@dataclass
class _Target:
    feature: int
    rank: int            # 0-based rank among values in [lo, hi]
    lo: float
    hi: float


def _summaries(stacked: DataFrame) -> dict[int, dict]:
    finite = ~F.col("value").isin(_INF, -_INF)
    rows = stacked.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") == F.lit(-_INF)).alias("neg_inf"),
        F.count_if(F.col("value") == F.lit(_INF)).alias("pos_inf"),
        F.min(F.when(finite, F.col("value"))).alias("lo"),
        F.max(F.when(finite, F.col("value"))).alias("hi"),
    ).collect()
    return {r["feature"]: r.asDict() for r in rows}


def _targets_frame(spark: SparkSession, active: dict[int, _Target]) -> DataFrame:
    schema = StructType([
        StructField("target", IntegerType(), False),
        StructField("feature", IntegerType(), False),
        StructField("lo", DoubleType(), False),
        StructField("hi", DoubleType(), False),
    ])
    rows = [(tid, t.feature, t.lo, t.hi) for tid, t in active.items()]
    return spark.createDataFrame(rows, schema)


def order_statistics(stacked: DataFrame, wanted: dict[int, list[int]],
                     buckets: int = DEFAULT_BUCKETS,
                     summary: dict[int, dict] | None = None) -> dict[tuple[int, int], float]:
    """Exact k-th smallest values: ``wanted`` maps a feature to 0-based ranks;
    the result maps (feature, rank) to the value."""
    spark = stacked.sparkSession
    summary = summary if summary is not None else _summaries(stacked)
    result: dict[tuple[int, int], float] = {}
    active: dict[int, _Target] = {}
    keys: dict[int, tuple[int, int]] = {}
    for feature, ranks in wanted.items():
        s = summary.get(feature)
        for k in sorted(set(ranks)):
            if s is None or not 0 <= k < s["n"]:
                raise EmptyFeatureError(f"feature {feature} has no value of rank {k}")
            if k < s["neg_inf"]:
                result[(feature, k)] = -_INF
            elif k >= s["n"] - s["pos_inf"]:
                result[(feature, k)] = _INF
            elif s["lo"] == s["hi"]:
                result[(feature, k)] = s["lo"]
            else:
                tid = len(keys)
                keys[tid] = (feature, k)
                active[tid] = _Target(feature, k - s["neg_inf"], s["lo"], s["hi"])

    while active:
        targets = F.broadcast(_targets_frame(spark, active))
        half_width = F.col("hi") * 0.5 - F.col("lo") * 0.5
        offset = F.col("value") * 0.5 - F.col("lo") * 0.5
        raw = F.floor(offset * (F.lit(float(buckets)) / half_width))
        bucket = F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")
        hist = (stacked.join(targets, "feature")
                .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
                .groupBy("target", bucket.alias("bucket"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                     F.max("value").alias("hi"))
                .collect())
        by_target: dict[int, list] = {}
        for r in hist:
            by_target.setdefault(r["target"], []).append(r)
        for tid in list(active):
            t = active[tid]
            seen = 0
            for r in sorted(by_target.get(tid, []), key=lambda r: r["bucket"]):
                if t.rank < seen + r["n"]:
                    t.rank -= seen
                    t.lo, t.hi = r["lo"], r["hi"]
                    break
                seen += r["n"]
            else:
                raise RuntimeError("rank not found while narrowing the value range")
            if t.lo == t.hi:
                result[keys[tid]] = t.lo
                del active[tid]
    return result


def exact_medians(df: DataFrame, columns: list[str],
                  buckets: int = DEFAULT_BUCKETS) -> dict[str, tuple[float, int]]:
    """Exact median and non-missing count per column (NaN counts as missing).

    The median of an even count is the mean of the two middle values
    (1, 2, 3, 10 gives 2.5). Raises when a column has no value.
    """
    stacked = stack_values(df, columns)
    summary = _summaries(stacked)
    counts = {f: s["n"] for f, s in summary.items()}
    wanted = {}
    for i, c in enumerate(columns):
        n = counts.get(i, 0)
        if n == 0:
            raise EmptyFeatureError(f"{c} has no non-missing value")
        wanted[i] = [(n - 1) // 2, n // 2]
    stats = order_statistics(stacked, wanted, buckets, summary)
    out = {}
    for i, c in enumerate(columns):
        n = counts[i]
        a, b = stats[(i, (n - 1) // 2)], stats[(i, n // 2)]
        out[c] = (a if a == b else (a + b) / 2, n)
    return out


def approx_medians(df: DataFrame, columns: list[str],
                   rank_error: float = 0.01) -> dict[str, tuple[float, int]]:
    """Approximate median and exact non-missing count per column, in one pass.

    The returned value's rank is within ``rank_error * count`` of the middle
    rank; ``percentile_approx`` is asked for a ten times tighter bound.
    """
    accuracy = max(1, math.ceil(10.0 / rank_error))
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs.append(F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}"))
        aggs.append(F.count(v).alias(f"n_{c}"))
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        if row[f"n_{c}"] == 0:
            raise EmptyFeatureError(f"{c} has no non-missing value")
        out[c] = (float(row[f"m_{c}"]), int(row[f"n_{c}"]))
    return out
