"""Exact medians against NumPy, approximate medians within their rank bound,
and the digest split against a brute-force sort."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.operators.quantiles import EmptyFeatureError, approx_medians, exact_medians
from panelwright.operators.split import (
    assign_split,
    digest_positions,
    smallest_digests,
    split_digest,
    validation_size,
)


def test_even_count_median_is_mean_of_middle_two(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)],
                               "x double")
    assert exact_medians(df, ["x"]) == {"x": (2.5, 4)}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_medians_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    n = 2001 + seed
    a = rng.normal(size=n) * 1e3
    b = rng.integers(0, 5, size=n).astype(float)       # heavy ties
    c = np.where(rng.random(n) < 0.3, np.nan, rng.lognormal(size=n))
    c[:3] = [np.inf, -np.inf, 1e300]
    rows = [(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    got = exact_medians(df, ["a", "b", "c"], buckets=16)
    for name, col in (("a", a), ("b", b), ("c", c)):
        vals = np.sort(col[~np.isnan(col)])
        k = len(vals)
        lo, hi = vals[(k - 1) // 2], vals[k // 2]
        want = lo if lo == hi else (lo + hi) / 2
        assert got[name] == (want, k)


def test_median_of_empty_feature_fails(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    with pytest.raises(EmptyFeatureError):
        exact_medians(df, ["x"])


def test_approx_median_within_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    m, n = approx_medians(df, ["x"], rank_error=0.01)["x"]
    assert n == 5000
    assert (vals <= m).mean() >= 0.49 and (vals >= m).mean() >= 0.49


@pytest.mark.parametrize("n,k", [(10, 2), (11, 3), (15, 3), (0, 0), (1, 1)])
def test_validation_size_is_exact_ceiling(n, k):
    assert validation_size(n) == k


def _brute_force(keys, seed=42):
    digests = sorted(hashlib.md5(f"{seed}|{f}|{y}|{m}".encode()).hexdigest() for f, y, m in keys)
    return digests


@pytest.mark.parametrize("n", [1, 10, 11, 257, 3000])
def test_split_takes_smallest_digests(spark, n):
    keys = [(f"{i % 97:05d}", 2000 + i // 97, 1 + i % 12) for i in range(n)]
    keys = sorted(set(keys))
    df = spark.createDataFrame(keys, "fips string, year int, month int").repartition(5)
    out, total, k = assign_split(df, ["fips", "year", "month"])
    assert total == len(keys) and k == math.ceil(len(keys) / 5)
    chosen = sorted(r.digest for r in out.where(F.col("split") == "validation").collect())
    assert chosen == _brute_force(keys)[:k]


def test_digest_text_has_no_padding(spark):
    df = spark.createDataFrame([("01001", 2003, 7)], "fips string, year int, month int")
    got = df.select(split_digest(42, ["fips", "year", "month"]).alias("d")).first().d
    assert got == hashlib.md5(b"42|01001|2003|7").hexdigest()


def test_split_independent_of_partitioning(spark):
    keys = [(f"{i:05d}", 2001, 1) for i in range(500)]
    a = spark.createDataFrame(keys, "fips string, year int, month int")
    got = []
    for parts in (1, 3, 11):
        out, _, _ = assign_split(a.repartition(parts), ["fips", "year", "month"])
        got.append(sorted(r.fips for r in out.where("split = 'validation'").collect()))
    assert got[0] == got[1] == got[2]


def test_smallest_digests_prefix_cut(spark):
    df = spark.createDataFrame([(f"{i:032x}",) for i in range(40)], "d string")
    cut = smallest_digests(df, "d", 7)
    assert df.where(cut.selects(F.col("d"))).count() == 7


def test_digest_positions_are_global_ranks(spark):
    keys = [(hashlib.md5(str(i).encode()).hexdigest(),) for i in range(700)]
    df = spark.createDataFrame(keys, "digest string").repartition(4)
    got = {r.digest: r.position for r in digest_positions(df).collect()}
    for pos, d in enumerate(sorted(k for (k,) in keys)):
        assert got[d] == pos
