"""Fixed-effect slopes against dense least squares, and county trends against SQL."""

import os

import numpy as np
import pytest

from duck import assert_same_rows, run_sql
from panelwright.operators.fixed_effects import fixed_effect_slopes
from panelwright.plans import effect_jobs, effect_sql

FEATURES = ["a", "b", "c"]


def dense(rows, collinear=()):
    """Slopes and standard errors with a column for every unit and period."""
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    constants = np.array([[r[0] == u for u in units] + [r[1] == p for p in periods] for r in rows], float)
    x, y = np.array([r[2:5] for r in rows]), np.array([r[5] for r in rows])
    full = np.hstack([x, constants])
    fit, _, rank, _ = np.linalg.lstsq(full, y, rcond=1e-10)
    error = ((y - full @ fit) ** 2).sum() / (len(rows) - rank) if len(rows) > rank else None
    spread = np.linalg.pinv(full.T @ full, rcond=1e-12, hermitian=True)
    return {f: (None, None) if f in collinear else (fit[k], None if error is None else np.sqrt(error * spread[k, k]))
            for k, f in enumerate(FEATURES)}


def check(spark, rows, want):
    odd = [("u", 1, None, 1.0, 1.0, 1.0), ("u", 1, 1.0, float("nan"), 1.0, 1.0), ("v", 2, 1.0, 1.0, 1.0, float("inf"))]
    df = spark.createDataFrame(rows + odd, "unit string, period int, a double, b double, c double, y double").repartition(3)
    got = {r.feature: r for r in fixed_effect_slopes(df, "unit", "period", FEATURES, "y").collect()}
    assert list(got) == FEATURES and {r.rows for r in got.values()} == {len(rows)}
    for f, (slope, error) in want.items():
        for value, expected in ((got[f].coefficient, slope), (got[f].std_error, error)):
            assert (value is None) == (expected is None), (f, value, expected)
            assert value is None or np.isclose(value, expected, rtol=1e-7)


def made_up(rng, units=30, periods=25, gaps=0.3):
    return [(f"u{u}", p, *(60 + 10 * rng.normal(size=3)).tolist(), float(5 * u + p + rng.normal()))
            for u in range(units) for p in range(periods) if rng.random() > gaps]


def test_slopes_equal_dense_solution(spark):
    rng = np.random.default_rng(0)
    rows = made_up(rng)
    want = dense(rows)
    check(spark, rows, want)
    moved = [(*r[:5], 2 * r[5] + 7 * (r[0] == "u3") - 4 * (r[1] == 5)) for r in rows]
    check(spark, moved, {f: (2 * s, 2 * e) for f, (s, e) in want.items()})


def test_slopes_that_the_rows_do_not_determine(spark):
    rng = np.random.default_rng(1)
    rows = made_up(rng)
    check(spark, [(*r[:3], 2 * r[2] + 5, *r[4:]) for r in rows], dense([(*r[:3], 2 * r[2] + 5, *r[4:]) for r in rows], ("a", "b")))
    lasting = [(*r[:4], 50.1 + int(r[0][1:]) / 7, r[5]) for r in rows]
    check(spark, lasting, dense(lasting, ("c",)))


def test_slopes_of_groups_that_share_no_period(spark):
    rng = np.random.default_rng(2)
    rows = [r for r in made_up(rng) if (int(r[0][1:]) < 12) == (r[1] < 10)]
    check(spark, rows, dense(rows))


def test_slopes_of_few_rows(spark):
    check(spark, [], {f: (None, None) for f in FEATURES})
    check(spark, [("x", 1, 1.0, 2.0, 3.0, 4.0)], {f: (None, None) for f in FEATURES})
    exact = [("x", p, float(p == 1), float(p == 2), float(p == 3), float(p)) for p in range(4)]
    exact += [("y", p, 0.0, 0.0, 0.0, 0.0) for p in range(4)]
    check(spark, exact, {f: (s, None) for f, (s, _) in dense(exact).items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_warming_and_growth_match_reference_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    assert_same_rows(effect_jobs.county_warming_and_growth(spark, source),
                     run_sql(source, effect_sql.COUNTY_WARMING_AND_GROWTH_SQL), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["growth_by_hazard_rating", "record_month_price_response"])
def test_growth_against_the_market_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    got = getattr(effect_jobs, name)(spark, source).toPandas()
    assert len(got) == 52 if name.startswith("record") else len(got) > 0
    assert_same_rows(got, run_sql(source, getattr(effect_sql, f"{name.upper()}_SQL")), rel=1e-7)
