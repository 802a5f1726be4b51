"""Month-over-month change of the wide home-value table, on frames built here."""

import pytest

from panelwright.functions.periods import month_columns
from panelwright.operators.prices import (
    padded_county_key,
    price_change_long,
    price_levels_long,
    rejected_home_values,
)

MONTHS = ["value_2000_01_31", "value_2000_02_29", "value_2000_03_31",
          "value_2000_04_30", "value_2000_05_31", "value_2000_06_30"]


def _home(spark, rows, months=MONTHS):
    schema = ", ".join(["RegionID long", "StateCodeFIPS int", "MunicipalCodeFIPS int"]
                       + [f"{m} double" for m in months])
    return spark.createDataFrame(rows, schema)


def _changes(df):
    return {(r.fips, r.year, r.month): r.price_change for r in df.collect()}


def test_adjacent_month_change(spark):
    home = _home(spark, [(1, 1, 1, 200.0, 250.0, 125.0, None, 100.0, 100.0)])
    got = _changes(price_change_long(home))
    assert got == {("01001", 2000, 2): 25.0, ("01001", 2000, 3): -50.0,
                   ("01001", 2000, 4): None, ("01001", 2000, 5): None,
                   ("01001", 2000, 6): 0.0}


def test_zero_base_gives_null(spark):
    home = _home(spark, [(1, 1, 1, 0.0, 50.0, 50.0, 50.0, 50.0, 50.0)])
    assert _changes(price_change_long(home))[("01001", 2000, 2)] is None


def test_column_order_does_not_matter(spark):
    shuffled = list(reversed(MONTHS))
    row = (1, 1, 1, 100.0, 100.0, 100.0, 100.0, 110.0, 100.0)
    reordered = (1, 1, 1, *reversed(row[3:]))
    a = _changes(price_change_long(_home(spark, [row])))
    b = _changes(price_change_long(_home(spark, [reordered], shuffled)))
    assert a == b


def test_rejected_keys(spark):
    home = _home(spark, [
        (1, 1, 1, *[1.0] * 6),
        (2, 1, 1, *[2.0] * 6),           # shares the key of row 1
        (3, None, 1, *[1.0] * 6),
        (4, 1, 1234, *[1.0] * 6),
        (5, 2, 2, *[1.0] * 6),
    ])
    assert {r.fips for r in price_change_long(home).collect()} == {"02002"}
    rejected = {r.row_id: r.reason for r in rejected_home_values(home).collect()}
    assert rejected == {1: "duplicate_key", 2: "duplicate_key", 3: "missing", 4: "too_wide"}
    keys = {r.RegionID: (r.fips, r.status) for r in padded_county_key(home).collect()}
    assert keys[4] == (None, "too_wide") and keys[1] == ("01001", "ok")


def test_levels_long_keeps_nulls_and_zero(spark):
    home = _home(spark, [(1, 1, 1, 0.0, None, 3.0, 4.0, 5.0, 6.0)])
    got = {(r.year, r.month): r.price_level for r in price_levels_long(home).collect()}
    assert len(got) == 6 and got[(2000, 1)] == 0.0 and got[(2000, 2)] is None


def test_month_columns_parse_names():
    cols = month_columns(["RegionID", "value_2001_02_28", "value_2000_12_31", "value_x"])
    assert sorted((c.year, c.month) for c in cols.values()) == [(2000, 12), (2001, 2)]


@pytest.mark.parametrize("n_rows", [1, 5])
def test_levels_for_several_counties(spark, n_rows):
    rows = [(i, 1, i, *[float(i + 1)] * 6) for i in range(n_rows)]
    assert price_levels_long(_home(spark, rows)).count() == 6 * n_rows
