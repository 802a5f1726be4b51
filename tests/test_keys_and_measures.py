"""County keys, missing values, event totals and measure alignment on small
frames built here, including odd rows (NULL parts, over-wide parts, NaN
readings, re-sent copies, keys missing from the base table)."""

import math

from panelwright.functions.keys import county_code_from_parts, county_key_status, county_text
from panelwright.functions.nulls import nan_to_null
from panelwright.operators.attributes import county_attributes, duplicate_county_rows
from panelwright.operators.measures import align_measures, clean_measures
from panelwright.sources.schemas import EVENT_COLUMNS, measure_schema


def test_padded_key_and_status(spark):
    df = spark.createDataFrame(
        [(1, 1), (48, 453), (6, None), (1, 1234), (-1, 5), (100, 1), (0, 0)],
        "s int, c int")
    rows = df.select(
        county_key_status("s", "c").alias("status"),
        county_text(county_code_from_parts("s", "c")).alias("fips"),
    ).collect()
    assert [(r.status, r.fips) for r in rows] == [
        ("ok", "01001"), ("ok", "48453"), ("missing", None), ("too_wide", None),
        ("too_wide", None), ("too_wide", None), ("ok", "00000")]


def test_county_text_never_truncates(spark):
    got = spark.createDataFrame([(1001,), (123456,)], "f int").select(
        county_text("f").alias("t")).collect()
    assert [r.t for r in got] == ["01001", "123456"]


def test_nan_to_null(spark):
    got = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double").select(
        nan_to_null("v").alias("v")).collect()
    assert [r.v for r in got] == [1.0, None, None]


def _hazards(spark, rows):
    cols = ["STCOFIPS int"] + [f"{c} double" for c in EVENT_COLUMNS] + [
        "DRGT_AFREQ double", "RFLD_RISKS double"]
    return spark.createDataFrame(rows, ", ".join(cols))


def _hazard_row(fips, events, drought=None, flood=None):
    ev = list(events) + [None] * (len(EVENT_COLUMNS) - len(events))
    return (fips, *ev, drought, flood)


def test_event_totals_and_duplicates(spark):
    rows = [
        _hazard_row(1001, [1.5, None, 2.25], 0.5, 10.0),
        _hazard_row(1003, [0.5, 0.5, None], float("nan"), None),
        _hazard_row(1005, [], None, 3.0),
        _hazard_row(1007, [-3.9], 1.0, 1.0),
        _hazard_row(1009, [float("nan"), 2.0], 1.0, 1.0),
        _hazard_row(1011, [1.0], 1.0, 1.0),
        _hazard_row(1011, [2.0], 2.0, 2.0),
    ]
    got = {r.fips: r for r in county_attributes(_hazards(spark, rows)).collect()}
    assert got[1001].total_events == 3 and got[1001].drought_severity == 0.5
    assert got[1003].total_events == 1 and got[1003].drought_severity is None
    assert got[1005].total_events == 0
    assert got[1007].total_events == -3
    assert got[1009].total_events == 2
    assert got[1011].rows == 2 and got[1011].total_events is None
    assert got[1011].drought_severity is None and got[1011].flood_risk_score is None


def test_duplicate_county_rows(spark):
    hz = _hazards(spark, [_hazard_row(1001, []), _hazard_row(1001, []), _hazard_row(2, [])])
    home = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (None, 1), (2, 3)],
                                 "StateCodeFIPS int, MunicipalCodeFIPS int")
    got = sorted(tuple(r) for r in duplicate_county_rows(hz, home).collect())
    assert got == [("county_hazards", "01001", 2), ("home_values", "01001", 2)]


def _measure(spark, name_col, rows):
    return spark.createDataFrame(rows, measure_schema(name_col))


def test_align_measures_base_decides_rows(spark):
    avg = _measure(spark, "avg_temp_f", [
        (1001, "2000-01-01", 2000, 1, 50.0),
        (1001, "2000-01-01", 2000, 1, 50.0),     # re-sent copy
        (1001, "2000-02-01", 2000, 2, float("nan")),
        (1003, "2000-01-01", 2000, 1, None),
    ])
    mx = _measure(spark, "max_temp_f", [
        (1001, "2000-01-01", 2000, 1, 60.0),
        (9999, "2000-01-01", 2000, 1, 1.0),      # key only in a later table
    ])
    mn = _measure(spark, "min_temp_f", [(1001, "2000-02-01", 2000, 2, 40.0)])
    pr = _measure(spark, "precip_inches", [(1003, "2000-01-01", 2000, 1, float("nan"))])
    out = align_measures({"avg_temperature": avg, "max_temperature": mx,
                          "min_temperature": mn, "precipitation": pr})
    got = {(r.fips, r.year, r.month): r for r in out.collect()}
    assert set(got) == {(1001, 2000, 1), (1001, 2000, 2), (1003, 2000, 1)}
    assert got[(1001, 2000, 1)].max_temp_f == 60.0
    assert got[(1001, 2000, 2)].avg_temp_f is None
    assert got[(1001, 2000, 2)].min_temp_f == 40.0
    assert got[(1003, 2000, 1)].precip_inches is None


def test_clean_measures_counts_repeats(spark):
    avg = _measure(spark, "avg_temp_f", [
        (1001, "2000-01-01", 2000, 1, 50.0), (1001, "2000-01-01", 2000, 1, 50.0),
        (1001, "2000-01-01", 2000, 1, 50.0), (1002, "2000-01-01", 2000, 1, float("nan"))])
    got = {(r.fips): r for r in clean_measures({"avg_temperature": avg}).collect()}
    assert got[1001].repeats == 3 and got[1001].value == 50.0
    assert got[1002].repeats == 1 and got[1002].value is None
    assert got[1001].measure == "avg_temp_f" and got[1001].date == "2000-01-01"
    assert not math.isnan(got[1001].value)
