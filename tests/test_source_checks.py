"""Source checks on small folders the tests write: a missing required column
fails the load, and the hazard list is compared with the event columns. The
tables are made up for the tests."""

import os

import pytest

from panelwright.operators.profile import hazard_prefix_check
from panelwright.plans import panel_jobs
from panelwright.sources.readers import MissingColumnsError
from panelwright.sources.schemas import HAZARD_INFO_SCHEMA, source_schemas


def _write_empty_sources(spark, folder, drop: dict[str, str] | None = None):
    for name, schema in source_schemas().items():
        df = spark.createDataFrame([], schema)
        if drop and name in drop:
            df = df.drop(drop[name])
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_load_sources_fails_on_missing_required_column(spark, scratch):
    _write_empty_sources(spark, scratch, drop={"precipitation": "precip_inches"})
    with pytest.raises(MissingColumnsError):
        panel_jobs.load_sources(spark, scratch)
    report = {r.source: r for r in
              panel_jobs.load_sources(spark, scratch, strict=False).collect()}
    assert report["precipitation"].missing_required == 1
    assert report["precipitation"].columns == 4
    assert report["avg_temperature"].missing_required == 0


def test_hazard_prefix_check_reports_both_sides(spark):
    rows = [
        (3, " Drought ", "drgt ", None, None, None, None, None, None, None, None, None, None),
        (1, "Dry spell", "DRGT", None, None, None, None, None, None, None, None, None, None),
        (2, "Meteor", "MTOR", None, None, None, None, None, None, None, None, None, None),
    ]
    info = spark.createDataFrame(rows, HAZARD_INFO_SCHEMA)
    columns = ["STCOFIPS", "DRGT_EVNTS", "HAIL_EVNTS", "HAIL_AFREQ", "drgt_evnts"]
    got = {r.prefix: r for r in hazard_prefix_check(spark, info, columns).collect()}
    assert set(got) == {"DRGT", "MTOR", "HAIL"}
    assert got["DRGT"].hazard == "Dry spell" and got["DRGT"].in_info and got["DRGT"].has_events_column
    assert got["MTOR"].in_info and not got["MTOR"].has_events_column
    assert got["HAIL"].hazard is None and not got["HAIL"].in_info and got["HAIL"].has_events_column
