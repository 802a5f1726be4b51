"""Panel jobs on the smallest tables and the odd copy against reference SQL,
plus storage round trips."""

import os

import pytest

from duck import assert_same_rows, run_sql
from panelwright.config import job_folder
from panelwright.plans import model_sql, panel_jobs, panel_sql
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import source_schemas

CASES = [
    ("build_panel", panel_sql.BUILD_PANEL_SQL),
    ("temperature_price_slice", panel_sql.TEMPERATURE_PRICE_SLICE_SQL),
    ("climate_panel", panel_sql.CLIMATE_PANEL_SQL),
    ("attach_attributes", panel_sql.ATTACH_ATTRIBUTES_SQL),
    ("county_attributes", panel_sql.COUNTY_ATTRIBUTES_SQL),
    ("price_change", panel_sql.PRICE_CHANGE_SQL),
    ("price_levels_long", panel_sql.PRICE_LEVELS_LONG_SQL),
    ("padded_county_key", panel_sql.PADDED_COUNTY_KEY_SQL),
    ("clean_measures", panel_sql.CLEAN_MEASURES_SQL),
    ("duplicate_county_rows", panel_sql.DUPLICATE_COUNTY_ROWS_SQL),
    ("panel_null_profile", panel_sql.PANEL_NULL_PROFILE_SQL),
    ("row_counts", panel_sql.ROW_COUNTS_SQL),
    ("source_match_report", panel_sql.SOURCE_MATCH_REPORT_SQL),
    ("hazard_prefix_check", panel_sql.HAZARD_PREFIX_CHECK_SQL),
    ("load_sources", panel_sql.LOAD_SOURCES_SQL),
    ("panel_preview", panel_sql.PANEL_PREVIEW_SQL),
    ("labelled_panel", panel_sql.LABELLED_PANEL_SQL),
    ("panel_round_trip", panel_sql.BUILD_PANEL_SQL),
    ("panel_csv_export", panel_sql.BUILD_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_panel_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    src = os.path.join(data_dir, folder)
    assert_same_rows(getattr(panel_jobs, name)(spark, src), run_sql(src, sql))


MODEL_CASES = [
    ("train_validation_split", model_sql.TRAIN_VALIDATION_SPLIT_SQL),
    ("validation_batches", model_sql.VALIDATION_BATCHES_SQL),
    ("feature_medians", model_sql.FEATURE_MEDIANS_SQL),
    ("impute_features", model_sql.IMPUTE_FEATURES_SQL),
    ("label_range", model_sql.LABEL_RANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_preparation_matches_reference_sql(spark, data_dir, folder, name, sql):
    from panelwright.plans import model_jobs

    src = os.path.join(data_dir, folder)
    assert_same_rows(getattr(model_jobs, name)(spark, src), run_sql(src, sql))


def test_declared_schemas_match_delivered_files(spark, data_dir):
    src = Sources(spark, os.path.join(data_dir, "sf0.001"))
    for name, schema in source_schemas().items():
        delivered = spark.read.parquet(src.path(name)).schema
        assert [(f.name, f.dataType) for f in delivered] == \
            [(f.name, f.dataType) for f in schema], name


def test_load_sources_report(spark, data_dir):
    rows = {r.source: r for r in
            panel_jobs.load_sources(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert len(rows) == 8
    assert rows["county_hazards"].columns == 507 and rows["home_values"].columns == 319
    assert all(r.missing_required == 0 for r in rows.values())


def test_temperature_anomaly_against_pandas(spark, data_dir):
    import math

    from panelwright.plans import panel_jobs as jobs

    src = os.path.join(data_dir, "odd")
    got = jobs.temperature_anomaly(spark, src).toPandas()
    raw = run_sql(src, "SELECT DISTINCT fips, year, month, CASE WHEN isnan(avg_temp_f) "
                       "THEN NULL ELSE avg_temp_f END AS v FROM avg_temperature")
    raw["normal"] = raw.groupby(["fips", "month"])["v"].transform("mean")
    raw["fips"] = raw["fips"].map(lambda f: f"{int(f):05d}")
    merged = got.merge(raw, on=["fips", "year", "month"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all() and len(got) == len(raw)
    for a, b in zip(merged["normal_x"], merged["normal_y"]):
        assert (a is None or math.isnan(a)) == (b is None or math.isnan(b))
        if b == b and b is not None:
            assert math.isclose(a, b, rel_tol=1e-12)
    both = merged.dropna(subset=["avg_temp_f", "normal_x"])
    assert ((both["avg_temp_f"] - both["normal_x"] - both["anomaly"]).abs() < 1e-9).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_panel_without_broadcasts_is_the_same(spark, data_dir, folder):
    from panelwright.plans import panel as panel_plan

    src = Sources(spark, os.path.join(data_dir, folder))
    inputs = panel_plan.PanelInputs.read(src)
    small = panel_plan.build_panel(inputs)
    shuffled = panel_plan.build_panel(inputs, budget_bytes=0)
    assert small.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(small).count() == 0


def test_panel_with_only_attributes_broadcast_is_the_same(spark, data_dir, monkeypatch):
    from panelwright.operators import joins
    from panelwright.plans import panel as panel_plan

    src = Sources(spark, os.path.join(data_dir, "odd"))
    inputs = panel_plan.PanelInputs.read(src)
    expected = panel_plan.build_panel(inputs)
    real = joins.broadcast_within_bound

    def attributes_only(df, bound, row_bytes, budget):
        return real(df, bound, row_bytes, budget if "levels" not in df.columns else 0)

    monkeypatch.setattr(joins, "broadcast_within_bound", attributes_only)
    got = panel_plan.build_panel(inputs)
    assert "price_change" in got.columns
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_results_follow_their_sources(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/source/a.parquet")
    first = job_folder(spark, f"{scratch}/source", "panel")
    stream = job_folder(spark, f"{scratch}/source", "feed", growing=True)
    assert job_folder(spark, f"{scratch}/source", "panel") == first
    spark.range(4).write.mode("append").parquet(f"{scratch}/source/a.parquet")
    assert job_folder(spark, f"{scratch}/source", "panel") != first
    assert job_folder(spark, f"{scratch}/source", "feed", growing=True) == stream
