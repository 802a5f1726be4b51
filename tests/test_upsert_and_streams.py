"""Panel upsert and streaming jobs on the smallest tables: both must end equal
to the batch panel, and re-applying or restarting must change nothing."""

import json
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwright.operators.joins import join_price_change_long
from panelwright.plans.panel import PanelInputs, build_panel
from panelwright.plans.upsert import WAITING_SCHEMA, _merged_rows, merge_home_value_release, merge_measure_batch, read_stored_panel, store_panel
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import MEASURES, source_schemas
from panelwright.streaming.panel_stream import (
    deduplicated,
    measure_stream,
    panel_stream,
    run_to_completion,
    use_disk_backed_state,
    write_stream,
)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_by_year_equals_full_build(spark, data_dir, scratch):
    src = Sources(spark, os.path.join(data_dir, "odd"))
    full = PanelInputs.read(src)
    cut = 2010
    early = PanelInputs({n: df.where(F.col("year") < cut) for n, df in full.measures.items()},
                        full.hazards, full.home_values)
    late = {n: full.measures[n].where(F.col("year") >= cut) for n in MEASURES}
    path = f"{scratch}/panel"
    store_panel(early, path)
    merged = merge_measure_batch(spark, path, f"{scratch}/s1", late, full.hazards,
                                 full.home_values)
    expected = build_panel(full)
    _same(merged, expected)
    again = merge_measure_batch(spark, path, f"{scratch}/s2", late, full.hazards,
                                full.home_values)
    _same(again, expected)
    assert again.count() == again.select("fips", "year", "month").distinct().count()


def test_upsert_replaces_one_measure_of_existing_rows(spark, data_dir, scratch):
    src = Sources(spark, os.path.join(data_dir, "sf0.001"))
    full = PanelInputs.read(src)
    without_max = PanelInputs(
        {**full.measures, "max_temperature": full.measures["max_temperature"].limit(0)},
        full.hazards, full.home_values)
    path = f"{scratch}/panel"
    store_panel(without_max, path)
    merged = merge_measure_batch(spark, path, f"{scratch}/s",
                                 {"max_temperature": full.measures["max_temperature"]},
                                 full.hazards, full.home_values)
    _same(merged, build_panel(full))
    assert read_stored_panel(spark, path).count() == merged.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_new_release_restates_labels(spark, data_dir, scratch, folder):
    full = PanelInputs.read(Sources(spark, os.path.join(data_dir, folder)))
    home = full.home_values
    path = f"{scratch}/panel"
    before = store_panel(full, path).toPandas()
    # Made up for the test: a month is withdrawn, one is restated, one county comes twice.
    release = home.withColumn("value_2012_05_31", F.lit(None).cast("double")).withColumn("value_2020_03_31", F.col("value_2020_03_31") + 1000)
    twice = home.filter("StateCodeFIPS is not null").agg(F.min("RegionID")).first()[0]
    release = release.unionByName(release.filter(F.col("RegionID") == twice)).select(*reversed(home.columns))
    changes = merge_home_value_release(spark, path, f"{scratch}/s1", release).toPandas()
    expected = build_panel(PanelInputs(full.measures, full.hazards, release))
    _same(read_stored_panel(spark, path), expected)
    keys = ["fips", "year", "month"]
    both = before.merge(expected.toPandas(), on=keys, suffixes=("_a", "_b"))
    a, b = both.price_change_a, both.price_change_b
    both["change"] = np.select([a.isna() & b.notna(), a.notna() & b.isna(), a.notna() & (a != b)], ["added", "withdrawn", "revised"], "")
    want = both[both.change != ""]
    assert sorted(changes[[*keys, "change"]].values.tolist()) == sorted(want[[*keys, "change"]].values.tolist())
    assert {"withdrawn", "revised"} <= set(changes.change)
    assert merge_home_value_release(spark, path, f"{scratch}/s2", release).count() == 0
    assert set(merge_home_value_release(spark, path, f"{scratch}/s3", home).toPandas().change) == {"added", "revised"}
    assert spark.read.parquet(f"{scratch}/s1/rejected_keys").filter(F.col("row_id") == twice).count() == 2


def test_measures_may_arrive_before_their_average_temperature(spark, data_dir, scratch):
    """Each measure comes in a batch of its own, average temperature third."""
    full = PanelInputs.read(Sources(spark, os.path.join(data_dir, "odd")))
    first, *later = ["max_temperature", "min_temperature", "avg_temperature", "precipitation"]
    assert {first, *later} == set(MEASURES)
    path = f"{scratch}/panel"
    store_panel(PanelInputs({n: df if n == first else df.limit(0) for n, df in full.measures.items()},
                            full.hazards, full.home_values), path)
    assert read_stored_panel(spark, path).count() == 0
    for name in later:
        merged = merge_measure_batch(spark, path, f"{scratch}/{name}", {name: full.measures[name]},
                                     full.hazards, full.home_values)
    _same(merged, build_panel(full))


def test_a_delivery_is_merged_with_one_shuffle(spark):
    stored = spark.createDataFrame(
        [(1001, 2001, 1, 50.0, 60.0, None, 1.0, 7, 0.5, 2.0, 3.0), (1003, 2001, 1, 51.0, 61.0, 41.0, None, 8, 0.5, 2.0, 3.0)],
        "fips int, year int, month int, avg_temp_f double, max_temp_f double, min_temp_f double, precip_inches double, "
        "total_events int, drought_severity double, flood_risk_score double, price_change double")
    # The first waiting row is spent: its county-month is stored.
    waiting = spark.createDataFrame([(1001, 2001, 1, None, 9.0, 9.0, None), (1005, 2001, 1, None, 62.0, None, None)], WAITING_SCHEMA)
    batch = {"max_temperature": spark.createDataFrame([(1001, 2001, 1, 65.0), (1007, 2001, 1, 66.0)], "fips int, year int, month int, max_temp_f double")}
    labels = spark.createDataFrame([(1001, 2001, 1, 4.0), (1009, 2001, 1, 5.0)], "fips int, year int, month int, price_change double")
    merged = _merged_rows(stored, waiting, batch, labels)
    got = merged.orderBy("fips").select("fips", "_in_panel", "_delivered", *MEASURES.values(), "price_change", "_kept_price_change").collect()
    assert [tuple(r) for r in got] == [
        (1001, True, True, 50.0, 65.0, None, 1.0, 4.0, 3.0), (1003, True, False, 51.0, 61.0, 41.0, None, None, 3.0),
        (1005, False, False, None, 62.0, None, None, None, None), (1007, False, True, None, 66.0, None, None, None, None)]
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_streamed_panel_equals_batch_panel_after_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    src = Sources(spark, folder)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt-{uuid.uuid4().hex}"
    run_to_completion(lambda: panel_stream(src, measure_stream(spark, src.path("avg_temperature"))),
                      sink, ckpt, restarts=2)
    streamed = spark.read.parquet(sink)
    _same(streamed.select(*build_panel(PanelInputs.read(src)).columns),
          build_panel(PanelInputs.read(src)))


def test_streamed_dedupe_keeps_each_key_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    src = Sources(spark, folder)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    run_to_completion(lambda: deduplicated(measure_stream(spark, src.path("avg_temperature"))),
                      sink, ckpt, restarts=1)
    out = spark.read.parquet(sink)
    keys = out.select("fips", "year", "month")
    base = src.read("avg_temperature").select("fips", "year", "month").distinct()
    assert keys.count() == keys.distinct().count() == base.count()
    assert out.where(F.isnan("avg_temp_f")).count() == 0


def test_stream_over_arriving_files_with_restart(spark, data_dir, scratch):
    """Arrival files are made here from the odd table: rows are dealt into five
    files by position, so re-sent copies and late rows land in different files."""
    from panelwright.sources.schemas import measure_schema

    src = Sources(spark, os.path.join(data_dir, "odd"))
    rows = src.read("avg_temperature").withColumn("_i", F.monotonically_increasing_id())
    incoming = f"{scratch}/incoming"
    for part in range(5):
        (rows.where(F.pmod(F.col("_i"), F.lit(5)) == part).drop("_i").coalesce(1)
         .write.parquet(f"{incoming}/part-{part}"))
    feed = f"{scratch}/feed"
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"

    def arrive(part):
        spark.read.schema(measure_schema("avg_temp_f")).parquet(
            f"{incoming}/part-{part}").coalesce(1).write.mode("append").parquet(feed)

    def build():
        return deduplicated(measure_stream(spark, feed, files_per_trigger=1))

    for part in (0, 1):
        arrive(part)
    run_to_completion(build, sink, ckpt, restarts=0)
    first = spark.read.parquet(sink).count()
    for part in (2, 3, 4):
        arrive(part)
    run_to_completion(build, sink, ckpt, restarts=1)
    out = spark.read.parquet(sink)
    expected = src.read("avg_temperature").select("fips", "year", "month").distinct()
    assert 0 < first < out.count()
    assert out.count() == out.select("fips", "year", "month").distinct().count()
    assert out.select("fips", "year", "month").exceptAll(expected).count() == 0
    assert expected.exceptAll(out.select("fips", "year", "month")).count() == 0


def test_streamed_rows_are_looked_up_once_and_join_where_they_are(spark, scratch):
    for name, schema in source_schemas().items():
        if name != "avg_temperature":
            spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    readings = [(1001 + k % 40, f"2001-{1 + k % 12:02}", 2001, 1 + k % 12, 50.0 + k % 120) for k in range(300)]
    (spark.createDataFrame(readings, "fips int, date string, year int, month int, avg_temp_f double")
     .select(*(F.col(f.name).cast(f.dataType) for f in source_schemas()["avg_temperature"]))
     .write.parquet(f"{scratch}/avg_temperature.parquet"))
    src = Sources(spark, scratch)
    use_disk_backed_state(spark)
    # As with tables too large to broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = write_stream(panel_stream(src, measure_stream(spark, src.path("avg_temperature"))),
                             f"{scratch}/sink", f"{scratch}/ckpt")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert spark.read.parquet(f"{scratch}/sink").count() == 120
    [state] = [json.loads(p.json)["stateOperators"][0] for p in query.recentProgress if p.numInputRows]
    assert state["customMetrics"]["rocksdbGetCount"] == len(readings)
    plan = query._jsq.explainInternal(False)
    assert "InMemoryRelation" not in plan
    assert plan.count("BroadcastExchange") == 1


def test_long_home_value_changes_are_not_broadcast(spark):
    panel = spark.createDataFrame([(1001, 2001, 1), (1001, 2001, 2), (1003, 2001, 1)], "fips int, year int, month int")
    changes = spark.createDataFrame([(1001, 2001, 2, 4.0), (1005, 2001, 1, 5.0)], "fips int, year int, month int, price_change double")
    joined = join_price_change_long(panel, changes)
    assert sorted(tuple(r) for r in joined.collect()) == [(1001, 2001, 1, None), (1001, 2001, 2, 4.0), (1003, 2001, 1, None)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
