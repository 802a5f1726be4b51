"""Distributed training on rows built here: one shard equals the serial loop,
results do not depend on the input's partitioning, a resumed run repeats an
uninterrupted one, and the best epoch follows its rules."""

import math

import numpy as np
import pytest

from panelwright.operators.batches import epoch_order, row_hash, shard_count
from panelwright.operators.mlp import AdamState, Hyper, init_params, train_epoch
from panelwright.operators.training import (
    EpochRecord,
    Trainer,
    TrainConfig,
    best_epoch,
)

KEYS = ["fips", "year", "month"]


def _rows(spark, n, seed=0, val_fraction=0.25):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 8))
    y = np.tanh(x[:, 0]) + 0.1 * rng.normal(size=n)
    rows = [(f"{i:05d}", 2000 + i % 20, 1 + i % 12, [float(v) for v in x[i]], float(y[i]))
            for i in range(n)]
    schema = "fips string, year int, month int, features array<double>, label double"
    df = spark.createDataFrame(rows, schema)
    k = int(n * val_fraction)
    train = df.where(f"cast(fips as int) >= {k}")
    val = (df.where(f"cast(fips as int) < {k}")
           .selectExpr("*", "cast(cast(fips as int) as bigint) as position",
                       "cast(floor(cast(fips as int) / 32) as bigint) as batch"))
    return train, val


def test_best_epoch_rules():
    recs = [EpochRecord(i + 1, 0.0, v) for i, v in enumerate([3, 1, math.nan, 1, 2])]
    assert best_epoch(recs) == 2
    assert best_epoch([EpochRecord(1, 0.0, math.nan), EpochRecord(2, 0.0, math.inf)]) is None


def test_one_shard_equals_serial_adam(spark):
    train, val = _rows(spark, 200)
    cfg = TrainConfig(epochs=2, n_shards=1, seed=9)
    trainer = Trainer(spark, train, val, KEYS, cfg)
    result = trainer.fit()
    trainer.close()
    # The same steps run serially, in the row order the trainer uses.
    h = row_hash(9, KEYS)
    state = AdamState.fresh(init_params(9))
    for epoch in (1, 2):
        merged = train.select("features", "label", h.alias("_h"),
                              epoch_order(h, epoch).alias("o")).toPandas()
        idx = np.lexsort((merged["_h"].to_numpy(), merged["o"].to_numpy()))
        x = np.stack(merged["features"].to_numpy())[idx]
        y = merged["label"].to_numpy()[idx]
        train_epoch(state, x, y, 32, Hyper(), np.random.default_rng([9, epoch, 0]))
    np.testing.assert_array_equal(result.last, state.params)


def test_partitioning_does_not_change_the_result(spark):
    train, val = _rows(spark, 300, seed=1)
    cfg = TrainConfig(epochs=2, n_shards=3, seed=4)
    runs = []
    for parts in (1, 7):
        t = Trainer(spark, train.repartition(parts), val.repartition(parts), KEYS, cfg)
        runs.append(t.fit())
        t.close()
    np.testing.assert_array_equal(runs[0].last, runs[1].last)
    assert [r.val_loss for r in runs[0].history] == [r.val_loss for r in runs[1].history]


@pytest.mark.parametrize("stop", [1, 3])
def test_resume_repeats_an_uninterrupted_run(spark, scratch, stop):
    train, val = _rows(spark, 250, seed=2)
    cfg = TrainConfig(epochs=4, n_shards=2, seed=6)
    full = Trainer(spark, train, val, KEYS, cfg, f"{scratch}/full")
    whole = full.fit()
    full.close()
    first = Trainer(spark, train, val, KEYS, cfg, f"{scratch}/resumed")
    early = first.fit(stop_after=stop)
    first.close()
    second = Trainer(spark, train, val, KEYS, cfg, f"{scratch}/resumed")
    resumed = second.fit()
    second.close()
    assert [r.epoch for r in resumed.history] == [1, 2, 3, 4]
    assert resumed.history[:stop] == early.history
    assert resumed.history == whole.history
    np.testing.assert_array_equal(resumed.last, whole.last)


def test_neighbouring_shards_are_added_up(spark, monkeypatch):
    from panelwright.operators import training

    train, val = _rows(spark, 300, seed=3)
    cfg = TrainConfig(epochs=2, n_shards=5, seed=8)
    small = Trainer(spark, train, val, KEYS, cfg)
    on_driver = small.fit()
    small.close()
    monkeypatch.setattr(training, "COLLECTED_RESULTS", 2)
    big = Trainer(spark, train, val, KEYS, cfg)
    in_spark = big.fit()
    big.close()
    np.testing.assert_allclose(in_spark.last, on_driver.last, rtol=1e-12, atol=1e-15)
    for a, b in zip(in_spark.history, on_driver.history):
        assert math.isclose(a.train_loss, b.train_loss, rel_tol=1e-12)
        assert math.isclose(a.val_loss, b.val_loss, rel_tol=1e-12)


def test_of_many_shards_only_the_sum_is_collected(spark, monkeypatch):
    from panelwright.operators import training

    train, val = _rows(spark, 300, seed=3)
    trainer = Trainer(spark, train, val, KEYS, TrainConfig(epochs=1, n_shards=12, seed=8))
    start = AdamState.fresh(init_params(8))
    assert trainer._epoch_job(start, 1, False).count() == 1
    summed = trainer.fit()
    monkeypatch.setattr(training, "SENT_RESULTS", 12)
    assert trainer._epoch_job(start, 1, False).count() == 12
    on_driver = trainer.fit()
    trainer.close()
    np.testing.assert_array_equal(summed.last, on_driver.last)
    assert summed.history == on_driver.history


def test_a_task_trains_its_shards_side_by_side(spark, monkeypatch):
    from panelwright.operators import training

    train, val = _rows(spark, 1200, seed=3)
    results = []
    for together in (8, 1):
        monkeypatch.setattr(training, "SHARDS_TOGETHER", together)
        trainer = Trainer(spark, train, val, KEYS, TrainConfig(epochs=2, n_shards=20, seed=8))
        results.append(trainer.fit())
        tasks = trainer.train.rdd.getNumPartitions()
        trainer.close()
        assert tasks == (8 if together == 8 else 20)
    np.testing.assert_array_equal(results[0].last, results[1].last)
    assert results[0].history == results[1].history


def test_assign_batches_rules(spark):
    from pyspark.sql import functions as F

    from panelwright.operators.batches import assign_batches

    keys = spark.createDataFrame([(f"{i:05d}", 2000 + i % 7, 1 + i % 12) for i in range(500)],
                                 "fips string, year int, month int")
    runs = []
    for parts in (1, 6):
        out = assign_batches(keys.repartition(parts), KEYS, epochs=3, seed=5, n_shards=3)
        runs.append(sorted(tuple(r) for r in out.collect()))
        sizes = out.groupBy("epoch", "shard", "batch").count()
        assert sizes.where("count > 32").count() == 0
        short = sizes.where("count < 32").groupBy("epoch", "shard").count()
        assert short.where("count > 1").count() == 0
        per_epoch = out.groupBy("epoch").agg(F.countDistinct("fips", "year", "month").alias("d"),
                                             F.count(F.lit(1)).alias("n"))
        assert per_epoch.where("d != 500 or n != 500").count() == 0
    assert runs[0] == runs[1]
    first = {r[1:4]: r[5] for r in runs[0] if r[0] == 1}
    second = {r[1:4]: r[5] for r in runs[0] if r[0] == 2}
    assert first != second


def test_shard_count_follows_the_rows_alone():
    assert [shard_count(n, 100) for n in (0, 1, 100, 101, 1000)] == [1, 1, 1, 2, 10]
