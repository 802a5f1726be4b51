"""Data-parallel training of the regressor.

Updating weights after every 32 rows is inherently sequential, so training uses
local updates with periodic averaging (local SGD): every epoch

1. the current parameters and Adam moments are shipped with the task closure
   (2,689 parameters, a few tens of KB);
2. ``mapInPandas`` runs Adam over each shard's rows in that epoch's hash order,
   one step per mini-batch of 32; rows were gathered by shard once and
   persisted, so this needs neither a shuffle nor a sort;
3. each shard returns its row-weighted parameters and moments; they are summed
   per parameter in shard order, so the result does not depend on task timing;
4. the validation rows are scored with dropout off and the epoch's validation
   loss is the mean over the fixed validation batches of each batch's MSE.

With one shard this is plain mini-batch Adam. All randomness (initial weights,
dropout masks, row order) derives from the seed, the epoch and the shard, so a
rerun, or a retried task, repeats itself. After every epoch the parameters,
Adam state and history are written under ``state_dir``; a run started with the
same folder resumes after the last saved epoch.
"""

from __future__ import annotations

import math
import threading
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelwright.config import ship_package
from panelwright.operators.batches import (
    SHARD_ROWS,
    epoch_order,
    row_hash,
    shard_count,
    shard_of,
)
from panelwright.operators.mlp import (
    LAYER_SIZES,
    AdamState,
    Hyper,
    init_params,
    parameter_count,
    predict,
    train_epoch_together,
)
from panelwright.sources.sinks import find_table

# Exact decimal for summing batch losses, so the epoch loss is independent of
# the order partial sums arrive in.
LOSS_DECIMAL = "decimal(38,12)"

# Results (3 x 2,689 doubles each) that one task adds up in an epoch. With more shards,
# those of neighbouring shards are added up first, whole arrays at a time.
COLLECTED_RESULTS = 64
# Shards that one task trains side by side.
SHARDS_TOGETHER = 8
# Shards whose results the driver adds up itself; of more it receives only the sum.
SENT_RESULTS = 8


@dataclass
class TrainConfig:
    epochs: int = 50
    batch_size: int = 32
    seed: int = 42
    n_shards: int | None = None
    shard_rows: int = SHARD_ROWS
    hyper: Hyper = field(default_factory=Hyper)
    sizes: tuple[int, ...] = LAYER_SIZES


@dataclass
class EpochRecord:
    epoch: int
    train_loss: float
    val_loss: float


@dataclass
class TrainResult:
    history: list[EpochRecord]
    last: np.ndarray
    best_epoch: int | None
    best: np.ndarray | None
    n_shards: int


# One schema for both kinds of rows an epoch job returns: a shard's trained
# state ('shard') and a validation task's partial loss ('val').
_EPOCH_OUT = StructType([
    StructField("kind", StringType(), False),
    StructField("shard", IntegerType(), True),
    StructField("rows", LongType(), True),
    StructField("steps", LongType(), True),
    StructField("batches", LongType(), False),
    StructField("loss_sum", DoubleType(), False),
    StructField("weighted", ArrayType(DoubleType(), False), True),
    StructField("first_batch", LongType(), True),
])

# Saved training state: one row per epoch, stored partitioned by epoch.
_STATE_SCHEMA = StructType([
    StructField("epoch", IntegerType(), False),
    StructField("step", LongType(), False),
    StructField("train_loss", DoubleType(), True),
    StructField("val_loss", DoubleType(), True),
    StructField("n_shards", IntegerType(), False),
    StructField("params", ArrayType(DoubleType(), False), False),
    StructField("m", ArrayType(DoubleType(), False), False),
    StructField("v", ArrayType(DoubleType(), False), False),
])


def input_columns(width: int) -> list[str]:
    return [f"x{i}" for i in range(width)]


def split_features(width: int, col: str = "features") -> list:
    """The feature array as ``width`` plain double columns, which cross into
    Python workers as flat Arrow buffers instead of lists."""
    return [F.col(col)[i].alias(name) for i, name in enumerate(input_columns(width))]


def _features_matrix(pdf: pd.DataFrame, width: int) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, width))
    return np.column_stack([pdf[c].to_numpy(dtype=np.float64) for c in input_columns(width)])


def _packed(pdf: pd.DataFrame) -> pd.DataFrame:
    """A shard's rows as one: their hashes, and inputs with labels as bytes."""
    values = pdf.drop(columns=["shard", "_h"]).to_numpy(dtype=np.float64)
    return pd.DataFrame({"shard": pdf["shard"].iloc[:1], "hashes": [pdf["_h"].to_numpy()], "values": [values.tobytes()]})


def _shard_trainer(state: AdamState, epoch: int, cfg: TrainConfig, n_train: int):
    def in_order(hashes: np.ndarray, order: np.ndarray, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(values).reshape(len(hashes), -1)[np.lexsort((hashes, order))]
        return np.ascontiguousarray(rows[:, :-1]), np.ascontiguousarray(rows[:, -1])

    def run(chunks):
        for pdf in chunks:
            for start in range(0, len(pdf), SHARDS_TOGETHER):
                some = pdf.iloc[start:start + SHARDS_TOGETHER]
                shards = [int(s) for s in some["shard"]]
                rows = [in_order(*r) for r in some[["hashes", "order", "values"]].itertuples(index=False)]
                rngs = [np.random.default_rng([cfg.seed, epoch, s]) for s in shards]
                trained = train_epoch_together(state, rows, cfg.batch_size, cfg.hyper, rngs, cfg.sizes)
                for shard, (_, y), (local, loss_sum, batches) in zip(shards, rows, trained):
                    w = len(y) / n_train
                    weighted = np.concatenate([local.params * w, local.m * w, local.v * w])
                    yield pd.DataFrame({
                        "kind": ["shard"], "shard": [shard], "rows": [len(y)],
                        "steps": [local.step - state.step], "batches": [batches], "loss_sum": [loss_sum],
                        "weighted": [weighted], "first_batch": [None],
                    })

    return run


def _added_up(pdf: pd.DataFrame) -> pd.DataFrame:
    """The results of neighbouring shards as one, added in shard order."""
    pdf = pdf.sort_values("shard")
    total = pdf.head(1).copy()
    total["rows"], total["batches"], total["steps"] = pdf["rows"].sum(), pdf["batches"].sum(), pdf["steps"].max()
    total["loss_sum"] = pdf["loss_sum"].cumsum().iloc[-1]
    total["weighted"] = [sum(pdf["weighted"].iloc[1:], pdf["weighted"].iloc[0])]
    return total


def _batch_loss_scorer(params: np.ndarray, width: int, sizes: tuple[int, ...]):
    """Per task: rows arrive in position order and every batch lies within one
    task; emit (first batch, sum of batch losses in batch order, batches).
    Errors are summed per batch with segment reductions; a batch cut by an
    Arrow chunk boundary is carried into the next chunk."""
    def run(chunks):
        first, total, batches = None, 0.0, 0
        cur, acc, cnt = None, 0.0, 0
        for pdf in chunks:
            if len(pdf) == 0:
                continue
            x = _features_matrix(pdf, width)
            err = predict(params, x, sizes) - pdf["label"].to_numpy(dtype=np.float64)
            se = err * err
            b = pdf["batch"].to_numpy()
            starts = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
            sums = np.add.reduceat(se, starts)
            counts = np.diff(np.r_[starts, len(b)])
            ids = b[starts]
            if first is None:
                first = int(ids[0])
            for i in range(len(ids)):
                if ids[i] == cur:
                    acc += sums[i]
                    cnt += counts[i]
                    continue
                if cur is not None:
                    total += acc / cnt
                    batches += 1
                cur, acc, cnt = ids[i], sums[i], counts[i]
        if cur is not None:
            total += acc / cnt
            batches += 1
            yield pd.DataFrame({"kind": ["val"], "shard": [None], "rows": [None],
                                "steps": [None], "batches": [batches], "loss_sum": [total],
                                "weighted": [None], "first_batch": [first]})

    return run


def batch_mean_loss(scored: DataFrame) -> tuple[float, int]:
    """Mean over batches of each batch's mean squared error, from rows of
    (batch, position, se). Each batch sums its errors in position order and the
    batch losses are summed exactly, so the value is reproducible."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "se")))
    per_batch = scored.groupBy("batch").agg(
        (F.aggregate(ordered, F.lit(0.0), lambda acc, s: acc + s["se"])
         / F.count(F.lit(1))).alias("loss"))
    row = per_batch.agg(
        F.sum(F.col("loss").cast(LOSS_DECIMAL)).alias("total"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.isnan("loss") | F.col("loss").isin(float("inf"))).alias("bad"),
    ).collect()[0]
    if row["batches"] == 0:
        return float("nan"), 0
    if row["bad"]:
        return float("nan"), int(row["batches"])
    return float(row["total"]) / row["batches"], int(row["batches"])


def arrange_validation(val_rows: DataFrame, width: int = LAYER_SIZES[0],
                       rows_per_task: int = 262144) -> DataFrame:
    """Validation rows range-partitioned on their batch (a batch never spans two
    tasks) and sorted by position inside each task."""
    n = val_rows.count()
    parts = max(val_rows.sparkSession.sparkContext.defaultParallelism,
                math.ceil(n / rows_per_task), 1)
    return (val_rows.select(*split_features(width), "label", "batch", "position")
            .repartitionByRange(parts, "batch")
            .sortWithinPartitions("position"))


def validation_loss(arranged: DataFrame, params: np.ndarray,
                    sizes: tuple[int, ...] = LAYER_SIZES) -> float:
    """Batch-mean validation loss of ``params`` with dropout off, over rows
    prepared by ``arrange_validation``: one pass, one small row per task."""
    ship_package(arranged.sparkSession)
    parts = arranged.mapInPandas(_batch_loss_scorer(params, sizes[0], sizes),
                                 _EPOCH_OUT).collect()
    return _combine_validation(parts)


def _combine_validation(parts) -> float:
    """Mean batch loss from per-task partials, summed in batch order."""
    parts = sorted(parts, key=lambda r: r["first_batch"])
    batches = sum(r["batches"] for r in parts)
    if batches == 0:
        return float("nan")
    total = 0.0
    for r in parts:
        total += r["loss_sum"]
    return total / batches


def best_epoch(history: list[EpochRecord]) -> int | None:
    """Epoch with the smallest finite validation loss; the earliest on a tie."""
    best = None
    for rec in history:
        if math.isfinite(rec.val_loss) and (best is None or rec.val_loss < best.val_loss):
            best = rec
    return None if best is None else best.epoch


class Trainer:
    """Distributed training over persisted, shard-partitioned rows."""

    def __init__(self, spark: SparkSession, train: DataFrame, val: DataFrame,
                 keys: list[str], cfg: TrainConfig, state_dir: str | None = None):
        self.spark = spark
        self.cfg = cfg
        self.state_dir = state_dir
        ship_package(spark)
        self.n_train = train.count()
        if self.n_train == 0:
            raise ValueError("no training rows")
        self.n_shards = cfg.n_shards or shard_count(self.n_train, cfg.shard_rows)
        h = row_hash(cfg.seed, keys)
        # Shard ids are placed directly (shard mod partitions): with as many
        # partitions as shards every shard has its own task (hashing small ids
        # could pair shards up and idle other slots); with more shards than
        # partitions a task trains its shards side by side. The grouping by
        # shard then needs no further shuffle, and is done once: every epoch
        # reads whole shards.
        slots = spark.sparkContext.defaultParallelism
        parts = min(self.n_shards, slots * math.ceil(self.n_shards / (slots * SHARDS_TOGETHER)))
        self.train = (train.select(shard_of(h, self.n_shards).alias("shard"), h.alias("_h"),
                                   *split_features(cfg.sizes[0]), "label")
                      .repartitionById(parts, "shard")
                      .groupBy("shard").applyInPandas(_packed, "shard int, hashes array<bigint>, values binary")
                      .persist(StorageLevel.MEMORY_AND_DISK))
        self.val = arrange_validation(val, cfg.sizes[0]).persist(StorageLevel.MEMORY_AND_DISK)
        self.n_params = parameter_count(cfg.sizes)

    # -- one epoch -------------------------------------------------------
    def _epoch_job(self, state: AdamState, epoch: int, validate: bool) -> DataFrame:
        """Train every shard for ``epoch`` from ``state``; with ``validate`` the
        same job also scores the validation rows with ``state``'s parameters
        (the previous epoch's result), saving a separate validation job."""
        shards = (self.train
                  .withColumn("order", F.transform("hashes", lambda h: epoch_order(h, epoch)))
                  .mapInPandas(_shard_trainer(state, epoch, self.cfg, self.n_train), _EPOCH_OUT))
        if self.n_shards > COLLECTED_RESULTS:
            neighbours = F.floor(F.col("shard") * COLLECTED_RESULTS / self.n_shards)
            shards = shards.groupBy(neighbours.alias("neighbours")).applyInPandas(_added_up, _EPOCH_OUT)
        if self.n_shards > SENT_RESULTS:
            shards = shards.groupBy().applyInPandas(_added_up, _EPOCH_OUT)
        if not validate:
            return shards
        scored = self.val.mapInPandas(
            _batch_loss_scorer(state.params, self.cfg.sizes[0], self.cfg.sizes), _EPOCH_OUT)
        return shards.unionByName(scored)

    def _run_epoch(self, state: AdamState, epoch: int,
                   validate: bool = False) -> tuple[AdamState, float, float | None]:
        """Returns the averaged state after ``epoch``, its training loss and,
        with ``validate``, the validation loss of the incoming ``state``."""
        n = self.n_params
        rows = self._epoch_job(state, epoch, validate).collect()
        val_rows = [r for r in rows if r["kind"] == "val"]
        flat = np.zeros(3 * n)
        loss_sum, batches, steps = 0.0, 0, 0
        for r in sorted((r for r in rows if r["kind"] == "shard"), key=lambda r: r["shard"]):
            flat += np.asarray(r["weighted"], dtype=np.float64)
            loss_sum += r["loss_sum"]
            batches += r["batches"]
            steps = max(steps, r["steps"])
        new = AdamState(flat[:n].copy(), flat[n:2 * n].copy(), flat[2 * n:].copy(),
                        state.step + int(steps))
        train_loss = loss_sum / batches if batches else float("nan")
        val_loss = _combine_validation(val_rows) if validate else None
        return new, train_loss, val_loss

    # -- checkpoints -----------------------------------------------------
    def _write_states(self, items: list[tuple[int, AdamState, EpochRecord]]) -> None:
        """Append the state of each finished epoch (one row per epoch) under
        ``state_dir``; epochs that queued up while training ran ahead are
        written by one job."""
        rows = [(epoch, int(st.step), rec.train_loss, rec.val_loss, int(self.n_shards),
                 st.params.tolist(), st.m.tolist(), st.v.tolist())
                for epoch, st, rec in items]
        (self.spark.createDataFrame(rows, _STATE_SCHEMA)
         .repartition(len(rows), "epoch")
         .write.mode("append").partitionBy("epoch").parquet(self.state_dir))

    def _saved(self) -> DataFrame | None:
        """One row per saved epoch. Runs over the same rows and settings save the
        same states, so of an epoch that two of them saved either row will do."""
        if not self.state_dir:
            return None
        saved = find_table(self.spark, self.state_dir, _STATE_SCHEMA)
        return None if saved is None else saved.dropDuplicates(["epoch"])

    def _load_latest(self) -> tuple[int, AdamState, list[EpochRecord]] | None:
        saved = self._saved()
        if saved is None:
            return None
        meta = saved.select("epoch", "step", "train_loss", "val_loss", "n_shards").collect()
        if not meta:
            return None
        if {r["n_shards"] for r in meta} != {self.n_shards}:
            raise ValueError("saved training state was made with another shard count")
        by_epoch = {r["epoch"]: r for r in meta}
        # A run that broke off while saving may have left a gap; go on before it.
        epochs = list(takewhile(by_epoch.__contains__, range(1, self.cfg.epochs + 1)))
        if not epochs:
            return None
        history = [EpochRecord(e, by_epoch[e]["train_loss"], by_epoch[e]["val_loss"])
                   for e in epochs]
        last = epochs[-1]
        row = saved.where(F.col("epoch") == last).select("params", "m", "v").first()
        state = AdamState(np.asarray(row["params"], dtype=np.float64),
                          np.asarray(row["m"], dtype=np.float64),
                          np.asarray(row["v"], dtype=np.float64), int(by_epoch[last]["step"]))
        return last, state, history

    def load_params(self, epoch: int) -> np.ndarray:
        row = self._saved().where(F.col("epoch") == epoch).select("params").first()
        return np.asarray(row["params"], dtype=np.float64)

    def fit(self, stop_after: int | None = None) -> TrainResult:
        """Train up to the configured epochs (or ``stop_after``), resuming from
        saved state when there is some.

        Epoch ``e``'s validation loss is computed inside epoch ``e + 1``'s job
        (both use the parameters after ``e``); the last epoch gets its own
        validation pass. Each epoch's state and history row are then written on
        one background thread, in epoch order, while training continues."""
        cfg = self.cfg
        resumed = self._load_latest()
        if resumed:
            done, state, history = resumed
        else:
            done, state, history = 0, AdamState.fresh(init_params(cfg.seed, cfg.sizes)), []
        last_epoch = cfg.epochs if stop_after is None else min(cfg.epochs, stop_after)
        snapshots: dict[int, np.ndarray] = {}
        queued: deque[tuple[int, AdamState, EpochRecord]] = deque()
        lock = threading.Lock()

        def drain() -> None:
            with lock:
                items = list(queued)
                queued.clear()
            if items and self.state_dir:
                self._write_states(items)

        with ThreadPoolExecutor(max_workers=1) as pool:
            saves = []
            pending: tuple[int, AdamState, float] | None = None

            def finish(epoch: int, snap: AdamState, train_loss: float, val_loss: float):
                rec = EpochRecord(epoch, train_loss, val_loss)
                history.append(rec)
                with lock:
                    queued.append((epoch, snap, rec))
                saves.append(pool.submit(drain))

            for epoch in range(done + 1, last_epoch + 1):
                validate = pending is not None
                state, train_loss, prev_val = self._run_epoch(state, epoch, validate)
                if pending is not None:
                    finish(*pending, prev_val)
                snap = AdamState(state.params.copy(), state.m.copy(), state.v.copy(), state.step)
                snapshots[epoch] = snap.params
                pending = (epoch, snap, train_loss)
            if pending is not None:
                finish(*pending, validation_loss(self.val, pending[1].params, cfg.sizes))
            for fut in saves:
                fut.result()
        best_ep = best_epoch(history)
        if best_ep is None:
            best = None
        elif best_ep in snapshots:
            best = snapshots[best_ep]
        else:
            best = self.load_params(best_ep)
        return TrainResult(history, state.params.copy(), best_ep, best, self.n_shards)

    def close(self) -> None:
        self.train.unpersist()
        self.val.unpersist()
