"""Modelling jobs: prepare the panel, train the regressor, score and report.

A ``ModelRun`` holds one modelling run over one source folder. Each stage is
computed once, written as a table under the run's folder and re-read from
storage, so later stages start from short lineages and reruns of a stage
replace its table instead of adding to it:

    labelled panel -> medians -> split -> scaler -> feature rows (train, val)
      -> training (per-epoch state) -> loss history, stored model
      -> validation predictions -> metrics

Runs are shared within a session by (storage root, source folder, settings), so
the jobs that each need "the trained model" train it once.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelwright.config import job_folder
from panelwright.operators import quantiles
from panelwright.operators.batches import assign_batches as batches_per_epoch
from panelwright.operators.batches import SHARD_ROWS, shard_count
from panelwright.operators.features import feature_vector, fit_scaler, impute
from panelwright.operators.metrics import (
    feature_elements,
    prediction,
    regression_metrics,
    value_range,
)
from panelwright.operators.split import DigestCut, digest_positions, split_cut, with_split
from panelwright.operators.training import (
    EpochRecord,
    Trainer,
    TrainConfig,
    TrainResult,
    batch_mean_loss,
)
from panelwright.plans import panel_jobs
from panelwright.plans.model_store import StoredModel, find_model, load_model, parameters_df, save_model
from panelwright.sources.schemas import (
    LABEL,
    MODEL_INPUTS,
    PANEL_FEATURES,
    PANEL_KEYS,
)
from panelwright.sources.sinks import read_table, write_table


@dataclass(frozen=True)
class ModelSettings:
    seed: int = 42
    validation_fraction: Fraction = Fraction(1, 5)
    epochs: int = 50
    batch_size: int = 32
    n_shards: int | None = None
    shard_rows: int = SHARD_ROWS

    def train_config(self) -> TrainConfig:
        return TrainConfig(epochs=self.epochs, batch_size=self.batch_size, seed=self.seed,
                           n_shards=self.n_shards, shard_rows=self.shard_rows)

    def tag(self) -> str:
        shards = self.n_shards or "auto"
        held_out = self.validation_fraction
        return (f"seed{self.seed}-e{self.epochs}-b{self.batch_size}-s{shards}"
                f"-r{self.shard_rows}-v{held_out.numerator}of{held_out.denominator}")


HISTORY_SCHEMA = StructType([
    StructField("epoch", IntegerType(), False),
    StructField("train_loss", DoubleType(), True),
    StructField("val_loss", DoubleType(), True),
])


@dataclass
class ModelRun:
    spark: SparkSession
    source_dir: str
    settings: ModelSettings = field(default_factory=ModelSettings)
    name: str = "model"

    # What the network learns from: columns of the rows, and its inputs in their order.
    features = PANEL_FEATURES
    inputs = MODEL_INPUTS

    def __post_init__(self):
        self._memo: dict[str, object] = {}
        self._lock = threading.RLock()
        place = (self.spark, self.source_dir, self.name, self.settings.tag())
        self._folder = job_folder(*place)
        self._lasting = job_folder(*place, lasting=True)

    def _once(self, key, fn):
        with self._lock:
            if key not in self._memo:
                self._memo[key] = fn()
            return self._memo[key]

    def folder(self, *parts: str) -> str:
        return "/".join([self._folder, *parts])

    # -- data preparation ------------------------------------------------
    def labelled(self) -> DataFrame:
        def run():
            panel_jobs.labelled_panel(self.spark, self.source_dir)
            return job_folder(self.spark, self.source_dir, "labelled_panel")
        return read_table(self.spark, self._once("labelled", run))

    def medians(self) -> dict[str, tuple[float, int]]:
        return self._once("medians", lambda: quantiles.exact_medians(
            self.labelled(), self.features))

    def imputed(self) -> DataFrame:
        med = {c: v for c, (v, _) in self.medians().items()}
        return impute(self.labelled(), med)

    def cut(self) -> tuple[DigestCut, int]:
        """Where the split lies among the key digests, and the labelled rows."""
        return self._once("cut", lambda: split_cut(
            self.labelled(), PANEL_KEYS, self.settings.seed, self.settings.validation_fraction))

    def split(self) -> DataFrame:
        """Keys, digest and split of every labelled row (a stored table)."""
        def run():
            keyed = with_split(self.labelled().select(*PANEL_KEYS), PANEL_KEYS,
                               self.settings.seed, self.cut()[0])
            path = self.folder("split")
            write_table(keyed, path, replace=True)
            return path
        return read_table(self.spark, self._once("split", run))

    def counts(self) -> tuple[int, int]:
        cut, n = self.cut()
        return n, cut.k

    def imputed_with_split(self) -> DataFrame:
        return with_split(self.imputed(), PANEL_KEYS, self.settings.seed, self.cut()[0])

    def scaler(self) -> dict[str, tuple[float, float]]:
        return self._once("scaler", lambda: fit_scaler(
            self.imputed_with_split().where(F.col("split") == "train"), self.inputs))

    def feature_rows(self) -> tuple[DataFrame, DataFrame]:
        """Model-ready rows: training (keys, features, label) and validation
        (keys, features, label, position, batch), both stored tables."""
        def run():
            stats = self.scaler()
            rows = self.imputed_with_split().select(
                *PANEL_KEYS, "split", "digest", feature_vector(stats, self.inputs).alias("features"),
                F.col(LABEL).alias("label"))
            train_path, val_path = self.folder("train_rows"), self.folder("validation_rows")
            train_rows = rows.where(F.col("split") == "train").drop("digest")
            write_table(train_rows, train_path, replace=True)
            val = digest_positions(rows.where(F.col("split") == "validation"))
            val = val.withColumn(
                "batch", F.floor(F.col("position") / self.settings.batch_size).cast("bigint"))
            write_table(val.drop("digest"), val_path, replace=True)
            return train_path, val_path
        train_path, val_path = self._once("feature_rows", run)
        return read_table(self.spark, train_path), read_table(self.spark, val_path)

    # -- training -------------------------------------------------------------
    def trainer(self, state_dir: str | None = None) -> Trainer:
        train, val = self.feature_rows()
        return Trainer(self.spark, train, val, PANEL_KEYS, self.settings.train_config(),
                       state_dir or f"{self._lasting}/train_state")

    def trained(self) -> TrainResult:
        def run():
            trainer = self.trainer()
            try:
                result = trainer.fit()
            finally:
                trainer.close()
            self._store(result)
            return result
        return self._once("trained", run)

    def _store(self, result: TrainResult) -> None:
        history = pd.DataFrame([(r.epoch, r.train_loss, r.val_loss) for r in result.history],
                               columns=["epoch", "train_loss", "val_loss"])
        history["epoch"] = history["epoch"].astype(np.int32)
        write_table(self.spark.createDataFrame(history, HISTORY_SCHEMA), self.folder("history"),
                    replace=True)
        if result.best is None:
            raise ValueError("no epoch reached a finite validation loss; no model stored")
        save_model(self.spark, self.model_path(), self.stored_model(result.best), replace=True)

    def stored_model(self, params: np.ndarray) -> StoredModel:
        med = {c: v for c, (v, _) in self.medians().items()}
        return StoredModel(params, med, self.scaler())

    def model_path(self) -> str:
        return f"{self._lasting}/model"

    def model(self) -> StoredModel:
        """The stored model, also of an earlier application; trained if there is none."""
        stored = find_model(self.spark, self.model_path())
        if stored is None:
            self.trained()
            stored = load_model(self.spark, self.model_path())
        return stored

    def history(self) -> DataFrame:
        self.trained()
        return read_table(self.spark, self.folder("history"), HISTORY_SCHEMA)

    # -- scoring --------------------------------------------------------------
    def validation_predictions(self) -> DataFrame:
        """Validation rows with the last epoch's prediction (a stored table)."""
        def run():
            result = self.trained()
            _, val = self.feature_rows()
            scored = val.select(*PANEL_KEYS, "position", "batch",
                                prediction(result.last, feature_elements()).alias("prediction"),
                                "label")
            path = self.folder("validation_predictions")
            write_table(scored, path, replace=True)
            return path
        return read_table(self.spark, self._once("val_pred", run))

    def metrics(self) -> DataFrame:
        def run():
            n, k = self.counts()
            result = self.trained()
            m = regression_metrics(self.validation_predictions(), "label", "prediction")
            out = m.select(
                F.lit(n).cast("bigint").alias("labelled_rows"),
                F.lit(n - k).cast("bigint").alias("training_rows"),
                F.lit(k).cast("bigint").alias("validation_rows"),
                F.lit(self.settings.epochs).cast("int").alias("epochs"),
                F.lit(result.best_epoch).cast("int").alias("best_epoch"),
                "mse", "rmse", "mae", "r2")
            path = self.folder("metrics")
            write_table(out, path, replace=True)
            return path
        return read_table(self.spark, self._once("metrics", run))


_runs: dict[tuple, ModelRun] = {}
_runs_lock = threading.Lock()


def model_run(spark: SparkSession, source_dir: str,
              settings: ModelSettings | None = None) -> ModelRun:
    settings = settings or ModelSettings()
    key = (job_folder(spark, source_dir), settings)
    with _runs_lock:
        if key not in _runs:
            _runs[key] = ModelRun(spark, source_dir, settings)
        return _runs[key]


def _stats_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


MEDIAN_SCHEMA = StructType([
    StructField("feature", StringType(), False),
    StructField("median", DoubleType(), True),
    StructField("non_null", LongType(), False),
])
SCALER_SCHEMA = StructType([
    StructField("feature", StringType(), False),
    StructField("mean", DoubleType(), True),
    StructField("scale", DoubleType(), True),
])


# -- jobs ---------------------------------------------------------------------

def feature_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact per-feature medians over labelled rows, stored with the model state."""
    run = model_run(spark, source_dir)
    rows = [(c, float(v), int(n)) for c, (v, n) in run.medians().items()]
    return write_table(_stats_frame(spark, rows, MEDIAN_SCHEMA), run.folder("medians"),
                       replace=True)


def approx_feature_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature medians within 1% rank error, in one pass."""
    labelled = model_run(spark, source_dir).labelled()
    med = quantiles.approx_medians(labelled, PANEL_FEATURES, rank_error=0.01)
    rows = [(c, v, n) for c, (v, n) in med.items()]
    return _stats_frame(spark, rows, MEDIAN_SCHEMA)


def impute_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows with missing features filled by their medians."""
    return model_run(spark, source_dir).imputed()


def train_validation_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored split assignment of every labelled row."""
    return model_run(spark, source_dir).split().select(*PANEL_KEYS, "split")


def scaler_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and scale of each model input over training rows, stored."""
    run = model_run(spark, source_dir)
    rows = [(c, *run.scaler()[c]) for c in MODEL_INPUTS]
    return write_table(_stats_frame(spark, rows, SCALER_SCHEMA), run.folder("scaler"), replace=True)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready feature vectors of both splits."""
    train, val = model_run(spark, source_dir).feature_rows()
    cols = [*PANEL_KEYS, "split", "features", "label"]
    return train.select(*cols).unionByName(val.select(*cols))


def validation_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed-order mini-batches of the validation rows."""
    _, val = model_run(spark, source_dir).feature_rows()
    return val.select(*PANEL_KEYS, "position", "batch")


def assign_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every epoch's shard and mini-batch of every training row."""
    run = model_run(spark, source_dir)
    train, _ = run.feature_rows()
    cfg = run.settings.train_config()
    n_train = run.counts()[0] - run.counts()[1]
    shards = cfg.n_shards or shard_count(n_train, cfg.shard_rows)
    return batches_per_epoch(train, PANEL_KEYS, cfg.epochs, cfg.seed, shards, cfg.batch_size)


def _mean_predictions(run: ModelRun) -> DataFrame:
    train, val = run.feature_rows()
    mean = train.agg(F.avg("label")).collect()[0][0]
    return val.withColumn("prediction", F.lit(float(mean)))


def baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out error of predicting the training-mean label for every row."""
    m = regression_metrics(_mean_predictions(model_run(spark, source_dir)), "label", "prediction")
    return m.select(F.col("rows").alias("validation_rows"), "mse", "rmse", "mae", "r2")


def batch_mean_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of validation batch losses beside the row-weighted loss,
    for the training-mean predictor."""
    scored = _mean_predictions(model_run(spark, source_dir)).select(
        "batch", "position", ((F.col("prediction") - F.col("label")) ** 2).alias("se"))
    loss, batches = batch_mean_loss(scored)
    row_loss = scored.agg(F.avg("se")).collect()[0][0]
    schema = StructType([StructField("batches", LongType(), False),
                         StructField("batch_mean_loss", DoubleType(), True),
                         StructField("row_mean_loss", DoubleType(), True)])
    return spark.createDataFrame([(batches, loss, row_loss)], schema)


def label_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least and greatest validation label."""
    _, val = model_run(spark, source_dir).feature_rows()
    return value_range(val, "label").select(F.col("min_value").alias("min_label"),
                                            F.col("max_value").alias("max_label"))


def fit_mlp(spark: SparkSession, source_dir: str) -> DataFrame:
    """The network's parameters after the last epoch, one row per parameter."""
    return parameters_df(spark, model_run(spark, source_dir).trained().last)


def loss_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training and validation loss of every epoch (a stored table)."""
    return model_run(spark, source_dir).history()


def best_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The epoch with the lowest finite validation loss, earliest on a tie."""
    hist = model_run(spark, source_dir).history()
    finite = hist.where(~F.isnan("val_loss") & ~F.col("val_loss").isin(float("inf"), float("-inf"))
                        & F.col("val_loss").isNotNull())
    best = finite.agg(F.min_by(F.struct("epoch", "val_loss"),
                               F.struct("val_loss", "epoch")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.epoch", "b.val_loss")


def predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last epoch's prediction for every validation row, dropout off."""
    return model_run(spark, source_dir).validation_predictions().select(
        *PANEL_KEYS, "prediction", "label")


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """(actual, predicted) per validation row with the ends of the y = x line."""
    preds = model_run(spark, source_dir).validation_predictions()
    ends = value_range(preds, "label").first()
    return preds.select(
        *PANEL_KEYS, F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        F.lit(ends["min_value"]).cast("double").alias("line_min"),
        F.lit(ends["max_value"]).cast("double").alias("line_max"))


def train_and_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole modelling job; one row of counts, best epoch and hold-out error."""
    return model_run(spark, source_dir).metrics()


def scored_panel(spark: SparkSession, source_dir: str, model: StoredModel) -> DataFrame:
    """Every panel row scored with a stored model's medians, scaler and weights."""
    panel = panel_jobs.build_panel(spark, source_dir)
    filled = impute(panel, model.medians)
    return filled.select(
        *PANEL_KEYS,
        prediction(model.params, [c for c in _standardized(model)]).alias("prediction"),
        F.col(LABEL).alias("label"))


def _standardized(model: StoredModel):
    return [(F.col(c) - F.lit(model.scaler[c][0])) / F.lit(model.scaler[c][1])
            for c in MODEL_INPUTS]


def score_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every panel row with the stored model, written as a table."""
    run = model_run(spark, source_dir)
    return write_table(scored_panel(spark, source_dir, run.model()), run.folder("scored_panel"),
                       replace=True)


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation predictions from the model as held by training and from the
    model re-read from storage; the two must agree exactly."""
    run = model_run(spark, source_dir)
    result = run.trained()
    held = run.stored_model(result.best)
    loaded = load_model(spark, run.model_path())
    _, val = run.feature_rows()
    rows = run.imputed().join(val.select(*PANEL_KEYS), PANEL_KEYS, "left_semi")
    return rows.select(
        *PANEL_KEYS,
        prediction(held.params, _standardized(held)).alias("before"),
        prediction(loaded.params, _standardized(loaded)).alias("after"))


def training_restart(spark: SparkSession, source_dir: str, stop_after: int = 20) -> DataFrame:
    """Train, stop after ``stop_after`` epochs, resume from the saved state and
    return the resumed run's loss history."""
    run = model_run(spark, source_dir)
    state_dir = run.folder("restart_state", f"attempt-{uuid.uuid4().hex}")
    first = run.trainer(state_dir)
    try:
        first.fit(stop_after=stop_after)
    finally:
        first.close()
    second = run.trainer(state_dir)
    try:
        result = second.fit()
    finally:
        second.close()
    rows = [(r.epoch, r.train_loss, r.val_loss) for r in result.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


__all__ = [
    "EpochRecord",
    "ModelRun",
    "ModelSettings",
    "actual_vs_predicted",
    "approx_feature_medians",
    "assign_batches",
    "baseline_metrics",
    "batch_mean_loss_report",
    "best_epoch",
    "feature_medians",
    "fit_mlp",
    "impute_features",
    "label_range",
    "loss_history",
    "model_round_trip",
    "model_run",
    "predict",
    "scaler_fit",
    "score_panel",
    "standardize_features",
    "train_and_evaluate",
    "train_validation_split",
    "training_restart",
    "validation_batches",
]
