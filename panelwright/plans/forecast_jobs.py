"""How well the network forecasts: error on counties and months it has never seen.

A split by rows leaves one county, and one month, on both sides, so its hold-out error
says nothing about new counties or later months. Here whole counties, or the latest
months, are held out, and medians and scales come from the training rows alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.nulls import nan_to_null
from panelwright.functions.periods import period_index
from panelwright.operators import quantiles
from panelwright.operators.features import impute
from panelwright.operators.metrics import feature_elements, prediction, regression_metrics
from panelwright.operators.split import group_split, split_digest, time_split
from panelwright.plans.model_jobs import ModelRun, ModelSettings, model_run
from panelwright.sources.schemas import LABEL, PANEL_KEYS

ERRORS = "split string, training_rows long, validation_rows long, train_mse double, mse double, rmse double, mae double, r2 double, baseline_mse double"


def forecast_splits(labelled: DataFrame, settings: ModelSettings = ModelSettings()) -> dict[str, Column]:
    """Both splits as columns of ``labelled``: by county, and by time."""
    held_out = settings.validation_fraction
    return {"county": group_split(labelled, ["fips"], settings.seed, held_out),
            "time": time_split(labelled, period_index("year", "month"), held_out)}


def county_month_forecast_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every labelled row's side in the split by counties and in the split by time."""
    labelled = model_run(spark, source_dir).labelled()
    splits = forecast_splits(labelled)
    return labelled.select(*PANEL_KEYS, *(column.alias(f"{name}_split") for name, column in splits.items()))


@dataclass
class ForecastRun(ModelRun):
    """A model run on labelled ``rows`` with a split of one's own (``side``, from
    their keys, is 'train' or 'validation').

    Statistics are fitted on the training rows only. A feature without any value there is
    0 throughout."""

    rows: DataFrame | None = None
    side: Column | None = None

    def labelled(self) -> DataFrame:
        return self.rows

    def _sides(self) -> dict[str, int]:
        return self._once("sides", lambda: {r["side"]: r["count"] for r in self.labelled().groupBy(self.side.alias("side")).count().collect()})

    def counts(self) -> tuple[int, int]:
        sides = self._sides()
        return sum(sides.values()), sides.get("validation", 0)

    def medians(self) -> dict[str, tuple[float, int]]:
        def run() -> dict[str, tuple[float, int]]:
            train = self.labelled().filter(self.side == "train")
            seen = train.agg(*(F.count(nan_to_null(c)).alias(c) for c in self.features)).first().asDict()
            known = [c for c in self.features if seen[c]]
            found = quantiles.exact_medians(train, known) if known else {}
            return {c: found.get(c, (0.0, 0)) for c in self.features}
        return self._once("medians", run)

    def imputed(self) -> DataFrame:
        return self.filled(self.labelled())

    def filled(self, rows: DataFrame, others: tuple[str, ...] = (LABEL,)) -> DataFrame:
        """Any ``rows`` as inputs of the network, with their ``others``."""
        medians = self.medians()
        unknown = {c: F.lit(None).cast("double") for c, (_, n) in medians.items() if not n}
        return impute(rows.withColumns(unknown), {c: m for c, (m, _) in medians.items()}, self.features, self.inputs, others)

    def imputed_with_split(self) -> DataFrame:
        return self.imputed().withColumn("digest", split_digest(self.settings.seed, PANEL_KEYS)).withColumn("split", self.side)

    def errors(self) -> tuple:
        """training_rows, validation_rows, train_mse, then mse, rmse, mae and r2 of the last
        epoch's model on the rows held out, and the error of predicting the mean label."""
        rows, held_out = self.counts()
        if rows == held_out:
            return rows - held_out, held_out, *[None] * 6
        result = self.trained()
        predicted = prediction(result.last, feature_elements()).alias("prediction")
        train, validation = (regression_metrics(side.select(predicted, "label"), "label", "prediction").first()
                             for side in self.feature_rows())
        mean = self.feature_rows()[0].agg(F.avg("label")).first()[0]
        baseline = self.feature_rows()[1].agg(F.avg((F.col("label") - mean) ** 2)).first()[0]
        return (rows - held_out, held_out, train["mse"], *(validation[m] for m in ("mse", "rmse", "mae", "r2")), baseline)


def forecast_holdout_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of a network on unseen counties, and of another one on later months, beside
    that of always predicting the mean training label."""
    base = model_run(spark, source_dir)
    labelled = base.labelled()
    runs = {name: ForecastRun(spark, source_dir, base.settings, f"forecast-{name}", labelled, side)
            for name, side in forecast_splits(labelled, base.settings).items()}
    with ThreadPoolExecutor(len(runs)) as pool:
        errors = pool.map(ForecastRun.errors, runs.values())
        rows = [(name, *of) for name, of in zip(runs, errors)]
    return spark.createDataFrame(rows, ERRORS)
