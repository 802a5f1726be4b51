"""Questions to a stored model: what it would say of other inputs, and what it relies on.

No job here fits anything. Missing values are filled and inputs are standardised with the
statistics that are stored with the model. Means are exact sums of decimals, so a rerun
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.features import impute, standardized
from panelwright.operators.metrics import feature_elements, prediction
from panelwright.operators.split import digest_positions, with_split
from panelwright.plans.model_jobs import model_run, scored_panel
from panelwright.plans.model_store import load_model
from panelwright.plans.panel_jobs import build_panel
from panelwright.sources.schemas import LABEL, MODEL_INPUTS, PANEL_KEYS
from panelwright.sources.sinks import write_table

TEMPERATURES = ["avg_temp_f", "max_temp_f", "min_temp_f"]
# 2 °C.
WARMER_F = 3.6
INPUT_GROUPS = {"climate": [*TEMPERATURES, "precip_inches"], "hazards": ["total_events", "drought_severity", "flood_risk_score"]}


def _exact_mean(value: Column) -> Column:
    return F.avg(value.cast("decimal(28,15)")).cast("double")


def score_with_model(spark: SparkSession, source_dir: str, model_path: str, output: str) -> DataFrame:
    """Every panel row scored with the model stored at ``model_path``, written to the new
    folder ``output``. Without a model there the job fails; it never trains one."""
    return write_table(scored_panel(spark, source_dir, load_model(spark, model_path)), output)


def warming_scenario(spark: SparkSession, source_dir: str, warmer: float = WARMER_F) -> DataFrame:
    """Per county, the mean monthly change in home values that the model expects of its
    months as observed and with every temperature ``warmer`` °F higher, in one pass."""
    model = model_run(spark, source_dir).model()
    filled = impute(build_panel(spark, source_dir), model.medians)
    inputs = F.array(*standardized(model.scaler)).alias("observed")
    moved = F.array(*((F.col(c) + (warmer if c in TEMPERATURES else 0.0) - model.scaler[c][0]) / model.scaler[c][1]
                      for c in MODEL_INPUTS)).alias("warmer")
    scored = filled.select("fips", inputs, moved).select(
        "fips", *(prediction(model.params, feature_elements(c)).alias(c) for c in ("observed", "warmer")))
    means = scored.groupBy("fips").agg(F.count("*").alias("rows"), *(_exact_mean(F.col(c)).alias(c) for c in ("observed", "warmer")))
    return means.withColumn("effect", F.col("warmer") - F.col("observed"))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the hold-out error rises when an input, or a group of them, comes from the
    next validation row instead of the row's own."""
    run = model_run(spark, source_dir)
    model, (cut, _) = run.model(), run.cut()
    held_out = with_split(impute(run.labelled(), model.medians), PANEL_KEYS, run.settings.seed, cut).filter("split = 'validation'")
    rows = write_table(digest_positions(held_out).select(
        "position", F.array(*standardized(model.scaler)).alias("own"), F.col(LABEL).alias("label")),
        run.folder("importance_rows"), replace=True)
    following = rows.select(F.pmod(F.col("position") - 1, F.lit(cut.k)).alias("position"), F.col("own").alias("next"))
    inputs = {**{c: [c] for c in MODEL_INPUTS}, **INPUT_GROUPS}

    def error(taken: list[str]) -> Column:
        of = [F.col("next" if c in taken else "own")[k] for k, c in enumerate(MODEL_INPUTS)]
        return F.pow(prediction(model.params, of) - F.col("label"), F.lit(2.0))

    errors = rows.join(following, "position").select(error([]).alias("mse"), *(error(taken).alias(name) for name, taken in inputs.items()))
    means = errors.agg(*(_exact_mean(F.col(c)).alias(c) for c in errors.columns)).filter("mse is not null")
    each = F.array(*(F.struct(F.lit(name).alias("input"), F.col(name).alias("shuffled_mse")) for name in inputs))
    return means.select("mse", F.explode(each).alias("of")).select(
        "of.input", "mse", "of.shuffled_mse", (F.col("of.shuffled_mse") - F.col("mse")).alias("increase"))
