"""Model inputs: labelled rows, median imputation, standardisation.

Fitted statistics (seven medians, eight means and scales) are a handful of
numbers; they are applied as literals inside one projection, so applying them
needs no join and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.nulls import nan_to_null
from panelwright.sources.schemas import (
    LABEL,
    MODEL_INPUTS,
    PANEL_FEATURES,
    PANEL_KEYS,
    PLACEHOLDER_FEATURE,
)


def labelled_rows(panel: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is neither NULL nor NaN (infinite labels are kept)."""
    return panel.where(nan_to_null(label).isNotNull())


def impute(df: DataFrame, medians: dict[str, float],
           features: list[str] = PANEL_FEATURES, inputs: list[str] = MODEL_INPUTS,
           others: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """Fill missing (NULL or NaN) features with their median, add the constant
    placeholder input, and return keys, the eight inputs and the ``others``."""
    filled = {c: F.coalesce(nan_to_null(c), F.lit(float(medians[c]))) for c in features}
    filled[PLACEHOLDER_FEATURE] = F.lit(0.0)
    return df.select(*PANEL_KEYS,
                     *[filled[c].cast("double").alias(c) for c in inputs
                       if c in filled],
                     *others)


def fit_scaler(train: DataFrame,
               inputs: list[str] = MODEL_INPUTS) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each input over ``train``; a
    zero deviation gives scale 1.0 so a constant input standardises to 0."""
    aggs = []
    for c in inputs:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}")]
    row = train.agg(*aggs).collect()[0]
    stats = {}
    for c in inputs:
        mean, std = row[f"mean_{c}"], row[f"std_{c}"]
        if mean is None:
            raise ValueError("cannot fit the scaler on zero training rows")
        stats[c] = (float(mean), 1.0 if not std else float(std))
    return stats


def standardized(stats: dict[str, tuple[float, float]],
                 inputs: list[str] = MODEL_INPUTS) -> list[Column]:
    """(x - mean) / scale per input, in input order."""
    return [(F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in inputs]


def feature_vector(stats: dict[str, tuple[float, float]],
                   inputs: list[str] = MODEL_INPUTS) -> Column:
    return F.array(*standardized(stats, inputs))
