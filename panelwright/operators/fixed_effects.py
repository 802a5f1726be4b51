"""Least squares with a constant for every unit and every period.

A regression of county-months with a constant per county would have as many columns as
there are counties. Taking each county's means away removes those constants exactly, so
what is left to solve has one column per period and feature, however many counties there
are. Tasks add up that small matrix for the counties they hold; only the sums move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.config import ship_package

# Shares of a column's size below which what the others leave of it is rounding error.
_NOTHING = 1e-11
_NO_PERIOD = 1e-12
_UNITS_AT_ONCE = 1000


def _unit_moments(periods: np.ndarray, width: int):
    """Per task: the matrix of cross-products of all period dummies and values, each less
    its unit's mean, and below it the squares of the values themselves."""
    n = len(periods)

    def add(total: np.ndarray, units: pd.Series) -> None:
        rows = np.repeat(np.arange(len(units)), [len(u) for u in units])
        seen = np.array([(r["period"], *r["of"]) for u in units for r in u], dtype=np.float64)
        at, values = np.searchsorted(periods, seen[:, 0]), seen[:, 1:]
        size = np.bincount(rows).astype(np.float64)
        mean = np.stack([np.bincount(rows, v) / size for v in values.T], axis=1)
        inner = values - mean[rows]
        member = np.zeros((len(units), n))
        np.add.at(member, (rows, at), 1 / np.sqrt(size[rows]))
        total[:n, :n] -= member.T @ member
        total[np.arange(n), np.arange(n)] += np.bincount(at, minlength=n)
        for k in range(width):
            total[:n, n + k] += np.bincount(at, inner[:, k], minlength=n)
        total[n:n + width, n:] += inner.T @ inner
        total[-1, n:] += (values * values).sum(0)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n + width + 1, n + width))
        for frame in frames:
            for first in range(0, len(frame), _UNITS_AT_ONCE):
                add(total, frame["seen"].iloc[first:first + _UNITS_AT_ONCE])
        yield pd.DataFrame({"line": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    return run


def _added(partials: DataFrame) -> np.ndarray:
    """The tasks' matrices added up, line by line."""
    added = F.expr("aggregate(slice(parts, 2, size(parts)), parts[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))")
    lines = (partials.groupBy("line").agg(F.sort_array(F.collect_list("sums")).alias("parts"))
             .select("line", added.alias("sums")).collect())
    return np.array([r["sums"] for r in sorted(lines, key=lambda r: r["line"])])


def _solved(moments: np.ndarray, periods: int, rows: int, units: int) -> list[tuple[float | None, float | None]]:
    """Slope and standard error of each feature; the last value is the label."""
    of_periods, mixed = moments[:periods, :periods], moments[:periods, periods:]
    inner, size = moments[periods:-1, periods:], np.sqrt(moments[-1, periods:])
    size[size == 0] = 1.0
    # Periods that no unit joins to the others leave one dummy too many each.
    root, axes = np.linalg.eigh(of_periods)
    kept = root > _NO_PERIOD * max(root.max(), 1.0)
    part = (axes[:, kept] / np.sqrt(root[kept])).T @ mixed
    left = (inner - part.T @ part) / np.outer(size, size)
    features, label = left[:-1, :-1], left[:-1, -1]
    root, axes = np.linalg.eigh(features)
    free = root > _NOTHING
    inverse = (axes[:, free] / root[free]) @ axes[:, free].T
    slopes = inverse @ label
    determined = (np.abs(axes[:, ~free]) < 1e-6).all(1)
    spare = rows - units - int(kept.sum()) - int(free.sum())
    error = max(left[-1, -1] - slopes @ label, 0.0) / spare if spare > 0 else None
    scale = size[-1] / size[:-1]
    return [(float(slopes[k] * scale[k]), None if error is None else float(np.sqrt(error * inverse[k, k]) * scale[k]))
            if determined[k] else (None, None) for k in range(len(slopes))]


def fixed_effect_slopes(df: DataFrame, unit: str, period: str, features: list[str], label: str) -> DataFrame:
    """One row per feature: its slope (``coefficient``) in the least-squares fit of
    ``label`` on all ``features`` with a constant per ``unit`` and per ``period`` (an
    integer), the classical ``std_error``, and ``rows``.

    Only rows with finite values in all columns count. A slope that the rows do not
    determine is NULL; with no degree of freedom left, so is every standard error. A unit
    has at most a row per period or so: its rows are gathered in one array."""
    spark = df.sparkSession
    ship_package(spark)
    columns = [*features, label]
    finite = [f"{c} is not null AND NOT isnan({c}) AND abs({c}) < double('infinity')" for c in columns]
    rows = df.filter(" AND ".join(finite)).select(unit, period, F.array(*[F.col(c).cast("double") for c in columns]).alias("of"))
    units = rows.groupBy(unit).agg(F.collect_list(F.struct(F.col(period).alias("period"), "of")).alias("seen")).select("seen")
    units = units.persist()
    periods = np.array(sorted(r[0] for r in rows.select(period).distinct().collect()), np.float64)
    n, held = units.agg(F.coalesce(F.sum(F.size("seen")), F.lit(0)), F.count("*")).first()
    found = [(None, None)] * len(features)
    if n:
        partials = units.mapInPandas(_unit_moments(periods, len(columns)), "line int, sums array<double>")
        found = _solved(_added(partials), len(periods), n, held)
    units.unpersist()
    return spark.createDataFrame([(f, *of, int(n)) for f, of in zip(features, found)],
                                 "feature string, coefficient double, std_error double, rows long")
