"""Forecasts of the coming year's growth: rows, parts and inputs against pandas."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duck import run_sql
from panelwright.config import job_folder
from panelwright.plans import growth_jobs
from panelwright.plans.panel_jobs import build_panel
from panelwright.plans.panel_sql import PANEL_DEFINITIONS
from panelwright.sources.schemas import MEASURES

KEYS = ["fips", "year", "month"]


def expected_rows(spark, source):
    """past_growth, next_growth, part and the year's mean of each measure, month by month."""
    levels = run_sql(source, PANEL_DEFINITIONS + "SELECT county, period, level FROM levels WHERE level > 0 AND isfinite(level)")
    level = {(c, p): v for c, p, v in levels.itertuples(index=False)}
    panel = build_panel(spark, source).toPandas()
    panel["period"] = panel.year * 12 + panel.month - 1
    rows = []
    for fips, county in panel.sort_values("period").groupby("fips"):
        for r in county.itertuples():
            a, b, c = (level.get((int(fips), r.period + k)) for k in (-12, 0, 12))
            if a and b:
                seen = county[(county.period > r.period - 12) & (county.period <= r.period)]
                rows.append((fips, r.year, r.month, r.period, (b / a - 1) * 100, (c / b - 1) * 100 if c else np.nan,
                             *(seen[m].mean() for m in MEASURES.values())))
    want = pd.DataFrame(rows, columns=[*KEYS, "period", "past_growth", "next_growth", *MEASURES.values()])
    months = sorted(want.period[want.next_growth.notna()].unique())
    test = months[-(-(-len(months) // 5))]
    want["part"] = np.select([want.next_growth.isna(), want.period >= test, want.period <= test - 12], ["open", "test", "train"], "gap")
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_of_the_coming_year(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    got = growth_jobs.next_year_growth_forecast(spark, source)
    assert got.columns == [*KEYS, "part", "past_growth", "next_growth", "forecast"]
    got, want = got.toPandas().sort_values(KEYS), expected_rows(spark, source).sort_values(KEYS)
    assert got[[*KEYS, "part"]].values.tolist() == want[[*KEYS, "part"]].values.tolist()
    assert set(got.part) == {"open", "test", "gap", "train"}
    for c in ("past_growth", "next_growth"):
        assert np.allclose(got[c], want[c], rtol=1e-9, atol=1e-9, equal_nan=True)
    inputs = spark.read.parquet(job_folder(spark, source, "next-year-growth", growth_jobs.ModelSettings().tag(), "rows"))
    inputs = inputs.toPandas().sort_values(KEYS)
    for c in MEASURES.values():
        assert np.allclose(inputs[c], want[c], rtol=1e-9, equal_nan=True)
    assert np.isfinite(got.forecast).all()
    train = got[got.part == "train"]
    assert ((train.forecast - train.next_growth) ** 2).mean() <= 1.1 * train.next_growth.var(ddof=0)


def test_no_year_to_learn_from(spark):
    rows = spark.createDataFrame([("01001", 2020, 1, None), ("01001", 2020, 2, 3.0)], "fips string, year int, month int, next_growth double")
    part = growth_jobs.growth_parts(rows)
    assert [r[0] for r in rows.orderBy("month").select(part).collect()] == ["open", "test"]
    unknown = rows.filter(F.col("next_growth").isNull())
    assert [r[0] for r in unknown.select(growth_jobs.growth_parts(unknown)).collect()] == ["open"]
