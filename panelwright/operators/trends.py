"""Rates of change over a county's whole record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.periods import period_index
from panelwright.operators.joins import bounded_broadcasts, level_row_bytes
from panelwright.operators.prices import price_grid


def warming_rates(aligned: DataFrame) -> DataFrame:
    """Per ``fips`` of ``aligned`` (fips, year, month, avg_temp_f; one row per month):
    complete_years, the years with all twelve readings, and warming_f_per_decade, the
    slope of their mean temperatures (NULL below two years)."""
    yearly = aligned.groupBy("fips", "year").agg(F.count("avg_temp_f").alias("n"), F.avg("avg_temp_f").alias("mean"))
    complete = F.col("n") == 12
    slope = F.regr_slope(F.when(complete, F.col("mean")), F.col("year").cast("double"))
    years = F.count_if(complete)
    return yearly.groupBy("fips").agg(years.alias("complete_years"),
                                      F.when(years >= 2, slope * 10).alias("warming_f_per_decade"))


def usable_level(level: Column) -> Column:
    """A home-value level to compute growth from: present, finite and above 0. NaN
    compares as greater than any number."""
    return (level > 0) & (level < float("inf"))


def yearly_growth(levels: Column) -> Column:
    """Percent a year between the first and the last usable of monthly ``levels``; NULL
    with fewer than two."""
    usable = F.filter(F.transform(levels, lambda level, k: F.struct(k.alias("k"), level.alias("level"))),
                      lambda x: usable_level(x["level"]))
    first, last = usable[0], F.element_at(usable, -1)
    growth = F.pow(last["level"] / first["level"], F.lit(12.0) / (last["k"] - first["k"])) - 1
    return F.when(F.size(usable) >= 2, growth * 100)


def growth_between(levels: Column, start: Column, end: Column) -> Column:
    """Percent growth of monthly ``levels`` from position ``start`` to ``end``; NULL unless
    both levels are usable."""
    a, b = F.get(levels, start), F.get(levels, end)
    return F.when(usable_level(a) & usable_level(b), (b / a - 1) * 100)


def beside_levels(rows: DataFrame, home: DataFrame) -> DataFrame:
    """``rows`` (fips INT, year, month, ...) of counties with home values, with the county's
    monthly ``levels`` and ``at``, the position of the row's month among them."""
    grid = price_grid(home)
    [(levels, _)] = bounded_broadcasts([(grid.levels, home, level_row_bytes(grid.periods))])
    return rows.join(levels, "fips").withColumn("at", period_index("year", "month") - grid.first_period)
