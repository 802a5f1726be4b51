"""Analyses of the panel: how climate and home values move together.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.keys import county_text
from panelwright.functions.periods import period_index
from panelwright.operators.attributes import HAZARD_INPUT_COLUMNS
from panelwright.operators.fixed_effects import fixed_effect_slopes
from panelwright.operators.market import RATING_SUFFIX, growth_by_rating, record_months, response_after
from panelwright.operators.measures import align_measures
from panelwright.operators.prices import price_grid
from panelwright.operators.profile import hazard_names
from panelwright.operators.trends import warming_rates, yearly_growth
from panelwright.plans.panel import with_attributes
from panelwright.plans.panel_jobs import build_panel
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import LABEL, MEASURES


def climate_effect_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a degree or an inch more means for home values in the same month, within a
    county: one slope per climate measure, net of all that lastingly sets counties apart
    and of all that moves the whole market in a month."""
    panel = build_panel(spark, source_dir).withColumn("period", period_index("year", "month"))
    return fixed_effect_slopes(panel, "fips", "period", list(MEASURES.values()), LABEL)


def county_warming_and_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county's warming over its complete years and its hazards beside the yearly
    growth of its home values, over the whole record of each."""
    src = Sources(spark, source_dir)
    avg = src.read("avg_temperature", ["fips", "date", "year", "month", "avg_temp_f"])
    counties = with_attributes(warming_rates(align_measures({"avg_temperature": avg})),
                               src.read("county_hazards", HAZARD_INPUT_COLUMNS))
    growth = price_grid(src.read("home_values")).levels.select("fips", yearly_growth(F.col("levels")).alias("growth_pct_per_year"))
    return counties.join(growth, "fips", "left").select(
        county_text("fips").alias("fips"), "complete_years", "warming_f_per_decade", "total_events", "drought_severity",
        "flood_risk_score", "growth_pct_per_year")


def growth_by_hazard_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-value growth of counties by how each hazard is rated there, beside the market's:
    the lasting differences that a regression within counties leaves out."""
    src = Sources(spark, source_dir)
    rated = [c for c in src.schema("county_hazards").names if c.endswith(RATING_SUFFIX)]
    growth = growth_by_rating(src.read("county_hazards", ["STCOFIPS", *rated]), src.read("home_values"))
    return growth.join(hazard_names(src.read("hazard_info")), "prefix", "left").select(
        "prefix", "hazard", "rating", "counties", "changes", "mean_change", "market_change")


def record_month_price_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home values in the year after record hot, cold, wet and dry months, beside the
    market's: effects that come too late for the same month's features."""
    src = Sources(spark, source_dir)
    readings = align_measures({n: src.read(n, ["fips", "date", "year", "month", MEASURES[n]])
                               for n in ("avg_temperature", "precipitation")})
    return response_after(record_months(readings), src.read("home_values"))
