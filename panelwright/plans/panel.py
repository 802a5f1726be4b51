"""The county-by-month panel.

Plan shape (one lazy plan; ``explain`` shows it):

1. the four measure scans, pruned to five columns, unioned;
2. one hash aggregation on (fips, year, month) collapses re-sent rows and aligns
   the four readings (partial aggregation before the single shuffle);
3. county hazard attributes and home-value levels, both one row per county,
   joined on the integer county code, broadcast when their measured size fits;
4. the month's change computed from the county's level array, by position;
   when only the level arrays are too large to broadcast, the long change
   table is joined on the full county-month key instead, so the panel keeps
   the partitioning of step 2 and only the price side is shuffled (when both
   county tables are too large, both joins share one shuffle of the panel by
   county);
5. the county code rendered as 5-character text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.keys import county_text
from panelwright.operators.attributes import (
    HAZARD_INPUT_COLUMNS,
    unique_county_attributes,
)
from panelwright.operators.joins import (
    DEFAULT_BROADCAST_BYTES,
    attribute_row_bytes,
    bounded_broadcasts,
    join_price_change,
    join_price_change_long,
    level_row_bytes,
)
from panelwright.operators.measures import align_measures
from panelwright.operators.prices import price_changes_long_int, price_grid
from panelwright.sources.readers import Sources
from panelwright.sources.schemas import MEASURES, PANEL_SCHEMA


@dataclass
class PanelInputs:
    """The six sources the panel reads, reduced to the columns it needs."""

    measures: dict[str, DataFrame]
    hazards: DataFrame
    home_values: DataFrame

    @classmethod
    def read(cls, sources: Sources, measures: list[str] | None = None) -> PanelInputs:
        names = measures or list(MEASURES)
        return cls(
            measures={n: sources.read(n, ["fips", "date", "year", "month", MEASURES[n]])
                      for n in names},
            hazards=sources.read("county_hazards", HAZARD_INPUT_COLUMNS),
            home_values=sources.read("home_values"),
        )


def to_panel_schema(df: DataFrame) -> DataFrame:
    """Render the county code as text and order the columns as the panel."""
    cols = []
    for field in PANEL_SCHEMA.fields:
        if field.name == "fips":
            cols.append(county_text("fips").alias("fips"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_price_change(panel: DataFrame, home: DataFrame,
                      budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add each row's month-over-month home-value change. ``panel`` is keyed by
    the integer county code and partitioned on the county-month key."""
    grid = price_grid(home)
    [(levels_side, small)] = bounded_broadcasts(
        [(grid.levels, home, level_row_bytes(grid.periods))], budget_bytes)
    if small:
        return join_price_change(panel, levels_side, grid.first_period)
    return join_price_change_long(panel, price_changes_long_int(grid))


def with_attributes(panel: DataFrame, hazards: DataFrame,
                    budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add each county's hazard attributes (NULL for absent or ambiguous
    counties)."""
    attrs = unique_county_attributes(hazards)
    [(side, _)] = bounded_broadcasts([(attrs, hazards, attribute_row_bytes(attrs))],
                                     budget_bytes)
    return panel.join(side, "fips", "left")


def build_panel(inputs: PanelInputs, budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The 11-column panel: one row per distinct (fips, year, month) of average
    temperature with the other readings, the county's hazard attributes and the
    month's home-value change."""
    aligned = align_measures(inputs.measures)
    attrs = unique_county_attributes(inputs.hazards)
    grid = price_grid(inputs.home_values)
    # Each county table has at most one row per source row, so the source row
    # counts bound their sizes.
    (attrs_side, attrs_small), (levels_side, levels_small) = bounded_broadcasts(
        [(attrs, inputs.hazards, attribute_row_bytes(attrs)),
         (grid.levels, inputs.home_values, level_row_bytes(grid.periods))],
        budget_bytes)
    with_attrs = aligned.join(attrs_side, "fips", "left")
    if levels_small or not attrs_small:
        # Broadcast levels, or a panel already shuffled by county for the
        # attributes: the county-keyed join adds no shuffle of the panel.
        labelled = join_price_change(with_attrs, levels_side, grid.first_period)
    else:
        labelled = join_price_change_long(with_attrs, price_changes_long_int(grid))
    return to_panel_schema(labelled)


def climate_panel(measures: dict[str, DataFrame]) -> DataFrame:
    """The four measures aligned on average temperature's county-months."""
    return to_panel_schema(align_measures(measures))


def temperature_price_slice(avg: DataFrame, home: DataFrame,
                            budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each county-month's average temperature beside its home-value change."""
    aligned = align_measures({"avg_temperature": avg})
    joined = with_price_change(aligned, home, budget_bytes)
    return joined.select(county_text("fips").alias("fips"), "year", "month",
                         "avg_temp_f", "price_change")


def attributes_by_month(avg: DataFrame, hazards: DataFrame,
                        budget_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each county's hazard attributes repeated on every month it has an average
    temperature reading."""
    aligned = align_measures({"avg_temperature": avg})
    joined = with_attributes(aligned, hazards, budget_bytes)
    return joined.select(county_text("fips").alias("fips"), "year", "month", "avg_temp_f",
                         "total_events", "drought_severity", "flood_risk_score")
