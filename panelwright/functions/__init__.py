"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from panelwright.functions.keys import (
    county_code_from_parts,
    county_key_status,
    county_text,
)
from panelwright.functions.nulls import nan_to_null, zero_if_missing
from panelwright.functions.periods import (
    MonthColumn,
    month_columns,
    period_index,
    period_month,
    period_year,
)

__all__ = [
    "MonthColumn",
    "county_code_from_parts",
    "county_key_status",
    "county_text",
    "month_columns",
    "nan_to_null",
    "period_index",
    "period_month",
    "period_year",
    "zero_if_missing",
]
