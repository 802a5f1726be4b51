"""Declared schemas of the eight sources and of the tables the jobs write.

Schemas are declared, never inferred: inference reads a county code such as
'01001' as the number 1001 and costs an extra pass over every file. Large column
families (the per-hazard metrics, the month-end value columns) are generated from
their naming rule.
"""

from __future__ import annotations

import calendar

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

D, I, L, S = DoubleType(), IntegerType(), LongType(), StringType()


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The four monthly measure tables and the value column each one carries.
MEASURES: dict[str, str] = {
    "avg_temperature": "avg_temp_f",
    "max_temperature": "max_temp_f",
    "min_temperature": "min_temp_f",
    "precipitation": "precip_inches",
}

# Sources whose text may hold line breaks.
TEXT_WITH_BREAKS = {"hazard_info", "data_dictionary"}

# The 18 natural hazards of the county table, by column prefix, in source order.
HAZARD_PREFIXES: list[str] = [
    "AVLN", "CFLD", "CWAV", "DRGT", "ERQK", "HAIL", "HWAV", "HRCN", "ISTM",
    "LNDS", "LTNG", "RFLD", "SWND", "TRND", "TSUN", "VLCN", "WFIR", "WNTW",
]

# The 26 metrics each hazard has in the county table, in source order; the
# rating metrics are text, the others numbers.
HAZARD_METRICS: list[str] = [
    "EVNTS", "AFREQ", "EXP_AREA", "EXPB", "EXPP", "EXPPE", "EXPA", "EXPT",
    "HLRB", "HLRP", "HLRA", "HLRR", "EALB", "EALP", "EALPE", "EALA", "EALT",
    "EALS", "EALR", "ALRB", "ALRP", "ALRA", "ALR_NPCTL", "RISKV", "RISKS", "RISKR",
]
TEXT_HAZARD_METRICS = {"HLRR", "EALR", "RISKR"}

EVENT_COLUMNS: list[str] = [f"{p}_EVNTS" for p in HAZARD_PREFIXES]
DROUGHT_COLUMN = "DRGT_AFREQ"
FLOOD_COLUMN = "RFLD_RISKS"

# County-wide columns of the county table that precede the hazard metrics.
COUNTY_HAZARD_LEADING: list[tuple[str, DataType]] = [
    ("OID_", L), ("NRI_ID", S), ("STATE", S), ("STATEABBRV", S), ("STATEFIPS", S),
    ("COUNTY", S), ("COUNTYTYPE", S), ("COUNTYFIPS", S), ("STCOFIPS", I),
    ("POPULATION", L), ("BUILDVALUE", D), ("AGRIVALUE", D), ("AREA", D),
    ("RISK_VALUE", D), ("RISK_SCORE", D), ("RISK_RATNG", S), ("RISK_SPCTL", D),
    ("EAL_SCORE", D), ("EAL_RATNG", S), ("EAL_SPCTL", D), ("EAL_VALT", D),
    ("EAL_VALB", D), ("EAL_VALP", D), ("EAL_VALPE", D), ("EAL_VALA", D),
    ("ALR_VALB", D), ("ALR_VALP", D), ("ALR_VALA", D), ("ALR_NPCTL", D),
    ("ALR_VRA_NPCTL", D), ("SOVI_SCORE", D), ("SOVI_RATNG", S), ("SOVI_SPCTL", D),
    ("RESL_SCORE", D), ("RESL_RATNG", S), ("RESL_SPCTL", D), ("RESL_VALUE", D),
    ("CRF_VALUE", D),
]

# First and last month of the wide home-value table.
FIRST_VALUE_MONTH = (2000, 1)
LAST_VALUE_MONTH = (2025, 10)

HOME_VALUE_LEADING: list[tuple[str, DataType]] = [
    ("RegionID", L), ("SizeRank", I), ("RegionName", S), ("RegionType", S),
    ("StateName", S), ("State", S), ("Metro", S), ("StateCodeFIPS", I),
    ("MunicipalCodeFIPS", I),
]


def month_end_column_names(
    first: tuple[int, int] = FIRST_VALUE_MONTH, last: tuple[int, int] = LAST_VALUE_MONTH
) -> list[str]:
    """value_YYYY_MM_DD for the last day of every month from first to last."""
    names = []
    year, month = first
    while (year, month) <= last:
        day = calendar.monthrange(year, month)[1]
        names.append(f"value_{year:04d}_{month:02d}_{day:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return names


def measure_schema(value_column: str) -> StructType:
    return _struct([("fips", I), ("date", S), ("year", I), ("month", I), (value_column, D)])


def county_hazards_schema() -> StructType:
    fields = list(COUNTY_HAZARD_LEADING)
    for prefix in HAZARD_PREFIXES:
        for metric in HAZARD_METRICS:
            fields.append((f"{prefix}_{metric}", S if metric in TEXT_HAZARD_METRICS else D))
    fields.append(("NRI_VER", S))
    return _struct(fields)


def home_values_schema() -> StructType:
    return _struct(HOME_VALUE_LEADING + [(n, D) for n in month_end_column_names()])


HAZARD_INFO_SCHEMA = _struct([
    ("OID_", L), ("Hazard", S), ("Prefix", S), ("Service", S), ("Start", I),
    ("End_", I), ("TotalYears", I), ("FrequencyModel", S), ("EAL_Building", S),
    ("EAL_Population", S), ("EAL_Agriculture", S), ("PeriodOfRecord", S), ("NRI_VER", S),
])

DATA_DICTIONARY_SCHEMA = _struct([
    ("Sort", I), ("Field_Name", S), ("Field_Alias", S), ("Type", S), ("Length", I),
    ("Relevant_Layer", S), ("Metric_Type", S), ("Version", S), ("Version_Date", S),
])


def source_schemas() -> dict[str, StructType]:
    """Declared schema of every named source."""
    schemas = {name: measure_schema(value) for name, value in MEASURES.items()}
    schemas["county_hazards"] = county_hazards_schema()
    schemas["home_values"] = home_values_schema()
    schemas["hazard_info"] = HAZARD_INFO_SCHEMA
    schemas["data_dictionary"] = DATA_DICTIONARY_SCHEMA
    return schemas


def required_columns() -> dict[str, list[str]]:
    """Columns a later job needs from each source."""
    req = {name: ["fips", "year", "month", value] for name, value in MEASURES.items()}
    req["county_hazards"] = ["STCOFIPS", *EVENT_COLUMNS, DROUGHT_COLUMN, FLOOD_COLUMN]
    req["home_values"] = ["StateCodeFIPS", "MunicipalCodeFIPS", *month_end_column_names()]
    req["hazard_info"] = []
    req["data_dictionary"] = []
    return req


# Tables the jobs write.
PANEL_FEATURES: list[str] = [
    "avg_temp_f", "max_temp_f", "min_temp_f", "precip_inches",
    "total_events", "drought_severity", "flood_risk_score",
]
LABEL = "price_change"
PLACEHOLDER_FEATURE = "sea_level_change"
# The eight model inputs in network order.
MODEL_INPUTS: list[str] = [
    "avg_temp_f", "max_temp_f", "min_temp_f", "precip_inches", PLACEHOLDER_FEATURE,
    "total_events", "drought_severity", "flood_risk_score",
]

PANEL_SCHEMA = _struct([
    ("fips", S), ("year", I), ("month", I), ("avg_temp_f", D), ("max_temp_f", D),
    ("min_temp_f", D), ("precip_inches", D), ("total_events", I),
    ("drought_severity", D), ("flood_risk_score", D), ("price_change", D),
])
PANEL_KEYS = ["fips", "year", "month"]

FEATURE_ROWS_SCHEMA = _struct([
    ("fips", S), ("year", I), ("month", I), ("split", S),
    ("features", ArrayType(DoubleType(), True)), ("label", D),
])

REJECTED_KEYS_SCHEMA = _struct([
    ("source", S), ("row_id", L), ("fips", S), ("reason", S),
])

__all__ = [
    "DATA_DICTIONARY_SCHEMA",
    "DROUGHT_COLUMN",
    "EVENT_COLUMNS",
    "FEATURE_ROWS_SCHEMA",
    "FLOOD_COLUMN",
    "HAZARD_INFO_SCHEMA",
    "HAZARD_PREFIXES",
    "LABEL",
    "MEASURES",
    "MODEL_INPUTS",
    "PANEL_FEATURES",
    "PANEL_KEYS",
    "PANEL_SCHEMA",
    "PLACEHOLDER_FEATURE",
    "REJECTED_KEYS_SCHEMA",
    "county_hazards_schema",
    "home_values_schema",
    "measure_schema",
    "month_end_column_names",
    "required_columns",
    "source_schemas",
]
