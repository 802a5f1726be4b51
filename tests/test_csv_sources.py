"""Headed CSV with declared schemas: text keys keep leading zeros, empty fields
read as NULL, zero stays zero, and text with commas, quotes, line breaks or
non-ASCII letters survives. The rows are made up for the test."""

import math

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelwright.sources.readers import Sources, read_csv
from panelwright.sources.schemas import PANEL_SCHEMA
from panelwright.sources.sinks import read_csv_folder, write_csv_folder

SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("key", StringType()),
    StructField("value", DoubleType()),
])

ROWS = [
    (1, 'Dona Ana, "the county"', "01001", 0.0),
    (2, "Doña Ana\nCounty", "00007", None),
    (3, None, "48453", 0.1 + 0.2),
    (4, "", None, -1e-300),
    (5, "Saint-Barthélemy, Ö", "99999", 123456789.123456789),
]


def test_csv_round_trip_keeps_text_and_values(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv_folder(df, f"{scratch}/csv")
    back = {r.id: r for r in read_csv_folder(spark, f"{scratch}/csv", SCHEMA).collect()}
    for rid, name, key, value in ROWS:
        r = back[rid]
        # NULL is an empty field, so an empty string also reads back as NULL.
        assert r.name == (name or None) and r.key == key
        assert (r.value is None and value is None) or r.value == value


def test_read_csv_with_declared_schema_keeps_leading_zeros(spark, scratch):
    path = f"{scratch}/hv.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,name,key,value\n1,"Ada, County",01001,0\n2,,,\n')
    declared = {r.id: r for r in read_csv(spark, path, SCHEMA).collect()}
    assert declared[1].key == "01001" and declared[1].value == 0.0
    assert declared[2].name is None and declared[2].key is None
    inferred = read_csv(spark, path).collect()
    assert inferred[0].key == 1001


def test_panel_csv_round_trip_is_exact(spark, scratch):
    rows = [("01001", 2000, 1, 1.5, None, math.pi, 0.0, 3, None, 45.47, -0.123456789)]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    write_csv_folder(df, f"{scratch}/panel")
    assert read_csv_folder(spark, f"{scratch}/panel", PANEL_SCHEMA).collect() == df.collect()


def test_sources_read_csv_folder_layout(spark, scratch):
    schema = Sources(spark, scratch).schema("hazard_info")
    rows = [(1, " Drought ", "DRGT", None, 2000, None, 20, "x", "Yes", "No", "Yes", "p", "v")]
    (spark.createDataFrame(rows, schema).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{scratch}/hazard_info.csv"))
    got = Sources(spark, scratch, fmt="csv").read("hazard_info").collect()
    assert got[0].Hazard == " Drought " and got[0].End_ is None and got[0].OID_ == 1


def test_csv_columns_are_matched_by_name(spark, scratch):
    with open(f"{scratch}/precipitation.csv", "w", encoding="utf-8") as fh:
        fh.write("month,extra,precip_inches,fips,date,year\n7,x,1.5,1001,2003-07-01,2003\n")
    row = Sources(spark, scratch, fmt="csv").read("precipitation").first()
    assert (row.fips, row.year, row.month, row.precip_inches) == (1001, 2003, 7, 1.5)
    with open(f"{scratch}/mixed.csv", "w", encoding="utf-8") as fh:
        fh.write("key,value,id,name\n007,2.5,1,a\n")
    assert tuple(read_csv(spark, f"{scratch}/mixed.csv", SCHEMA).first()) == (1, "a", "007", 2.5)


def test_month_columns_may_be_named_by_date(spark, scratch):
    with open(f"{scratch}/home_values.csv", "w", encoding="utf-8") as fh:
        fh.write("2000-02-29,RegionID,2000-01-31\n200.5,7,100.5\n")
    row = Sources(spark, scratch, fmt="csv").read("home_values").first()
    assert (row.RegionID, row.value_2000_01_31, row.value_2000_02_29) == (7, 100.5, 200.5)
    assert row.value_2000_03_31 is None
