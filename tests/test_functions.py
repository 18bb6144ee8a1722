"""Column helpers on hand-made values, edges included."""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    co2_per_dwt_nm,
    co2_per_nm,
    coastal_region,
    lenient_number,
    lenient_year,
    ms_to_knots,
    sea_state,
    truthy_flag,
    whole_number,
)
from tidewater.functions.text import bool_word, collapse_spaces


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_ratios_golden(spark):
    row = spark.createDataFrame([(15000.5, 50000.0, 10000.0)], "co2 double, dist double, dwt double").select(
        co2_per_nm(F.col("co2"), F.col("dist")).alias("a"),
        co2_per_dwt_nm(F.col("co2"), F.col("dist"), F.col("dwt")).alias("b"),
    ).first()
    assert row.a == 300.01 and row.b == 30.001


@pytest.mark.parametrize("dist", [0.0, -5.0, None])
def test_ratio_needs_positive_distance(spark, dist):
    assert _one(spark, co2_per_nm(F.col("c"), F.col("d")), "c double, d double", [(100.0, dist)]) == [None]


def test_knots(spark):
    assert _one(spark, ms_to_knots(F.col("v")), "v double", [(10.0,)]) == [19.4]


def test_sea_state_bands(spark):
    rows = [(None,), (0.09,), (0.1,), (2.5,), (14.0,), (-1.0,)]
    got = _one(spark, sea_state(F.col("h")), "h double", rows)
    assert got == ["Unknown", "Calm (glassy)", "Calm (rippled)", "Moderate", "Very high", "Calm (glassy)"]


def test_coastal_region_edges(spark):
    rows = [(62.0, 4.0), (61.5, 4.99), (61.5, 5.0), (63.0, 5.0), (60.0, 6.0), (63.5, 11.0), (59.0, 6.5)]
    got = _one(spark, coastal_region(F.col("la"), F.col("lo")), "la double, lo double", rows)
    assert got == [
        "Sunnmore",
        "Offshore Norwegian Sea",
        "Other Norwegian Coast",
        "Sunnmore",
        "Bergen / Hordaland",
        "Trondheim / Trondelag",
        "Stavanger / Rogaland",
    ]


def test_truthy_flag(spark):
    rows = [(" yes ",), ("x",), ("1",), ("No",), ("1.0",), (None,), ("TRUE",), ("\tX\n",)]
    assert _one(spark, truthy_flag(F.col("t")), "t string", rows) == [True, True, True, False, False, False, True, True]


def test_lenient_number(spark):
    rows = [("200.5",), ("n/a",), ("NaN",), ("1,234",), (" 42 ",), ("Division by zero!",), ("",), (None,), ("1e3",), ("1d",)]
    got = _one(spark, lenient_number(F.col("t")), "t string", rows)
    assert got == [200.5, None, None, None, 42.0, None, None, None, 1000.0, None]


def test_lenient_year(spark):
    got = _one(spark, lenient_year(F.col("t")), "t string", [("2023",), ("2023.0",), ("",), ("2023.5",), (None,)])
    assert got == [2023, 2023, None, None, None]


def test_registry_words(spark):
    got = _one(spark, bool_word(F.col("t")), "t string", [("true",), ("TRUE ",), ("False",), ("",), (None,), ("yes",)])
    assert got == [True, True, False, None, None, None]
    got = _one(spark, whole_number(F.col("t")), "t string", [(" 2018",), ("",), ("20x8",), (None,)])
    assert got == [2018, None, None, None]


def test_collapse_spaces(spark):
    got = _one(spark, collapse_spaces(F.col("t")), "t string", [("  bergen   havn ",), ("",), ("\t",)])
    assert got == ["BERGEN HAVN", "", ""]


def test_report_files_with_mixed_layouts(spark, tmp_path):
    from tidewater.sources.emission_reports import ingest_emission_reports, read_report_files

    # Made-up report files for the test: two layouts, a repeated header and junk numbers.
    (tmp_path / "eu_mrv_2023.csv").write_text(
        "imo_number,vessel_name,reporting_period,total_co2_emissions_mt,monitoring_method_d,monitoring_method_d\n"
        "1234567,Ship A,2023,200.5,Yes,No\n"
        "7654321,Ship B,2023.0,n/a,x,\n"
    )
    (tmp_path / "mrv_export_2022.csv").write_text(
        "vessel_name,imo_number,total_co2_emissions_mt,reporting_period\n"
        "Ship C,1111111,\"1,234\",2022\n"
    )
    lines = read_report_files(spark, str(tmp_path))
    rows = {r.imo_number: r for r in ingest_emission_reports(lines, [2022, 2023]).collect()}
    assert rows["1234567"].total_co2_emissions_mt == 200.5 and rows["1234567"].monitoring_method_d is True
    assert rows["7654321"].reporting_period == 2023 and rows["7654321"].total_co2_emissions_mt is None
    assert rows["1111111"].vessel_name == "Ship C" and rows["1111111"].total_co2_emissions_mt is None
    assert rows["1111111"].reporting_period == 2022
