"""Cleaning, risk classes, draws and field splitting on small hand-built rows."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from smogwatch.functions import (
    clean_comment, hash_draw, is_bad_number, parse_day_first_date, parse_decimal, parse_flag, parse_int,
    risk_class, risk_name,
)
from smogwatch.operators.fields import split_fields

RAW_VALUES = [
    ("0.4", 0.4), ("0.37", 0.37), ("1", 1.0), ("-0.03", -0.03), (" 0.3 ", 0.3), ("0,3", None), ("", None),
    (None, None), ("#DIV/0!", None), ("cal", None), ("Service", None), ("No data", None), ("Zero Air", None),
    ("NaN", None), ("Infinity", None), ("1d", None), (".5", 0.5), ("2.", 2.0), ("1e-2", 0.01),
]


def test_parse_decimal(spark):
    df = spark.createDataFrame([(r,) for r, _ in RAW_VALUES], "raw string")
    got = [r.v for r in df.select(parse_decimal("raw").alias("v")).collect()]
    assert got == [e for _, e in RAW_VALUES]


def test_bad_number_treats_missing_as_not_bad(spark):
    rows = [("0.3",), ("",), (None,), ("  ",), ("NaN",), ("#DIV/0!",), ("0,3",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r.b for r in df.select(is_bad_number("raw").alias("b")).collect()]
    assert got == [False, False, False, False, True, True, True]


def test_parse_flag_truncates_decimals(spark):
    rows = [("1",), ("0",), ("1.0",), ("2",), ("V",), ("",), (None,), (" 1 ",), ("1.7",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r.f for r in df.select(parse_flag("raw").alias("f")).collect()]
    assert got == [1, 0, 1, 2, None, None, None, 1, 1]


def test_parse_int(spark):
    rows = [("1",), (" 24 ",), ("1.0",), ("x",), ("99999999999",), (None,)]
    df = spark.createDataFrame(rows, "raw string")
    assert [r.i for r in df.select(parse_int("raw").alias("i")).collect()] == [1, 24, None, None, None, None]


def test_clean_comment(spark):
    rows = [("it's (off)",), (None,), ("  Service') ",), ("",), ("修理中",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r.c for r in df.select(clean_comment("raw").alias("c")).collect()]
    assert got == ["its (off", "", "Service", "", "修理中"]


def test_day_first_dates(spark):
    import datetime as dt

    rows = [("01/01/2011",), ("13/02/2031 00:00",), ("30/02/2031",), ("n/a",), ("",), (None,), ("x 02/03/2031",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r.d for r in df.select(parse_day_first_date("raw").alias("d")).collect()]
    assert got == [dt.date(2011, 1, 1), dt.date(2031, 2, 13), None, None, None, None, dt.date(2031, 3, 2)]


def test_risk_bounds_are_right_closed(spark):
    values = [-0.1, 0.2, 0.200001, 0.4, 0.400001, 0.6, 0.600001, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r.r, r.n) for r in df.select(risk_class("v").alias("r"), risk_name(risk_class("v")).alias("n")).collect()]
    assert [g[0] for g in got] == [0, 0, 1, 1, 2, 2, 3, None, None]
    assert [g[1] for g in got] == ["Low", "Low", "Moderate", "Moderate", "High", "High", "Very High", None, None]


def test_hash_draw_matches_md5_rule(spark):
    keys = [(0, 0), (8000000000, 15), (8000000012, 3646), (1, 2)]
    df = spark.createDataFrame(keys, "a long, b int")
    got = [r.d for r in df.select(hash_draw("a", "b", seed=42).alias("d")).collect()]
    con = duckdb.connect()
    for (a, b), d in zip(keys, got):
        exp = con.execute(
            f"SELECT CAST(('0x' || substr(md5('42|{a}|{b}'), 1, 8)) AS BIGINT) / 4294967296.0").fetchone()[0]
        assert math.isclose(d, exp, rel_tol=0, abs_tol=1e-15)
        assert 0 <= d < 1


@pytest.mark.parametrize("line,fields", [
    ("17/01/2031,1,0.36,#DIV/0!,1,,1.25,#DIV/0!,0,", ["17/01/2031", "1", "0.36", "#DIV/0!", "1", "", "1.25", "#DIV/0!", "0", ""]),
    ('12/02/2031,7,0.29,0.33,1,,0.66,0.94,1,"Service, filter changed"',
     ["12/02/2031", "7", "0.29", "0.33", "1", "", "0.66", "0.94", "1", "Service, filter changed"]),
    ("01/02/2031,4,0,3,0.4,1,,0.5,0.6,1,", ["01/02/2031", "4", "0", "3", "0.4", "1", "", "0.5", "0.6", "1", ""]),
    (",,,,,,,,,", [""] * 10),
    ("", [""]),
    ("a,", ["a", ""]),
    (",b", ["", "b"]),
    ('x,"a,b"c,d', ["x", "a,bc", "d"]),
    ('"abc,def', ["abc", "def"]),
])
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields("line").alias("f")).first().f == fields


def test_split_fields_long_comment(spark):
    # A made-up comment thousands of characters long, quoted because it holds commas.
    long = "note, " * 3000
    line = f'01/01/2031,1,0.1,0.2,1,"{long}",0.3,0.4,1,'
    df = spark.createDataFrame([(line,)], "line string")
    f = df.select(split_fields("line").alias("f")).first().f
    assert len(f) == 10 and f[5] == long


def test_parse_csv_and_infer_types(spark):
    from smogwatch.operators.fields import infer_field_types, parse_csv

    # Made-up lines: a quoted comma, a bad number, a short line and a 64-bit integer.
    lines = spark.createDataFrame([("1,0.5,a",), ('2,x,"b,c"',), ("3,",), ("99999999999,1,",)], "line string")
    parsed = parse_csv(lines, ["k", "v", "c"], {"k": "int", "v": "double"}).collect()
    assert [(r.k, r.v, r.c) for r in parsed] == [(1, 0.5, "a"), (2, None, "b,c"), (None, 1.0, "")]
    from smogwatch.operators.fields import split_fields
    from pyspark.sql import functions as F

    types = {r.position: (r.inferred_type, r.non_empty, r.failing)
             for r in infer_field_types(lines.select(split_fields("line").alias("fields")), 3).collect()}
    assert types == {1: ("double", 3, 0), 2: ("string", 3, 1), 3: ("string", 2, 2)}
