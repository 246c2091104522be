"""The column-list operators on a small made-up two-site export, including every kind of bad cell."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogwatch.operators import tabular as T
from smogwatch.plans.text_exports import label_export_text

# A made-up export: two preamble lines, six data lines (lines 2 to 7), a trailer.
SAMPLE = """Synthetic CO export
Date,Time,CO,8hr,Flag,Comment,CO,8hr,Flag,Comment
01/01/2011,1,0.1,0.2,1,,0.3,0.4,1,
01/01/2011,2,0.3,0.21,1,,0.5,0.6,1,
01/01/2011,3,,#DIV/0!,,cal,0.7,0.61,1,
01/01/2011,4,0.5,0.7,1,,No data,#DIV/0!,, Service
02/01/2011,1,Zero Air,0.09,0,it's (off),0.1,0.19,1.0,
31/02/2011,2,0.3,0.3,1,,0.4,0.45,1,
End of export
"""

EXPECTED = {
    2: (dt.date(2011, 1, 1), 1, 0.1, 0.2, 1, "", 0.3, 0.4, 1, "", "0_1"),
    3: (dt.date(2011, 1, 1), 2, 0.3, 0.21, 1, "", 0.5, 0.6, 1, "", "1_2"),
    4: (dt.date(2011, 1, 1), 3, 0.3, 0.3, 0, "cal", 0.7, 0.61, 1, "", "1_3"),
    5: (dt.date(2011, 1, 1), 4, 0.5, 0.7, 1, "", 0.4, 0.45, 0, "Service", "3_2"),
    6: (dt.date(2011, 1, 2), 1, 0.3, 0.09, 0, "its (off", 0.1, 0.19, 1, "", "0_0"),
    7: (None, 2, 0.3, 0.3, 1, "", 0.4, 0.45, 1, "", "1_2"),
}


def test_text_export_to_labelled_rows(spark, tmp_path):
    (tmp_path / "export.csv").write_text(SAMPLE, encoding="utf-8")
    rows = label_export_text(spark, str(tmp_path), first=2, last=7).collect()
    got = {r.line_no: (r.date, r.time, round(r.co_a, 6), round(r.avg_a, 6), r.flag_a, r.comment_a,
                       round(r.co_b, 6), round(r.avg_b, 6), r.flag_b, r.comment_b, r.stratum) for r in rows}
    assert got == EXPECTED
    line2 = next(r for r in rows if r.line_no == 2)
    assert (line2.day, line2.month, line2.year) == (1, 1, 2011)


def test_fractions_and_samples(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(["0_0"] * 60 + ["1_1"] * 30 + ["3_2"] * 10 + [None] * 5)],
                               "id long, stratum string")
    counts = T.drop_null_strata(T.stratum_counts(df))
    weighted = {r.stratum: r.fraction for r in T.stratum_fractions(counts).collect()}
    assert weighted == pytest.approx({"0_0": 0.48, "1_1": 0.24, "3_2": 0.08})
    uniform = {r.stratum: r.fraction for r in T.stratum_fractions(counts, mode="uniform").collect()}
    assert uniform == {"0_0": 0.8, "1_1": 0.8, "3_2": 0.8}
    hashed = T.stratified_sample(df, "stratum", T.stratum_fractions(counts, mode="uniform"), id_cols=["id"])
    again = T.stratified_sample(df.repartition(5), "stratum", T.stratum_fractions(counts, mode="uniform"), id_cols=["id"])
    assert sorted(r.id for r in hashed.collect()) == sorted(r.id for r in again.collect())
    assert hashed.where(F.col("stratum").isNull()).count() == 0
    by_sample_by = T.stratified_sample(df, "stratum", T.stratum_fractions(counts))
    assert by_sample_by.where(F.col("stratum").isNull()).count() == 0


def test_holdout_is_except_distinct(spark):
    df = spark.createDataFrame([(x,) for x in [1, 1, 2, 2, 3, None, None]], "x int")
    train = spark.createDataFrame([(1,), (None,)], "x int")
    assert sorted(r.x for r in T.holdout(df, train).collect()) == [2, 3]


def test_impute_with_training_means(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), ("b", None)], "g string, v double")
    out = {(r.g, r.v) for r in T.impute_mean(df, ["v"], by=["g"]).collect()}
    assert out == {("a", 1.0), ("b", None)}
    fitted = T.column_means(df.where("v is not null"), ["v"])
    assert {r.v for r in T.impute_mean(df, ["v"], means=fitted).collect()} == {1.0}


def test_sentinels_casts_and_distribution(spark):
    df = spark.createDataFrame([("#DIV/0!", "1.0", 0.1), ("0.5", "V", 0.7), (" 2 ", None, None)],
                               "m string, f string, avg double")
    out = T.to_flag(T.to_double(T.null_sentinels(df, ["m"]), ["m"]), ["f"]).collect()
    assert [(r.m, r.f) for r in out] == [(None, 1), (0.5, None), (2.0, None)]
    dist = {r.risk: (r.n, r.risk_name) for r in T.class_distribution(T.classify(df, {"risk": "avg"}), "risk").collect()}
    assert dist == {0: (1, "Low"), 3: (1, "Very High"), None: (1, None)}
