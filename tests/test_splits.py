"""Hold-out as a whole-row set difference, and the loss-free hash split, on small rows with copies and nulls."""

from pyspark.sql import functions as F

from smogwatch.plans.exports import (
    LABEL_COLUMNS, fractions_of, holdout_rows, split_rows, stratum_counts_of, with_sampled_flag,
)


def _rows(spark, specs):
    base = {c: None for c in LABEL_COLUMNS}
    out = []
    for i, (stratum, co_a, comment) in enumerate(specs):
        r = dict(base, stratum=stratum, co_a=co_a, comment_a=comment, time=1)
        out.append((8000000000, i, *[r[c] for c in LABEL_COLUMNS]))
    schema = ("file_id long, line_no int, date date, time int, co_a double, avg_a double, flag_a int, "
              "comment_a string, co_b double, avg_b double, flag_b int, comment_b string, day int, month int, "
              "year int, risk_a int, risk_b int, stratum string")
    return spark.createDataFrame(out, schema)


def test_holdout_equals_except_distinct(spark):
    specs = [("0_0", 0.1, "a")] * 40 + [("1_1", 0.2, None)] * 25 + [("3_2", None, "")] * 10 + [(None, 0.5, "x")] * 5
    specs += [("0_0", 0.1 + i / 1000, "u") for i in range(60)]
    lab = _rows(spark, specs)
    flagged = with_sampled_flag(lab, fractions_of(stratum_counts_of(lab))).cache()
    sampled = flagged.where("sampled").select(*LABEL_COLUMNS)
    expected = lab.select(*LABEL_COLUMNS).subtract(sampled)
    got = holdout_rows(flagged)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    # Copies collapse: each distinct row appears once.
    assert got.count() == got.distinct().count()
    # Nulls compare equal: the null-stratum rows are never sampled, so they survive as one row.
    assert got.where(F.col("stratum").isNull()).count() == 1


def test_hash_split_loses_no_rows(spark):
    lab = _rows(spark, [("0_0", float(i), None) for i in range(500)] + [(None, 1.0, None)] * 3)
    s = split_rows(lab)
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == 503
    assert s.where((F.col("draw") < 0) | (F.col("draw") >= 1)).count() == 0
    assert 0.7 < counts["train"] / 503 < 0.9
    again = {(r.line_no, r.split) for r in split_rows(lab.repartition(7)).collect()}
    assert again == {(r.line_no, r.split) for r in s.collect()}
