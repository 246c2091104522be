"""A raw two-site export text file straight to the labelled modelling table.

For exports kept as files rather than as a line table: read the file(s),
number lines per file, keep the data range, split fields with quote
handling, name the ten columns, clean and type them, impute column means,
add date parts, risk classes and the two-site stratum. Means are taken per
file, as for the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.functions import clean_comment, parse_day_first_date, parse_int
from smogwatch.operators import tabular as T
from smogwatch.operators.fields import split_fields
from smogwatch.sources import read_numbered_lines

# Column names of a two-site export, in file order.
WIDE_COLUMNS = ["date", "time", "co_a", "avg_a", "flag_a", "comment_a", "co_b", "avg_b", "flag_b", "comment_b"]
MEASUREMENTS = ["co_a", "avg_a", "co_b", "avg_b"]


def label_export_text(spark: SparkSession, paths: str | list[str], first: int, last: int) -> DataFrame:
    """Labelled rows of the data lines ``first..last`` (0-based, inclusive) of each export file."""
    lines = read_numbered_lines(spark, paths).where(F.col("line_no").between(first, last))
    fields = lines.withColumn("fields", split_fields("line"))
    wide = T.name_columns(fields, WIDE_COLUMNS, keep=["file_path", "line_no"])
    typed = T.to_flag(T.to_double(wide, MEASUREMENTS), ["flag_a", "flag_b"]).withColumns({
        "date": parse_day_first_date("date"), "time": parse_int("time"),
        "comment_a": clean_comment("comment_a"), "comment_b": clean_comment("comment_b")})
    imputed = T.impute_mean(typed, MEASUREMENTS, by=["file_path"])
    labelled = T.classify(T.add_date_parts(T.fill_constants(imputed, {"flag_a": 0, "flag_b": 0})),
                          {"risk_a": "avg_a", "risk_b": "avg_b"})
    return labelled.withColumn("stratum", T.stratum_key(["risk_a", "risk_b"]))
