"""Jobs that store their result as a table and return what was stored.

Each writes under ``out_dir`` (by default a fresh folder under the session's
shared ``spark.checkpoint.dir``) and returns the table read back, so the
returned DataFrame is exactly what later jobs would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.plans.exports import LABEL_COLUMNS, write_ingest, label_table
from smogwatch.plans.feed import feed_rows, label_feed_readings
from smogwatch.plans.feed_table import merge_feed, read_current_table
from smogwatch.plans.hourly import HOURLY_COLUMNS, all_hourly_readings, read_hourly_table, write_hourly_table
from smogwatch.session import shared_dir
from smogwatch.sources import read_table

INGEST_COLUMNS = ["file_id", "line_no", "date", "time", "co_a", "avg_a", "flag_a", "comment_a", "co_b", "avg_b",
                  "flag_b", "comment_b"]
LABEL_FEED_COLUMNS = ["monitor_id", "ts", "co", "avg_8h", "flag", "imputed", "risk", "day", "month", "year", "hour"]


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or shared_dir(spark, purpose)


def export_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the exports: write the cleaned rows and the quarantined lines; return the cleaned rows."""
    paths = write_ingest(spark, base_dir, _out(spark, out_dir, "export-ingest"))
    return spark.read.parquet(paths["rows"]).select(*INGEST_COLUMNS)


def export_label_table_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled export table; return it."""
    path = _out(spark, out_dir, "export-labels")
    label_table(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("file_id", "line_no", *LABEL_COLUMNS)


def label_feed_readings_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled hourly feed readings, partitioned by year and month; return them."""
    path = _out(spark, out_dir, "feed-labels")
    labelled = label_feed_readings(spark, base_dir).withColumn("_year", F.col("year")).withColumn("_month", F.col("month"))
    (labelled.repartition("_year", "_month", "monitor_id")
     .write.mode("errorifexists").partitionBy("_year", "_month").parquet(path))
    return spark.read.parquet(path).select(*LABEL_FEED_COLUMNS)


def all_hourly_readings_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined hourly table partitioned by UTC day (time-range reads prune folders); return it."""
    path = _out(spark, out_dir, "hourly")
    write_hourly_table(all_hourly_readings(spark, base_dir), path)
    return read_hourly_table(spark, path).select(*HOURLY_COLUMNS)


def feed_current_readings_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the stored current-readings table (partitioned by day); return the table.

    Unregistered monitors go to a quarantine folder beside the table. Merging
    the same feed again leaves the table unchanged.
    """
    root = _out(spark, out_dir, "current-readings")
    table = f"{root}/table"
    merge_feed(spark, feed_rows(spark, base_dir), read_table(spark, base_dir, "monitors"), table,
               quarantine_path=f"{root}/quarantine")
    return read_current_table(spark, table)
