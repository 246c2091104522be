"""The stored table of current hourly readings, kept up to date by adding new feed rows.

The table holds versions: every batch adds its cleaned rows, the latest per
monitor and hour, to the UTC days they measure (see ``sources.day_table``).
Nothing stored is rewritten, so a batch with one late row costs one row. The
current reading of an hour is picked on reading: the version with the latest
``received_ts``, ties to the larger ``msg_id``. This choice does not depend on
how rows are batched or ordered, and a batch that runs again changes nothing.

Many small batches leave many small files and outdated versions behind.
``compact_table`` writes the current readings to a new table, to go on with
instead; it can run at any time, apart from the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast
from smogwatch.operators.versions import clean_feed_values, latest_per_key, with_hour
from smogwatch.sources.day_table import BATCH, append_batch, clustered_for_write, distinct_days, new_batch_id, read_days

TABLE_COLUMNS = ["monitor_id", "ts", "station_id", "msg_id", "received_ts", "co", "avg_8h", "flag",
                 "comment", "source"]
FEED_COLUMNS = ["msg_id", "station_code", "monitor_id", "obs_ts", "received_ts", "co_raw", "avg8_raw",
                "flag_raw", "comment", "source"]
# Sorts before the batches of streams, which count from 0.
COMPACTED = -1


def candidate_rows(feed_rows: DataFrame, monitors: DataFrame, keep_unknown: bool) -> tuple[DataFrame, DataFrame]:
    """Cleaned latest version per monitor-hour of a batch, and the batch rows whose monitor is unknown."""
    mon = bounded_broadcast(monitors.select("monitor_id", "station_id"))
    rows = feed_rows.select(*FEED_COLUMNS).join(mon, "monitor_id", "left")
    unknown = rows.where(F.col("station_id").isNull()).drop("station_id")
    known = rows if keep_unknown else rows.where(F.col("station_id").isNotNull())
    latest = latest_per_key(with_hour(known), ["monitor_id", "ts"])
    cleaned = clean_feed_values(latest).select(*TABLE_COLUMNS).withColumn("day", F.to_date("ts"))
    return cleaned, unknown


def current_rows(versions: DataFrame) -> DataFrame:
    """Of all stored versions of a monitor's hour, the valid one; of copies, the one stored first."""
    age = versions.withColumn("_age", -F.col(BATCH))
    return latest_per_key(age, ["monitor_id", "ts"], ("received_ts", "msg_id", "_age")).drop("_age")


def merge_feed(spark: SparkSession, feed_rows: DataFrame, monitors: DataFrame, table_path: str,
               quarantine_path: str | None = None, batch_id: int | None = None, keep_unknown: bool = False) -> list:
    """Add feed rows to the stored readings; return the days touched.

    Rows of unregistered monitors go to ``quarantine_path`` (one folder per
    batch, overwritten on replay) instead of the table, or with
    ``keep_unknown`` into the table, without a station. Without a
    ``batch_id``, the rows are a batch of their own.
    """
    batch_id = new_batch_id() if batch_id is None else batch_id
    versions, unknown = candidate_rows(feed_rows, monitors, keep_unknown)
    if quarantine_path is not None:
        unknown.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/{BATCH}={batch_id}")
    days = distinct_days(feed_rows, F.to_date(F.date_trunc("hour", "obs_ts")))
    if days:
        append_batch(versions, table_path, batch_id)
    return days


def read_current_days(spark: SparkSession, table_path: str, days: list) -> DataFrame | None:
    """Current readings of the given days, with ``day``; None if the table has none of them."""
    versions = read_days(spark, table_path, days)
    return None if versions is None else current_rows(versions).drop(BATCH)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All current readings."""
    return current_rows(spark.read.parquet(table_path)).select(*TABLE_COLUMNS)


def compact_table(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the current readings, without outdated versions, as a new table that batches can be added to."""
    current = current_rows(spark.read.parquet(table_path)).withColumn(BATCH, F.lit(COMPACTED).cast("long"))
    clustered_for_write(current).write.mode("errorifexists").partitionBy("day", BATCH).parquet(new_path)
