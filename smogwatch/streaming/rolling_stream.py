"""Rolling means and risk classes of the live feed, kept current as messages arrive.

A late or corrected reading changes the 8-hour means of its monitor up to 7
hours later. Each micro-batch adds its readings to a table of versions, finds
the hours whose valid version it brought, and computes only the means that
those hours are part of. Revised means are added as well; reading picks the
latest of each hour. So the work of a batch follows its own days, not the
history, and any order and batching of arrival ends in the same means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogwatch.functions import parse_decimal, risk_class
from smogwatch.operators.joins import bounded_broadcast
from smogwatch.operators.rolling import rolling_mean_after_changes
from smogwatch.operators.versions import latest_per_key, with_hour
from smogwatch.plans.feed_table import current_rows
from smogwatch.sources.day_table import BATCH, append_batch, distinct_days, read_days
from smogwatch.streaming.feed_stream import each_batch, triggered

MEAN_COLUMNS = ["monitor_id", "ts", "co", "avg_8h", "n_values", "risk"]
MEANS = "monitor_id long, ts timestamp, co double, avg_8h double, n_values int, risk int, day date, batch long"


def update_rolling_risk(batch: DataFrame, batch_id: int, readings_path: str, means_path: str) -> None:
    """Add a batch of feed rows to the stored readings, and the means that they change to the stored means."""
    spark = batch.sparkSession
    latest = latest_per_key(with_hour(batch), ["monitor_id", "ts"]).withColumn("day", F.to_date("ts"))
    days = distinct_days(batch, F.to_date(F.date_trunc("hour", "obs_ts")))
    if not days:
        return
    append_batch(latest.select("monitor_id", "ts", "msg_id", "received_ts", parse_decimal("co_raw").alias("co"), "day"),
                 readings_path, batch_id)
    # Means reach back into the day before and on into the day after.
    around = {day + dt.timedelta(days=shift) for day in days for shift in (-1, 0, 1)}
    monitors = bounded_broadcast(batch.select("monitor_id").distinct())
    current = current_rows(read_days(spark, readings_path, list(around)).join(monitors, "monitor_id", "left_semi"))
    revised = rolling_mean_after_changes(current, F.col(BATCH) == batch_id).withColumn("risk", risk_class("avg_8h"))
    append_batch(revised.select(*MEAN_COLUMNS, "day"), means_path, batch_id)


def start_rolling_risk(stream: DataFrame, readings_path: str, means_path: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    """Keep the rolling mean and risk class of every monitor's hour current; publish revised hours after each micro-batch."""
    def update(batch: DataFrame, batch_id: int) -> None:
        update_rolling_risk(batch, batch_id, readings_path, means_path)

    w = stream.writeStream.foreachBatch(each_batch(update)).option("checkpointLocation", checkpoint)
    return triggered(w, available_now, interval).start()


def read_rolling_risk(spark: SparkSession, means_path: str) -> DataFrame:
    """One row per monitor and hour: its reading, the 8-hour mean, the number of values in it, and the risk class."""
    return latest_per_key(spark.read.schema(MEANS).parquet(means_path), ["monitor_id", "ts"], (BATCH,)).select(*MEAN_COLUMNS)
