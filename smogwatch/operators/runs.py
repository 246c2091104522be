"""Runs in hourly series: missing-hour gaps and consecutive-hour episodes.

Both are gaps-and-islands problems solved with one window per monitor over
its distinct hours. After de-duplication a monitor has at most one row per
hour (8,760 a year), so a per-monitor partition stays small however many
monitors or messages the feed holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.operators.timewindows import epoch_hour


def missing_hour_runs(hours: DataFrame, key: str = "monitor_id", ts: str = "ts") -> DataFrame:
    """Maximal runs of missing hours between each key's first and last hour.

    ``hours`` holds distinct (key, ts) on the hour. Returns key, gap_start,
    gap_end (both missing hours) and hours (run length).
    """
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(ts).over(w)
    gaps = (hours.select(key, ts)
                 .withColumn("_prev", prev)
                 .where(F.col("_prev").isNotNull())
                 .withColumn("_missing", (epoch_hour(ts) - epoch_hour("_prev") - 1).cast("int"))
                 .where(F.col("_missing") > 0))
    return gaps.select(
        key,
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col(ts) - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        F.col("_missing").alias("hours"),
    )


def consecutive_runs(rows: DataFrame, key: str = "monitor_id", ts: str = "ts") -> DataFrame:
    """Tag rows with the start hour of their run of consecutive hours.

    ``rows`` holds the qualifying rows only (one per key and hour). Two rows
    belong to one run when every hour between them qualifies; the run id is
    ``epoch_hour - row_number``, constant along a run. Adds ``_run``.
    """
    w = Window.partitionBy(key).orderBy(ts)
    return rows.withColumn("_run", epoch_hour(ts) - F.row_number().over(w))
