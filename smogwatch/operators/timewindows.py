"""Time-range windows over hourly series, partitioned by key and time bucket.

A window partitioned only by monitor sorts a monitor's whole history in one
task. Here each row is assigned to a bucket of ``bucket_hours`` consecutive
hours, and rows within ``behind`` hours of the next bucket (or ``ahead`` hours
of the previous one) are copied there as context. Every window frame of at
most ``behind`` hours back and ``ahead`` hours forward then lies inside one
(key, bucket) partition, so the per-task sort is bounded by the bucket size
however long a history grows, at the cost of copying about
``(behind + ahead) / bucket_hours`` of the rows. Frames are time ranges, not
row counts: a missing hour is simply absent from the frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_COL = "_hour"
BUCKET_COL = "_bucket"
HOME_COL = "_home"
DEFAULT_BUCKET_HOURS = 24 * 7


def epoch_hour(ts: Column | str) -> Column:
    """Whole hours since the epoch (UTC) of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(3600)).cast("long")


def with_overlap_buckets(df: DataFrame, ts: str, behind: int, ahead: int,
                         bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Assign rows to time buckets, copying edge rows into neighbours as context.

    Adds ``_hour`` (epoch hour), ``_bucket`` and ``_home`` (false for context copies).
    """
    if behind >= bucket_hours or ahead >= bucket_hours:
        raise ValueError("frame must be shorter than the bucket")
    hour = epoch_hour(ts)
    bucket = F.floor(hour / F.lit(bucket_hours)).cast("long")
    start = bucket * F.lit(bucket_hours)
    entries = [F.struct(bucket.alias("b"), F.lit(True).alias("h"))]
    if behind > 0:
        entries.append(F.when(hour >= start + F.lit(bucket_hours - behind),
                              F.struct((bucket + 1).alias("b"), F.lit(False).alias("h"))))
    if ahead > 0:
        entries.append(F.when(hour < start + F.lit(ahead),
                              F.struct((bucket - 1).alias("b"), F.lit(False).alias("h"))))
    placed = F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    return (df.withColumn(HOUR_COL, hour)
              .withColumn("_placed", placed)
              .withColumn(BUCKET_COL, F.col("_placed.b"))
              .withColumn(HOME_COL, F.col("_placed.h"))
              .drop("_placed"))


def bucket_window(keys: list[str] | tuple[str, ...]) -> Window:
    """Window over one (key, bucket) partition ordered by epoch hour."""
    return Window.partitionBy(*keys, BUCKET_COL).orderBy(HOUR_COL)


def home_rows(df: DataFrame) -> DataFrame:
    """Drop context copies and the helper columns."""
    return df.where(F.col(HOME_COL)).drop(HOUR_COL, BUCKET_COL, HOME_COL)
