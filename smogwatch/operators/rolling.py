"""Rolling means and look-ahead targets over hourly readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.timewindows import (
    DEFAULT_BUCKET_HOURS, bucket_window, home_rows, with_overlap_buckets,
)


def _rolling_columns(df: DataFrame, keys, value: str, hours: int, out: str, count_out: str | None):
    frame = bucket_window(keys).rangeBetween(-(hours - 1), 0)
    cols = {out: F.round(F.avg(value).over(frame), 6)}
    if count_out:
        cols[count_out] = F.count(value).over(frame).cast("int")
    return df.withColumns(cols)


def rolling_mean(df: DataFrame, value: str = "co", ts: str = "ts", keys=("monitor_id",),
                 hours: int = 8, out: str = "avg_8h", count_out: str | None = "n_values",
                 bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Mean of the non-null ``value`` over the hours ``[ts - (hours-1) h, ts]`` of the same key.

    ``ts`` must be on the hour. The mean is rounded to 6 decimals so that
    summation order cannot move it across a class bound; it is null when the
    frame holds no value. ``count_out`` counts the values averaged.
    """
    placed = with_overlap_buckets(df, ts, behind=hours - 1, ahead=0, bucket_hours=bucket_hours)
    return home_rows(_rolling_columns(placed, keys, value, hours, out, count_out))


def rolling_mean_after_changes(df: DataFrame, changed: Column, value: str = "co", ts: str = "ts", keys=("monitor_id",),
                               hours: int = 8, out: str = "avg_8h", count_out: str | None = "n_values",
                               bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """``rolling_mean`` of only those rows whose frame holds a ``changed`` row.

    ``df`` must hold the rows up to ``hours - 1`` hours around each changed one.
    """
    placed = with_overlap_buckets(df.withColumn("_changed", changed), ts, behind=hours - 1, ahead=0, bucket_hours=bucket_hours)
    stale = F.max("_changed").over(bucket_window(keys).rangeBetween(-(hours - 1), 0))
    rolled = _rolling_columns(placed, keys, value, hours, out, count_out).withColumn("_stale", stale)
    return home_rows(rolled).where("_stale").drop("_stale", "_changed")


def rolling_mean_with_lookahead(df: DataFrame, value: str = "co", ts: str = "ts", keys=("monitor_id",),
                                hours: int = 8, threshold: float = 0.6, horizon: int = 1,
                                out: str = "avg_8h", target: str = "target",
                                bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Rolling mean plus whether it exceeds ``threshold`` within the next ``horizon`` hours.

    ``target`` is 1 if some reading of the same key in ``(ts, ts + horizon]``
    has a rolling mean above ``threshold``, 0 if readings there have non-null
    means and none exceeds it, and null if no non-null mean falls there. Both
    windows share one shuffle: each bucket carries ``hours - 1`` hours of
    history and ``horizon`` hours of future as context.
    """
    placed = with_overlap_buckets(df, ts, behind=hours - 1, ahead=horizon, bucket_hours=bucket_hours)
    rolled = _rolling_columns(placed, keys, value, hours, out, None)
    ahead = bucket_window(keys).rangeBetween(1, horizon)
    labelled = rolled.withColumn(
        target,
        F.when(F.count(out).over(ahead) > 0,
               F.when(F.max(out).over(ahead) > F.lit(threshold), 1).otherwise(0)).cast("int"))
    return home_rows(labelled)
