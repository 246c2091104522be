"""Current versions of hourly feed readings.

The feed repeats messages (exact resends), sends late rows days after their
hour, and corrects hours with a newer message. The valid reading of a
monitor-hour is the message with the latest ``received_ts``, ties broken to
the larger ``msg_id``. Selecting it is a top-1-per-group window: Spark plans
it as one shuffle on the monitor-hour key with a partial top-1 filter before
the exchange, so resends and corrections are dropped map-side. The result
does not depend on arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions import clean_comment, parse_decimal, parse_flag

FEED_KEY = ("monitor_id", "ts")


def with_hour(feed: DataFrame, src: str = "obs_ts", dst: str = "ts") -> DataFrame:
    """Add the UTC hour a reading measures (``obs_ts`` truncated to the hour)."""
    return feed.withColumn(dst, F.date_trunc("hour", F.col(src)))


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...],
                   order: tuple[str, ...] = ("received_ts", "msg_id")) -> DataFrame:
    """Keep, per key, the row that is largest in ``order`` (descending, lexicographic)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_versions(feed: DataFrame) -> DataFrame:
    """One row per monitor and hour: the currently valid message, with column ``ts``."""
    return latest_per_key(with_hour(feed), FEED_KEY)


def clean_feed_values(df: DataFrame) -> DataFrame:
    """Typed values of a feed row: ``co``, ``avg_8h`` (supplied), ``flag`` and cleaned ``comment``."""
    return df.withColumns({
        "co": parse_decimal("co_raw"),
        "avg_8h": parse_decimal("avg8_raw"),
        "flag": parse_flag("flag_raw"),
        "comment": clean_comment("comment"),
    })


def hourly_readings(feed: DataFrame) -> DataFrame:
    """Cleaned current reading per monitor-hour.

    Columns: monitor_id, ts, msg_id, received_ts, source, station_code, co,
    avg_8h (the logger's supplied average), flag, comment.
    """
    cur = current_versions(
        feed.select("msg_id", "station_code", "monitor_id", "obs_ts", "received_ts",
                    "co_raw", "avg8_raw", "flag_raw", "comment", "source"))
    return clean_feed_values(cur).select(
        "monitor_id", "ts", "msg_id", "received_ts", "source", "station_code",
        "co", "avg_8h", "flag", "comment")
