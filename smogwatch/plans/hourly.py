"""One hourly table over both sources: the export archive and the live feed.

A monitor reports either through the feed or through exports. The combined
table keeps one row per monitor and hour; should both sources hold the same
monitor-hour, the feed row wins. The table is written partitioned by UTC day
so that time-range reads prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast, monitor_stations
from smogwatch.plans import sqltext as S
from smogwatch.plans.exports import _LONG_CTE, export_to_long
from smogwatch.plans.feed import feed_rows, readings
from smogwatch.sources import read_table
from smogwatch.sources.day_table import clustered_for_write

HOURLY_COLUMNS = ["monitor_id", "ts", "co", "avg_8h", "flag", "comment", "origin"]


def combine_hourly(export_long: DataFrame, feed_hourly: DataFrame) -> DataFrame:
    """Union the two sources; per (monitor_id, ts) the feed row wins over the export row."""
    both = (export_long.select("monitor_id", "ts", "co", "avg_8h", "flag", "comment", F.lit("export").alias("origin"))
            .unionByName(feed_hourly.select("monitor_id", "ts", "co", "avg_8h", "flag", "comment",
                                            F.lit("feed").alias("origin"))))
    w = Window.partitionBy("monitor_id", "ts").orderBy(F.when(F.col("origin") == "feed", 0).otherwise(1))
    return both.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).select(*HOURLY_COLUMNS)


def all_hourly_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned hourly readings per monitor from the export archive and the live feed."""
    return combine_hourly(export_to_long(spark, base_dir), readings(spark, base_dir))


def write_hourly_table(hourly: DataFrame, path: str) -> None:
    """Write the hourly table partitioned by UTC day, for time-range reads that prune folders."""
    (clustered_for_write(hourly.withColumn("day", F.to_date("ts")), "day")
           .sortWithinPartitions("day", "monitor_id", "ts")
           .write.mode("errorifexists").partitionBy("day").parquet(path))


def read_hourly_table(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the hourly table, optionally for days in [start, end]; the day filter prunes partitions."""
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end).cast("date"))
    return df.select(*HOURLY_COLUMNS)


_ALL_HOURLY_CTE = _LONG_CTE + "," + S.HOURLY_CTE + """,
both_ AS (
  SELECT monitor_id, ts, co, avg_8h, flag, comment, 'export' AS origin FROM long_rows
  UNION ALL SELECT monitor_id, ts, co, avg_8h, flag, comment, 'feed' FROM hourly),
allh AS (
  SELECT * FROM both_
  QUALIFY row_number() OVER (PARTITION BY monitor_id, ts ORDER BY CASE WHEN origin = 'feed' THEN 0 ELSE 1 END) = 1)"""

ALL_HOURLY_READINGS_SQL = "WITH" + _ALL_HOURLY_CTE + """
SELECT * FROM allh"""


def monthly_monitor_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean CO and mean supplied 8-hour average per monitor over both sources."""
    h = all_hourly_readings(spark, base_dir)
    return h.groupBy("monitor_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("co").alias("mean_co"), F.avg("avg_8h").alias("mean_avg_8h"),
        F.count(F.when(F.col("co").isNull(), 1)).alias("missing_co"),
        F.count(F.when(F.col("flag") == 1, 1)).alias("validated"))


MONTHLY_MONITOR_MEANS_SQL = "WITH" + _ALL_HOURLY_CTE + """
SELECT monitor_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS hours,
       avg(co) AS mean_co, avg(avg_8h) AS mean_avg_8h, count(*) FILTER (WHERE co IS NULL) AS missing_co,
       count(*) FILTER (WHERE flag = 1) AS validated
FROM allh GROUP BY ALL"""


def monitor_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings from registered monitors, inside each monitor's service dates, with the right station."""
    h = all_hourly_readings(spark, base_dir)
    mons = read_table(spark, base_dir, "monitors")
    mon = bounded_broadcast(mons.select("monitor_id", "installed", "removed", F.lit(True).alias("_known")))
    day = F.to_date("ts")
    per_monitor = h.join(mon, "monitor_id", "left").groupBy("monitor_id").agg(
        F.max(F.coalesce("_known", F.lit(False))).alias("known"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(day < F.col("installed"), 1)).alias("_before"),
        F.count(F.when(F.col("removed").isNotNull() & (day >= F.col("removed")), 1)).alias("_after"))
    codes = bounded_broadcast(monitor_stations(mons, read_table(spark, base_dir, "stations")))
    typed = F.upper(F.trim("station_code"))
    wrong = (feed_rows(spark, base_dir).join(codes, "monitor_id")
             .where(typed.isNotNull() & (typed != F.col("monitor_station_code")))
             .groupBy("monitor_id").agg(F.countDistinct("msg_id").alias("wrong_station")))
    return per_monitor.join(wrong, "monitor_id", "left").select(
        "monitor_id", "known", "hours",
        F.when(F.col("known"), F.col("_before")).alias("before_install"),
        F.when(F.col("known"), F.col("_after")).alias("after_removal"),
        F.coalesce("wrong_station", F.lit(0)).cast("long").alias("wrong_station"))


MONITOR_REFERENCE_CHECK_SQL = "WITH" + _ALL_HOURLY_CTE + """,
pm AS (
  SELECT a.monitor_id, bool_or(m.monitor_id IS NOT NULL) AS known, count(*) AS hours,
         count(*) FILTER (WHERE CAST(a.ts AS DATE) < m.installed) AS b,
         count(*) FILTER (WHERE m.removed IS NOT NULL AND CAST(a.ts AS DATE) >= m.removed) AS r
  FROM allh a LEFT JOIN monitors m USING (monitor_id) GROUP BY a.monitor_id),
ws AS (
  SELECT f.monitor_id, count(DISTINCT f.msg_id) AS wrong_station
  FROM reading_feed f JOIN monitors m USING (monitor_id) JOIN stations s ON s.station_id = m.station_id
  WHERE upper(trim(f.station_code)) IS NOT NULL AND upper(trim(f.station_code)) <> s.station_code
  GROUP BY f.monitor_id)
SELECT pm.monitor_id, known, hours, CASE WHEN known THEN b END AS before_install,
       CASE WHEN known THEN r END AS after_removal, coalesce(wrong_station, 0) AS wrong_station
FROM pm LEFT JOIN ws USING (monitor_id)"""


def monitor_service_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monitor's first and last reported hour against its installation and removal dates.

    Over the combined hourly table (exports and feed): the span a monitor
    reported, its row count and source(s), its service dates from monitors
    (null when unregistered), and whether reporting started before the
    installation day or went on from the removal day. One aggregate per
    monitor; the service dates join as a checked broadcast.
    """
    h = all_hourly_readings(spark, base_dir)
    per_monitor = h.groupBy("monitor_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("hours"),
        F.min("origin").alias("_o1"), F.max("origin").alias("_o2"))
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "installed", "removed"))
    out = per_monitor.join(mon, "monitor_id", "left")
    return out.select(
        "monitor_id",
        F.when(F.col("_o1") == F.col("_o2"), F.col("_o1")).otherwise(F.lit("both")).alias("origin"),
        "first_ts", "last_ts", "hours", "installed", "removed",
        (F.to_date("first_ts") < F.col("installed")).alias("starts_early"),
        (F.col("removed").isNotNull() & (F.to_date("last_ts") >= F.col("removed"))).alias("ends_late"))


MONITOR_SERVICE_WINDOWS_SQL = "WITH" + _ALL_HOURLY_CTE + """,
pm AS (SELECT monitor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hours,
              min(origin) AS o1, max(origin) AS o2 FROM allh GROUP BY monitor_id)
SELECT pm.monitor_id, CASE WHEN o1 = o2 THEN o1 ELSE 'both' END AS origin, first_ts, last_ts, hours,
       m.installed, m.removed, CAST(first_ts AS DATE) < m.installed AS starts_early,
       (m.removed IS NOT NULL AND CAST(last_ts AS DATE) >= m.removed) AS ends_late
FROM pm LEFT JOIN monitors m USING (monitor_id)"""
