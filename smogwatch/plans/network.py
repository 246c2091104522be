"""Network-level views: risk shares by station network, and monitors checked against their station peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.functions import risk_name
from smogwatch.operators.joins import bounded_broadcast
from smogwatch.plans import sqltext as S
from smogwatch.plans.feed import readings, risk_readings
from smogwatch.sources import read_table


def network_risk_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitor-hours per risk class for each station network and month, and their share of that network-month.

    Risk is the class of the recomputed 8-hour mean (null when none).
    Counts are taken per monitor inside the monitor partitions and only those
    partials are shuffled to networks, of which there are a handful.
    """
    per_monitor = (risk_readings(spark, base_dir)
                   .groupBy("monitor_id", F.year("ts").alias("year"), F.month("ts").alias("month"), "risk")
                   .agg(F.count(F.lit(1)).alias("hours")))
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "network"))
    per_network = (per_monitor.join(mon, "monitor_id").join(st, "station_id")
                   .groupBy("network", "year", "month", "risk").agg(F.sum("hours").alias("hours")))
    total = F.sum("hours").over(Window.partitionBy("network", "year", "month"))
    return per_network.select("network", "year", "month", "risk", risk_name("risk").alias("risk_name"),
                              "hours", (F.col("hours") / total).alias("share"))


NETWORK_RISK_SHARE_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT s.network, CAST(year(r.ts) AS INTEGER) AS year, CAST(month(r.ts) AS INTEGER) AS month,
             {S.risk('r.avg_8h')} AS risk
      FROM rolled r JOIN monitors m USING (monitor_id) JOIN stations s ON s.station_id = m.station_id),
c AS (SELECT network, year, month, risk, count(*) AS hours FROM r GROUP BY ALL)
SELECT network, year, month, risk, {S.risk_name('risk')} AS risk_name, hours,
       hours / sum(hours) OVER (PARTITION BY network, year, month) AS share
FROM c"""


def monitor_station_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each monitor's hourly CO sits from the other monitors at its station in the same hour.

    For every hour where at least two monitors of a station have a CO value,
    a monitor's difference is its CO minus the mean of the others
    (leave-one-out, from the station-hour sum and count, so no pairs of
    monitors are formed). Per monitor: hours compared, mean difference,
    sample standard deviation and mean absolute difference. Monitors with no
    comparable hour give no row.
    """
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    co = readings(spark, base_dir).where(F.col("co").isNotNull()).select("monitor_id", "ts", "co").join(mon, "monitor_id")
    station_hours = co.groupBy("station_id", "ts").agg(F.sum("co").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    paired = co.join(station_hours.where(F.col("_n") >= 2), ["station_id", "ts"])
    diff = F.col("co") - (F.col("_sum") - F.col("co")) / (F.col("_n") - 1)
    return paired.withColumn("_diff", diff).groupBy("monitor_id", "station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("_diff").alias("mean_diff"),
        F.stddev_samp("_diff").alias("sd_diff"), F.avg(F.abs("_diff")).alias("mean_abs_diff"))


MONITOR_STATION_DEVIATION_SQL = "WITH" + S.HOURLY_CTE + """,
c AS (SELECT h.monitor_id, h.ts, h.co, m.station_id FROM hourly h JOIN monitors m USING (monitor_id) WHERE h.co IS NOT NULL),
sh AS (SELECT station_id, ts, sum(co) AS s, count(*) AS n FROM c GROUP BY station_id, ts HAVING count(*) >= 2),
d AS (SELECT c.monitor_id, c.station_id, c.co - (sh.s - c.co) / (sh.n - 1) AS diff FROM c JOIN sh USING (station_id, ts))
SELECT monitor_id, station_id, count(*) AS hours, avg(diff) AS mean_diff, stddev_samp(diff) AS sd_diff,
       avg(abs(diff)) AS mean_abs_diff
FROM d GROUP BY monitor_id, station_id"""


def feed_latency_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC arrival day: distinct messages, and the share arriving over 1 and over 24 hours late.

    Sizes how long streaming jobs should wait for late rows at each site.
    Messages are de-duplicated first (copies combine map-side), counted per
    monitor, and only those partials are joined to stations and summed.
    """
    feed = read_table(spark, base_dir, "reading_feed")
    delay = F.unix_seconds("received_ts") - F.unix_seconds("obs_ts")
    msgs = feed.groupBy("monitor_id", "msg_id").agg(
        F.first(F.to_date("received_ts")).alias("day"), F.first(delay).alias("delay"))
    per_monitor = msgs.groupBy("monitor_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("over_1h"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("over_24h"))
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "station_code"))
    per_station = (per_monitor.join(mon, "monitor_id").groupBy("station_id", "day")
                   .agg(F.sum("messages").alias("messages"), F.sum("over_1h").alias("over_1h"),
                        F.sum("over_24h").alias("over_24h")))
    return per_station.join(st, "station_id").select(
        "station_id", "station_code", "day", "messages",
        (F.col("over_1h") / F.col("messages")).alias("share_over_1h"),
        (F.col("over_24h") / F.col("messages")).alias("share_over_24h"))


FEED_LATENCY_BY_STATION_SQL = """
WITH d AS (SELECT DISTINCT msg_id, monitor_id, received_ts, obs_ts FROM reading_feed),
m AS (SELECT d.*, CAST(timezone('UTC', received_ts) AS DATE) AS day, epoch(received_ts) - epoch(obs_ts) AS delay FROM d)
SELECT mo.station_id, s.station_code, m.day, count(*) AS messages,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS share_over_1h,
       count(*) FILTER (WHERE delay > 86400) / count(*) AS share_over_24h
FROM m JOIN monitors mo USING (monitor_id) JOIN stations s ON s.station_id = mo.station_id
GROUP BY mo.station_id, s.station_code, m.day"""


def diurnal_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station network, UTC hour of day and weekday (0 Monday to 6 Sunday): monitor-hours and the share at High or Very High.

    Risk is the class of the recomputed 8-hour mean; hours with no class count
    in ``hours`` but never as high. Counts are taken per monitor first and
    only those partials move to the (few) networks.
    """
    r = risk_readings(spark, base_dir)
    per_monitor = r.groupBy("monitor_id", F.hour("ts").alias("hour"), F.weekday("ts").alias("weekday")).agg(
        F.count(F.lit(1)).alias("hours"), F.count(F.when(F.col("risk") >= 2, 1)).alias("high_hours"))
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "network"))
    per_network = (per_monitor.join(mon, "monitor_id").join(st, "station_id")
                   .groupBy("network", "hour", "weekday")
                   .agg(F.sum("hours").alias("hours"), F.sum("high_hours").alias("high_hours")))
    return per_network.withColumn("high_share", F.col("high_hours") / F.col("hours"))


DIURNAL_RISK_PROFILE_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT s.network, CAST(hour(r.ts) AS INTEGER) AS hour, CAST(isodow(r.ts) - 1 AS INTEGER) AS weekday,
             {S.risk('r.avg_8h')} AS risk
      FROM rolled r JOIN monitors m USING (monitor_id) JOIN stations s ON s.station_id = m.station_id)
SELECT network, hour, weekday, count(*) AS hours, count(*) FILTER (WHERE risk >= 2) AS high_hours,
       count(*) FILTER (WHERE risk >= 2) / count(*) AS high_share
FROM r GROUP BY network, hour, weekday"""


def station_episode_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day, whether High or Very High hours are shared by several monitors or a single one.

    A site-wide rise shows as several monitors high in the same hour; a faulty
    sensor as one monitor alone. Columns: monitors reporting that day,
    monitors with at least one high hour, the largest number high in one
    hour, and the hours with two or more versus exactly one monitor high.
    Risk is the class of the recomputed 8-hour mean. Station-hours and
    monitor-days are aggregated first; the station that hosts many monitors
    is combined from those partials.
    """
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "station_code"))
    r = risk_readings(spark, base_dir).select("monitor_id", "ts", (F.col("risk") >= 2).alias("high")).join(mon, "monitor_id")
    high = F.coalesce(F.col("high"), F.lit(False))
    per_hour = (r.groupBy("station_id", "ts").agg(F.count(F.when(high, 1)).alias("_high"))
                .groupBy("station_id", F.to_date("ts").alias("day"))
                .agg(F.max("_high").alias("peak_high_monitors"),
                     F.count(F.when(F.col("_high") >= 2, 1)).alias("shared_high_hours"),
                     F.count(F.when(F.col("_high") == 1, 1)).alias("single_high_hours")))
    per_monitor_day = r.groupBy("station_id", "monitor_id", F.to_date("ts").alias("day")).agg(F.max(high).alias("_any"))
    per_day = per_monitor_day.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("reporting"), F.count(F.when(F.col("_any"), 1)).alias("high_monitors"))
    return (per_day.join(per_hour, ["station_id", "day"]).join(st, "station_id")
            .select("station_id", "station_code", "day", "reporting", "high_monitors", "peak_high_monitors",
                    "shared_high_hours", "single_high_hours"))


STATION_EPISODE_OVERLAP_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT m.station_id, rl.monitor_id, rl.ts, CAST(rl.ts AS DATE) AS day,
             coalesce({S.risk('rl.avg_8h')} >= 2, false) AS high
      FROM rolled rl JOIN monitors m USING (monitor_id)),
ph AS (SELECT station_id, ts, day, count(*) FILTER (WHERE high) AS nh FROM r GROUP BY station_id, ts, day),
pd AS (SELECT station_id, day, max(nh) AS peak_high_monitors, count(*) FILTER (WHERE nh >= 2) AS shared_high_hours,
              count(*) FILTER (WHERE nh = 1) AS single_high_hours FROM ph GROUP BY station_id, day),
md AS (SELECT station_id, day, count(DISTINCT monitor_id) AS reporting,
              count(DISTINCT monitor_id) FILTER (WHERE high) AS high_monitors FROM r GROUP BY station_id, day)
SELECT md.station_id, s.station_code, md.day, md.reporting, md.high_monitors, pd.peak_high_monitors,
       pd.shared_high_hours, pd.single_high_hours
FROM md JOIN pd USING (station_id, day) JOIN stations s ON s.station_id = md.station_id"""
