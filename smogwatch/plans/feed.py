"""Jobs over the live message feed: current readings, rolling means, risk hours and data quality.

Plan shape: copies of a message are collapsed before anything is shuffled
whole. Picking the current version per monitor-hour is a top-1 window whose
partial limit runs map-side, so resends and corrections never reach one
task in bulk, however many copies a message has. Where several per-monitor
windows follow (rolling buckets, then runs or ranks), the de-duplicated
readings (at most one per monitor and hour) are hash-partitioned once by
``monitor_id`` and every later step finds its input clustered; plain
per-monitor aggregates instead combine map-side and shuffle only partials. Reports over raw messages first reduce to distinct messages with
partial aggregation. Station-level results aggregate per monitor first and
shuffle only those partials, so a station hosting a large share of the
monitors is combined map-side rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.functions import (
    hash_draw, is_bad_number, parse_decimal, risk_class, risk_name,
)
from smogwatch.operators.joins import bounded_broadcast, monitor_stations
from smogwatch.operators.rolling import rolling_mean, rolling_mean_with_lookahead
from smogwatch.operators.runs import consecutive_runs, missing_hour_runs
from smogwatch.operators.versions import hourly_readings
from smogwatch.plans import sqltext as S
from smogwatch.sources import read_table


def feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed, as received."""
    return read_table(spark, base_dir, "reading_feed")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned current reading per monitor-hour (partitioned by monitor and hour after the pick)."""
    return hourly_readings(feed_rows(spark, base_dir))


def readings_by_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current readings hash-partitioned by monitor.

    For plans that chain windows keyed differently but all within a monitor
    (time buckets, whole-monitor ranks and means): one exchange by monitor
    satisfies them all, where Spark would otherwise shuffle once per key.
    """
    return readings(spark, base_dir).repartition("monitor_id")


def rolled_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly readings with ``supplied`` (logger's average), recomputed ``avg_8h`` and ``n_values``."""
    hourly = readings_by_monitor(spark, base_dir).withColumnRenamed("avg_8h", "supplied")
    return rolling_mean(hourly, value="co", ts="ts", keys=("monitor_id",), hours=8)


def risk_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolled readings with ``risk``, the class of the recomputed 8-hour mean."""
    return rolled_readings(spark, base_dir).withColumn("risk", risk_class("avg_8h"))


# ---------------------------------------------------------------------------
# Current readings and rolling means


def feed_current_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cleaned reading per monitor-hour, with the monitor's station.

    Rows whose monitor is not registered are left out (see
    ``plans.feed_table.merge_feed`` for the stored, incremental version that
    quarantines them).
    """
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    return readings(spark, base_dir).join(mon, "monitor_id").select(
        "monitor_id", "ts", "station_id", "msg_id", "received_ts", "co", "avg_8h",
        "flag", "comment", "source")


FEED_CURRENT_READINGS_SQL = "WITH" + S.HOURLY_CTE + """
SELECT h.monitor_id, h.ts, m.station_id, h.msg_id, h.received_ts, h.co, h.avg_8h, h.flag, h.comment, h.source
FROM hourly h JOIN monitors m USING (monitor_id)"""


def monitor_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hourly CO and mean supplied 8-hour average per monitor, ignoring missing values."""
    return readings(spark, base_dir).groupBy("monitor_id").agg(
        F.avg("co").alias("mean_co"), F.avg("avg_8h").alias("mean_avg_8h"),
        F.count("co").alias("n_co"), F.count("avg_8h").alias("n_avg_8h"))


MONITOR_MEANS_SQL = "WITH" + S.HOURLY_CTE + """
SELECT monitor_id, avg(co) AS mean_co, avg(avg_8h) AS mean_avg_8h, count(co) AS n_co, count(avg_8h) AS n_avg_8h
FROM hourly GROUP BY monitor_id"""


def rolling_mean_8h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monitor's 8-hour rolling mean of CO recomputed from hourly readings (a time range, gaps kept)."""
    return rolled_readings(spark, base_dir).select("monitor_id", "ts", "co", "avg_8h", "n_values")


ROLLING_MEAN_8H_SQL = "WITH" + S.ROLLING_CTE + """
SELECT monitor_id, ts, co, avg_8h, n_values FROM rolled"""


def risk_hours_by_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours each monitor spent in each risk class of its recomputed 8-hour mean (null class included)."""
    return (risk_readings(spark, base_dir)
            .groupBy("monitor_id", "risk").agg(F.count(F.lit(1)).alias("hours"))
            .select("monitor_id", "risk", risk_name("risk").alias("risk_name"), "hours"))


RISK_HOURS_BY_MONITOR_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT monitor_id, {S.risk('avg_8h')} AS risk FROM rolled)
SELECT monitor_id, risk, {S.risk_name('risk')} AS risk_name, count(*) AS hours FROM r GROUP BY monitor_id, risk"""


def label_feed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label hourly readings as the modelling job does.

    Missing co and supplied 8-hour average are imputed with the monitor's mean
    (rounded to 6 decimals), missing flags become 0, and the class comes from
    the imputed supplied average. Means are window aggregates over the
    monitor's partition, so no join or extra shuffle is needed.
    """
    w = Window.partitionBy("monitor_id")
    hourly = readings(spark, base_dir)
    mean_co = F.round(F.avg("co").over(w), 6)
    mean_avg = F.round(F.avg("avg_8h").over(w), 6)
    out = hourly.select(
        "monitor_id", "ts",
        F.coalesce("co", mean_co).alias("co"),
        F.coalesce("avg_8h", mean_avg).alias("avg_8h"),
        F.coalesce("flag", F.lit(0)).alias("flag"),
        ((F.col("co").isNull() & mean_co.isNotNull()) | (F.col("avg_8h").isNull() & mean_avg.isNotNull())).alias("imputed"),
    )
    return out.select(
        "monitor_id", "ts", "co", "avg_8h", "flag", "imputed",
        risk_class("avg_8h").alias("risk"),
        F.dayofmonth("ts").alias("day"), F.month("ts").alias("month"),
        F.year("ts").alias("year"), F.hour("ts").alias("hour"))


LABEL_FEED_READINGS_SQL = "WITH" + S.HOURLY_CTE + f""",
m AS (SELECT monitor_id, round(avg(co), 6) AS mco, round(avg(avg_8h), 6) AS mavg FROM hourly GROUP BY monitor_id),
l AS (
  SELECT h.monitor_id, h.ts, coalesce(h.co, m.mco) AS co, coalesce(h.avg_8h, m.mavg) AS avg_8h,
         coalesce(h.flag, 0) AS flag,
         ((h.co IS NULL AND m.mco IS NOT NULL) OR (h.avg_8h IS NULL AND m.mavg IS NOT NULL)) AS imputed
  FROM hourly h JOIN m USING (monitor_id))
SELECT monitor_id, ts, co, avg_8h, flag, imputed, {S.risk('avg_8h')} AS risk,
       CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year, CAST(hour(ts) AS INTEGER) AS hour
FROM l"""


def supplied_vs_recomputed_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitor, how far the logger's supplied 8-hour average is from the recomputed one."""
    r = rolled_readings(spark, base_dir)
    both = F.col("supplied").isNotNull() & F.col("avg_8h").isNotNull()
    return r.groupBy("monitor_id").agg(
        F.count(F.when(both, 1)).alias("both"),
        F.avg(F.when(both, F.abs(F.col("supplied") - F.col("avg_8h")))).alias("mean_abs_diff"),
        F.count(F.when(both & (risk_class("supplied") != risk_class("avg_8h")), 1)).alias("class_differs"))


SUPPLIED_VS_RECOMPUTED_AVERAGE_SQL = "WITH" + S.ROLLING_CTE + f"""
SELECT monitor_id,
       count(*) FILTER (WHERE supplied IS NOT NULL AND avg_8h IS NOT NULL) AS both,
       avg(abs(supplied - avg_8h)) FILTER (WHERE supplied IS NOT NULL AND avg_8h IS NOT NULL) AS mean_abs_diff,
       count(*) FILTER (WHERE supplied IS NOT NULL AND avg_8h IS NOT NULL
                        AND {S.risk('supplied')} <> {S.risk('avg_8h')}) AS class_differs
FROM rolled GROUP BY monitor_id"""


def coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing hours between each monitor's first and last reported hour."""
    hours = readings(spark, base_dir).select("monitor_id", "ts")
    return missing_hour_runs(hours, "monitor_id", "ts")


COVERAGE_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT monitor_id, {S.utc_hour('obs_ts')} AS ts FROM reading_feed),
p AS (SELECT monitor_id, ts, lag(ts) OVER (PARTITION BY monitor_id ORDER BY ts) AS prev FROM h)
SELECT monitor_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, ts) - 1 AS INTEGER) AS hours
FROM p WHERE prev IS NOT NULL AND date_diff('hour', prev, ts) > 1"""


def exceedance_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive hours at High or Very High risk per monitor."""
    high = risk_readings(spark, base_dir).where(F.col("risk") >= 2)
    runs = consecutive_runs(high, "monitor_id", "ts")
    return runs.groupBy("monitor_id", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.max("avg_8h").alias("peak_avg_8h"), F.max("risk").alias("worst_risk"),
    ).drop("_run")


EXCEEDANCE_EPISODES_SQL = "WITH" + S.ROLLING_CTE + f""",
hi AS (SELECT monitor_id, ts, avg_8h, {S.risk('avg_8h')} AS risk FROM rolled WHERE {S.risk('avg_8h')} >= 2),
g AS (SELECT *, epoch(ts) / 3600 - row_number() OVER (PARTITION BY monitor_id ORDER BY ts) AS run FROM hi)
SELECT monitor_id, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS INTEGER) AS hours,
       max(avg_8h) AS peak_avg_8h, max(risk) AS worst_risk
FROM g GROUP BY monitor_id, run"""


def exceedance_target(spark: SparkSession, base_dir: str, threshold: float = 0.6,
                      horizon_hours: int = 1) -> DataFrame:
    """Whether the recomputed 8-hour mean exceeds ``threshold`` within the next ``horizon_hours``."""
    hourly = readings(spark, base_dir)
    out = rolling_mean_with_lookahead(hourly.drop("avg_8h"), value="co", ts="ts", keys=("monitor_id",),
                                      threshold=threshold, horizon=horizon_hours)
    return out.select("monitor_id", "ts", "avg_8h", "target")


EXCEEDANCE_TARGET_SQL = "WITH" + S.ROLLING_CTE + """
SELECT monitor_id, ts, avg_8h,
       CAST(CASE WHEN count(avg_8h) OVER w > 0 THEN (CASE WHEN max(avg_8h) OVER w > 0.6 THEN 1 ELSE 0 END) END AS INTEGER) AS target
FROM rolled
WINDOW w AS (PARTITION BY monitor_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 1 HOUR FOLLOWING)"""


def daily_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitor and UTC day: hours per risk class, worst class, peak rolling mean and mean CO."""
    r = risk_readings(spark, base_dir)
    counts = [F.count(F.when(F.col("risk") == k, 1)).cast("int").alias(f"h{k}") for k in range(4)]
    return r.groupBy("monitor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"), *counts,
        F.count(F.when(F.col("risk").isNull(), 1)).cast("int").alias("h_null"),
        F.max("risk").alias("worst_risk"), F.max("avg_8h").alias("max_avg_8h"), F.avg("co").alias("mean_co"))


DAILY_RISK_SUMMARY_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT *, {S.risk('avg_8h')} AS risk FROM rolled)
SELECT monitor_id, CAST(ts AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours,
  CAST(count(*) FILTER (WHERE risk = 0) AS INTEGER) AS h0, CAST(count(*) FILTER (WHERE risk = 1) AS INTEGER) AS h1,
  CAST(count(*) FILTER (WHERE risk = 2) AS INTEGER) AS h2, CAST(count(*) FILTER (WHERE risk = 3) AS INTEGER) AS h3,
  CAST(count(*) FILTER (WHERE risk IS NULL) AS INTEGER) AS h_null,
  max(risk) AS worst_risk, max(avg_8h) AS max_avg_8h, avg(co) AS mean_co
FROM r GROUP BY monitor_id, CAST(ts AS DATE)"""


def station_risk_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitor-hours per risk class for each station (by registered station, not the typed code)."""
    per_monitor = (risk_readings(spark, base_dir)
                   .groupBy("monitor_id", "risk").agg(F.count(F.lit(1)).alias("hours")))
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "station_code", "network"))
    per_station = (per_monitor.join(mon, "monitor_id")
                   .groupBy("station_id", "risk")
                   .agg(F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("monitors")))
    return per_station.join(st, "station_id").select(
        "station_id", "station_code", "network", "risk", "hours", "monitors")


STATION_RISK_HOURS_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT monitor_id, {S.risk('avg_8h')} AS risk FROM rolled)
SELECT m.station_id, s.station_code, s.network, r.risk, count(*) AS hours, count(DISTINCT r.monitor_id) AS monitors
FROM r JOIN monitors m USING (monitor_id) JOIN stations s ON s.station_id = m.station_id
GROUP BY m.station_id, s.station_code, s.network, r.risk"""


def station_daily_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day: monitors reporting, monitors reaching Very High, and Very High hours."""
    per_monitor = (risk_readings(spark, base_dir)
                   .groupBy("monitor_id", F.to_date("ts").alias("day"))
                   .agg(F.count(F.when(F.col("risk") == 3, 1)).alias("vh_hours")))
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "station_code"))
    per_station = (per_monitor.join(mon, "monitor_id")
                   .groupBy("station_id", "day")
                   .agg(F.count(F.lit(1)).alias("reporting"),
                        F.count(F.when(F.col("vh_hours") > 0, 1)).alias("very_high"),
                        F.sum("vh_hours").alias("very_high_hours")))
    return per_station.join(st, "station_id").select(
        "station_id", "station_code", "day", "reporting", "very_high", "very_high_hours")


STATION_DAILY_ALERTS_SQL = "WITH" + S.ROLLING_CTE + f""",
r AS (SELECT monitor_id, CAST(ts AS DATE) AS day, {S.risk('avg_8h')} AS risk FROM rolled)
SELECT m.station_id, s.station_code, r.day, count(DISTINCT r.monitor_id) AS reporting,
       count(DISTINCT r.monitor_id) FILTER (WHERE r.risk = 3) AS very_high,
       count(*) FILTER (WHERE r.risk = 3) AS very_high_hours
FROM r JOIN monitors m USING (monitor_id) JOIN stations s ON s.station_id = m.station_id
GROUP BY m.station_id, s.station_code, r.day"""


# ---------------------------------------------------------------------------
# Feed data quality


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitor-hours with more than one version: the first and the valid version, and whether the class changed."""
    feed = feed_rows(spark, base_dir).withColumn("ts", F.date_trunc("hour", "obs_ts"))
    version = F.struct("received_ts", "msg_id", "co_raw", "avg8_raw")
    msgs = feed.groupBy("monitor_id", "ts", "msg_id").agg(F.max(version).alias("v"))
    hours = msgs.groupBy("monitor_id", "ts").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("v").alias("first"), F.max("v").alias("latest"))
    first_risk = risk_class(parse_decimal("first.avg8_raw"))
    latest_risk = risk_class(parse_decimal("latest.avg8_raw"))
    return hours.where(F.col("versions") > 1).select(
        "monitor_id", "ts", "versions",
        F.col("first.msg_id").alias("first_msg_id"), F.col("latest.msg_id").alias("latest_msg_id"),
        parse_decimal("first.co_raw").alias("first_co"), parse_decimal("latest.co_raw").alias("latest_co"),
        (~first_risk.eqNullSafe(latest_risk)).alias("class_changed"))


CORRECTION_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT monitor_id, {S.utc_hour('obs_ts')} AS ts, msg_id, received_ts, co_raw, avg8_raw FROM reading_feed),
g AS (
  SELECT monitor_id, ts, CAST(count(*) AS INTEGER) AS versions,
         arg_min(struct_pack(msg_id, co_raw, avg8_raw), (received_ts, msg_id)) AS f,
         arg_max(struct_pack(msg_id, co_raw, avg8_raw), (received_ts, msg_id)) AS l
  FROM d GROUP BY monitor_id, ts HAVING count(*) > 1)
SELECT monitor_id, ts, versions, f.msg_id AS first_msg_id, l.msg_id AS latest_msg_id,
       {S.decimal('f.co_raw')} AS first_co, {S.decimal('l.co_raw')} AS latest_co,
       {S.risk(S.decimal('f.avg8_raw'))} IS DISTINCT FROM {S.risk(S.decimal('l.avg8_raw'))} AS class_changed
FROM g"""


def feed_problem_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct feed message with a data problem, and all its reasons in a fixed order."""
    feed = feed_rows(spark, base_dir)
    mon = bounded_broadcast(monitor_stations(read_table(spark, base_dir, "monitors"),
                                             read_table(spark, base_dir, "stations")))
    joined = feed.join(mon, "monitor_id", "left")
    typed = F.upper(F.trim("station_code"))
    checks = [
        ("unknown_monitor", F.col("station_id").isNull()),
        ("co_invalid", is_bad_number("co_raw")),
        ("avg_invalid", is_bad_number("avg8_raw")),
        ("flag_invalid", is_bad_number("flag_raw")),
        ("station_mismatch", F.coalesce(typed.isNotNull() & (typed != F.col("monitor_station_code")), F.lit(False))),
        ("clock_skew", F.col("obs_ts") != F.date_trunc("hour", "obs_ts")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    flagged = joined.select("msg_id", "monitor_id", reasons.alias("reasons")).where(F.size("reasons") > 0)
    # Problems are checked per row, so only flagged rows are de-duplicated; copies collapse map-side.
    return flagged.dropDuplicates(["msg_id"]).select("msg_id", "monitor_id", "reasons")


FEED_PROBLEM_ROWS_SQL = f"""
WITH j AS (
  SELECT DISTINCT f.msg_id, f.monitor_id, f.co_raw, f.avg8_raw, f.flag_raw, f.obs_ts,
         upper(trim(f.station_code)) AS typed, m.monitor_id AS known, s.station_code AS code
  FROM reading_feed f LEFT JOIN monitors m ON m.monitor_id = f.monitor_id
  LEFT JOIN stations s ON s.station_id = m.station_id),
r AS (
  SELECT msg_id, monitor_id, list_filter([
    CASE WHEN known IS NULL THEN 'unknown_monitor' END,
    CASE WHEN {S.bad_number('co_raw')} THEN 'co_invalid' END,
    CASE WHEN {S.bad_number('avg8_raw')} THEN 'avg_invalid' END,
    CASE WHEN {S.bad_number('flag_raw')} THEN 'flag_invalid' END,
    CASE WHEN typed IS NOT NULL AND typed <> code THEN 'station_mismatch' END,
    CASE WHEN obs_ts <> date_trunc('hour', obs_ts) THEN 'clock_skew' END], lambda x: x IS NOT NULL) AS reasons
  FROM j)
SELECT msg_id, monitor_id, reasons FROM r WHERE len(reasons) > 0"""


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitor: resends, corrections, late and clock-skewed messages, and unusable values."""
    feed = feed_rows(spark, base_dir)
    mon = bounded_broadcast(monitor_stations(read_table(spark, base_dir, "monitors"),
                                             read_table(spark, base_dir, "stations")))
    typed = F.upper(F.trim("station_code"))
    # Distinct messages first (partial aggregation collapses copies map-side), then per-hour and per-monitor counts.
    msgs = (feed.groupBy("monitor_id", "msg_id").agg(
                F.count(F.lit(1)).alias("copies"),
                F.first("obs_ts").alias("obs_ts"), F.first("received_ts").alias("received_ts"),
                F.first("co_raw").alias("co_raw"), F.first("flag_raw").alias("flag_raw"),
                F.first("station_code").alias("station_code"))
            .join(mon, "monitor_id", "left"))
    per_hour = (msgs.groupBy("monitor_id", F.date_trunc("hour", "obs_ts").alias("ts"))
                .agg(F.count(F.lit(1)).alias("versions"))
                .groupBy("monitor_id")
                .agg(F.count(F.lit(1)).alias("hours"),
                     F.count(F.when(F.col("versions") > 1, 1)).alias("corrected_hours")))
    late = F.col("received_ts") > F.col("obs_ts") + F.expr("INTERVAL 24 HOURS")
    missing_co = F.col("co_raw").isNull() | (F.trim("co_raw") == "")
    mismatch = typed.isNull() | ~typed.eqNullSafe(F.col("monitor_station_code"))
    per_msg = msgs.groupBy("monitor_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("late_messages"),
        F.count(F.when(F.col("obs_ts") != F.date_trunc("hour", "obs_ts"), 1)).alias("skewed_messages"),
        F.count(F.when(is_bad_number("co_raw"), 1)).alias("bad_co"),
        F.count(F.when(missing_co, 1)).alias("missing_co"),
        F.count(F.when(is_bad_number("flag_raw"), 1)).alias("bad_flags"),
        F.count(F.when(mismatch, 1)).alias("station_mismatch"))
    return per_msg.join(per_hour, "monitor_id").select(
        "monitor_id", "rows", "messages", "hours", "corrected_hours", "late_messages", "skewed_messages",
        "bad_co", "missing_co", "bad_flags", "station_mismatch")


FEED_QUALITY_REPORT_SQL = f"""
WITH rows_ AS (SELECT monitor_id, count(*) AS rows FROM reading_feed GROUP BY monitor_id),
d AS (SELECT DISTINCT * FROM reading_feed),
dm AS (SELECT d.*, upper(trim(d.station_code)) AS typed, s.station_code AS code
       FROM d LEFT JOIN monitors m USING (monitor_id) LEFT JOIN stations s ON s.station_id = m.station_id),
hrs AS (SELECT monitor_id, {S.utc_hour('obs_ts')} AS ts, count(*) AS versions FROM d GROUP BY 1, 2),
ph AS (SELECT monitor_id, count(*) AS hours, count(*) FILTER (WHERE versions > 1) AS corrected_hours FROM hrs GROUP BY 1),
pm AS (
  SELECT monitor_id, count(*) AS messages,
    count(*) FILTER (WHERE received_ts > obs_ts + INTERVAL 24 HOURS) AS late_messages,
    count(*) FILTER (WHERE obs_ts <> date_trunc('hour', obs_ts)) AS skewed_messages,
    count(*) FILTER (WHERE {S.bad_number('co_raw')}) AS bad_co,
    count(*) FILTER (WHERE co_raw IS NULL OR trim(co_raw) = '') AS missing_co,
    count(*) FILTER (WHERE {S.bad_number('flag_raw')}) AS bad_flags,
    count(*) FILTER (WHERE typed IS NULL OR typed IS DISTINCT FROM code) AS station_mismatch
  FROM dm GROUP BY monitor_id)
SELECT monitor_id, rows, messages, hours, corrected_hours, late_messages, skewed_messages,
       bad_co, missing_co, bad_flags, station_mismatch
FROM rows_ JOIN pm USING (monitor_id) JOIN ph USING (monitor_id)"""


def arrival_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay (seconds) per feed source.

    ``percentile_approx`` merges fixed-size sketches map-side, so a source
    holding most messages never gathers its delays in one task.
    """
    feed = read_table(spark, base_dir, "reading_feed")
    delay = (F.unix_micros("received_ts") - F.unix_micros("obs_ts")) / F.lit(1e6)
    msgs = feed.groupBy("source", "msg_id").agg(F.first(delay).alias("delay"))
    return msgs.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50"),
        F.percentile_approx("delay", 0.99, accuracy).alias("p99"),
        F.max("delay").alias("max_delay"))


def approx_co_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of hourly CO per monitor, with the exact count."""
    co = readings(spark, base_dir).where(F.col("co").isNotNull())
    return co.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("co", 0.5, accuracy).alias("p50"),
        F.percentile_approx("co", 0.95, accuracy).alias("p95"))


# ---------------------------------------------------------------------------
# Splits and the rule baseline


def time_cutoff_split(spark: SparkSession, base_dir: str, train_share: float = 0.8) -> DataFrame:
    """Per monitor, the first floor(0.8 n) hourly readings are training rows and the rest test rows."""
    hourly = readings(spark, base_dir).select("monitor_id", "ts")
    return with_time_split(hourly, train_share).select("monitor_id", "ts", "rank", "split")


def with_time_split(df: DataFrame, train_share: float = 0.8, key: str = "monitor_id", ts: str = "ts") -> DataFrame:
    """Add ``rank`` (1-based position in time within ``key``) and ``split`` (earlier 'train', later 'test')."""
    ordered = Window.partitionBy(key).orderBy(ts)
    whole = Window.partitionBy(key)
    ranked = df.withColumn("rank", F.row_number().over(ordered).cast("long")) \
               .withColumn("_n", F.count(F.lit(1)).over(whole))
    return ranked.withColumn(
        "split", F.when(F.col("rank") <= F.floor(F.col("_n") * F.lit(train_share)), "train").otherwise("test")
    ).drop("_n")


TIME_CUTOFF_SPLIT_SQL = "WITH" + S.HOURLY_CTE + """
SELECT monitor_id, ts, rank, CASE WHEN rank <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM (SELECT monitor_id, ts, row_number() OVER (PARTITION BY monitor_id ORDER BY ts) AS rank,
             count(*) OVER (PARTITION BY monitor_id) AS n FROM hourly)"""


def baseline_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule baseline: predict the class of the current hour's CO, label with the class of the 8-hour mean.

    Readings missing either value are left out. ``split`` is a reproducible
    hash draw on ``msg_id`` ('train' below 0.8).
    """
    r = rolled_readings(spark, base_dir).where(F.col("co").isNotNull() & F.col("avg_8h").isNotNull())
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    draw = hash_draw("msg_id", seed=42)
    return r.join(mon, "monitor_id").select(
        "monitor_id", "ts", "station_id", "msg_id",
        risk_class("avg_8h").alias("label"), risk_class("co").alias("prediction"),
        F.when(draw < 0.8, "train").otherwise("test").alias("split"))


BASELINE_SCORED_CTE = S.ROLLING_CTE + f""",
scored AS (
  SELECT r.monitor_id, r.ts, m.station_id, r.msg_id, {S.risk('r.avg_8h')} AS label, {S.risk('r.co')} AS prediction,
         CASE WHEN {S.md5_draw("'42|' || CAST(r.msg_id AS VARCHAR)")} < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM rolled r JOIN monitors m USING (monitor_id)
  WHERE r.co IS NOT NULL AND r.avg_8h IS NOT NULL)"""

BASELINE_SCORED_SQL = "WITH" + BASELINE_SCORED_CTE + """
SELECT * FROM scored"""
