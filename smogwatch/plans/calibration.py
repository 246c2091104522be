"""Correction factors for low-cost monitors from the reference monitors beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast
from smogwatch.plans.hourly import _ALL_HOURLY_CTE, all_hourly_readings
from smogwatch.sources import read_table


def fit_calibration(hourly: DataFrame, monitors: DataFrame) -> DataFrame:
    """Least-squares line ``co = intercept + slope * ref`` per low-cost monitor, with its root mean squared error.

    ``ref`` is the mean of the station's reference monitors in the same hour.
    A reading is corrected as ``(co - intercept) / slope``. Every low-cost
    monitor has a row; without two different reference values there is no
    line. Tasks pass on only counts, means and sums of squares per monitor.
    """
    known = bounded_broadcast(monitors.select("monitor_id", "station_id", "kind"))
    placed = hourly.where(F.col("co").isNotNull()).select("monitor_id", "ts", "co").join(known, "monitor_id")
    reference = placed.where(F.col("kind") == "reference").groupBy("station_id", "ts").agg(F.round(F.avg("co"), 6).alias("ref"))
    pairs = placed.where(F.col("kind") == "low_cost").join(reference, ["station_id", "ts"])
    line = F.min("ref") < F.max("ref")
    unexplained = F.regr_syy("co", "ref") - F.regr_sxy("co", "ref") ** 2 / F.nullif(F.regr_sxx("co", "ref"), F.lit(0.0))
    fitted = pairs.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(line, F.regr_slope("co", "ref")).alias("slope"),
        F.when(line, F.regr_intercept("co", "ref")).alias("intercept"),
        F.when(line, F.sqrt(F.greatest(unexplained, F.lit(0.0)) / F.count(F.lit(1)))).alias("rmse"))
    return monitors.where(F.col("kind") == "low_cost").select("monitor_id", "station_id").join(fitted, "monitor_id", "left").select(
        "monitor_id", "station_id", F.coalesce("pairs", F.lit(0)).alias("pairs"), "slope", "intercept", "rmse")


def sensor_calibration_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correction factors of every low-cost monitor, from the export archive and the live feed."""
    return fit_calibration(all_hourly_readings(spark, base_dir), read_table(spark, base_dir, "monitors"))


SENSOR_CALIBRATION_FIT_SQL = "WITH" + _ALL_HOURLY_CTE + """,
placed AS (SELECT a.monitor_id, a.ts, a.co, m.station_id, m.kind FROM allh a JOIN monitors m USING (monitor_id) WHERE a.co IS NOT NULL),
reference AS (SELECT station_id, ts, round(avg(co), 6) AS ref FROM placed WHERE kind = 'reference' GROUP BY station_id, ts),
pairs AS (SELECT p.monitor_id, p.co, r.ref FROM placed p JOIN reference r USING (station_id, ts) WHERE p.kind = 'low_cost'),
lines AS (
  SELECT monitor_id, count(*) AS pairs, CASE WHEN min(ref) < max(ref) THEN regr_slope(co, ref) END AS slope,
         CASE WHEN min(ref) < max(ref) THEN regr_intercept(co, ref) END AS intercept
  FROM pairs GROUP BY monitor_id),
errors AS (
  SELECT monitor_id, sqrt(avg((co - intercept - slope * ref) ** 2)) AS rmse
  FROM pairs JOIN lines USING (monitor_id) GROUP BY monitor_id)
SELECT m.monitor_id, m.station_id, coalesce(l.pairs, 0) AS pairs, l.slope, l.intercept, e.rmse
FROM monitors m LEFT JOIN lines l USING (monitor_id) LEFT JOIN errors e USING (monitor_id) WHERE m.kind = 'low_cost'"""
