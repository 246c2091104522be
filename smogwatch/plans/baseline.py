"""Evaluation of the rule baseline per monitor, per station and per split.

All reports derive from confusion counts per group (``operators.metrics``):
the scored rows are reduced once by a partial+final aggregate and every
metric is computed from those few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast
from smogwatch.operators.metrics import (
    confusion_counts as count_pairs, full_confusion_matrix, metric_rows, weighted_metrics,
)
from smogwatch.plans.feed import BASELINE_SCORED_CTE, baseline_scored
from smogwatch.sources import read_table

GROUP = ["monitor_id", "split"]


def _monitor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_pairs(baseline_scored(spark, base_dir), GROUP)


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count each observed (label, prediction) pair per monitor and split."""
    return _monitor_counts(spark, base_dir).select(*GROUP, "label", "prediction", "n")


CONFUSION_COUNTS_SQL = "WITH" + BASELINE_SCORED_CTE + """
SELECT monitor_id, split, label, prediction, count(*) AS n FROM scored GROUP BY ALL"""


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full 4x4 confusion matrix per monitor and split, zeros for pairs never seen."""
    return full_confusion_matrix(_monitor_counts(spark, base_dir), GROUP)


CONFUSION_MATRIX_SQL = "WITH" + BASELINE_SCORED_CTE + """,
g AS (SELECT DISTINCT monitor_id, split FROM scored),
grid AS (SELECT monitor_id, split, label FROM g, (SELECT unnest([0, 1, 2, 3]) AS label)),
c AS (SELECT monitor_id, split, label,
        count(*) FILTER (WHERE prediction = 0) AS p0, count(*) FILTER (WHERE prediction = 1) AS p1,
        count(*) FILTER (WHERE prediction = 2) AS p2, count(*) FILTER (WHERE prediction = 3) AS p3
      FROM scored GROUP BY ALL)
SELECT monitor_id, split, label, coalesce(p0, 0) AS p0, coalesce(p1, 0) AS p1,
       coalesce(p2, 0) AS p2, coalesce(p3, 0) AS p3
FROM grid LEFT JOIN c USING (monitor_id, split, label)"""


def _monitor_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_metrics(_monitor_counts(spark, base_dir), GROUP)


def accuracy_by_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the baseline per monitor and split."""
    return _monitor_metrics(spark, base_dir).select(*GROUP, "rows", "correct", "accuracy")


def weighted_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-weighted precision and recall of the baseline per monitor and split."""
    return _monitor_metrics(spark, base_dir).select(*GROUP, "weighted_precision", "weighted_recall")


def weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-weighted F1 of the baseline per monitor and split."""
    return _monitor_metrics(spark, base_dir).select(*GROUP, "f1")


def metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitor: four test metrics, plus training accuracy and error, as rows."""
    return metric_rows(_monitor_metrics(spark, base_dir), ["monitor_id"])


# Per-class statistics of each group of baseline_scored, for the metric checks.
_CLASS_STATS_CTE = BASELINE_SCORED_CTE + """,
cls AS (SELECT monitor_id, split, label AS c FROM scored UNION SELECT monitor_id, split, prediction FROM scored),
st AS (
  SELECT k.monitor_id, k.split, k.c,
    (SELECT count(*) FROM scored s WHERE s.monitor_id = k.monitor_id AND s.split = k.split AND s.label = k.c AND s.prediction = k.c) AS tp,
    (SELECT count(*) FROM scored s WHERE s.monitor_id = k.monitor_id AND s.split = k.split AND s.label = k.c) AS n,
    (SELECT count(*) FROM scored s WHERE s.monitor_id = k.monitor_id AND s.split = k.split AND s.prediction = k.c) AS m
  FROM cls k),
pr AS (SELECT *, CASE WHEN m > 0 THEN tp / m ELSE 0 END AS p, CASE WHEN n > 0 THEN tp / n ELSE 0 END AS r FROM st),
prf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM pr),
agg AS (
  SELECT monitor_id, split, sum(n) AS rows, sum(tp) AS correct, sum(tp) / sum(n) AS accuracy,
         sum(n * p) / sum(n) AS weighted_precision, sum(n * r) / sum(n) AS weighted_recall,
         sum(n * f) / sum(n) AS f1
  FROM prf GROUP BY monitor_id, split)"""

ACCURACY_BY_MONITOR_SQL = "WITH" + _CLASS_STATS_CTE + """
SELECT monitor_id, split, CAST(rows AS BIGINT) AS rows, CAST(correct AS BIGINT) AS correct, accuracy FROM agg"""

WEIGHTED_PRECISION_RECALL_SQL = "WITH" + _CLASS_STATS_CTE + """
SELECT monitor_id, split, weighted_precision, weighted_recall FROM agg"""

WEIGHTED_F1_SQL = "WITH" + _CLASS_STATS_CTE + """
SELECT monitor_id, split, f1 FROM agg"""

METRICS_REPORT_SQL = "WITH" + _CLASS_STATS_CTE + """
SELECT monitor_id, split, metric, value FROM (
  SELECT monitor_id, split, 'accuracy' AS metric, accuracy AS value FROM agg
  UNION ALL SELECT monitor_id, split, 'weighted_precision', weighted_precision FROM agg WHERE split = 'test'
  UNION ALL SELECT monitor_id, split, 'weighted_recall', weighted_recall FROM agg WHERE split = 'test'
  UNION ALL SELECT monitor_id, split, 'f1', f1 FROM agg WHERE split = 'test'
  UNION ALL SELECT monitor_id, split, 'error', 1 - accuracy FROM agg WHERE split = 'train')"""


def station_baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline accuracy and weighted F1 per station and split, pooling the station's monitors.

    Pair counts are first taken per monitor (inside the monitor partitions),
    then summed per station, so a station hosting many monitors is combined
    from partials.
    """
    per_monitor = _monitor_counts(spark, base_dir)
    mon = bounded_broadcast(read_table(spark, base_dir, "monitors").select("monitor_id", "station_id"))
    with_station = per_monitor.join(mon, "monitor_id")
    counts = with_station.groupBy("station_id", "split", "label", "prediction").agg(F.sum("n").alias("n"))
    monitors = with_station.groupBy("station_id", "split").agg(F.countDistinct("monitor_id").alias("monitors"))
    metrics = weighted_metrics(counts, ["station_id", "split"])
    st = bounded_broadcast(read_table(spark, base_dir, "stations").select("station_id", "station_code"))
    return (metrics.join(monitors, ["station_id", "split"]).join(st, "station_id")
            .select("station_id", "station_code", "split", "rows", "monitors", "accuracy", "f1"))


STATION_BASELINE_METRICS_SQL = "WITH" + BASELINE_SCORED_CTE + """,
cls AS (SELECT station_id, split, label AS c FROM scored UNION SELECT station_id, split, prediction FROM scored),
st AS (
  SELECT k.station_id, k.split, k.c,
    (SELECT count(*) FROM scored s WHERE s.station_id = k.station_id AND s.split = k.split AND s.label = k.c AND s.prediction = k.c) AS tp,
    (SELECT count(*) FROM scored s WHERE s.station_id = k.station_id AND s.split = k.split AND s.label = k.c) AS n,
    (SELECT count(*) FROM scored s WHERE s.station_id = k.station_id AND s.split = k.split AND s.prediction = k.c) AS m
  FROM cls k),
pr AS (SELECT *, CASE WHEN m > 0 THEN tp / m ELSE 0 END AS p, CASE WHEN n > 0 THEN tp / n ELSE 0 END AS r FROM st),
prf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM pr),
agg AS (SELECT station_id, split, sum(n) AS rows, sum(tp) / sum(n) AS accuracy, sum(n * f) / sum(n) AS f1
        FROM prf GROUP BY station_id, split),
mons AS (SELECT station_id, split, count(DISTINCT monitor_id) AS monitors FROM scored GROUP BY station_id, split)
SELECT a.station_id, s.station_code, a.split, CAST(a.rows AS BIGINT) AS rows, m.monitors, a.accuracy, a.f1
FROM agg a JOIN mons m USING (station_id, split) JOIN stations s ON s.station_id = a.station_id"""
