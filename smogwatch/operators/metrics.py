"""Classification metrics per group, computed from confusion counts.

Every metric is derived in one pass from the counts of (label, prediction)
pairs per group, which are tiny next to the scored rows: the scored rows are
reduced by a partial+final hash aggregate and only the counts move on.
For class c in a group of N rows: tp = rows with label c and prediction c,
n = rows labelled c, m = rows predicted c; P = tp/m (0 if m = 0), R = tp/n,
F = 2PR/(P+R) (0 if P+R = 0). Weighted values sum (n/N) times the class
value over the classes that occur as labels, as MLlib's evaluator does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Risk classes every confusion matrix covers.
CLASSES = (0, 1, 2, 3)


def confusion_counts(scored: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction", out: str = "n") -> DataFrame:
    """Count each observed (label, prediction) pair per group."""
    return scored.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias(out))


def class_stats(counts: DataFrame, by: list[str], label: str = "label",
                prediction: str = "prediction", n: str = "n") -> DataFrame:
    """Per group and class: tp, n (labelled) and m (predicted)."""
    as_label = F.struct(F.col(label).alias("cls"), F.col(n).alias("n_lab"), F.lit(0).cast("long").alias("m_pred"),
                        F.when(F.col(label) == F.col(prediction), F.col(n)).otherwise(0).cast("long").alias("tp"))
    as_pred = F.struct(F.col(prediction).alias("cls"), F.lit(0).cast("long").alias("n_lab"),
                       F.col(n).cast("long").alias("m_pred"), F.lit(0).cast("long").alias("tp"))
    parts = counts.select(*by, F.explode(F.array(as_label, as_pred)).alias("_c")).select(*by, "_c.*")
    return parts.groupBy(*by, "cls").agg(F.sum("tp").alias("tp"), F.sum("n_lab").alias("n_lab"),
                                         F.sum("m_pred").alias("m_pred"))


def weighted_metrics(counts: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction", n: str = "n") -> DataFrame:
    """Per group: rows, correct, accuracy, weighted_precision, weighted_recall, f1."""
    stats = class_stats(counts, by, label, prediction, n)
    p = F.when(F.col("m_pred") > 0, F.col("tp") / F.col("m_pred")).otherwise(F.lit(0.0))
    r = F.when(F.col("n_lab") > 0, F.col("tp") / F.col("n_lab")).otherwise(F.lit(0.0))
    f = F.when(F.col("_p") + F.col("_r") > 0,
               2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(F.lit(0.0))
    per_class = stats.withColumn("_p", p).withColumn("_r", r).withColumn("_f", f)
    total = F.sum("n_lab")
    return per_class.groupBy(*by).agg(
        total.alias("rows"),
        F.sum("tp").alias("correct"),
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("n_lab") * F.col("_p")) / total).alias("weighted_precision"),
        (F.sum(F.col("n_lab") * F.col("_r")) / total).alias("weighted_recall"),
        (F.sum(F.col("n_lab") * F.col("_f")) / total).alias("f1"),
    )


def full_confusion_matrix(counts: DataFrame, by: list[str], label: str = "label",
                          prediction: str = "prediction", n: str = "n",
                          classes: tuple[int, ...] = CLASSES) -> DataFrame:
    """Square matrix per group: one row per class as label, one column ``p<k>`` per predicted class.

    Every group gets a row for every class, with zeros for pairs never seen.
    """
    cells = counts.select(*by, F.col(label).alias("label"), F.col(prediction).alias("_pred"), F.col(n).alias("_n"))
    by_label = cells.groupBy(*by, "label").agg(
        *[F.sum(F.when(F.col("_pred") == k, F.col("_n")).otherwise(0)).cast("long").alias(f"p{k}") for k in classes])
    grid = (cells.select(*by).distinct()
                 .select(*by, F.explode(F.array(*[F.lit(k) for k in classes])).alias("label")))
    filled = grid.join(by_label, [*by, "label"], "left")
    return filled.select(*by, F.col("label").cast("int").alias("label"),
                         *[F.coalesce(F.col(f"p{k}"), F.lit(0)).cast("long").alias(f"p{k}") for k in classes])


def metric_rows(metrics: DataFrame, by: list[str], split: str = "split",
                test_metrics=("accuracy", "weighted_precision", "weighted_recall", "f1"),
                train_metrics=("accuracy", "error"), extra: list[str] | None = None) -> DataFrame:
    """Long report: the test metrics for split 'test', accuracy and error for 'train'.

    ``metrics`` has one row per group and split with columns from
    :func:`weighted_metrics`. Returns (by..., split, metric, value, extra...).
    """
    extra = extra or []
    m = metrics.withColumn("error", 1 - F.col("accuracy"))
    entries = [F.when(F.col(split) == "test", F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")))
               for name in test_metrics]
    entries += [F.when(F.col(split) == "train", F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")))
                for name in train_metrics]
    rows = m.select(*by, split, *extra, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_m"))
    return rows.select(*by, split, "_m.metric", "_m.value", *extra)
