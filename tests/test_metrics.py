"""Metrics from confusion counts agree with hand-computed values and with MLlib's evaluator."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from smogwatch.operators.metrics import (
    confusion_counts, full_confusion_matrix, metric_rows, weighted_metrics,
)

# (label, prediction, count): class 2 is never predicted, class 3 is never a label.
CELLS = [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 2), (1, 3, 1), (2, 1, 2)]


@pytest.fixture
def scored(spark):
    rows = [("g", "test", float(l), float(p)) for l, p, n in CELLS for _ in range(n)]
    rows += [("g", "train", 1.0, 1.0), ("g", "train", 0.0, 1.0), ("h", "test", 3.0, 3.0)]
    return spark.createDataFrame(rows, "grp string, split string, label double, prediction double")


def test_weighted_metrics_by_hand(scored):
    counts = confusion_counts(scored.where("grp = 'g' and split = 'test'"), ["grp", "split"])
    m = weighted_metrics(counts, ["grp", "split"]).first()
    assert m.rows == 10 and m.correct == 5
    assert m.accuracy == pytest.approx(0.5)
    assert m.weighted_precision == pytest.approx(0.46)
    assert m.weighted_recall == pytest.approx(0.5)
    assert m.f1 == pytest.approx(0.477778, abs=1e-6)


def test_weighted_metrics_match_mllib(scored):
    counts = confusion_counts(scored, ["grp", "split"])
    ours = {(r.grp, r.split): r for r in weighted_metrics(counts, ["grp", "split"]).collect()}
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for (grp, split), r in ours.items():
        part = scored.where((F.col("grp") == grp) & (F.col("split") == split))
        assert r.accuracy == pytest.approx(ev.evaluate(part, {ev.metricName: "accuracy"}))
        assert r.weighted_precision == pytest.approx(ev.evaluate(part, {ev.metricName: "weightedPrecision"}))
        assert r.weighted_recall == pytest.approx(ev.evaluate(part, {ev.metricName: "weightedRecall"}))
        assert r.f1 == pytest.approx(ev.evaluate(part, {ev.metricName: "f1"}))


def test_confusion_matrix_is_square_with_zeros(scored):
    counts = confusion_counts(scored, ["grp", "split"])
    m = full_confusion_matrix(counts, ["grp", "split"]).collect()
    assert len(m) == 3 * 4
    g = {r.label: (r.p0, r.p1, r.p2, r.p3) for r in m if r.grp == "g" and r.split == "test"}
    assert g == {0: (3, 1, 0, 0), 1: (1, 2, 0, 1), 2: (0, 2, 0, 0), 3: (0, 0, 0, 0)}
    total = sum(sum(v) for r in m for v in [(r.p0, r.p1, r.p2, r.p3)])
    assert total == scored.count()


def test_metric_rows_per_split(scored):
    counts = confusion_counts(scored, ["grp", "split"])
    rows = metric_rows(weighted_metrics(counts, ["grp", "split"]), ["grp"]).collect()
    got = {(r.grp, r.split, r.metric): r.value for r in rows}
    assert set(m for g, s, m in got if s == "test") == {"accuracy", "weighted_precision", "weighted_recall", "f1"}
    assert set(m for g, s, m in got if s == "train") == {"accuracy", "error"}
    assert got[("g", "train", "error")] == pytest.approx(1 - got[("g", "train", "accuracy")])
