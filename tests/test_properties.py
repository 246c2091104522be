"""Properties over generated rows: monotone classes, imputation touches only nulls, counts add up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from smogwatch.functions import risk_class
from smogwatch.operators import tabular as T
from smogwatch.operators.metrics import confusion_counts, full_confusion_matrix, weighted_metrics

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.floats(min_value=-1, max_value=3, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(values, min_size=1, max_size=40))
def test_risk_is_monotone(spark, xs):
    rows = spark.createDataFrame([(x,) for x in xs], "v double").select("v", risk_class("v").alias("r")).collect()
    ordered = sorted((r.v, r.r) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))
    assert {r.r for r in rows} <= {0, 1, 2, 3}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.one_of(st.none(), values)), min_size=1, max_size=40))
def test_imputation_leaves_values_alone(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v double")
    out = {r.id: r.v for r in T.impute_mean(df, ["v"], by=["g"], means=T.column_means(df, ["v"], by=["g"], digits=None)).collect()}
    for i, (g, v) in enumerate(rows):
        if v is not None:
            assert out[i] == v
        else:
            known = [x for h, x in rows if h == g and x is not None]
            assert (out[i] is None) == (not known)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=60))
def test_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "g string, label int, prediction int")
    counts = confusion_counts(df, ["g"])
    assert sum(r.n for r in counts.collect()) == len(rows)
    matrix = full_confusion_matrix(counts, ["g"]).collect()
    assert sum(r.p0 + r.p1 + r.p2 + r.p3 for r in matrix) == len(rows)
    assert len(matrix) == 4 * len({g for g, _, _ in rows})
    for m in weighted_metrics(counts, ["g"]).collect():
        assert 0 <= m.accuracy <= 1 and abs(m.weighted_recall - m.accuracy) < 1e-12
