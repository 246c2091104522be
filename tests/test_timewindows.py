"""Bucketed time-range windows equal a brute-force computation, across bucket edges and gaps."""

import datetime as dt
import random

import pytest

from smogwatch.operators.rolling import rolling_mean, rolling_mean_with_lookahead
from smogwatch.operators.runs import consecutive_runs, missing_hour_runs


def _series(seed):
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2031, 1, 6)
    for monitor in (1, 2):
        h = rng.randint(0, 30)
        while h < 400:
            co = None if rng.random() < 0.15 else round(rng.uniform(0, 1.2), 2)
            rows.append((monitor, start + dt.timedelta(hours=h), co))
            h += 1 if rng.random() < 0.8 else rng.randint(2, 30)
    return rows


def _brute_mean(rows, hours=8):
    by = {}
    for m, ts, co in rows:
        by.setdefault(m, []).append((ts, co))
    out = {}
    for m, series in by.items():
        for ts, _ in series:
            vals = [c for t, c in series if ts - dt.timedelta(hours=hours - 1) <= t <= ts and c is not None]
            out[(m, ts)] = (round(sum(vals) / len(vals), 6) if vals else None, len(vals))
    return out


@pytest.mark.parametrize("seed,bucket", [(1, 12), (2, 9), (3, 168)])
def test_rolling_mean_matches_brute_force(spark, seed, bucket):
    rows = _series(seed)
    df = spark.createDataFrame(rows, "monitor_id long, ts timestamp, co double")
    got = {(r.monitor_id, r.ts): (r.avg_8h, r.n_values)
           for r in rolling_mean(df, bucket_hours=bucket).collect()}
    exp = _brute_mean(rows)
    assert set(got) == set(exp)
    for k, (a, n) in exp.items():
        assert got[k][1] == n
        assert (a is None and got[k][0] is None) or got[k][0] == pytest.approx(a, abs=1e-9)


@pytest.mark.parametrize("bucket", [10, 168])
def test_lookahead_target_matches_brute_force(spark, bucket):
    rows = _series(7)
    df = spark.createDataFrame(rows, "monitor_id long, ts timestamp, co double")
    got = {(r.monitor_id, r.ts): r.target for r in rolling_mean_with_lookahead(df, bucket_hours=bucket).collect()}
    means = _brute_mean(rows)
    for (m, ts), _ in means.items():
        nxt = means.get((m, ts + dt.timedelta(hours=1)))
        exp = None if nxt is None or nxt[0] is None else int(nxt[0] > 0.6)
        assert got[(m, ts)] == exp


def test_gaps_and_runs(spark):
    base = dt.datetime(2031, 1, 6)
    hours = [0, 1, 2, 5, 6, 10]
    df = spark.createDataFrame([(1, base + dt.timedelta(hours=h)) for h in hours], "monitor_id long, ts timestamp")
    gaps = sorted((r.gap_start, r.gap_end, r.hours) for r in missing_hour_runs(df).collect())
    assert gaps == [(base + dt.timedelta(hours=3), base + dt.timedelta(hours=4), 2),
                    (base + dt.timedelta(hours=7), base + dt.timedelta(hours=9), 3)]
    runs = consecutive_runs(df).groupBy("_run").count().collect()
    assert sorted(r["count"] for r in runs) == [1, 2, 3]
