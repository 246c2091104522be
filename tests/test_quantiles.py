"""Approximate quantiles are values of the group whose rank lies within the promised tolerance."""

import math

import duckdb

from conftest import data_dir
from smogwatch.plans import feed
from smogwatch.plans import sqltext as S


def _check(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} is not one of the values"
    assert min(abs(r - target) for r in ranks) <= tol * n + 1e-9


def test_co_quantiles_within_rank_tolerance(spark):
    base = data_dir("odd")
    got = {r.monitor_id: r for r in feed.approx_co_quantiles(spark, base).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reading_feed AS SELECT * FROM read_parquet('{base}/reading_feed.parquet')")
    rows = con.execute("WITH" + S.HOURLY_CTE + " SELECT monitor_id, list(co) FROM hourly WHERE co IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {m for m, _ in rows}
    for m, values in rows:
        assert got[m].n == len(values)
        _check(values, got[m].p50, 0.5, 0.01)
        _check(values, got[m].p95, 0.95, 0.01)


def test_delay_quantiles_within_rank_tolerance(spark):
    base = data_dir("odd")
    got = {r.source: r for r in feed.arrival_delay_quantiles(spark, base).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT source, list(epoch(received_ts) - epoch(obs_ts))
        FROM (SELECT DISTINCT msg_id, source, obs_ts, received_ts FROM read_parquet('{base}/reading_feed.parquet'))
        GROUP BY 1""").fetchall()
    for source, delays in rows:
        r = got[source]
        assert r.messages == len(delays) and abs(r.max_delay - max(delays)) < 1e-6
        _check([round(d, 6) for d in delays], round(r.p50, 6), 0.5, 0.005)
        _check([round(d, 6) for d in delays], round(r.p99, 6), 0.99, 0.005)
