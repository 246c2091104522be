"""The stored current-readings table: latest version wins, order and batching do not matter, replays change nothing."""

import os
import random

from feed_rows import FEED_SCHEMA, MONITORS, feed_rows, h, msg
from smogwatch.operators.versions import hourly_readings
from smogwatch.plans.feed_table import TABLE_COLUMNS, compact_table, merge_feed, read_current_table


def _snapshot(df):
    return sorted(tuple(r) for r in df.select(*TABLE_COLUMNS).collect())


def test_merge_is_order_independent_and_idempotent(spark, scratch):
    monitors = spark.createDataFrame(MONITORS, "monitor_id long, station_id long")
    rows = feed_rows()
    expected = None
    for seed in (1, 2):
        order = rows[:]
        random.Random(seed).shuffle(order)
        table = f"{scratch}/t{seed}"
        quarantine = f"{scratch}/q{seed}"
        for i in range(0, len(order), 4):
            merge_feed(spark, spark.createDataFrame(order[i:i + 4], FEED_SCHEMA), monitors, table, quarantine, i)
        snap = _snapshot(read_current_table(spark, table))
        merge_feed(spark, spark.createDataFrame(order[:4], FEED_SCHEMA), monitors, table, quarantine, 0)
        assert _snapshot(read_current_table(spark, table)) == snap
        if expected is None:
            expected = snap
        assert snap == expected
        assert spark.read.parquet(quarantine).select("msg_id").distinct().collect()[0].msg_id == 7

    batch = hourly_readings(spark.createDataFrame(rows, FEED_SCHEMA)).join(monitors, "monitor_id")
    assert _snapshot(batch) == expected
    latest = {(r[0], r[1]): r[3] for r in expected}
    assert 20 in latest.values() and 22 in latest.values() and 2 not in latest.values()


def _files(folder):
    return {os.path.join(root, name): os.stat(os.path.join(root, name)).st_mtime_ns
            for root, _, names in os.walk(folder.removeprefix("file:")) for name in names if name.endswith(".parquet")}


def test_a_late_row_rewrites_nothing(spark, scratch):
    monitors = spark.createDataFrame(MONITORS, "monitor_id long, station_id long")
    table = f"{scratch}/table"
    merge_feed(spark, spark.createDataFrame(feed_rows(), FEED_SCHEMA), monitors, table, batch_id=0)
    before, rows = _files(table), read_current_table(spark, table).count()
    merge_feed(spark, spark.createDataFrame([msg(50, 11, h(7), h(99))], FEED_SCHEMA), monitors, table, batch_id=1)
    after = _files(table)
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert read_current_table(spark, table).count() == rows + 1


def test_replay_after_a_write_that_stopped_halfway(spark, scratch):
    monitors = spark.createDataFrame(MONITORS, "monitor_id long, station_id long")
    table, rows = f"{scratch}/table", feed_rows()
    whole = spark.createDataFrame(rows[5:], FEED_SCHEMA)
    merge_feed(spark, spark.createDataFrame(rows[:5], FEED_SCHEMA), monitors, table, batch_id=0)
    # Only a part of batch 1 was stored.
    merge_feed(spark, spark.createDataFrame(rows[5:8], FEED_SCHEMA), monitors, table, batch_id=1)
    merge_feed(spark, whole, monitors, table, batch_id=1)
    batch = hourly_readings(spark.createDataFrame(rows, FEED_SCHEMA)).join(monitors, "monitor_id")
    assert _snapshot(read_current_table(spark, table)) == _snapshot(batch)


def test_compacted_table_goes_on(spark, scratch):
    monitors = spark.createDataFrame(MONITORS, "monitor_id long, station_id long")
    rows = feed_rows()
    for i in range(3):
        merge_feed(spark, spark.createDataFrame(rows[i::4], FEED_SCHEMA), monitors, f"{scratch}/old", batch_id=i)
    compact_table(spark, f"{scratch}/old", f"{scratch}/new")
    stored = spark.read.parquet(f"{scratch}/new")
    assert stored.count() == stored.select("monitor_id", "ts").distinct().count()
    merge_feed(spark, spark.createDataFrame(rows[3::4], FEED_SCHEMA), monitors, f"{scratch}/new", batch_id=3)
    batch = hourly_readings(spark.createDataFrame(rows, FEED_SCHEMA)).join(monitors, "monitor_id")
    assert _snapshot(read_current_table(spark, f"{scratch}/new")) == _snapshot(batch)
