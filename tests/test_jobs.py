"""Table-writing jobs store exactly what the pure jobs compute, in the promised layout."""

import os

import pytest

from conftest import data_dir
from oracle import compare
from smogwatch.plans import exports, feed, hourly, jobs


@pytest.mark.parametrize("job,pure", [
    (jobs.export_ingest_job, exports.export_ingest),
    (jobs.export_label_table_job, exports.export_label_table),
    (jobs.label_feed_readings_job, feed.label_feed_readings),
    (jobs.all_hourly_readings_job, hourly.all_hourly_readings),
    (jobs.feed_current_readings_job, feed.feed_current_readings),
], ids=["ingest", "export_labels", "feed_labels", "hourly", "current"])
def test_job_stores_pure_result(spark, scratch, job, pure):
    base = data_dir("sf0.001")
    stored = job(spark, base, scratch)
    expected = pure(spark, base)
    assert not compare(stored.select(*expected.columns), expected.toPandas())


def test_hourly_table_is_partitioned_by_day(spark, scratch, capsys):
    base = data_dir("sf0.001")
    jobs.all_hourly_readings_job(spark, base, scratch)
    assert any(name.startswith("day=") for name in os.listdir(scratch.replace("file:", "")))
    day = hourly.read_hourly_table(spark, scratch, "2031-02-01", "2031-02-01")
    day.explain()
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out
    assert day.count() > 0


def test_ingest_quarantines_malformed_lines(spark, scratch):
    base = data_dir("sf0.001")
    jobs.export_ingest_job(spark, base, scratch)
    q = spark.read.parquet(f"{scratch}/export_quarantine")
    assert set(q.columns) == {"file_id", "line_no", "reason", "line"}
    assert not compare(q, exports.export_quarantine(spark, base).toPandas())


def test_ingest_keeps_no_parsed_lines_in_memory(spark, scratch, monkeypatch):
    def refuse(*_):
        raise AssertionError("parsed lines must not be cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    exports.write_ingest(spark, data_dir("sf0.001"), scratch)
