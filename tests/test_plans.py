"""Physical plans keep their scale properties: map-side de-duplication, few exchanges, pruned scans, no Python."""

import contextlib
import io

import pytest

from conftest import data_dir
from smogwatch.plans import baseline, exports, feed, hourly, network


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_plan(spark):
    text = plan_text(feed.risk_hours_by_monitor(spark, data_dir("sf0.001")))
    # Copies of a message are dropped before the first shuffle.
    assert "WindowGroupLimit" in text and "Partial" in text
    # One exchange to pick current versions, one to cluster by monitor; the windows and the count reuse it.
    assert text.count("Arguments: hashpartitioning") == 2
    # Only the columns the job needs are read.
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "co_raw" in scan and "comment" not in scan and "avg8_raw" not in scan


@pytest.mark.parametrize("job", [
    feed.rolling_mean_8h, feed.exceedance_target, feed.feed_problem_rows, feed.feed_quality_report,
    feed.correction_audit, baseline.metrics_report, baseline.station_baseline_metrics,
    exports.export_ingest, exports.export_label_table, exports.holdout_except, exports.export_quality_report,
    hourly.all_hourly_readings, network.monitor_station_deviation,
], ids=lambda f: f.__name__)
def test_no_python_in_data_jobs(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_dimension_joins_are_broadcast(spark):
    text = plan_text(feed.station_risk_hours(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
