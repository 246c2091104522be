"""Correction factors against a direct fit, on readings made up for the test."""

import numpy as np
import pytest

from feed_rows import h
from smogwatch.plans.calibration import fit_calibration

READINGS = "monitor_id long, ts timestamp, co double"
MONITORS = "monitor_id long, station_id long, kind string"


def test_fit_equals_direct_least_squares(spark):
    draw = np.random.default_rng(2)
    truth = draw.random(200)
    kinds = [(1, 1, "reference"), (2, 1, "reference"), (3, 1, "low_cost"), (4, 1, "low_cost"), (5, 2, "low_cost"), (6, 1, "low_cost"), (7, 1, "low_cost")]
    rows = [(1, h(n), float(v)) for n, v in enumerate(truth)] + [(2, h(n), float(v) + 0.1) for n, v in enumerate(truth) if n % 2]
    cheap = 0.2 + 1.7 * truth + draw.normal(size=200) / 10
    rows += [(3, h(n), float(v)) for n, v in enumerate(cheap) if n % 3] + [(3, h(0), None), (3, h(900), 5.0)]
    # One pair, no reference at the station, a registered monitor without readings, an unknown monitor.
    rows += [(4, h(0), 0.4), (5, h(0), 0.4), (99, h(0), 0.4)]
    # An exact line.
    rows += [(7, h(n), 1 + 2 * round(float(truth[n]), 6)) for n in range(0, 100, 2)]
    found = {r.monitor_id: r for r in fit_calibration(spark.createDataFrame(rows, READINGS), spark.createDataFrame(kinds, MONITORS)).collect()}
    at = np.array([n for n in range(200) if n % 3])
    ref = np.round(truth[at] + np.where(at % 2, 0.05, 0), 6)
    slope, intercept = np.polyfit(ref, cheap[at], 1)
    rmse = np.sqrt(np.mean((cheap[at] - intercept - slope * ref) ** 2))
    assert set(found) == {3, 4, 5, 6, 7}
    assert (found[3].pairs, found[3].slope, found[3].intercept, found[3].rmse) == pytest.approx((len(at), slope, intercept, rmse), abs=1e-6)
    assert (found[7].slope, found[7].intercept, found[7].rmse) == pytest.approx((2, 1, 0), abs=1e-6)
    assert [(found[m].pairs, found[m].slope, found[m].intercept, found[m].rmse) for m in (4, 5, 6)] == [(1, None, None, None), *[(0, None, None, None)] * 2]
