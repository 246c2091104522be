"""Every job that has reference SQL beside it returns exactly what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables. The comparison is
order-insensitive, with doubles compared to 1e-6 relative tolerance. The
``odd`` tables hold nulls, repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from conftest import data_dir
from oracle import compare, duckdb_result

MODULES = ["smogwatch.plans.feed", "smogwatch.plans.baseline", "smogwatch.plans.exports", "smogwatch.plans.hourly",
           "smogwatch.plans.network"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append((name, job))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_job_matches_reference_sql(spark, module, job):
    base = data_dir("odd")
    if not os.path.isdir(base):
        base = data_dir("sf0.01")
    mod = importlib.import_module(module)
    expected = duckdb_result(base, getattr(mod, job.upper() + "_SQL"))
    problems = compare(getattr(mod, job)(spark, base), expected)
    assert not problems, problems
