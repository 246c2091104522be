"""Rolling means kept by a stream equal those of one batch, whatever the order and batching of arrival."""

import random

import pytest
from pyspark.sql import functions as F

from feed_rows import FEED_SCHEMA, feed_rows, h, msg
from smogwatch.functions import risk_class
from smogwatch.operators.rolling import rolling_mean
from smogwatch.operators.versions import hourly_readings
from smogwatch.streaming.rolling_stream import MEAN_COLUMNS, read_rolling_risk, update_rolling_risk


def messages():
    """Three days of two monitors with gaps, values that are no numbers, corrections and resends; made up for the test."""
    draw = random.Random(3)
    rows = feed_rows()
    for n in range(140):
        co = draw.choice(["0.1", "0.45", "0.9", "cal", None, f"{draw.random():.3f}"])
        row = msg(100 + n, draw.choice([10, 11]), h(draw.randrange(72)), h(80 + draw.randrange(40)), co=co)
        rows += [row] * draw.choice([1, 1, 2])
    return rows


def means(df):
    return sorted(tuple(r) for r in df.select(*MEAN_COLUMNS).collect())


@pytest.fixture(scope="module")
def expected(spark):
    hourly = hourly_readings(spark.createDataFrame(messages(), FEED_SCHEMA)).drop("avg_8h")
    return means(rolling_mean(hourly).withColumn("risk", risk_class("avg_8h")))


@pytest.mark.parametrize("seed,size", [(1, 70), (2, 40)])
def test_any_order_and_batching(spark, scratch, expected, seed, size):
    rows = messages()
    random.Random(seed).shuffle(rows)
    batches = [spark.createDataFrame(rows[i:i + size], FEED_SCHEMA) for i in range(0, len(rows), size)]
    paths = f"{scratch}/readings", f"{scratch}/means"
    for batch_id, batch in enumerate(batches):
        update_rolling_risk(batch, batch_id, *paths)
    assert means(read_rolling_risk(spark, paths[1])) == expected
    update_rolling_risk(batches[-1], len(batches) - 1, *paths)
    assert means(read_rolling_risk(spark, paths[1])) == expected
