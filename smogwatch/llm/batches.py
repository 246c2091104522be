"""Arrow batches of whole texts, in sizes that tasks can hold several results of."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

TEXT_BYTES = 4 << 20
TEXT_ROWS = 1_000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile pass at most ``TEXT_ROWS`` rows at a time to Python; then the session's setting holds again.

    Executors keep buffers for a whole batch outside their heap. With whole
    texts, Spark's usual 10,000 rows take hundreds of MB there.
    """
    before = spark.conf.get(ROWS_SETTING)
    if not 0 < int(before) <= TEXT_ROWS:
        spark.conf.set(ROWS_SETTING, str(TEXT_ROWS))
    try:
        yield
    finally:
        spark.conf.set(ROWS_SETTING, before)


def small_batches(batches: Iterator[pa.RecordBatch], most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in batches with about ``most`` bytes of ``text`` or a single row.

    Spark makes batches by their number of rows. What a task derives from a
    batch, such as token ids or shingles, can take several times its texts.
    """
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(first, last - first)
