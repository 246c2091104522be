"""Exact duplicates by a tree merge of sorted digest runs.

Texts are equal when they agree after all spaces, tabs and line breaks are
deleted. Every partition turns its documents into one sorted run of SHA-256
digests. In each round, ``FAN_IN`` neighbouring runs meet in one task and are
merged; of equal digests, checked by the length of the text as well, only the
best document so far and the number of documents go on to the next round. So
a text with a third of all rows is one entry of each run, however many copies
a partition holds.

Digests are dealt into lanes and each lane has a merge tree of its own, so no
task ever merges the digests of the whole table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 8
BLANKS = b" \t\n\x0b\x0c\r"

def sort_runs(entries: DataFrame) -> DataFrame:
    """Of equal digests, the best document first."""
    return entries.sortWithinPartitions("run", "lane", "digest", "n_bytes", F.desc("n_chars"), F.asc_nulls_last("doc_id"), "row")


def digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, text) -> (doc_id, text_key, n_chars, n_bytes, digest); a null text counts as empty."""
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        bare = [value.translate(None, BLANKS) for value in text.cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pc.utf8_length(text).cast(pa.int64()),
             pa.array(map(len, bare), pa.int64()),
             pa.array([hashlib.sha256(value).digest() for value in bare], pa.binary())],
            names=["doc_id", "text_key", "n_chars", "n_bytes", "digest"])


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted entries: the first of each digest stays and gets the sum of the group sizes.

    The last entry of a batch is held back, as its group may go on in the next one.
    """
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        n = batch.num_rows
        first = np.ones(n, dtype=bool)
        if n > 1:
            same = [pc.equal(batch.column(c).slice(1), batch.column(c).slice(0, n - 1))
                    for c in ("lane", "run", "digest", "n_bytes")]
            first[1:] = ~np.logical_and.reduce([s.to_numpy(zero_copy_only=False) for s in same])
        starts = np.flatnonzero(first)
        sizes = np.add.reduceat(batch.column("group_size").to_numpy(), starts)
        merged = batch.take(pa.array(starts))
        columns = dict(zip(batch.schema.names, merged.columns)) | {"group_size": pa.array(sizes, pa.int64())}
        merged = pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
        held = merged.slice(len(starts) - 1)
        yield merged.slice(0, len(starts) - 1)
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One entry per distinct text: the best document, and how many share the text."""
    runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    merged = sort_runs(entries).mapInArrow(merge_sorted, entries.schema)
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("lane", "run")
        merged = sort_runs(merged).mapInArrow(merge_sorted, entries.schema)
    return merged


def find_exact_duplicates(docs: DataFrame, lanes: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the row with the most characters stays, then the one with
    the smallest ``doc_id`` (null last); of rows that agree in both, any one.
    ``text_key`` is a hash of the original text, to find rows again when
    ``doc_id`` is not unique. Empty, blank and null texts are one group.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_chars long, n_bytes long, digest binary"
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(digest_texts, schema)
            .withColumn("row", F.monotonically_increasing_id()).withColumn("run", F.spark_partition_id()).checkpoint())
    entries = rows.select("run", F.pmod(F.xxhash64("digest"), F.lit(lanes)).cast("int").alias("lane"), "digest",
                          "n_bytes", "n_chars", "doc_id", "row", F.lit(1).cast("long").alias("group_size"))
    best = merge_runs(entries).select("digest", "n_bytes", F.col("doc_id").alias("keep_id"),
                                      F.col("row").alias("_keep"), "group_size")
    return rows.join(best, ["digest", "n_bytes"]).select(
        "doc_id", "text_key", "keep_id", "group_size", (F.col("row") == F.col("_keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
