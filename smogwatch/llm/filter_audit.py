"""How document filters interact: what each removes at each place of each order of application.

Every document gets a mask with one bit per filter that it fails. What a
filter removes in some order depends on the mask alone, so documents are
first counted per part of the corpus and mask (a mask cell), and the orders
are tried on cells, not documents. A recursive query extends every prefix of
filters by each filter not yet used. Its rows carry the cell and the bits
applied so far, and each level says what that step does to the cell. Prefixes
and cells are as many as the filters allow, however large the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast

# Letters of the filters, in the order of their bits.
FEW_WORDS, FEW_DISTINCT_WORDS, MANY_CAPITALS, HAS_SYMBOL, REPEATED_TEXT = "ABCDE"
FILTERS = FEW_WORDS + FEW_DISTINCT_WORDS + MANY_CAPITALS + HAS_SYMBOL + REPEATED_TEXT
REPEATED_BIT = 1 << FILTERS.index(REPEATED_TEXT)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

# One row per prefix of filters, in the order applied, and mask.
STEPS_SQL = """
WITH RECURSIVE steps (filter_order, step, mask, applied, bit, kept, removed, redundant) AS (
  SELECT '', 0, mask, 0, 0, true, false, false FROM {cells}
  UNION ALL
  SELECT concat(filter_order, letter), step + 1, s.mask, applied | added, added,
         s.mask & (applied | added) = 0,
         s.mask & applied = 0 AND s.mask & added != 0,
         s.mask & applied != 0 AND s.mask & added != 0
  FROM (SELECT filter_order, step, mask, applied, letter, shiftleft(1, instr({filters}, letter) - 1) AS added
        FROM steps LATERAL VIEW explode(split(translate({filters}, filter_order, ''), '')) AS letter
        WHERE letter != '') AS s
  JOIN {cells} AS c ON c.mask = s.mask)
SELECT * FROM steps WHERE step > 0"""


def check_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, part, text) -> (doc_id, part, digest, mask) with the filters that look at one text alone."""
    for batch in batches:
        digests, masks = [], []
        for value in batch.column("text").cast(pa.binary()):
            text = value.as_py() or b""
            words = text.split()
            characters = len(text.decode())
            capitals = len(text) - len(text.translate(None, CAPITALS))
            failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters,
                      len(text.translate(None, SYMBOLS)) < len(text))
            digests.append(hashlib.sha256(text).digest())
            masks.append(sum(bit << place for place, bit in enumerate(failed)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(masks, pa.int32())],
            names=["doc_id", "part", "digest", "mask"])


def count_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask``: all (``n``), of good quality (``good``) and toxic ones (``toxic``).

    Of equal texts, only the document with the smallest id passes as not
    repeated. So all documents are first counted as repeated, and then one
    per text is moved to the cell without that bit. A text with a third of all
    rows is combined before it is sent anywhere.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    checked = docs.select("doc_id", F.coalesce(F.col("source"), F.lit("")).alias("part"), "text").mapInArrow(
        check_texts, f"doc_id {kind}, part string, digest binary, mask int")
    # Rows with the same id and text are one document that occurs n times.
    once = checked.groupBy("doc_id", "digest", "mask").agg(F.min("part").alias("part"), F.count(F.lit(1)).alias("n"))
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).cast("long").alias("toxic"))
    rows = (once.join(bounded_broadcast(known), F.col("doc_id") == F.col("_id"), "left").drop("_id")
            .na.fill(0, ["good", "toxic"]).checkpoint())

    # A null id counts as larger than any other.
    first = rows.groupBy("digest").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "mask", "good", "toxic", "n")).alias("f")).select("f.*")

    def counted(rows: DataFrame, bit: int, sign: int) -> DataFrame:
        n = F.col("n") * sign
        return rows.select("part", F.col("mask").bitwiseOR(F.lit(bit)).alias("mask"), n.alias("n"),
                           (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))

    moved = counted(rows, REPEATED_BIT, 1).unionByName(counted(first, REPEATED_BIT, -1)).unionByName(counted(first, 0, 1))
    return moved.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).where("n > 0")


def try_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does to every part at its step of every order, from counts per ``part`` and ``mask``.

    There are n! orders of n filters, so keep them few.
    """
    spark = cells.sparkSession
    # Prefixes and masks are bounded by the number of filters: one partition holds them, and they go to every task.
    masks = spark.range(0, 1 << len(filters), 1, 1).select(F.col("id").cast("int").alias("mask"))
    steps = spark.sql(STEPS_SQL, cells=F.broadcast(masks), filters=filters).checkpoint()

    def total(column: str, case: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(case), F.col(column))), F.lit(0))

    per_prefix = cells.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step", "bit").agg(
        total("n", "kept").alias("kept"), total("n", "removed").alias("removed"), total("n", "redundant").alias("redundant"),
        total("n", "mask = bit").alias("unique_fails"), total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"))
    orders = spark.createDataFrame(
        [("".join(order), "".join(order[:step])) for order in permutations(filters) for step in range(1, len(filters) + 1)],
        "whole string, filter_order string")
    placed = per_prefix.join(F.broadcast(orders), "filter_order")
    return placed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).select(
        "part", F.col("whole").alias("filter_order"), F.col("step").cast("int").alias("step"), "kept", "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (``source``), order of the five filters and step, with counts of documents.

    The filters: under 50 words, under 65% distinct words, over 5% capitals,
    any of ``#$%&*|``, and a text that a document with a smaller id has too.
    A null text is empty and a null source is the empty string. Rows with
    the same id and text are one document as often as they occur, in the
    first of their sources. Labels may repeat an id: the larger value counts.
    An empty table gives no rows. Columns other than ``doc_id``, ``text`` and
    ``source`` are not read, so their names can't clash.
    """
    return try_orders(count_cells(docs, labels))
