"""Apply one decision per document to the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast


def keep_decided(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` (doc_id, text_key, kept; a row per document) keeps.

    ``text_key`` is ``xxhash64(text)``. Texts stay where they are: only the
    dropped documents' keys travel, broadcast while they are few. Where rows
    with the same ``doc_id`` and text were decided differently, as many stay
    as were kept: one.
    """
    keys = decided.groupBy("doc_id", "text_key").agg(
        F.max("kept").alias("kept"), F.count_if(~F.col("kept")).alias("dropped")).where("dropped > 0").checkpoint()

    def matches(rows: DataFrame, how: str, wanted: DataFrame) -> DataFrame:
        named = bounded_broadcast(wanted.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")))
        return rows.join(named, rows["doc_id"].eqNullSafe(named["_id"]) & (F.xxhash64(rows["text"]) == named["_key"]), how)

    stay = matches(docs, "left_anti", keys)
    repeated = keys.where("kept")
    if repeated.isEmpty():
        return stay
    return stay.unionByName(matches(docs, "left_semi", repeated).dropDuplicates(["doc_id", "text"]))
