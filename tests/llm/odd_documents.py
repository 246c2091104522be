"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept boolean, _key string"
VOCABULARY = [a + b for a in ("ta", "ri", "mo", "ske", "lu", "vin") for b in ("n", "lo", "rup", "sti", "ka", "den", "fu")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and long texts, repeated rows, exact copies and near copies."""
    base = prose(1, 120)
    rows = [(1, base), (2, base), (2, base), (3, base.replace(" ", "\n ", 9)), (4, " ".join(base.split()[:-3])), (None, prose(2, 80)),
            (None, None), (5, None), (6, ""), (7, " \t\n"), (8, "one"), (9, "One"), (10, "one two three"), (11, prose(3, 9000)),
            (12, "été 中文 \U0001f600 " * 30), (13, prose(4, 60) + " x y"), (14, "same line here\n" * 40)]
    return rows + [(100 + i, prose(100 + i, 20 + 7 * i)) for i in range(30)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """With columns that have the names of an operator's own."""
    sources = ["web", None, "books", "web"]
    rows = [(i, text, None if n % 5 == 0 else "xx", sources[n % 4], n, n % 2 == 0, "k") for n, (i, text) in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
