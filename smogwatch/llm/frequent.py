"""The most frequent rows of a table of counts, without sorting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 16  # for each doubling of the count


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """The rows with the greatest ``column`` (a positive count), at most ``most`` of them.

    Rows are counted by level of frequency, about a thousand levels at any
    size, and whole levels are taken from the top. So no task sees more than
    its share of the rows, and rows with the same count stay together.
    """
    level: Column = F.floor(F.log2(column) * LEVELS)
    sizes = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()
    least, taken = None, 0
    for row in sorted(sizes, reverse=True):
        taken += row.n
        if taken > most:
            break
        least = row.level
    return counts.where(F.lit(False) if least is None else level >= least)
