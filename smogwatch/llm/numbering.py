"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast


def number_within(rows: DataFrame, groups: list[str], order: list[str], name: str, slices: int = 256) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of each group, in an order that depends on ``order`` alone.

    A group may hold most of the rows, so it is dealt into ``slices`` hash
    slices of the ``order`` columns. Each slice is numbered on its own and
    starts where the slices before it end; only the slice counts (groups x
    slices rows at most) are added up in one place. ``groups`` must not hold
    nulls. ``rows`` is read twice, so pass stored rows.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = dealt.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_slice").orderBy(*order)
    numbered = dealt.withColumn("_place", F.row_number().over(inside) - 1)
    return (numbered.join(bounded_broadcast(starts), [*groups, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_slice", "_start", "_place"))
