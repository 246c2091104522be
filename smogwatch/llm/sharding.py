"""Shards of nearly equal bytes that keep equal texts together, in SQL functions only.

Texts fall into hash cells, so equal texts share a cell. A cell is the atomic
group: the cells are put in a fixed order and cut into contiguous shards so
that the largest shard is as small as possible. The smallest feasible
capacity comes from a binary search, each step a greedy pass over the cell
sizes; the cuts are then made within that capacity, as close to equal shares
as it allows.

A cell larger than an equal share (one text may make up a third of all rows)
gets a shard of its own first. There are at most ``cells`` cells, however
many documents, so their sizes fit one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.numbering import number_within

CELLS = 1 << 16


def _needed(sizes: Column, capacity: Column) -> Column:
    """Shards that a greedy pass opens when none may exceed ``capacity``."""
    fill = lambda s, x: F.when(s["filled"] + x <= capacity, F.struct(
        s["used"].alias("used"), (s["filled"] + x).alias("filled"))).otherwise(
        F.struct((s["used"] + 1).alias("used"), x.alias("filled")))
    return F.aggregate(sizes, F.struct(F.lit(1).alias("used"), F.lit(0).cast("long").alias("filled")), fill,
                       lambda s: s["used"])


def _capacity(sizes: Column, total: Column, shards: Column) -> Column:
    """The smallest capacity with which ``sizes`` fit into ``shards`` contiguous shards."""
    def halve(s: Column, _: Column) -> Column:
        middle = F.shiftright(s["low"] + s["high"], 1)
        fits = _needed(sizes, middle) <= shards
        return F.when(s["low"] >= s["high"], s).otherwise(F.struct(
            F.when(fits, s["low"]).otherwise(middle + 1).alias("low"),
            F.when(fits, middle).otherwise(s["high"]).alias("high")))
    bounds = F.struct(F.coalesce(F.array_max(sizes), F.lit(0)).alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda s: s["high"])


def _latest_starts(sizes: Column, total: Column, capacity: Column) -> Column:
    """Bytes before each shard when shards are filled to ``capacity`` from the end: no shard may start earlier."""
    fill = lambda s, x: F.when(s["filled"] + x <= capacity, F.struct(
        (s["filled"] + x).alias("filled"), (s["before"] - x).alias("before"), s["starts"].alias("starts"))).otherwise(
        F.struct(x.alias("filled"), (s["before"] - x).alias("before"),
                 F.array_append(s["starts"], s["before"]).alias("starts")))
    start = F.struct(F.lit(0).cast("long").alias("filled"), total.alias("before"),
                     F.array().cast("array<bigint>").alias("starts"))
    return F.aggregate(F.reverse(sizes), start, fill, lambda s: s["starts"])


def _cuts(cells: Column, total: Column, capacity: Column, starts: Column, shards: Column) -> Column:
    """The first cell of each shard but the first."""
    def place(s: Column, x: Column) -> Column:
        left = shards - F.size(s["cuts"])
        even = (s["filled"] + x["bytes"] / 2) * left >= total - s["closed"]
        reached = s["closed"] + s["filled"] >= F.coalesce(F.get(starts, left - 2), F.lit(0))
        close = (s["filled"] > 0) & (left > 1) & ((s["filled"] + x["bytes"] > capacity) | (even & reached))
        return F.when(close, F.struct(
            (s["closed"] + s["filled"]).alias("closed"), x["bytes"].alias("filled"),
            F.array_append(s["cuts"], x["cell"]).alias("cuts"))).otherwise(F.struct(
                s["closed"].alias("closed"), (s["filled"] + x["bytes"]).alias("filled"), s["cuts"].alias("cuts")))
    start = F.struct(F.lit(0).cast("long").alias("closed"), F.lit(0).cast("long").alias("filled"),
                     F.array().cast("array<bigint>").alias("cuts"))
    return F.aggregate(cells, start, place, lambda s: s["cuts"])


def plan_shards(sizes: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """From (cell, bytes) rows: cells that fill a shard alone, and the first cell of each later shard of the others."""
    share = lambda s, x: F.when(s["open"] & (x["bytes"] * (shards - s["alone"]) > s["rest"]), F.struct(
        (s["rest"] - x["bytes"]).alias("rest"), (s["alone"] + 1).alias("alone"), F.lit(True).alias("open"))).otherwise(
        F.struct(s["rest"].alias("rest"), s["alone"].alias("alone"), F.lit(False).alias("open")))
    row = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "cell")), asc=False).alias("large_first"),
                    F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    row = row.withColumn("large", F.aggregate(
        F.slice("large_first", 1, shards),
        F.struct(F.col("bytes").alias("rest"), F.lit(0).alias("alone"), F.lit(True).alias("open")), share))
    row = row.select(
        F.transform(F.slice("large_first", F.lit(1), F.col("large.alone")), lambda x: x["cell"]).alias("alone"),
        F.sort_array(F.transform(F.slice("large_first", F.col("large.alone") + 1, F.size("large_first")),
                                 lambda x: F.struct(x["cell"], x["bytes"]))).alias("cells"),
        F.col("large.rest").alias("total"), (F.lit(shards) - F.col("large.alone")).alias("shards"))
    row = row.withColumn("sizes", F.transform("cells", lambda x: x["bytes"]))
    row = row.withColumn("capacity", _capacity(F.col("sizes"), F.col("total"), F.col("shards")))
    row = row.withColumn("starts", _latest_starts(F.col("sizes"), F.col("total"), F.col("capacity")))
    plan = row.select("alone", _cuts(F.col("cells"), F.col("total"), F.col("capacity"), F.col("starts"),
                                     F.col("shards")).alias("cuts")).first()
    return list(plan.alone), list(plan.cuts)


def assign_shards(docs: DataFrame, shards: int = 40, cells: int = CELLS) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0).

    ``size`` is the text's UTF-8 bytes plus 16. A null text has no bytes and
    stays with the empty texts. An empty table gives no rows; with fewer
    different texts than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(cells)).alias("cell")).checkpoint()
    alone, cuts = plan_shards(rows.groupBy("cell").agg(F.sum("size").alias("bytes")), shards)
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("cell") >= cut).cast("int")
    for number, cell in enumerate(alone):
        shard = F.when(F.col("cell") == cell, number).otherwise(shard)
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
