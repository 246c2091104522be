"""Mixing sources to target weights with weighted sampling and epochs.

Each source gets a target number of words from its weight. Whole passes
(epochs) over the source come first; the rest of the target is filled by a
weighted sample without replacement: every document draws an exponential key
divided by its quality weight (Efraimidis and Spirakis), documents are taken
in the order of their keys, and the running sum of their words says where to
stop. The last document is taken if that brings the sum closer to the target.

One source may hold a third of all documents, so keys are never sorted source
by source in one task: they fall into ``BINS`` ordered bins, bins are summed,
and only the documents of the one bin where a source's target is reached are
sorted. Bins are cut so that none holds much of a source, whatever the quality
weights of its documents. What comes out per source is a cut-off key, which every row then
compares with its own key.

Draws depend on ``doc_id`` and the seed alone, so reruns agree. A null source
is a source of its own, null texts have no words and are never needed, rows
repeated word for word are taken or left together, and an empty table gives
no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast

BINS = 1 << 14
MOST_EPOCHS = 3
LEAST_WEIGHT = 0.05  # of a document's quality


def draw_keys(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``_size`` (words) and the sampling key ``_key`` to every document.

    The quality weight falls with the share of symbols and for very short texts.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    symbols = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]"))
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.withColumn("_size", words).withColumn("_symbols", symbols)
    weight = F.greatest(F.lit(LEAST_WEIGHT), (1 - F.col("_symbols") / (F.col("_size") + 1)) * F.col("_size") / (F.col("_size") + 50))
    return rows.withColumn("_key", F.struct((-F.log(drawn) / weight).alias("key"), F.col("doc_id").alias("doc_id"),
                                            F.col("_size").alias("size"))).drop("_symbols")


def cycle_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh the sources by the given weights in turn, in code-point order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))


def share_out(sources: DataFrame, most: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target``: shares of all words by weight, none above ``most`` times its source's size.

    What a full source leaves is shared among the others. Sorted by size over
    weight, the full sources come first, and the level that the others reach
    is the highest one found on the way.
    """
    cap = F.col("source_size") * most
    by_need = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(cap).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    level = left / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight"))).drop("_level"))


def _bin():
    """The bin of a key; bins rise with the keys.

    Keys of weight w are distributed as 1 - exp(-w key). Bins are even for a
    mixture of three weights, each 2.7 times the one before, which span all
    weights up to 1. So a bin is expected to hold at most 3 * 2.7 / ``BINS`` of
    the documents of any weight.
    """
    spread = [LEAST_WEIGHT ** (1 - k / 3) for k in range(3)]
    return F.floor(sum(1 - F.exp(F.col("_key.key") * -weight) for weight in spread) / len(spread) * BINS)


def plan_mix(drawn: DataFrame) -> DataFrame:
    """One row per source: size, target, ``epochs`` and where its sample ends (``_last_bin``, ``_last_key``).

    ``drawn`` has source, ``_size`` and ``_key``; it is read twice, so pass stored rows.
    """
    bins = drawn.groupBy("source", _bin().alias("_bin")).agg(F.sum("_size").alias("_words"))
    sources = share_out(cycle_weights(bins.groupBy("source").agg(F.sum("_words").alias("source_size"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("epochs", epochs).withColumn(
        "_rest", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint()
    small = bounded_broadcast(sources.select(F.col("source").alias("_source"), "_rest"))
    so_far = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (bins.withColumn("_before", F.coalesce(F.sum("_words").over(so_far), F.lit(0)))
            .join(small, F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words")))
            .select("_source", F.col("_bin").alias("_last_bin"), "_before", "_rest").checkpoint())
    within = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    last = (drawn.join(bounded_broadcast(ends), F.col("source").eqNullSafe(F.col("_source")) & (_bin() == F.col("_last_bin")))
            .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .where(F.col("_sum") + F.col("_size") / 2 <= F.col("_rest"))
            .groupBy(F.col("source").alias("_source")).agg(F.max("_key").alias("_last_key")))
    ends = ends.select(F.col("_source").alias("_end"), "_last_bin")
    plan = (sources.join(ends, F.col("source").eqNullSafe(F.col("_end")), "left")
            .join(last, F.col("source").eqNullSafe(F.col("_source")), "left"))
    return plan.select(F.col("source").alias("_source"), "source_size", "target", "epochs", "_last_bin", "_last_key")


def count_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document."""
    rows = drawn.join(bounded_broadcast(plan, stored=True), F.col("source").eqNullSafe(F.col("_source")))
    sampled = (_bin() < F.col("_last_bin")) | ((_bin() == F.col("_last_bin")) & (F.col("_key") <= F.col("_last_key")))
    copies = F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long")
    return rows.withColumn("copies", copies).drop("_source", "epochs", "_last_bin", "_last_key")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed documents: every column of ``docs``, each row as often as the mix takes it."""
    drawn = draw_keys(docs.select("doc_id", "source", "text")).select("source", "_size", "_key").checkpoint()
    whole = draw_keys(docs.select("doc_id", "source", "text", F.struct("*").alias("document")))
    rows = count_copies(whole, plan_mix(drawn)).where(F.col("copies") > 0)
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
