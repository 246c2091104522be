"""Near duplicates: a similarity join on word shingles with adaptive prefixes.

Two texts link when the Jaccard similarity of their sets of 5-word shingles is
0.8 or more. Sets that similar share a shingle among the first fifth (and one
more) of each, in any order common to all sets. With the rarest shingles
first, few other sets share one.

1. Shingles that many documents share are counted over the whole table. Tasks
   count windows of documents and pass on what repeats within a window, so a
   count falls short by one per window at most. The counts only set the order.
2. Every set writes its prefix. Shingles that different sets share name a hub,
   the least of these sets, and all sets with a shingle of that hub form a
   group. Every linked pair meets in a group.
3. Most groups come from a passage that texts share, not from similar texts.
   Every set has a histogram: how many of its shingles fall into each class of
   hashes. The histograms of linked sets hardly differ, so only sets with such
   a partner go on, and only their texts are read again.
4. Within a group, sets get longer prefixes where the estimated number of
   candidates is high, and a pair must then share as many more shingles before
   its similarity is computed exactly. Only links that join parts of the group
   leave the task, never all pairs. Groups too large for one task are cut into
   blocks. Each block is first compared in itself and with a few
   representatives of the group, which joins most variants of one text. Only
   sets that this leaves apart from the rest then meet the other blocks.
5. Links make up components.

Documents with equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.batches import small_batches, text_batches
from smogwatch.llm.components import connected_components
from smogwatch.llm.frequent import most_frequent
from smogwatch.llm.shingles import WordHasher, shingle_sets
from smogwatch.operators.joins import bounded_broadcast

COUNTED_SHINGLES = 1 << 20  # in a window of documents
MOST_COMMON = 200_000  # shingles whose counts order the prefixes
BLOCK_SHINGLES = 2_000_000  # in a group that one task verifies
BLOCK_SETS = 2_000
REPRESENTATIVES = 32  # of a group of several blocks, about
COLUMNS_AT_A_TIME = 4096


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set at least 0.8 similar."""
    return -(-4 * n // 5)


def count_classes(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each class; a power of two of classes, one for two to four shingles."""
    width = 1 << max(2, (len(shingles) // 2).bit_length() - 1)
    return np.minimum(np.bincount(shingles & np.uint64(width - 1), minlength=width), 255).astype(np.uint8).tobytes()


def count_repeated(docs: DataFrame, least: int = 16, most: int = MOST_COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` most common shingles, sorted, and their document counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, window, size = WordHasher(), [], 0

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(window), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])],
                                              names=["shingle", "documents"])
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), hasher):
                window.append(shingles)
                size += len(shingles)
                if size > COUNTED_SHINGLES:
                    yield repeated()
                    window, size = [], 0
        if window:
            yield repeated()

    counts = docs.select("text").mapInArrow(count, "shingle long, documents long").groupBy("shingle").agg(
        F.sum("documents").alias("documents")).where(F.col("documents") >= least).checkpoint()
    common = most_frequent(counts, "documents", most).toArrow()
    shingles = common.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], common.column("documents").to_numpy()[order]


def write_prefixes(docs: DataFrame, shingles: np.ndarray, documents: np.ndarray) -> DataFrame:
    """doc_id, text_key, ``set_id``, ``n_shingles``, ``classes`` and ``prefix``, the shingles that any similar set shares one of."""
    common = docs.sparkSession.sparkContext.broadcast((shingles, documents))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        hasher = WordHasher()
        for batch in small_batches(batches):
            ids, sizes, classes, prefixes = [], [], [], []
            for found in shingle_sets(batch.column("text"), hasher):
                ids.append(xxhash.xxh64_intdigest(found.tobytes()))
                sizes.append(len(found))
                classes.append(count_classes(found))
                if len(known) and len(found):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    often = np.where(known[at] == found, counts[at], 0)
                    if often.any():
                        found = found[np.lexsort((found, often))]
                prefixes.append(found[:len(found) - least_overlap(len(found)) + 1].view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array(np.array(ids, dtype=np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes or [np.zeros(0, np.int64)])))],
                names=["doc_id", "text_key", "set_id", "n_shingles", "classes", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        write, f"doc_id {kind}, text_key long, set_id long, n_shingles long, classes binary, prefix array<long>")


def read_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and all shingles of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            sets = [found.tobytes() for found in shingle_sets(batch.column("text"), hasher)]
            ids = np.fromiter(map(xxhash.xxh64_intdigest, sets), np.uint64, len(sets))
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(sets, pa.binary())],
                                             names=["set_id", "shingles"])
    return docs.select("text").mapInArrow(read, "set_id long, shingles binary")


def has_partner(sizes: np.ndarray, classes: list[np.ndarray]) -> np.ndarray:
    """Which sets have another one that may be linked, by size and classes; sizes ascend.

    Linked sets differ in at most a ninth of their sizes' sum, and so do their counts.
    """
    widths, found = np.array([len(c) for c in classes]), np.zeros(len(sizes), dtype=bool)
    for width in np.unique(widths):
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        counts = [np.stack([classes[i] for i in own]).astype(np.int16)]
        if len(wider):
            counts.append(np.stack([classes[i] for i in wider]).reshape(len(wider), 2, width).sum(axis=1, dtype=np.int16))
        at, counts = np.concatenate((own, wider)), np.concatenate(counts)
        ends = np.searchsorted(sizes[at], sizes[own] * 5 // 4, "right")
        for k, end in enumerate(ends):
            apart = np.abs(counts[k + 1:end] - counts[k]).sum(axis=1, dtype=np.int64)
            near = at[k + 1:end][9 * apart <= sizes[at[k + 1:end]] + sizes[at[k]]]
            found[near] = True
            found[at[k]] |= len(near) > 0
    return found


def keep_partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group (hub, i, j) and size -> those of sets that may have a link in the group."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        keys = np.stack([table.column(c).to_numpy() for c in ("hub", "i", "j")])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))) if len(table) else [0]
        yield from _partnered(table.slice(0, starts[-1]), starts)
        held = table.slice(starts[-1]).combine_chunks().to_batches()
        held = held[0] if held else None
    if held is not None:
        yield from _partnered(pa.Table.from_batches([held]), [0, held.num_rows])


def _partnered(groups: pa.Table, starts: list[int]) -> Iterator[pa.RecordBatch]:
    sizes, kept = groups.column("n_shingles").to_numpy(), np.zeros(len(groups), dtype=bool)
    classes = [np.frombuffer(c, dtype=np.uint8) for c in groups.column("classes").to_pylist()]
    for first, last in zip(starts[:-1], starts[1:]):
        kept[first:last] = has_partner(sizes[first:last], classes[first:last])
    yield from groups.select(["hub", "i", "j", "set_id"]).filter(pa.array(kept)).to_batches()


def _products(owners: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """How many columns every two rows share, from the (row, column) pairs of a 0/1 matrix sorted by column."""
    shared = np.zeros((n, n), dtype=np.float32)
    if len(columns):
        cuts = np.searchsorted(columns, np.arange(0, columns[-1] + COLUMNS_AT_A_TIME + 1, COLUMNS_AT_A_TIME))
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last > first:
                part = np.zeros((n, min(COLUMNS_AT_A_TIME, int(columns[last - 1] % COLUMNS_AT_A_TIME) + 1)), dtype=np.float32)
                part[owners[first:last], columns[first:last] % COLUMNS_AT_A_TIME] = 1
                shared += part @ part.T
    return shared


def _matches_wanted(counts: np.ndarray, alone: int, size: int) -> int:
    """How many prefix shingles to ask for: the number with the least estimated cost.

    ``counts`` are the other sets that hold each of the set's shared shingles,
    the rarest first. Reading a prefix costs their sum; at most that sum over
    the number asked for are candidates, and each costs a comparison.
    """
    read = np.concatenate(([0], np.cumsum(counts)))
    need = least_overlap(size)
    asked = np.unique(np.minimum(1 << np.arange(max(1, need).bit_length()), need))
    total = read[np.clip(size - need + asked - alone, 0, len(counts))]
    return int(asked[np.argmin(total + total / asked * size)])


def find_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the parts of a group of sets: (node, least node of its part)."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), dtype=np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    rank, count = rank[column], count[column]
    owners, rank, count = owners[count > 1], rank[count > 1], count[count > 1]
    if not len(rank):
        return []
    rank = rank - rank.min()
    order = np.lexsort((rank, owners))
    owners, rank, count = owners[order], rank[order], count[order]
    bounds = np.searchsorted(owners, np.arange(n + 1))
    asked, prefixed = np.ones(n, dtype=np.int64), np.zeros(len(rank), dtype=bool)
    for i in range(n):
        first, last = bounds[i], bounds[i + 1]
        alone = sizes[i] - (last - first)
        asked[i] = _matches_wanted(count[first:last] - 1, int(alone), int(sizes[i]))
        prefixed[first:first + max(0, min(last - first, sizes[i] - least_overlap(sizes[i]) + asked[i] - alone))] = True
    by_column = np.argsort(rank, kind="stable")
    owners, rank, prefixed = owners[by_column], rank[by_column], prefixed[by_column]
    close = _products(owners[prefixed], rank[prefixed], n) >= np.minimum(asked[:, None], asked[None, :])
    close &= 5 * np.minimum(sizes[:, None], sizes[None, :]) >= 4 * np.maximum(sizes[:, None], sizes[None, :])
    np.fill_diagonal(close, False)
    rows = np.flatnonzero(close.any(axis=1))
    if not len(rows):
        return []
    number = np.full(n, -1)
    number[rows] = np.arange(len(rows))
    wanted = number[owners] >= 0
    both = _products(number[owners[wanted]], rank[wanted], len(rows))
    linked = close[np.ix_(rows, rows)] & (100 * both >= 80 * (sizes[rows][:, None] + sizes[rows][None, :] - both))
    links, left = [], np.ones(len(rows), dtype=bool)
    for root in np.argsort(ids[rows]):
        if left[root]:
            left[root], edge = False, [root]
            while edge:
                found = np.flatnonzero(linked[edge].any(axis=0) & left)
                left[found] = False
                links += [(int(ids[rows[x]]), int(ids[rows[root]])) for x in found]
                edge = list(found)
    return links


def verify_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group (hub, i, j) -> links; one group is held at a time."""
    key, members, links = None, {}, []
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "i", "j")))
        for now, set_id, shingles in zip(keys, batch.column("set_id").to_pylist(), batch.column("shingles")):
            if now != key:
                if len(members) > 1:
                    links += find_links(np.array(list(members)), list(members.values()))
                key, members = now, {}
            members[set_id] = np.frombuffer(shingles.as_py(), dtype=np.uint64)
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], schema=LINKS)
        links = []
    if len(members) > 1:
        links = find_links(np.array(list(members)), list(members.values()))
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], schema=LINKS)


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def link_blocks(docs: DataFrame, rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links (a, b) between the sets that meet in ``blocks`` (hub, i, j, set_id), enough to join what is linked there."""
    by_group = ["hub", "i", "j"]
    classes = rows.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("classes").alias("classes"))
    blocks = (blocks.join(classes, "set_id").repartition(*by_group).sortWithinPartitions(*by_group, "n_shingles")
              .mapInArrow(keep_partnered, "hub long, i int, j int, set_id long").checkpoint())
    involved = bounded_broadcast(blocks.select("set_id").distinct(), stored=True)
    sample = rows.join(involved, "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("_one"))
    sample = bounded_broadcast(sample.select(F.col("_one.doc_id").alias("_id"), F.col("_one.text_key").alias("_key")), stored=True)
    texts = docs.select("doc_id", "text").join(
        sample, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left_semi")
    return (blocks.join(read_sets(texts), "set_id").repartition(*by_group).sortWithinPartitions(*by_group)
            .mapInArrow(verify_groups, "a long, b long"))


def count_blocks(condition: Column) -> Column:
    """Blocks that the group's sets with ``condition`` fill."""
    return F.ceil(F.greatest(F.sum(F.when(condition, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES,
                             F.count_if(condition) / BLOCK_SETS)).cast("int")


def block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.greatest(blocks, F.lit(1))).cast("int")


def settle_large_groups(docs: DataFrame, rows: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First links of groups of several blocks, and their members with ``loose``: not yet joined to the most of the group.

    Every block is compared in itself and with the same few representatives of
    its group, so the copies of a set do not grow with its group.
    """
    drawn = F.pmod(F.xxhash64(F.lit("representative"), "set_id"), F.ceil(F.col("sets") / REPRESENTATIVES)) == 0
    parts = F.when(drawn, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block_of(F.col("blocks"))))
    blocks = large.select("hub", F.explode(parts).alias("i"), "set_id").select("hub", "i", F.col("i").alias("j"), "set_id")
    links = link_blocks(docs, rows, blocks).checkpoint()
    roots = bounded_broadcast(connected_components(links).select(F.col("a").alias("set_id"), F.col("b").alias("_root")))
    joined = large.select("hub", "set_id", "n_shingles").join(roots, "set_id", "left").withColumn(
        "_root", F.coalesce("_root", "set_id")).checkpoint()
    most = joined.groupBy("hub", "_root").count().groupBy("hub").agg(F.max_by("_root", F.struct("count", "_root")).alias("_most"))
    return links, joined.join(bounded_broadcast(most), "hub").select("hub", "set_id", "n_shingles", (F.col("_root") != F.col("_most")).alias("loose"))


def link_sets(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b) between different sets, enough to join every component."""
    postings = rows.select("set_id", "n_shingles", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
    shared = bounded_broadcast(shared.where("hub != last").select("shingle", "hub"), stored=True)
    members = postings.join(shared, "shingle").select("hub", "set_id", "n_shingles").distinct().checkpoint()
    groups = members.groupBy("hub").agg(count_blocks(F.lit(True)).alias("blocks"), F.count(F.lit(1)).alias("sets")).checkpoint()
    large = groups.where("blocks > 1")
    links, loose = None, members.withColumn("loose", F.lit(True))
    if not large.isEmpty():
        large = bounded_broadcast(large)
        links, settled = settle_large_groups(docs, rows, members.join(large, "hub"))
        loose = loose.join(large, "hub", "left_anti").unionByName(settled).checkpoint()
    # Loose sets meet all of their group, the others only the loose ones: blocks of loose sets come first.
    sizes = loose.groupBy("hub").agg(count_blocks(F.col("loose")).alias("first"), count_blocks(~F.col("loose")).alias("rest"))
    own = F.when(F.col("loose"), block_of(F.col("first"))).otherwise(F.col("first") + block_of(F.col("rest")))
    met = F.when(F.col("loose"), F.col("first") + F.col("rest")).otherwise(F.col("first"))
    blocks = loose.join(bounded_broadcast(sizes.where("first > 0"), stored=True), "hub").withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), met - 1))).select(
        "hub", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"), "set_id")
    found = link_blocks(docs, rows, blocks)
    return found if links is None else found.unionByName(links)


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least ``doc_id`` among the documents reachable by
    links; one row of each component is ``kept``, one with that id. Documents
    without words (or with a null text) are linked with nothing. An empty
    table gives an empty one; other columns of ``docs`` are ignored.
    """
    with text_batches(docs.sparkSession):
        rows = write_prefixes(docs, *count_repeated(docs)).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        roots = connected_components(link_sets(docs, rows.where("n_shingles > 0")))
    roots = bounded_broadcast(roots.select(F.col("a").alias("set_id"), F.col("b").alias("_root")))
    narrow = rows.select("doc_id", "text_key", "set_id", "n_shingles", "_row")
    written = narrow.where("n_shingles > 0").join(roots, "set_id", "left").withColumn(
        "_root", F.coalesce("_root", "set_id"))
    first = written.groupBy("_root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    found = written.join(first, "_root").select(
        "doc_id", "text_key", "n_shingles", F.col("_first.doc_id").alias("component_id"),
        (F.col("_row") == F.col("_first._row")).alias("kept"))
    empty = narrow.where("n_shingles = 0").select(
        "doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return found.unionByName(empty)
