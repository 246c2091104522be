"""Url rules by a sort-merge range join.

A rule names a host and the start of a path, and fits the host and all its
subdomains. With the labels of a host in reverse order (``net.example.www``),
a host and its subdomains are one interval of the sorted hosts, and intervals
of different rules are nested or apart. So are the paths that start with the
same text, among the urls of one host. Rules and urls are sorted together by
host, then path, and swept once with two stacks: hosts whose interval is open,
and rules of these hosts whose interval of paths is open.

The sorted hosts are cut into ranges of about equal numbers of urls, found
from a sample of keys. A url goes to one range; a rule goes to every range that
its interval touches. One host may hold a third of all urls: the key ends in a
hash of the url, so a host can span several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL_END = "\x00"
KEYS_PER_RANGE = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty for a null url or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed, so that a host's key starts the key of every subdomain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END), F.lit(LABEL_END))


class PathSweep:
    """The best rule for each path of one host, asked in ascending order of paths."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self.waiting = sorted(rules, key=lambda rule: rule[1], reverse=True)
        self.open: list[tuple[str, tuple]] = []

    def best(self, path: str) -> tuple[str | None, str | None]:
        """Rule and action. Each open interval carries the best rule up to it, so only the innermost is looked at."""
        while self.waiting and self.waiting[-1][1] <= path:
            host, start, action = self.waiting.pop()
            self._close(start)
            rank = (len(host) + len(start), len(host), action, host + start)
            self.open.append((start, max(rank, self.open[-1][1]) if self.open else rank))
        self._close(path)
        return (self.open[-1][1][3], self.open[-1][1][2]) if self.open else (None, None)

    def _close(self, path: str) -> None:
        while self.open and not path.startswith(self.open[-1][0]):
            self.open.pop()


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rules and urls, sorted by host, rules first, then path -> urls with the rule that fits and is longest, or null."""
    hosts: list[tuple[str, list[tuple[str, str, str]]]] = []
    part = last = paths = None
    for batch in batches:
        ids, found = [], []
        columns = [batch.column(c).to_pylist() for c in ("part", "key", "host", "path", "action")]
        for row, (now, key, host, path, action) in enumerate(zip(*columns)):
            if now != part:
                part, last, hosts = now, None, []
            while hosts and not key.startswith(hosts[-1][0]):
                hosts.pop()
            if action is not None:
                if not hosts or hosts[-1][0] != key:
                    hosts.append((key, []))
                hosts[-1][1].append((host, path, action))
                continue
            if key != last:
                last, paths = key, PathSweep(rule for _, rules in hosts for rule in rules)
            ids.append(row)
            found.append(paths.best(path) if host else (None, None))
        urls = batch.select(["page_id", "host", "path"]).take(pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*urls.columns, pa.array([rule for rule, _ in found], pa.string()), pa.array([action for _, action in found], pa.string())],
            names=["page_id", "host", "path", "rule", "verdict"])


def apply_url_rules(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", ranges: int | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action``. Of the rules that fit, the
    longest wins (host and path together, then the longer host, then
    ``block``). Pages that no rule fits get a null rule and ``otherwise``.
    Repeated rows are judged one by one, an empty table gives an empty result,
    and other columns of ``pages`` are not read, whatever their names.
    """
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"), F.hex(F.xxhash64("page_id", "url")).alias("salt"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    share = min(1.0, ranges * KEYS_PER_RANGE / max(1, pages.count()))
    sample = sorted(row.key + row.salt for row in urls.select("key", "salt").sample(share, seed=11).collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put a url into its range and a rule into all ranges from its own key to the last one that starts with it."""
        for batch in batches:
            rows, parts = [], []
            for row, (key, salt) in enumerate(zip(batch.column("key").to_pylist(), batch.column("salt").to_pylist())):
                first = bisect_right(cuts, key + (salt or ""))
                last = first if salt is not None else bisect_right(cuts, key + "\U0010ffff")
                rows += [row] * (last - first + 1)
                parts += range(first, last + 1)
            placed = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *placed.columns], names=["part", *batch.schema.names])

    kind = pages.schema["page_id"].dataType.simpleString()
    named = rules.select(F.lit(None).cast(kind).alias("page_id"), F.translate("host", UPPER, LOWER).alias("host"), "path",
                         host_key(F.translate("host", UPPER, LOWER)).alias("key"), "action", F.lit(None).cast("string").alias("salt"))
    events = named.unionByName(urls.withColumn("action", F.lit(None).cast("string")))
    placed = events.mapInArrow(place, f"part int, page_id {kind}, host string, path string, key string, action string, salt string")
    # Only urls have a null action, so the rules of a host come before its urls.
    swept = placed.repartition(ranges, "part").sortWithinPartitions("part", "key", F.col("action").isNull(), "path").mapInArrow(
        sweep, f"page_id {kind}, host string, path string, rule string, verdict string")
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
