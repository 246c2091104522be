"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
SEGMENT = 1 << 20  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes of lower-cased words from running sums over the bytes, with no step per word.

    The sum of byte times power over a word, times the inverse power at its
    start, depends on the word alone. Powers are kept between calls.
    """

    def __init__(self) -> None:
        self.powers = self.inverse = np.zeros(0, dtype=np.uint64)

    def _segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) + 1 > len(self.powers):
            self.powers = _powers(_BASE, len(data) + 1)
            self.inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        written = np.concatenate(([False], ~_BLANK[data], [False]))
        edges = np.flatnonzero(written[1:] != written[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_LOWER[data] * self.powers[:len(data)], dtype=np.uint64)))
        values = (sums[ends] - sums[starts]) * self.inverse[starts]
        return starts, mix(values + (ends - starts).astype(np.uint64))

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every word; long input is cut between words."""
        starts, hashes, at = [], [], 0
        data = np.frombuffer(text, dtype=np.uint8)
        while at < len(text):
            end = min(at + SEGMENT, len(text))
            while end < len(text) and not _BLANK[data[end]]:
                end += 1
            s, h = self._segment(data[at:end])
            starts.append(s + at)
            hashes.append(h)
            at = end
        if not starts:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer than five words is one shingle, one without words none."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // SEGMENT
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield from _sets_side_by_side(texts.slice(first, last - first), hasher)


def _sets_side_by_side(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    values = [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    ends = np.cumsum(lengths + 1)
    starts, words = hasher.words(b"\n".join(values))
    bounds = np.searchsorted(starts, np.concatenate(([0], ends)))
    joined = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[k:k + len(joined)]
    joined = mix(joined)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= WORDS:
            yield np.unique(joined[first:last - WORDS + 1])
        elif last > first:
            short = np.uint64(last - first)
            for word in words[first:last]:
                short = mix(np.array([short], dtype=np.uint64) + word)[0]
            yield np.array([short], dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)
