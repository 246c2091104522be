"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Only the number of
pieces of each length matters for packing, so a histogram with one entry per
length is packed, not the pieces: lengths are placed from the longest to the
shortest, each into the emptiest open pack it fits (shortest pack first), for
all packs with the same contents at once. A pattern of lengths with its count
then stands for all its sequences. Pieces find their place by their rank
among the pieces of the same length.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.batches import small_batches, text_batches
from smogwatch.llm.numbering import number_within

SEQUENCE_TOKENS = 2048
END_ID = 1
CACHED_WORDS = 150_000


PUNCTUATION = ".,;:!?*#$%&)"
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
# Byte-level vocabularies write every byte as a visible character: itself, or the next one from 256 on.
BYTE_CHARACTERS = "".join(chr(b if b in _SHOWN else 256 + sum(x not in _SHOWN for x in range(b))) for b in range(256))


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit values.

    For tokenizers that lower-case and split at white space and between
    letters and punctuation before they merge anything: ids of a text are then
    those of its words in a row, and most words need the tokenizer only once.
    Words of letters alone go straight to the merges; the tokenizer's own
    splitting costs several times as much.

    At most about twice ``CACHED_WORDS`` are held: the latest ones, and those
    held when ``make_room`` was last needed.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.merge, self.earlier = tokenizer, tokenizer.model.tokenize, {}

    def make_room(self) -> None:
        if len(self) > CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()

    def __missing__(self, word: bytes) -> bytes:
        if word in self.earlier:
            self[word] = ids = self.earlier[word]
            return ids
        text = word.decode()
        stem = text.rstrip(PUNCTUATION)
        if stem != text and stem.lower().isalpha():
            end = len(stem) - len(text)
            ids = self[word[:end]] + self[word[end:]]
        else:
            lower = unicodedata.normalize("NFC", text).lower()
            # Python lower-cases a sigma by its place in the word, tokenizers don't.
            if lower.isalpha() and "\u03c2" not in lower:
                found = [token.id for token in self.merge(lower.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids`` (32-bit little-endian) and ``doc_tokens``.

    A document's ids are those of its text and then ``end_id``; a null text is
    an empty one. The tokenizer file is read here and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        ids_of = WordIds(Tokenizer.from_str(definition.value))
        for batch in small_batches(batches):
            owner, start, ids, total = [], [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                tokens = b"".join(map(ids_of.__getitem__, (text.as_py() or b"").split())) + end
                for at in range(0, len(tokens), 4 * size):
                    owner.append(row)
                    start.append(at // 4)
                    ids.append(tokens[at:at + 4 * size])
                    total.append(len(tokens) // 4)
                ids_of.make_room()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int32())), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with the number of sequences filled that way."""
    packs: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]  # by the space left
    for length in sorted(counts, reverse=True):
        left, space = counts[length], size
        while left:
            while space >= length and not packs[space]:
                space -= 1
            if space < length:
                packs[size - length].append(((length,), left))
                break
            pattern, count = packs[space].pop()
            placed = min(left, count)
            if count > placed:
                packs[space].append((pattern, count - placed))
            packs[space - length].append(((*pattern, length), placed))
            left -= placed
    return [pack for same_space in packs for pack in same_space]


def lay_out(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, last rank, sequence of the first, offset) that place every rank of every length."""
    rows, sequence, used = [], 0, {}
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = used.get(length, 0)
            rows.append((length, rank, rank + count - 1, sequence, offset))
            used[length] = rank + count
            offset += length
        sequence += count
    return rows


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` (gapless from 0) and ``offset`` to every piece; needs doc_id, start and length (1 to ``size``).

    An empty table gives no rows.
    """
    with text_batches(pieces.sparkSession):
        stored = pieces.checkpoint()
    counts = {row.length: row["count"] for row in stored.groupBy("length").count().collect()}
    places = stored.sparkSession.createDataFrame(
        lay_out(pack_histogram(counts, size)), "length long, _first long, _last long, _sequence long, offset long")
    ranked = number_within(stored, ["length"], ["doc_id", "start", "doc_tokens"], "_rank")
    # The histogram has at most ``size`` lengths, which bounds the places too.
    placed = ranked.join(F.broadcast(places), "length").where(F.col("_rank").between(F.col("_first"), F.col("_last")))
    return placed.withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first")).select(
        *pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its token ids and its place in the packed sequences.

    The ids of a sequence are those of its pieces in the order of ``offset``.
    """
    return pack_pieces(cut_pieces(docs, tokenizer_file, size), size)
