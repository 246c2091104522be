"""Chat training data as prefix trees: turns that conversations share are stored and trained on once.

A conversation is written turn by turn in a template, and its turns form a
path. Sorted by path, conversations with the same first turns are neighbours,
and visiting them in this order is a depth-first walk through the tree of all
turns: what a conversation shares with the one before it is already there,
and only the rest is new. Each new turn gets the positions its tokens have in
their own conversation, and the intervals of the sequence that its tokens may
attend to: the turns before it on its path, not those of other branches.

Sorting uses a digest per turn; texts move only once the walk is known. The
walk is cut into sequences of bounded text and number of conversations, so a
first turn that a third of all conversations share is repeated once per
sequence, and no task has to hold its whole tree. A conversation is never cut.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.operators.joins import bounded_broadcast

TURN_END = "\n</turn>\n"
TRAINED_ROLE = "assistant"
# Marks of the template, with all backslashes before them. Texts carry one backslash more.
CONTROL = re.compile(r"(\\*</?turn)")
ESCAPED_CONTROL = re.compile(r"\\(\\*</?turn)")
HEADER = re.compile(r"<turn ([^>]*)>\n")
# How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIGEST_BYTES = 16
SEQUENCE_CHARACTERS = 200_000
# What a conversation counts at least, so that copies fill a sequence too.
LEAST_CHARACTERS = 100

# Turns without a number come last; equal numbers are ordered by role, then by digest.
TURN_ORDER = ["unnumbered", "turn", "role", "digest"]
PLACED = ["conv_id", "sequence_id", "place", "shared", "role", "text"]
# Turns turned into output at a time.
BATCH_TURNS = 1000

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SPAN_SQL = "struct<start: int, end: int>"


def turn_header(role: str) -> str:
    return f"<turn {quote(role, safe='')}>\n"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED_CONTROL.sub(r"\1", text)


class Vocabulary:
    """Ids of texts and back, without loss, from a file of byte strings and their ranks."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text).astype(np.int32)

    def text(self, ids) -> str:
        return self.encoding.decode_bytes(ids).decode()


def prepare_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn with missing roles and texts empty, and a digest of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws("\n", F.hex(role.cast("binary")), text).cast("binary"), 256), 1, 2 * DIGEST_BYTES))
    return conversations.select("conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"), text.alias("text"),
                                digest.alias("digest"))


def _shared(path: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    turns = min(len(path), len(other)) // DIGEST_BYTES
    if path[:turns * DIGEST_BYTES] == other[:turns * DIGEST_BYTES]:
        return turns
    a, b = (np.frombuffer(p, dtype=f"V{DIGEST_BYTES}", count=turns) for p in (path, other))
    return int((a != b).argmax())


def walk_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, part, path, sizes), sorted -> (conv_id, sequence_id, place, shared) along the depth-first walk."""
    before, filled, sequence, place = b"", SEQUENCE_CHARACTERS, 0, 0
    for batch in batches:
        ids, places, shares = [], [], []
        for row in range(batch.num_rows):
            part, path, sizes = (batch.column(c)[row] for c in ("part", "path", "sizes"))
            path, size = path.as_py(), sizes.values.to_numpy()
            shared = _shared(path, before)
            new = int(size[shared:].sum())
            if filled + new > SEQUENCE_CHARACTERS:
                sequence, place, filled, shared, new = sequence + 1, 0, 0, 0, int(size.sum())
            ids.append((part.as_py() << 32) + sequence)
            places.append(place)
            shares.append(shared)
            filled += new + LEAST_CHARACTERS
            before, place = path, place + 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(shares, pa.int32())],
            names=["conv_id", "sequence_id", "place", "shared"])


def plan_walk(turns: DataFrame) -> DataFrame:
    """Per conversation: its sequence, its place there, and how many first turns it shares with the one before.

    A conversation's path takes 16 bytes a turn, and one task sorts it.
    """
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*TURN_ORDER, "size"))).alias("turns"))
    paths = listed.select("conv_id", F.expr("unhex(array_join(transform(turns, t -> hex(t.digest)), ''))").alias("path"),
                          F.col("turns.size").alias("sizes"))
    # The id splits a path that very many conversations have.
    walked = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return walked.select("conv_id", F.spark_partition_id().alias("part"), "path", "sizes").mapInArrow(
        walk_paths, f"conv_id {kind}, sequence_id long, place int, shared int")


def _joined(intervals: tuple, start: int, end: int) -> tuple:
    """Intervals with another one at the end, in one piece with the last where they touch."""
    if intervals and intervals[-1][1] == start:
        return (*intervals[:-1], (intervals[-1][0], end))
    return (*intervals, (start, end))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *values]))


def format_conversations(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """Training sequences of conversations (``conv_id``, ``turn``, ``role``, ``text``) as a row per part, in order.

    A part is a turn, brought by the first conversation that has it, with its
    ``tokens`` from ``start`` on in sequence ``sequence_id``. ``position_ids``
    count the tokens of its own conversation, ``attends`` holds the intervals
    of the sequence with the turns before it, and ``trained`` the interval of
    the text if the assistant wrote it. After its last turn, each conversation
    has a part without tokens that attends to all of its turns, so copies of a
    conversation can be told apart. ``turn`` counts from 0.

    Turns without a number come last; equal numbers are ordered by role and
    then by a digest of the text, and repeated rows are turns of their own. A missing role or text is
    empty. Other columns are not read. An empty table gives no rows. The file
    holds a byte-level vocabulary: a byte string in base64 and its rank per line.
    """
    with open(ranks_file, "rb") as f:
        ranks = conversations.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks.value)
        marks: dict[str, np.ndarray] = {}
        names = ["conv_id", "sequence_id", "turn", "start", "tokens", "position_ids", "trained", "attends"]
        nothing = np.zeros(0, np.int32)
        here = sequence = None
        offset = turn = 0
        # Per turn of the present conversation: its tokens so far, and the intervals that hold them.
        path: list[tuple[int, tuple]] = []
        out: list[tuple] = []

        def mark(text: str) -> np.ndarray:
            if text not in marks:
                marks[text] = vocabulary.ids(text)
            return marks[text]

        def close() -> None:
            if here is not None:
                out.append((here[2], sequence, turn, offset, nothing, nothing, None, path[turn - 1][1]))

        def take() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            spans = pa.array([None if s is None else {"start": s[0], "end": s[1]} for s in columns[6]], SPAN)
            attends = pa.array([[{"start": a, "end": b} for a, b in spans] for spans in columns[7]], pa.list_(SPAN))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.int32()), _lists(columns[4]), _lists(columns[5]), spans, attends], names=names)

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, at, place, shared, role, text in zip(*(batch.column(c) for c in PLACED)):
                now = (at.as_py(), place.as_py(), conv_id.as_py())
                if now != here:
                    close()
                    if now[0] != sequence:
                        sequence, offset, path = now[0], 0, []
                    here, turn = now, 0
                    del path[shared.as_py():]
                if turn == len(path):
                    role = role.as_py()
                    before, intervals = path[-1] if path else (0, ())
                    head, body, end = mark(turn_header(role)), vocabulary.ids(escape(text.as_py())), mark(TURN_END)
                    tokens = np.concatenate([head, body, end])
                    span = (offset + len(head), offset + len(head) + len(body)) if role == TRAINED_ROLE else None
                    positions = np.arange(before, before + len(tokens), dtype=np.int32)
                    out.append((now[2], sequence, turn, offset, tokens, positions, span, intervals))
                    path.append((before + len(tokens), _joined(intervals, offset, offset + len(tokens))))
                    offset += len(tokens)
                turn += 1
                if len(out) >= BATCH_TURNS:
                    yield take()
        close()
        if out:
            yield take()

    turns = prepare_turns(conversations)
    walk = plan_walk(turns.select("conv_id", *TURN_ORDER, F.char_length("text").alias("size")))
    plan = bounded_broadcast(walk.withColumnRenamed("conv_id", "_id"), stored=True)
    placed = turns.join(plan, F.col("conv_id").eqNullSafe(F.col("_id"))).repartition("sequence_id").sortWithinPartitions("sequence_id", "place", *TURN_ORDER)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return placed.select(*PLACED).mapInArrow(
        write, f"conv_id {kind}, sequence_id long, turn int, start int, tokens array<int>, position_ids array<int>, "
               f"trained {SPAN_SQL}, attends array<{SPAN_SQL}>")


@dataclass
class Read:
    """What has been read of a conversation up to the end of one turn."""

    end: int = 0
    turns: int = 0
    characters: int = 0
    trained_characters: int = 0
    text: object = field(default_factory=hashlib.sha256)
    trained_text: object = field(default_factory=hashlib.sha256)


def digest_conversations(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Read all conversations back from their sequences: a row each, to compare with what went in.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break per turn), ``loss_chars`` and ``loss_sha256`` (of all
    trained text) and ``formatted_chars``. Needs the rows as
    ``format_conversations`` gives them, each sequence together and in order.
    Only digests are kept for the turns of the present path.
    """
    with open(ranks_file, "rb") as f:
        ranks = formatted.sparkSession.sparkContext.broadcast(f.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks.value)
        sequence, path = None, []
        for batch in batches:
            ids, done = [], []
            for row in range(batch.num_rows):
                at, start, tokens, trained, attends = (batch.column(c)[row] for c in ("sequence_id", "start", "tokens", "trained", "attends"))
                if at.as_py() != sequence:
                    sequence, path = at.as_py(), []
                last = attends[-1]["end"].as_py() if len(attends) else 0
                while path and path[-1].end != last:
                    path.pop()
                known = path[-1] if path else Read()
                tokens = tokens.as_py()
                if not tokens:
                    ids.append(row)
                    done.append((known.turns, known.text.hexdigest(), known.trained_characters, known.trained_text.hexdigest(), known.characters))
                    continue
                start, trained, written = start.as_py(), trained.as_py(), vocabulary.text(tokens)
                head = HEADER.match(written)
                role, text = unquote(head[1]), unescape(written[head.end():-len(TURN_END)])
                learned = unescape(vocabulary.text(tokens[trained["start"] - start:trained["end"] - start])) if trained else ""
                now = Read(start + len(tokens), known.turns + 1, known.characters + len(written),
                           known.trained_characters + len(learned), known.text.copy(), known.trained_text.copy())
                now.text.update(f"{role}\n{text}\n".encode())
                now.trained_text.update(learned.encode())
                path.append(now)
            columns = list(zip(*done)) or [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(ids, pa.int32())), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
