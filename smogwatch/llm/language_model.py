"""Language-model scores from a subword lattice.

A text is a row of words and an end. Every word is spelled with the pieces of
an existing subword vocabulary in all possible ways; its probability is the
sum over all spellings, each the product of its pieces' probabilities. A
forward recursion in log space adds them up. Pieces are weighted by how often
the vocabulary's own tokenizer uses them in the training text, over a prior
from the vocabulary's scores.

A word's probability does not depend on its neighbours, so it is computed once
per distinct word, not once per occurrence. The most frequent words are
broadcast (``BROADCAST_WORDS`` at most); the rest of each text is joined with
the table of words by a shuffle.

Words are runs of bytes other than space, tab and line breaks, with A to Z in
lower case. A null text is an empty one: just the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.frequent import most_frequent

BROADCAST_WORDS = 200_000
COUNTED_WORDS = 200_000  # distinct words a task counts before it passes them on
PRIOR_PIECES = 32_000  # weight of the prior, in pieces
START = "▁"  # how the vocabulary marks the start of a word
END = b""  # no word is empty
NO_MATCH = (-1, (0, 0.0))


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """``word``, its count in the texts where ``learn`` holds (``trained``) and in all (``seen``), with one end per text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        trained: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()), pa.array([trained[w] for w in seen], pa.int64()), pa.array(seen.values(), pa.int64())],
                names=["word", "trained", "seen"])
        for batch in batches:
            for text, learned in zip(batch.column("text").cast(pa.binary()), batch.column("learn").to_pylist()):
                words = (text.as_py() or b"").lower().split()
                words.append(END)
                seen.update(words)
                if learned:
                    trained.update(words)
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen, trained = Counter(), Counter()
        yield counted()

    rows = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(count, "word binary, trained long, seen long").groupBy("word").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))


def load_vocabulary(definition: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=definition)


def weigh_pieces(words: DataFrame, definition) -> tuple[np.ndarray, float]:
    """Natural-log probability of every piece, and of the end; ``definition`` is the broadcast vocabulary file."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(definition.value)
        total = np.zeros(vocabulary.get_piece_size())
        for batch in batches:
            spelled = vocabulary.encode([w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()], num_threads=1)
            times = np.repeat(batch.column("trained").to_numpy(), [len(s) for s in spelled])
            total += np.bincount(np.array([p for s in spelled for p in s], dtype=np.int64), times, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], names=["piece", "times"])

    known = words.where(F.col("trained") > 0)
    counts = known.where(F.col("word") != F.lit(END)).select("word", "trained").mapInArrow(
        count, "piece long, times long").groupBy("piece").agg(F.sum("times")).collect()
    ends = known.where(F.col("word") == F.lit(END)).select("trained").first()
    vocabulary = load_vocabulary(definition.value)
    # Scores fall by one from each merge to the next, so they give the rank; frequencies fall about as its inverse.
    prior = np.array([0.0 if vocabulary.is_control(i) else 1 / (3 - min(0, vocabulary.get_score(i)))
                      for i in range(vocabulary.get_piece_size())])
    weight = prior / prior.sum() * PRIOR_PIECES
    for piece, times in counts:
        weight[piece] += times
    end = (ends.trained if ends else 0) + 1
    with np.errstate(divide="ignore"):
        return np.log(weight) - math.log(weight.sum() + end), math.log(end) - math.log(weight.sum() + end)


class Lattice:
    """All spellings of a word with weighted pieces."""

    def __init__(self, vocabulary, weights: np.ndarray) -> None:
        self.pieces = Automaton()
        for i, weight in enumerate(weights):
            if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i)):
                piece = vocabulary.id_to_piece(i)
                self.pieces.add_word(piece, (len(piece), float(weight)))
        self.pieces.make_automaton()
        self.bytes = {b: float(weights[vocabulary.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)}

    def log_probability(self, word: str) -> float:
        """Forward recursion: ``total[i]`` sums over all spellings of the first ``i`` characters."""
        text, total = START + word, [0.0]
        matches = self.pieces.iter(text)  # by where they end
        last, (size, weight) = next(matches, NO_MATCH)
        for end, character in enumerate(text):
            ways = []
            while last == end:
                ways.append(total[end + 1 - size] + weight)
                last, (size, weight) = next(matches, NO_MATCH)
            if character not in self.pieces:
                ways.append(total[end] + sum([self.bytes[b] for b in character.encode("utf-8", "replace")]))
            most = max(ways)
            total.append(most if len(ways) == 1 else most + math.log(sum([math.exp(w - most) for w in ways])))
        return total[-1]


def score_words(words: DataFrame, definition, weights: np.ndarray, end: float) -> DataFrame:
    """Add ``log_p`` to every distinct word."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(load_vocabulary(definition.value), shared.value)
        for batch in batches:
            scores = [lattice.log_probability(w.decode("utf-8", "replace")) if w else end for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "log_p"])

    shared = words.sparkSession.sparkContext.broadcast(weights)
    return words.mapInArrow(score, "word binary, trained long, seen long, log_p double")


def score_texts(docs: DataFrame, learn: Column, vocabulary_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text in the lattice model.
    ``base_score`` is that of a smoothed word-count model, for comparison.
    Repeated rows and repeated ids each give a row, an empty table none; other
    columns of ``docs`` are ignored unless ``learn`` names them.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, "rb") as f:
        definition = spark.sparkContext.broadcast(f.read())
    words = count_words(docs, learn).checkpoint()
    words = score_words(words, definition, *weigh_pieces(words, definition)).checkpoint()
    size = words.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("tokens"), F.count_if(F.col("trained") > 0).alias("words")).first()
    floor = math.log10(size.tokens + 0.5 * (size.words + 1))
    top = most_frequent(words, "seen", BROADCAST_WORDS).select("word", "trained", "log_p").toArrow()
    frequent = spark.sparkContext.broadcast((top.column("word").to_pylist(), top.column("trained").to_numpy(), top.column("log_p").to_numpy()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, trained, log_p = frequent.value
        place = {word: i for i, word in enumerate(names)}
        base, known, absent = np.log10(trained + 0.5), trained > 0, len(names)
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column("text").cast(pa.binary()):
                tokens = (text.as_py() or b"").lower().split()
                tokens.append(END)
                at = np.fromiter((place.get(w, absent) for w in tokens), np.int64, len(tokens))
                found = at[at < absent]
                rare = [tokens[i] for i in np.flatnonzero(at == absent)] if len(found) < len(at) else []
                out.append((len(tokens), int(known[found].sum()), float(base[found].sum()), float(log_p[found].sum()), rare))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                             names=["doc_id", "n_tokens", "n_known", "base", "log_p", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").mapInArrow(
        add_up, f"doc_id {kind}, n_tokens long, n_known long, base double, log_p double, rare array<binary>")
    # Numbered before they are stored, so rows with the same doc_id stay apart.
    texts = texts.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = texts.select("_row", F.explode("rare").alias("word")).join(words, "word").groupBy("_row").agg(
        F.count_if(F.col("trained") > 0).alias("_known"), F.sum(F.log10(F.col("trained") + 0.5)).alias("_base"),
        F.sum("log_p").alias("_log_p"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return texts.drop("rare").join(rare, "_row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "_known").alias("n_known"), F.lit(size.tokens).cast("long").alias("train_tokens"),
        (plus("base", "_base") - F.col("n_tokens") * floor).alias("base_score"),
        (plus("log_p", "_log_p") / math.log(10)).alias("score"))
