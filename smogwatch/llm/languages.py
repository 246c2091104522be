"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a sample of
labelled text. A document is read against each automaton and cut into phrases,
each the longest match from where it starts. Text in the sample's language
needs few phrases. Counts are divided by what a held-back part of the sample
needs per character, so languages compare fairly, and the least count wins.

The sample is bounded (``SAMPLE_DOCS`` texts and ``SAMPLE_CHARS`` characters
per language, ``TEXT_CHARS`` characters per text); every whole document is
parsed. Letters are compared in lower
case; all other characters count as spaces. Each language tells its own
``LETTERS`` most frequent letters apart. Writing systems with more letters put
the others into ``SHARED`` classes, so they are matched too. Letters that a
language's sample lacks match nothing in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 60
SAMPLE_CHARS = 40_000
TEXT_CHARS = 4_000
LETTERS = 120  # most frequent letters of a language, each a class of its own
SHARED = 120  # classes of its other letters
PADDING = 0x110000  # stands behind the end of a text, above all code points
STRETCH = 256  # characters parsed side by side
AT_ONCE = 1 << 20  # characters held as numbers
UNKNOWN = "und"


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


class LanguageModel(NamedTuple):
    """``steps[k][state, letter]`` is language ``k``'s next state, negative where a phrase ends; state 1 is the root."""

    languages: list[str]
    letters: list[np.ndarray]  # class of every code point in each language
    steps: list[np.ndarray]
    rates: np.ndarray  # phrases per character of each language's own text


def suffix_automaton(text: list[int], letters: int) -> np.ndarray:
    """Next states of the automaton of all substrings of ``text``, 0 where there is none; state 1 is the root."""
    step, link, length = [[0] * letters, [0] * letters], [0, 0], [0, 0]
    last = 1
    for c in text:
        new = len(step)
        step.append([0] * letters)
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and not step[p][c]:
            step[p][c] = new
            p = link[p]
        if p:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(step[q][:])
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p and step[p][c] == q:
                    step[p][c] = copy
                    p = link[p]
        last = new
    return np.array(step, dtype=np.int32)


def classify_letters(samples: dict[str, str]) -> list[np.ndarray]:
    """For each language, the class of every code point: 0 padding, 1 not a letter, 2 a letter its sample lacks, 3 and up its letters."""
    lower = np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(PADDING)), dtype=np.uint32, count=PADDING)
    found = []
    for text in samples.values():
        own, counts = np.unique(lower[code_points(text)], return_counts=True)
        own = own[np.argsort(-counts, kind="stable")]
        own = own[own > 0]
        number = np.arange(len(own))
        classes = np.full(PADDING, 2, dtype=np.uint8)
        classes[own] = 3 + np.where(number < LETTERS, number, LETTERS + (number - LETTERS) % SHARED)
        classes[0] = 1
        found.append(np.append(classes[lower], np.uint8(0)))
    return found


def fit_languages(samples: dict[str, str]) -> LanguageModel:
    """A model from one sample text per language; a fifth of it is held back to measure the language's own rate."""
    letters, steps = classify_letters(samples), []
    for classes, text in zip(letters, samples.values()):
        table = suffix_automaton(classes[code_points(text[:len(text) * 4 // 5])].tolist(), int(classes.max()) + 1)
        table = np.where(table > 0, table, -np.where(table[1] > 0, table[1], 1)[None, :])
        table[:, 0] = np.arange(len(table))
        steps.append(table.astype(np.int32))
    model = LanguageModel(list(samples), letters, steps, np.ones(len(samples)))
    rates = [count_phrases(model, [text[len(text) * 4 // 5:] or "a"])[0, k] / max(1, len(text) - len(text) * 4 // 5)
             for k, text in enumerate(samples.values())]
    return model._replace(rates=np.array(rates))


def count_phrases(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Phrases of each text (rows) against each language (columns).

    Texts are cut into stretches that are parsed side by side, one character
    of each per step; a phrase ends at the end of its stretch.
    """
    points = [code_points(text) for text in texts]
    stretches = np.array([-(-len(x) // STRETCH) for x in points])
    rows = np.full((int(stretches.sum()), STRETCH), PADDING, dtype=np.uint32)
    starts = np.concatenate(([0], np.cumsum(stretches)))
    flat = rows.reshape(-1)
    for x, first in zip(points, starts):
        flat[first * STRETCH:first * STRETCH + len(x)] = x
    columns = np.ascontiguousarray(rows.T)
    out = np.zeros((len(texts), len(model.languages)))
    owner = np.repeat(np.arange(len(texts)), stretches)
    for k, (letters, table) in enumerate(zip(model.letters, model.steps)):
        step, width = table.reshape(-1), table.shape[1]
        state, phrases = np.ones(len(rows), dtype=np.int32), np.ones(len(rows), dtype=np.int32)
        for column in columns:
            state = step.take(state * width + letters.take(column))
            phrases += state < 0
            np.abs(state, out=state)
        out[:, k] = np.bincount(owner, phrases, minlength=len(texts))
    return out


def identify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The language and a score from 0 to 1 for each text; ``und`` and 0 for a null text or one without letters."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    known = [i for i, text in enumerate(texts) if text and (model.letters[0][code_points(text)] > 1).any()]
    if known:
        phrases = count_phrases(model, [texts[i] for i in known]) / (model.rates / model.rates.mean())
        best = phrases.argmin(axis=1)
        odds = np.exp(np.clip(phrases.min(axis=1, keepdims=True) - phrases, -700, 0))
        for i, k, score in zip(known, best, 1 / odds.sum(axis=1)):
            names[i], scores[i] = model.languages[k], float(score)
    return names, scores


def read_samples(docs: DataFrame, learn: Column, text_chars: int = TEXT_CHARS) -> dict[str, str]:
    """Up to ``SAMPLE_CHARS`` of labelled text per language, from ``SAMPLE_DOCS`` documents drawn by a hash of their id.

    The draw reads ids and languages only; texts are read for the drawn ids.
    A text longer than ``text_chars`` gives that many characters from a place
    drawn by another hash of its id, as long texts may open with a shared notice.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = labelled.select("lang", "doc_id").withColumn("_n", F.row_number().over(draw)).where(F.col("_n") <= SAMPLE_DOCS)
    ids = [row.doc_id for row in drawn.select("doc_id").collect()]
    places = F.greatest(F.length("text") - text_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), places).cast("int") + 1
    texts = labelled.where(F.col("doc_id").isin(ids) & F.col("text").isNotNull()).select(
        "lang", "doc_id", F.substring("text", start, F.lit(text_chars)).alias("text")).distinct().collect() if ids else []
    samples: dict[str, str] = {}
    for row in sorted(texts, key=lambda row: (row.lang, zlib.crc32(str(row.doc_id).encode()), row.text)):
        samples[row.lang] = (samples.get(row.lang, "") + " " + row.text)[:SAMPLE_CHARS]
    return samples


def identify_languages(docs: DataFrame, learn: Column, text_chars: int = TEXT_CHARS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    Only labelled rows where ``learn`` holds are learned from, up to
    ``text_chars`` characters of each. Without any, all predictions are ``und``.
    """
    samples = read_samples(docs, learn, text_chars)
    fitted = docs.sparkSession.sparkContext.broadcast(tuple(fit_languages(samples)) if samples else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*fitted.value) if fitted.value else None
        for batch in batches:
            texts, names, scores, first, size = batch.column("text").to_pylist(), [], [], 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= AT_ONCE or i == len(texts) - 1:
                    some = texts[first:i + 1]
                    found = identify(model, some) if model else ([UNKNOWN] * len(some), [0.0] * len(some))
                    names += found[0]
                    scores += found[1]
                    first, size = i + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
