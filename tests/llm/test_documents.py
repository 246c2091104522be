"""Document operators against brute force, on small odd tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from odd_documents import no_documents, odd_documents, odd_texts, prose
from pyspark.sql import functions as F

from smogwatch.llm import batches, exact_dedup, frequent, language_model, languages, mixing, near_duplicates, packing, quality, selection, sharding


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def repeated_words(words: list[str]) -> int:
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    return len(covered)


def test_quality_measures_and_verdicts(spark):
    docs = odd_documents(spark)
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge_quality(docs, ["doc_id", "text"], report=measures).collect()
    assert len(judged) == len(odd_texts())
    for row in judged:
        words = words_of(row.text)
        lines = [line for line in (row.text or "").split("\n") if words_of(line)]
        assert row[2:7] == (len(words), sum(map(len, words)), sum(map((row.text or "").count, "#*$%&|<>")),
                            len(lines) - len(set(lines)), repeated_words(words))
        if row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words:
            assert not row.kept
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(row.kept for row in judged)
    assert {11, 110} <= {row.doc_id for row in kept.select("doc_id").collect()}


def test_rule_order_does_not_change_verdicts(spark):
    docs = odd_documents(spark).select("doc_id", "text")
    rows = quality._with_words(docs, ["doc_id"])
    one, other = (sorted(quality._cascade(rows, rules).select("doc_id", "kept").collect(), key=str)
                  for rules in (list(quality.RULES), list(quality.RULES)[::-1]))
    assert one == other


def brute_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        bare = (text or "").encode().translate(None, b" \t\n\x0b\x0c\r")
        groups[hashlib.sha256(bare).hexdigest()].append((-len(text or ""), doc_id is None, doc_id or 0))
    return {digest: (None if min(rows)[1] else min(rows)[2], len(rows)) for digest, rows in groups.items()}


@pytest.mark.parametrize("partitions", [1, 5, 70])
def test_exact_duplicates(spark, partitions):
    docs = odd_documents(spark).repartition(partitions)
    found = exact_dedup.find_exact_duplicates(docs, lanes=3).collect()
    expected = brute_exact(odd_texts())
    assert len(found) == len(odd_texts())
    assert all((row.keep_id, row.group_size) == expected[row.text_sha256] for row in found)
    assert Counter(row.text_sha256 for row in found if row.kept) == Counter(expected.keys())


def test_stage_keeps_one_document_of_each_text(spark):
    docs = odd_documents(spark).checkpoint()
    kept = selection.keep_decided(docs, exact_dedup.find_exact_duplicates(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len(brute_exact(odd_texts()))


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_components(rows) -> dict:
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[root(i)].append(doc_id)
    least = {k: min((x for x in ids if x is not None), default=None) for k, ids in groups.items()}
    return Counter((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def edited_texts(families: int, copies: int) -> list[tuple[int, str]]:
    """Families of texts, each text a few changed words away from the one before it."""
    rows = []
    for family in range(families):
        words = prose(family, 60 + 5 * family).split()
        for copy in range(copies):
            words[(copy * 17) % len(words)] = f"w{copy}"
            rows.append((family * 1000 + copy, " ".join(words)))
    return rows


@pytest.mark.parametrize("block_sets", [2000, 4])
def test_near_duplicates(spark, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    rows = odd_texts() + edited_texts(6, 9)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_components(rows)
    assert sum(r.kept for r in found if r.n_shingles) == len({r.component_id for r in found if r.n_shingles})


def test_adaptive_prefixes_find_all_links():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(12):
        base = draw.choice(4000, size=int(draw.integers(5, 200)), replace=False)
        for _ in range(6):
            changed = np.where(draw.random(len(base)) < 0.06, draw.integers(4000, 9000, len(base)), base)
            sets.append(np.unique(np.concatenate((changed, np.arange(10_000, 10_030)))).astype(np.uint64))
    ids = np.arange(len(sets))
    parent = list(range(len(sets)))
    near = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets])
    reached = near
    for _ in range(7):
        reached = (reached.astype(int) @ reached.astype(int)) > 0
    for a, b in near_duplicates.find_links(ids, sets):
        parent[a] = b
    assert parent == [int(np.flatnonzero(row)[0]) for row in reached]


def test_partners_are_never_missed():
    draw = np.random.default_rng(9)
    sets = [np.zeros(0, np.uint64)]
    for size in (1, 4, 5, 9, 30, 63, 64, 127, 130, 700, 5000):
        base = draw.integers(0, 1 << 60, size).astype(np.uint64)
        sets += [np.unique(base[:size - cut]) for cut in range(0, size // 5 + 1, max(1, size // 20))]
    sets = sorted(sets[1:], key=len)
    found = near_duplicates.has_partner(np.array(list(map(len, sets))),
                                        [np.frombuffer(near_duplicates.count_classes(s), np.uint8) for s in sets])
    linked = [any(a is not b and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets) for a in sets]
    assert all(found[np.array(linked)])
    assert not found[np.array(list(map(len, sets))) == 1].any()


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 10 + i % 50), ["a", "b", None, "c"][min(3, i * 6 // 900)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw_keys(docs).select("doc_id", "source", "_size", "_key").checkpoint()
    mixed = mixing.count_copies(drawn, mixing.plan_mix(drawn)).toPandas()
    mixed["taken"] = mixed["copies"] * mixed["_size"]
    by_source = mixed.groupby("source", dropna=False).agg(size=("_size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert len(mixed) == 900
    assert abs(by_source["target"].sum() - by_source["size"].sum()) < 1
    assert ((by_source["taken"] - by_source["target"]).abs() <= 60).all()
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert mixed["copies"].max() <= 3
    assert mixing.mix_sources(docs).count() == mixed["copies"].sum()


@pytest.mark.parametrize("words", [2, 10, 100, 5000])
def test_no_bin_holds_much_of_a_source(spark, words):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"), F.repeat(F.lit("word "), F.lit(words)).alias("text"))
    keys = mixing.draw_keys(docs).select("_key", mixing._bin().alias("bin"))
    bins = keys.groupBy("bin").agg(F.count("*").alias("n"), F.min("_key").alias("least"), F.max("_key").alias("most")).orderBy("bin").collect()
    assert max(row.n for row in bins) < 20_000 / 500
    assert all(a.most < b.least for a, b in zip(bins, bins[1:]))


def test_full_sources_pass_on_their_share(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 1000, 1), ("c", 990, 1)], "source string, source_size long, weight int")
    targets = {row.source: row.target for row in mixing.share_out(sources).collect()}
    assert targets == {"a": 30.0, "b": 985.0, "c": 985.0}


def test_odd_documents_mix(spark):
    docs = odd_documents(spark)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert {row.source for row in mixed.select("source").distinct().collect()} == {"web", "books", None}


def test_shards_balance_and_keep_texts_together(spark):
    docs = odd_documents(spark).unionByName(odd_documents(spark).where("doc_id > 100").withColumn("doc_id", F.col("doc_id") + 1000))
    placed = sharding.assign_shards(docs, 8).toPandas()
    assert len(placed) == docs.count()
    assert placed["shard"].between(0, 7).all()
    assert (placed.groupby("text_crc32")["shard"].nunique() == 1).all()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    texts = Counter((doc_id, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for doc_id, text in
                    ((row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()))
    found = Counter((None if math.isnan(i) else int(i), size, crc) for i, size, crc in zip(placed["doc_id"], placed["size"], placed["text_crc32"]))
    assert found == texts


def least_capacity(sizes: list[int], shards: int) -> int:
    """By trying all contiguous cuts."""
    best = {(0, 0): 0}
    for k in range(1, shards + 1):
        for end in range(len(sizes) + 1):
            best[k, end] = min((max(best[k - 1, cut], sum(sizes[cut:end])) for cut in range(end + 1) if (k - 1, cut) in best), default=0)
    return best[shards, len(sizes)]


@pytest.mark.parametrize("shards", [1, 3, 5])
def test_contiguous_cut_is_minimax(spark, shards):
    sizes = [7, 3, 9, 1, 1, 8, 4, 6, 2, 5, 9, 3, 7, 2]
    table = spark.createDataFrame(list(enumerate(sizes)), "cell long, bytes long")
    alone, cuts = sharding.plan_shards(table, shards)
    assert alone == []
    bounds = [0, *cuts, len(sizes)]
    assert len(bounds) <= shards + 1
    assert max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:])) == least_capacity(sizes, shards)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(odd_texts())], "doc_id long, text string").repartition(3)
    pieces = packing.pack_pieces(packing.cut_pieces(docs, path, 256), 256).orderBy("doc_id", "start").toPandas()
    for n, (_, text) in enumerate(odd_texts()):
        own = pieces[pieces["doc_id"] == n]
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert (own["doc_tokens"] == len(ids)).all()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in sequences:
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    assert sorted(sequences.groups) == list(range(len(sequences)))
    assert len(sequences) <= math.ceil(pieces["length"].sum() / 256) * 1.1 + 1


def test_packed_documents_hold_their_token_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(n, 30 * n) for n in range(1, 9)]
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 128).collect()
    sequences = {}
    for piece in sorted(packed, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences.setdefault(piece.sequence_id, []).extend(np.frombuffer(piece.ids, dtype="<u4").tolist())
    assert all(len(ids) <= 128 for ids in sequences.values())
    for n, text in enumerate(texts):
        own = sorted((piece for piece in packed if piece.doc_id == n), key=lambda piece: piece.start)
        found = [token for piece in own for token in sequences[piece.sequence_id][piece.offset:piece.offset + piece.length]]
        assert found == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1]


def test_word_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids_of = packing.WordIds(tokenizer)
    letters = "aZé\u0301ßΣς\u0130\u01c5\u0915\u093f漢\U0001d504 ..,'s't!#3½\x1c\x85\u2003\u200b\0<|>"
    draw = np.random.default_rng(4)
    texts = ["ΑΣ. ΣΑΣ don't x's. a<|endoftext|>. <|endoftext|>"] + ["".join(draw.choice(list(letters), 14)) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(b"".join(ids_of[word] for word in text.encode().split()), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_small_batches_bound_texts_and_keep_all_rows():
    texts = [None, "", "a" * 50, "b" * 300, None, *["cd" * 20] * 30, "e" * 120]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(batches.small_batches(iter([batch, batch.slice(0, 0)]), most=100))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(sum(len(text or "") for text in part["text"].to_pylist()[1:]) < 100 for part in parts)


def test_packing_reads_few_texts_at_a_time(spark):
    def lengths(parts):
        for part in parts:
            yield pa.RecordBatch.from_pydict({"length": pa.array([len(part)] * len(part), pa.int64())})

    before = spark.conf.get(batches.ROWS_SETTING)
    pieces = spark.range(3000).coalesce(1).mapInArrow(lengths, "length long").selectExpr(
        "monotonically_increasing_id() AS doc_id", "0L AS start", "length", "length AS doc_tokens")
    assert {row.length for row in packing.pack_pieces(pieces, 4096).select("length").collect()} == {batches.TEXT_ROWS}
    assert spark.conf.get(batches.ROWS_SETTING) == before


def test_token_ids_are_the_same_with_little_room_for_words(monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [word for _, text in odd_texts() for word in (text or "").encode().split()][:400]
    roomy, small = packing.WordIds(tokenizer), packing.WordIds(tokenizer)
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    for word in words * 2:
        assert small[word] == roomy[word]
        small.make_room()
        assert len(small) + len(small.earlier) <= 2 * 25


def test_histogram_packs_every_length():
    counts = {2048: 3, 1500: 10, 700: 7, 548: 12, 100: 40, 1: 5}
    patterns = packing.pack_histogram(counts)
    assert all(sum(pattern) <= 2048 for pattern, _ in patterns)
    placed = Counter()
    for pattern, count in patterns:
        for length in pattern:
            placed[length] += count
    assert placed == counts


def count_phrases_slowly(text: str, sample: str) -> int:
    """Cut ``text`` into longest substrings of ``sample``."""
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


def test_cross_parsing_counts_longest_matches():
    sample = prose(7, 400)
    model = languages.fit_languages({"xx": sample})
    learned = sample[:len(sample) * 4 // 5]
    for seed in range(5):
        text = prose(20 + seed, 40)[:languages.STRETCH]
        assert abs(languages.count_phrases(model, [text])[0, 0] - count_phrases_slowly(text, learned)) <= 1


def test_languages_with_many_letters():
    """Made-up languages: two write the same 400 syllables in other orders, a third has 120 letters that are more frequent."""
    draw = random.Random(5)
    syllables = [chr(0xAC00 + 7 * n) for n in range(400)]
    words = ["".join(draw.sample(syllables, 3)) for _ in range(500)]

    def text(size: int) -> str:
        return " ".join(draw.choice(words) for _ in range(size))
    samples = {"forth": text(5000), "back": text(5000)[::-1], "often": "".join(chr(0x4E00 + n % 120) for n in range(40_000))}
    found, _ = languages.identify(languages.fit_languages(samples), [text(20) if n % 2 else text(20)[::-1] for n in range(40)])
    assert found == ["forth" if n % 2 else "back" for n in range(40)]


def test_languages_of_held_out_documents(spark):
    """Two made-up languages with the same letters but other letter sequences."""
    def text(seed: int) -> str:
        return prose(seed, 60) if seed % 2 else prose(seed, 60)[::-1]
    rows = [(i, text(i), "ab"[i % 2] if i < 60 else None) for i in range(120)] + [(200, None, "a"), (201, "123 --", "a"), (None, text(1), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in languages.identify_languages(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(found) == len(rows)
    assert [found[i].lang_pred for i in range(120)] == ["ab"[i % 2] for i in range(120)]
    assert found[200].lang_pred == found[201].lang_pred == "und"
    assert all(0 <= row.score <= 1 for row in found.values())


def test_samples_reach_behind_a_shared_notice(spark):
    """Made-up texts that all open with the same 5,000 characters."""
    rows = [(i, "notice! " * 625 + prose(i, 9000), "xx") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = languages.read_samples(docs, F.lit(True))["xx"]
    assert len(sample) == languages.SAMPLE_CHARS
    assert sample.count("notice") * 8 < len(sample) / 2
    shorter = languages.read_samples(docs, F.lit(True), text_chars=100)["xx"]
    assert len(shorter) == 20 * 101


class Pieces:
    """A made-up vocabulary of three letters and some pairs."""

    names = ["▁", "a", "b", "c", "ab", "bc", "▁a", "abc"]

    def get_piece_size(self):
        return len(self.names)

    def id_to_piece(self, i):
        return self.names[i]

    def piece_to_id(self, name):
        return 0

    def is_byte(self, i):
        return False

    is_control = is_unknown = is_byte


def test_lattice_sums_over_all_spellings():
    weights = np.log(np.array([0.2, 0.1, 0.1, 0.1, 0.15, 0.1, 0.05, 0.2]))
    lattice = language_model.Lattice(Pieces(), weights)

    def spellings(text: str) -> float:
        return 1.0 if not text else sum(math.exp(weights[i]) * spellings(text[len(name):]) for i, name in enumerate(Pieces.names)
                                        if text.startswith(name))
    for word in ("a", "abc", "abcabc", "cba", "aabbcc"):
        assert math.isclose(math.exp(lattice.log_probability(word)), spellings("▁" + word), rel_tol=1e-9)


@pytest.mark.parametrize("broadcast_words", [200_000, 3])
def test_text_scores(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(n, text) for n, (_, text) in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {row.doc_id: row for row in language_model.score_texts(docs, F.col("doc_id") % 5 != 1, path).collect()}
    tokens = {i: (text or "").encode().lower().split() + [b""] for i, text in rows}
    counts = Counter(t for i in tokens if i % 5 != 1 for t in tokens[i])
    size = sum(counts.values())
    assert len(found) == len(rows)
    for i, row in found.items():
        base = sum(math.log10((counts[t] + 0.5) / (size + 0.5 * (len(counts) + 1))) for t in tokens[i])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), size)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isfinite(row.score) and row.score < 0


@pytest.mark.parametrize("most", [0, 1, 5, 40, 10_000])
def test_most_frequent(spark, most):
    times = [1] * 50 + [2] * 20 + [3] * 7 + [900, 1000, 5000, 5000]
    rows = spark.createDataFrame(list(enumerate(times)), "id long, seen long")
    found = sorted(row.seen for row in frequent.most_frequent(rows, "seen", most).collect())
    assert found == {0: [], 1: [], 5: times[-4:], 40: times[50:], 10_000: times}[most]


def test_empty_tables(spark):
    docs = no_documents(spark)
    everything = F.lit(True)
    folder = os.environ["TOKENIZER_DIR"]
    for found in (
        quality.keep_good(docs), exact_dedup.find_exact_duplicates(docs), near_duplicates.find_near_duplicates(docs),
        mixing.mix_sources(docs), sharding.assign_shards(docs), packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")),
        languages.identify_languages(docs, everything),
        language_model.score_texts(docs, everything, os.path.join(folder, "piece_bpe_32k.model")),
    ):
        assert found.count() == 0
