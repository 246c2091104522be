"""Each operator of this subpackage applied to a whole table.

Functions take (spark, base_dir), where base_dir holds the tables as
``<name>.parquet``. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.exact_dedup import find_exact_duplicates
from smogwatch.llm.filter_audit import audit_filters
from smogwatch.llm.language_model import score_texts
from smogwatch.llm.languages import identify_languages
from smogwatch.llm.mixing import count_copies, draw_keys, plan_mix
from smogwatch.llm.near_duplicates import find_near_duplicates
from smogwatch.llm.packing import cut_pieces, pack_pieces
from smogwatch.llm.page_text import extract_main_text
from smogwatch.llm.quality import judge_quality
from smogwatch.llm.sharding import assign_shards
from smogwatch.llm.url_rules import apply_url_rules
from smogwatch.llm.whitening import whiten

# Hosts and starts of paths that are blocked or allowed.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fold from 0 for every document; a null id falls into none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge_quality(read_documents(spark, base_dir), ["doc_id"], report=measures)
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix with sources weighted 1, 2, 3 in turn."""
    drawn = draw_keys(read_documents(spark, base_dir)).select("doc_id", "source", "_size", "_key").checkpoint()
    return count_copies(drawn, plan_mix(drawn)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("copies") * F.col("_size")).alias("taken"),
        "source", "copies")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out from learning."""
    found = identify_languages(read_documents(spark, base_dir), ~_held_out(4, 2))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the documents is held out from learning."""
    scored = score_texts(read_documents(spark, base_dir), ~_held_out(5, 1), tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", _held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host and path with the url rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return apply_url_rules(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A place for every document in 40 shards of nearly equal bytes."""
    placed = assign_shards(read_documents(spark, base_dir), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens."""
    pieces = cut_pieces(read_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"))
    # A checksum stands for the ids here, so they need not be moved.
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return find_near_duplicates(read_documents(spark, base_dir)).select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document that stays for every text, and the size of its group."""
    return find_exact_duplicates(read_documents(spark, base_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from every source, at each step of each order of application."""
    return audit_filters(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of all embeddings."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "embedding", "vec_id")
