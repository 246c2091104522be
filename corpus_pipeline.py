"""From raw documents to packed training sequences.

Documents pass the quality rules, lose exact and near duplicates, are mixed
by source and packed. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogwatch.llm.exact_dedup import find_exact_duplicates
from smogwatch.llm.mixing import mix_sources
from smogwatch.llm.near_duplicates import find_near_duplicates
from smogwatch.llm.packing import pack_documents
from smogwatch.llm.quality import keep_good
from smogwatch.llm.queries import read_documents, tokenizer_file
from smogwatch.llm.selection import keep_decided
from smogwatch.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return keep_decided(docs, find_exact_duplicates(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_decided(docs, find_near_duplicates(docs))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of all documents, cut into pieces that fill sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each stage returns is kept in the shared checkpoint folder."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
