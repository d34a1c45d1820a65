"""The operators applied to the tables of a data folder; every function takes (spark, data_dir).

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import (
    decontamination,
    license_scan,
    lm_scoring,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    set_join,
    token_alignment,
    tokens,
    toxicity,
    url_filter,
)

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces placed in as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 85 % of their runs of four words."""
    return set_join.link_similar(_read(spark, data_dir, "documents"), words=4, percent=85)


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for hosts and paths or by what their URL looks like."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words cover, and a digest of the rest."""
    cut = repeated_passages.remove_repeats(_read(spark, data_dir, "documents"), window=35)
    kept = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of one fold of four."""
    docs = _read(spark, data_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic").filter(fold != 2)
    model = toxicity.learn(docs, labels)
    return model.add_score(docs.select("doc_id", "text")).select("doc_id", (fold == 2).alias("held_out"), "score",
                                    (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's text with at most one word in five edited."""
    return decontamination.find_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it reads like prose of its language."""
    return quality_rules.judge(_read(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return tokens.count_tokens(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and license text blocks of every document."""
    return license_scan.find_licenses(_read(spark, data_dir, "documents")).drop("blocks")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the other documents' trigrams predict every document."""
    return lm_scoring.backoff_scores(_read(spark, data_dir, "documents"), order=3)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer overlap in every document."""
    return token_alignment.align_tokens(_read(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                        _tokenizer("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 85 % of their runs of three words."""
    return near_duplicates.group_near_duplicates(_read(spark, data_dir, "documents"), words=3, percent=85)
