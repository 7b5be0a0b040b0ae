"""Named corpus jobs: each takes ``(spark, data_dir)`` and works on whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.llm import (
    class_model, exact_copies, fill_in_middle, license_scan, minhash, mixing, pieces, quality_model, quality_rules, shards,
    simhash, token_files,
)
from equirank.runtime import job_folder
from equirank.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 8
MIDDLE_SEED = 7
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of near-equal bytes."""
    return (shards.assign_shards(_read(spark, data_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return (pieces.encode_and_decode(_read(spark, data_dir, "documents"), _tokenizer(PIECE_MODEL))
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which document of each stays."""
    return exact_copies.find_copies(_read(spark, data_dir, "documents")).drop("text_key")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to packed files, then list the documents from those files."""
    path = job_folder(spark, "token_files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), _tokenizer(BYTE_TOKENIZER), END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked."""
    return simhash.near_copies(_read(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to be poor, and whether it stays."""
    return quality_model.score_quality(_read(spark, data_dir, "documents"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    return quality_rules.apply_rules(_read(spark, data_dir, "documents"))


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring the languages of all documents to their target shares of tokens.

    Documents with a recorded language are the labelled table.
    """
    docs = _read(spark, data_dir, "documents")
    return mixing.document_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.find_licenses(_read(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a class-based bigram model of the training documents."""
    return class_model.score_texts(_read(spark, data_dir, "documents"))


def find_shingle_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have four fifths of their word pairs in common."""
    return minhash.near_copies(_read(spark, data_dir, "documents"))


def move_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text restored from that."""
    return (fill_in_middle.fill_in_middle(_read(spark, data_dir, "documents"), MIDDLE_SEED)
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256")))
