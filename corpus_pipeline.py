"""From raw documents to training tokens, in stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. Its result is written as Parquet and read again as
the next stage's documents. All stages but the last return the columns of
``docs``. Null texts count as empty, repeated rows and null ids are handled as
the operators' own docstrings say, and an empty table passes through.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.llm import exact_copies, mixing, pieces, quality_model, simhash
from equirank.llm.queries import LANGUAGE_SHARES, PIECE_MODEL
from equirank.runtime import materialize
from equirank.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until the languages have their target shares of tokens."""
    return mixing.mix_documents(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_and_decode(docs, model).select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_languages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return reduce(lambda found, stage: materialize(stage[1](spark, found, data_dir), stage[0]), STAGES, docs)
