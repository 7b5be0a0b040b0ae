"""Tables that the corpus operators share work through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FILTER_BITS = 1 << 25


def text_key() -> Column:
    """A hash of the whole text, a null text as the empty one. It tells rows with the same ``doc_id`` apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are named in ``chosen``, with all their columns.

    ``chosen`` has the ``doc_id`` and ``text_key`` of each row that stays and
    the number of its ``copies`` in ``docs``, of which one stays. Ids are
    compared null-safely.
    """
    named = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_text"))
    kept = (docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))
            .join(named, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_text")),
                  "left_semi"))
    if not chosen.where("copies > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_key"])
    return kept.select("row.*")


def may_be_among(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, to shrink a join that follows.

    Only a bitmap of the hashed keys is broadcast, 4 MB at most. The more keys
    there are for its FILTER_BITS bits, the fewer rows it can rule out.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1
    bits = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("key_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("key_bits")))
    at = F.bitmap_bit_position(slot)
    held = F.conv(F.hex(F.substring("key_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("key_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "key_bucket")
            .where(F.getbit(held, (at % 8).cast("int")) == 1).drop("key_bucket", "key_bits"))
