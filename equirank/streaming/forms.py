"""Structured Streaming jobs over form responses and discussion votes.

Every job reads a folder of Parquet files as a stream (new files are new
deliveries), keeps its progress and operator state in a checkpoint folder,
and writes to sinks that a restart cannot double: Spark's file sink
(exactly-once by its commit log), a table that batches are merged into by key,
or a *batch log*, where micro-batch ``b`` overwrites partition ``batch_id=b``,
so a replayed batch rewrites the same rows. The current table of a batch log
is, per key, the row of the greatest batch (``latest_rows``).

State is keyed by response or by candidate, so no single key accumulates an
unbounded group; a scalable state store (for example RocksDB,
``spark.sql.streaming.stateStore.providerClass``) keeps it off the heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equirank.operators.cleaning import read_sound_keys, resolve_against, scored_against
from equirank.operators.votes import VALID_VOTES
from equirank.plans.incremental import ratings_table
from equirank.sources.tables import DISCUSSION_VOTES, RATING_FORMS

QUARANTINE_COLUMNS = ("response_id", "reason", "rater_email", "candidate_number", "score",
                      "submitted_at")


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``source_dir``, oldest first.

    A batch takes all files that have landed, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, checkpoint_dir: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def batch_log_writer(path: str):
    """foreachBatch sink: batch ``b`` replaces ``path/batch_id=b``, so replays are idempotent."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, log_dir: str, keys: Sequence[str],
                schema: T.StructType) -> DataFrame:
    """Current table of a batch log: per key, the row written by the latest batch."""
    logged = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(logged).parquet(log_dir)
    cols = [c for c in schema.fieldNames() if c not in keys]
    last = F.max(F.struct("batch_id", *cols)).alias("_l")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


# ------------------------------------------------------------------ ingest

def ingest_forms(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Land each response once in a Parquet table, dropping repeated deliveries.

    De-duplication state holds every response_id seen, so copies are dropped
    however far apart they arrive.
    """
    stream = read_stream(spark, source_dir, RATING_FORMS, files_per_batch)
    deduped = stream.dropDuplicates(["response_id"])
    _run(deduped.writeStream.format("parquet").option("path", sink_dir).outputMode("append"),
         checkpoint_dir)
    return spark.read.schema(RATING_FORMS).parquet(sink_dir)


# -------------------------------------------------------------- quarantine

def _quarantine_stream(stream: DataFrame, rosters: tuple[DataFrame, DataFrame]) -> DataFrame:
    resolved = resolve_against(stream, *rosters)
    return (resolved.filter(F.col("reason").isNotNull()).dropDuplicates(["response_id"])
            .select(*QUARANTINE_COLUMNS))


def quarantine_forms(spark: SparkSession, source_dir: str, members: DataFrame,
                     candidates: DataFrame, sink_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Append every unresolvable response once to a quarantine table as it arrives.

    The rosters are read in full before the stream starts (stream-static joins).
    """
    stream = read_stream(spark, source_dir, RATING_FORMS, files_per_batch)
    failing = _quarantine_stream(stream, read_sound_keys(members, candidates))
    _run(failing.writeStream.format("parquet").option("path", sink_dir).outputMode("append"),
         checkpoint_dir)
    return spark.read.parquet(sink_dir)


# ------------------------------------------------------------------ upsert

def upsert_latest_scores(spark: SparkSession, source_dir: str, members: DataFrame,
                         candidates: DataFrame, table_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a table of the latest score per (rater, candidate) current as responses arrive.

    Each batch is merged into the table, where a response replaces a row only
    when its (submitted_at, response_id) is greater. So an older late response
    changes nothing, and neither does a batch that a restart repeats.
    Quarantined responses go to their own table.
    """
    stream, rosters = read_stream(spark, source_dir, RATING_FORMS, files_per_batch), read_sound_keys(members, candidates)
    _run(_quarantine_stream(stream, rosters).writeStream.format("parquet")
         .option("path", quarantine_dir).outputMode("append"), f"{checkpoint_dir}/quarantine")
    table = ratings_table(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(scored_against(batch, *rosters))

    _run(stream.writeStream.foreachBatch(merge), f"{checkpoint_dir}/upsert")
    return table.read(spark)


# ---------------------------------------------------------- running scores

RUNNING_SCHEMA = T.StructType([
    T.StructField("candidate_number", T.LongType()),
    T.StructField("num_raters", T.LongType()),
    T.StructField("score_sum", T.LongType()),
    T.StructField("unweighted_score", T.DoubleType()),
])


def candidate_running_scores(spark: SparkSession, source_dir: str, members: DataFrame,
                             candidates: DataFrame, table_dir: str, log_dir: str, checkpoint_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running rater count, score sum and mean per candidate; a re-score replaces.

    Each batch is merged into a table of the latest scores. The candidates in
    it are then summed up anew from their buckets of that table, and their
    whole rows are written. A repeated batch writes the same rows again.
    """
    stream, rosters = read_stream(spark, source_dir, RATING_FORMS, files_per_batch), read_sound_keys(members, candidates)
    table = ratings_table(table_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(scored_against(batch, *rosters))
        touched = batch.select("candidate_number").distinct()
        totals = (table.read_buckets_of(touched).join(touched, "candidate_number", "left_semi").groupBy("candidate_number")
                  .agg(F.count("*").alias("num_raters"), F.sum("score").alias("score_sum"), F.avg("score").alias("unweighted_score")))
        batch_log_writer(log_dir)(totals, batch_id)

    _run(stream.writeStream.foreachBatch(write), checkpoint_dir)
    return latest_rows(spark, log_dir, ["candidate_number"], RUNNING_SCHEMA)


# ------------------------------------------------------------ daily windows

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("candidate_group", T.StringType()),
    T.StructField("responses", T.LongType()),
    T.StructField("mean_score", T.DoubleType()),
])


def daily_window_counts(spark: SparkSession, source_dir: str, members: DataFrame,
                        candidates: DataFrame, log_dir: str, checkpoint_dir: str,
                        allowed_lateness: str = "24 hours",
                        files_per_batch: int | None = None) -> DataFrame:
    """Responses and mean score per UTC day of submission and candidate group.

    A response received more than ``allowed_lateness`` after its day ends is
    dropped. Forms arrive in received_at order and are received after they are
    submitted, so none that still counts was submitted more than a day and that
    lateness before the newest one. The watermark lies one second beyond: it
    finalizes days that no response can change, and forgets the responses of
    those days. Each batch logs the days it changed.
    """
    stream = read_stream(spark, source_dir, RATING_FORMS, files_per_batch).withWatermark(
        "submitted_at", f"{allowed_lateness} 1 day 1 second")
    once = stream.dropDuplicates(["response_id", "submitted_at"])
    counted = resolve_against(once, *read_sound_keys(members, candidates)).where("reason is null and score is not null")
    on_time = counted.where(F.col("received_at") <= F.window("submitted_at", "1 day").end + F.expr(f"INTERVAL {allowed_lateness}"))
    agg = (on_time.groupBy(F.window("submitted_at", "1 day").alias("w"), "candidate_group")
           .agg(F.count(F.lit(1)).alias("responses"), F.avg("score").alias("mean_score"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "candidate_group", "responses", "mean_score"))
    _run(agg.writeStream.outputMode("update").foreachBatch(batch_log_writer(log_dir)),
         checkpoint_dir)
    return latest_rows(spark, log_dir, ["window_start", "candidate_group"], WINDOW_SCHEMA)


# --------------------------------------------------------------- vote tally

TALLY_SCHEMA = T.StructType([
    T.StructField("candidate_number", T.LongType()),
    T.StructField("votes_for", T.LongType()),
    T.StructField("votes_neutral", T.LongType()),
    T.StructField("votes_against", T.LongType()),
    T.StructField("invalid", T.LongType()),
    T.StructField("mean_vote", T.DoubleType()),
])


def vote_tally(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Tally discussion votes per candidate as they are cast, each vote_id once."""
    stream = read_stream(spark, source_dir, DISCUSSION_VOTES, files_per_batch)
    valid = F.col("vote").isin(*VALID_VOTES)
    tally = stream.dropDuplicates(["vote_id"]).groupBy("candidate_number").agg(
        F.count_if(F.col("vote") == 1).alias("votes_for"),
        F.count_if(F.col("vote") == 0).alias("votes_neutral"),
        F.count_if(F.col("vote") == -1).alias("votes_against"),
        F.count_if(F.col("vote").isNull() | ~valid).alias("invalid"),
        F.avg(F.when(valid, F.col("vote"))).alias("mean_vote"))
    _run(tally.writeStream.outputMode("update").foreachBatch(batch_log_writer(log_dir)),
         checkpoint_dir)
    return latest_rows(spark, log_dir, ["candidate_number"], TALLY_SCHEMA)
