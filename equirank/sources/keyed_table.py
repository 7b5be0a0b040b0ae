"""A Parquet table that keeps the latest row of each key and is updated by merging batches.

Rows lie in a fixed number of buckets. A merge adds its newer rows as another
piece to the buckets that they belong to, so its cost follows the batch, not
the table. Readers take the latest row of each key over a bucket's
pieces; a bucket of many pieces is written anew as one. A merge takes effect
when its record, one small file written last, is there. So a merge that fails
half-way leaves the table as it was, and readers see whole merges only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equirank.operators.cleaning import latest_per_key
from equirank.runtime import materialize

COMMITS = "bucket int, version long, whole boolean"
MOST_PIECES = 16  # so a merge rewrites a sixteenth of the table on average


@dataclass(frozen=True)
class KeyedTable:
    """The table in folder ``path`` with the columns of ``schema``, a DDL string.

    Of the rows with the same ``keys``, the one with the greatest ``order`` is
    kept. ``bucket_by`` names the keys that decide a row's bucket; ``buckets``
    must stay the same for the life of the table. One merge may run at a time.
    Files of earlier versions stay until the folder's owner removes them.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    bucket_by: tuple[str, ...]
    buckets: int = 64

    def pieces(self, spark: SparkSession) -> dict[int, list[int]]:
        """The versions that make up every bucket that has rows: its last whole one and those added since."""
        try:
            commits = spark.read.schema(COMMITS).parquet(f"{self.path}/commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        found = commits.groupBy("bucket").agg(
            F.sort_array(F.collect_list("version")).alias("versions"), F.max(F.when(F.coalesce("whole", F.lit(True)), F.col("version"))).alias("whole"))
        return {row["bucket"]: row["versions"] for row in found.select(
            "bucket", F.filter("versions", lambda version: version >= F.col("whole")).alias("versions")).collect()}

    def versions(self, spark: SparkSession) -> dict[int, int]:
        """The current version of every bucket that has rows."""
        return {bucket: versions[-1] for bucket, versions in self.pieces(spark).items()}

    def _rows(self, spark: SparkSession, pieces: dict[int, list[int]]) -> DataFrame:
        """All rows of these pieces, replaced ones too."""
        paths = [f"{self.path}/data/version={version}/bucket={bucket}" for bucket, versions in pieces.items() for version in versions]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        columns = rows.sparkSession.createDataFrame([], self.schema).columns
        payload = [name for name in columns if name not in (*self.keys, *self.order)]
        return latest_per_key(rows, self.keys, self.order, payload).select(*columns)

    def _read(self, spark: SparkSession, pieces: dict[int, list[int]]) -> DataFrame:
        rows = self._rows(spark, pieces)
        return self._latest(rows) if any(len(versions) > 1 for versions in pieces.values()) else rows

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last whole merge."""
        return self._read(spark, self.pieces(spark))

    def _bucket(self):
        return F.pmod(F.hash(*self.bucket_by), F.lit(self.buckets))

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """The buckets that hold the keys of ``rows``, and no others."""
        touched = {row["bucket"] for row in rows.select(self._bucket().alias("bucket")).distinct().collect()}
        spark = rows.sparkSession
        return self._read(spark, {bucket: versions for bucket, versions in self.pieces(spark).items() if bucket in touched})

    def _newer(self, latest: DataFrame, pieces: dict[int, list[int]]) -> DataFrame:
        """The rows of ``latest`` that are greater in order than the stored row of their key, if there is one.

        A stored row below the least of ``latest`` replaces none of them, so only the others are compared.
        """
        order = F.struct(*self.order)
        stored = self._rows(latest.sparkSession, pieces).select(*[F.col(key).alias(f"_{key}") for key in self.keys], order.alias("_stored"))
        least = latest.agg(F.min(order).alias("_least"))
        rivals = stored.join(F.broadcast(least), F.col("_stored") >= F.col("_least"))
        same = [F.col(key) == F.col(f"_{key}") for key in self.keys]
        return latest.join(rivals, [*same, F.col("_stored") >= order], "left_anti")

    def _write(self, rows: DataFrame, version: int, pieces: dict[int, list[int]] | None = None) -> list[int]:
        """Write and record ``rows`` as a piece of their buckets, or as the whole of these without ``pieces``."""
        spark, path = rows.sparkSession, f"{self.path}/data/version={version}"
        rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = spark.read.schema(f"{self.schema}, bucket int").parquet(path)
        changed = sorted(row["bucket"] for row in written.select("bucket").distinct().collect())
        if changed:
            (spark.createDataFrame([(bucket, version, bucket not in (pieces or {})) for bucket in changed], COMMITS).coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/commits/merge={version}"))
        return changed

    def merge(self, batch: DataFrame) -> list[int]:
        """Insert new keys and replace rows whose order is greater in ``batch``; returns the buckets written.

        Rows that are not newer than the stored ones change nothing, so a batch
        can be merged again and batches can come in any order.
        """
        spark = batch.sparkSession
        pieces, latest = self.pieces(spark), self._latest(batch)
        version = max((versions[-1] for versions in pieces.values()), default=0) + 1
        if pieces:
            latest = self._newer(materialize(latest, "merged_rows"), pieces)
        changed = self._write(latest, version, pieces)
        long = {bucket: [*pieces[bucket], version] for bucket in changed if len(pieces.get(bucket, [])) >= MOST_PIECES}
        if long:
            self._write(self._read(spark, long), version + 1)
        return changed
