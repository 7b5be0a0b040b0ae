"""Session settings and the shared folder that jobs write durable state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from
# runtime sizes (broadcasting small roster sides, splitting skewed keys) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Durable outputs, stream checkpoints and lineage cuts go here. On a
    cluster the setting is required. A ``local`` master runs on one machine,
    whose disk is then the shared storage, so an unset folder there becomes
    a fresh scratch folder for the session.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="equirank-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs inside the shared folder.

    With ``fresh`` every call gets its own sub-folder, so runs never collide.
    """
    base = f"{shared_folder(spark)}/equirank/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing its inputs) and computes the plan exactly once.
    """
    path = job_folder(df.sparkSession, f"tables/{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
