"""Form exports delivered as CSV: read by header name into the typed forms table.

Exports are RFC 4180 CSV (quotes doubled inside quoted fields, records may
span lines), with ``N/A`` for missing values. Columns are bound by their
header names, whatever their order. Every field must parse as its column's
type; the first one that does not is reported with its file, and the read
fails rather than turning the field into a null.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equirank.runtime import materialize
from equirank.sources.tables import RATING_FORMS

NULL_TOKEN = "N/A"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class CsvParseError(ValueError):
    """A field of a CSV export does not parse as its column's type."""


def _parse(raw, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(raw, F.lit(TIMESTAMP_FORMAT))
    return raw.try_cast(dtype)


def _file_order(raw: DataFrame) -> DataFrame:
    """Adds ``_order``, a long that grows from row to row of a file and from file to file by name.

    A file with records over several lines is read whole by one task, so the
    task's row numbers follow its order.
    """
    names = sorted({path.rsplit("/", 1)[-1] for path in raw.inputFiles()})
    files = raw.sparkSession.createDataFrame(list(enumerate(names)), "_file_no long, _file_name string")
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("_file_name"), row.alias("_row"))
            .join(F.broadcast(files), "_file_name", "left")
            .withColumn("_order", F.col("_file_no") * (1 << 33) + F.col("_row")))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_token: str = NULL_TOKEN, order: str | None = None) -> DataFrame:
    """Read a folder of headed CSV files into ``schema``, binding columns by name.

    The files are read once: their fields are checked while the typed rows are
    written to a table in the shared folder, which is returned. Raises
    ``CsvParseError`` naming the file, the column and the text of a field that does
    not parse, in the first such file by name. ``order`` names a further column that
    grows in file order.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("nullValue", null_token)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").option("encoding", "UTF-8").csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise CsvParseError(f"{path}: header lacks columns {missing}")
    rows = _file_order(raw) if order else raw.select("*", F.col("_metadata.file_path").alias("_file"))
    place = [F.col("_order").alias(order)] if order else []
    parsed = rows.select(
        *[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
        *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields],
        "_file", *place)
    faults = [
        F.when(F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull(),
               F.to_json(F.struct("_file", F.lit(f.name).alias("column"), F.col(f"_raw_{f.name}").alias("text"))))
        for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    seen = Observation()
    table = materialize(
        parsed.observe(seen, F.min(F.coalesce(*faults, F.lit(None).cast("string"))).alias("fault"))
        .select(*[f.name for f in schema.fields], *[order] * bool(order)), "csv_rows")
    if seen.get["fault"]:
        fault = json.loads(seen.get["fault"])
        raise CsvParseError(f"{fault['_file']}: field {fault['column']!r} does not parse: {fault['text']!r}")
    return table


def read_form_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed rating_forms table from a folder of CSV exports."""
    return read_csv_table(spark, path, RATING_FORMS)
