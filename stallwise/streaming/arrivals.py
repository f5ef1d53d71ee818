"""Streaming sources for export files."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.conversion import parse_columns
from stallwise.schemas import EXPORT_SCHEMAS, raw_schema
from stallwise.sources.exports import CSV_DIALECT
from stallwise.sources.files import read_raw_table

_FILES_PER_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Stream rows from the files in a landing folder, using the export's raw schema.

    A stream has a fixed schema, so CSV files must have exactly the declared columns in the declared
    order. A mismatched header or a record with the wrong field count fails the stream.
    Each CSV file is read by a single task unless ``multiline`` is disabled, which is only safe if
    no value contains a line break.
    Parquet files present at startup are validated against the declared columns.

    Use :func:`stream_file_paths` instead for CSV files that are very large, malformed or subject
    to schema drift.
    """
    reader = spark.readStream.format(file_format).schema(raw_schema(table))
    if file_format == "csv":
        reader = reader.options(**CSV_DIALECT, multiLine=multiline, enforceSchema=False)
        reader = reader.option("mode", "FAILFAST").option("columnPruning", False)
    elif file_format == "parquet":
        read_raw_table(spark, folder, table)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file in a landing folder, by default up to 1,000 per micro-batch.

    File contents are not read, so a job can load each micro-batch's files with a batch reader.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    max_files = files_per_batch or _FILES_PER_BATCH
    return reader.option("maxFilesPerTrigger", max_files).load(folder).select("path")


def typed(df: DataFrame, table: str) -> DataFrame:
    """Parse an export's columns to their declared types, unless they are already typed."""
    return parse_columns(df, EXPORT_SCHEMAS[table])
