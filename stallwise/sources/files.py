"""List files and read raw Parquet tables and state boundaries."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stallwise.errors import MissingInputError
from stallwise.operators.relational import create_small_table, union_all
from stallwise.schemas import raw_schema
from stallwise.session import (
    checkpoint_dataframe,
    default_settings,
    get_shuffle_partitions,
)
from stallwise.sources.filesystem import (
    SPARK_INTERNAL_DIRS,
    FileSystem,
    resolve_arrow_path,
    get_input_files,
    literally,
    tasks_can_open,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the marker and checksum files that writers create alongside data files.
_METADATA_FILE_PATTERN = (
    r"^(_SUCCESS|_(common_)?metadata|_(started|committed)_.*|\..*\.crc)$"
)
_FILE_STATUS_SCHEMA = "path string, size_bytes bigint, modified_ms bigint"
# A SQL literal for each raw type, outside the value range of any real column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "9223372036854775783L",
}


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Return the ``path``, ``file_name``, ``size_bytes`` and ``modified_at`` of matching files.

    File contents are never read. Empty files are included; marker and checksum files are not.
    Executors list the folders breadth-first, including those behind a mount table like ``viewfs``.

    Storage that only Hadoop connectors can access falls back to Spark's parallel listing, which
    skips names starting with ``_`` or ``.`` and reports no modification time for empty files.
    """
    storage = FileSystem(spark, folder)
    roots = storage.locate(folder)
    if tasks_can_open(roots[0]):
        files_df = _list_files_with_arrow(spark, roots, roots, recursive)
    elif len(roots) == 1 and tasks_can_open(
        resolved_root := storage.behind_mounts(roots[0])
    ):
        files_df = _list_files_with_arrow(spark, roots, [resolved_root], recursive)
    else:
        files_df = _list_files_with_spark(spark, roots, recursive)
    return (
        files_df.filter(
            F.substring_index("path", "/", -1).rlike(storage.name_regex(pattern))
        )
        .select(
            "path",
            F.substring_index("path", "/", -1).alias("file_name"),
            "size_bytes",
            F.timestamp_millis("modified_ms").alias("modified_at"),
        )
        .filter(~F.col("file_name").rlike(_METADATA_FILE_PATTERN))
    )


def decode_path(url: Column | str) -> Column:
    """Decode a Spark file URL into a Hadoop-style path."""
    path = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^([^/]*:)///", "$1/")


def _list_files_with_spark(
    spark: SparkSession, roots: list[str], recursive: bool
) -> DataFrame:
    """List files with a scan. Empty files yield no rows, so paths come from its input files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scan = reader.load([literally(root) for root in roots])
    modified_ms = F.unix_millis("modificationTime").alias("modified_ms")
    files_df = (
        get_input_files(scan)
        .select(decode_path("url").alias("path"))
        .join(scan, "path", "left")
        .select("path", F.zeroifnull("length").alias("size_bytes"), modified_ms)
    )
    is_top_level = F.col("path").isin(roots) | F.regexp_replace(
        "path", "/[^/]*$", ""
    ).isin([root.rstrip("/") for root in roots])
    return files_df if recursive else files_df.filter(is_top_level)


def _list_files_with_arrow(
    spark: SparkSession, roots: list[str], locations: list[str], recursive: bool
) -> DataFrame:
    folders_df = create_small_table(
        spark, zip(roots, locations), "path string, location string"
    )
    levels, folder_count = [], len(roots)
    while folder_count:
        partitioned_df = folders_df.repartition(
            min(folder_count, get_shuffle_partitions(spark))
        )
        entries_df = partitioned_df.mapInArrow(
            _list_folders, f"{_FILE_STATUS_SCHEMA}, location string, is_file boolean"
        )
        levels.append(checkpoint_dataframe(entries_df) if recursive else entries_df)
        folders_df = levels[-1].filter("not is_file").select("path", "location")
        folder_count = folders_df.count() if recursive else 0
    return union_all(levels).filter("is_file")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each folder. A file path yields the file itself."""
    for folder in (folder for batch in batches for folder in batch.to_pylist()):
        storage, arrow_path = resolve_arrow_path(folder["location"])
        entries = {"": storage.get_file_info(arrow_path)}
        if not entries[""].is_file:
            entries = {
                f"/{entry.base_name}": entry
                for entry in storage.get_file_info(FileSelector(arrow_path))
                if entry.is_file
                or (
                    entry.type == FileType.Directory
                    and entry.base_name not in SPARK_INTERNAL_DIRS
                )
            }
        columns = {
            "path": [folder["path"].rstrip("/") + name for name in entries],
            "size_bytes": [entry.size or 0 for entry in entries.values()],
            "modified_ms": [
                (entry.mtime_ns or 0) // 10**6 for entry in entries.values()
            ],
            "location": [folder["location"].rstrip("/") + name for name in entries],
            "is_file": [entry.is_file for entry in entries.values()],
        }
        if entries:
            yield pa.record_batch(columns)


def read_raw_table(
    spark: SparkSession, path: str, table: str, undeclared: bool = False
) -> DataFrame:
    """Read a Parquet table with its declared schema, optionally adding ``undeclared`` columns.

    Spark would silently fill a missing declared column with nulls, so every file is validated
    first. Partition columns count as present. When there are multiple files, those without rows
    are skipped.
    """
    storage = FileSystem(spark, path)
    roots = storage.locate(path)
    with default_settings(spark, _get_listing_options(storage, roots[0])):
        return _read_validated_table(
            spark, storage, roots, raw_schema(table), undeclared
        )


def _get_listing_options(storage: FileSystem, root: str) -> dict[str, str]:
    """Return settings that disable data locality for ``viewfs`` mounts not backed by HDFS.

    Spark treats a mount table as HDFS and requests block locations for all files. Other file
    systems answer one file at a time and offer no locality.
    """
    ignore_locality = root.startswith("viewfs:") and not storage.behind_mounts(
        root
    ).startswith("hdfs:")
    return {"spark.sql.sources.ignoreDataLocality": "true"} if ignore_locality else {}


def _read_validated_table(
    spark: SparkSession,
    storage: FileSystem,
    roots: list[str],
    schema: StructType,
    undeclared: bool,
) -> DataFrame:
    patterns = [literally(root) for root in roots]
    if len(roots) == 1 and storage.is_file(roots[0]) and storage.size(roots[0]):
        # Reading a single footer is faster than launching a Spark job.
        file_columns = {name.lower() for name in storage.parquet_columns(roots[0])}
        file = roots[0]
        missing = [name for name in schema.names if name not in file_columns]
    else:
        file, missing = _find_file_with_missing_columns(spark, patterns, schema) or (
            None,
            [],
        )
    if missing:
        raise MissingInputError(f"{file} lacks the column(s) {', '.join(missing)}")
    if undeclared:
        merged_schema = spark.read.option("mergeSchema", True).parquet(*patterns).schema
        extra_fields = [
            field for field in merged_schema if field.name.lower() not in schema.names
        ]
        schema = StructType([*schema, *extra_fields])
    return spark.read.schema(schema).parquet(*patterns)


def _find_file_with_missing_columns(
    spark: SparkSession, patterns: list[str], declared: StructType
) -> tuple[str, list[str]] | None:
    """Find a file with missing columns using a distributed Spark scan, which works on any storage.

    Each column gets a sentinel default that appears only when a file lacks the column. The filter
    on these sentinels is pushed down, so complete files are pruned by their footer statistics.
    """
    defaults = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in declared
    }
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": defaults[field.name]},
        )
        for field in declared
    ]
    # Spark moves partition columns to the end of the schema.
    scan = spark.read.schema(StructType(fields).add("_last", "boolean")).parquet(
        *patterns
    )
    data_columns = scan.columns[: scan.columns.index("_last")]
    predicates = {name: f"{name} = {defaults[name]}" for name in data_columns}
    missing = F.array_compact(
        F.array(*(F.when(F.expr(predicates[name]), name) for name in predicates))
    )
    return (
        scan.filter(" OR ".join(predicates.values()) or "false")
        .select(decode_path("_metadata.file_path").alias("file"), missing)
        .orderBy("file")
        .first()
    )


def read_boundaries(spark: SparkSession, path: str, key: str = "sigla") -> DataFrame:
    """Read ``state`` and ``geometry`` from a Parquet table whose state code column is ``key``.

    The geometry may be WKT text or WKB bytes. Map outputs pass it through unchanged.
    """
    boundaries_df = spark.read.parquet(path)
    missing = [name for name in (key, "geometry") if name not in boundaries_df.columns]
    if missing:
        raise MissingInputError(f"The boundaries at {path} lack: {', '.join(missing)}")
    return boundaries_df.select(F.col(key).alias("state"), "geometry")
