"""Read and write CSV exports: UTF-8, with a header row and double quotes escaped by doubling."""

import csv
import warnings
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stallwise.errors import MalformedRecordError, InputError, MissingInputError
from stallwise.functions.parsing import quoted
from stallwise.operators.conversion import parse_columns
from stallwise.operators.ranking import running_total
from stallwise.operators.relational import project, create_small_table, union_all
from stallwise.schemas import EXPORT_SCHEMAS
from stallwise.session import checkpoint_dataframe, run_concurrently
from stallwise.sources.csv_lines import assemble_records, file_order, inspect_files
from stallwise.sources.files import decode_path
from stallwise.sources.filesystem import FileSystem, literally

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
# Gzip files are not splittable, so cap their size.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}

# Holds the parse error of a malformed record. Null for valid records.
ERROR_COLUMN = "_fault"
_ERROR_TYPE = "struct<file_name string, verdict string, raw_text string>"
# Column names that the reader adds or uses internally.
_RESERVED_COLUMNS = (ERROR_COLUMN, "_place", "_metadata")


def write_csv_table(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a table to a new CSV folder. Its text round-trips through :func:`read_csv_table`."""
    options = CSV_DIALECT | (_COMPRESSION_OPTIONS if compressed else {})
    df.write.options(**options, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    strict: bool = False,
    row_number: str | None = None,
) -> DataFrame:
    """Read a CSV file, folder or glob. Empty strings become null; other values are preserved.

    The columns in ``schema`` are parsed, and any others follow as strings. If ``strict``,
    unparseable values and malformed records raise errors. See :func:`read_csv_records` for details.
    """
    records = read_csv_records(spark, path, schema or (), row_number)
    return parse_columns(validate_records(records, strict), schema or {}, strict)


def read_csv_records(
    spark: SparkSession,
    path: str,
    required: Collection[str] = (),
    row_number: str | None = None,
) -> DataFrame:
    """Read all records as strings, plus ``ERROR_COLUMN``. Large files are split across tasks.

    Each file is read using its own header. The ``required`` columns must be in every file and come
    first; any other column is null for files that lack it. Unnamed columns become ``_c<position>``
    (zero-based). Columns named ``_fault``, ``_place`` or ``_metadata`` get their position appended.

    The error struct holds the ``file_name``, the ``raw_text`` and a ``verdict``: the first match
    among ``unclosed_quote``, ``too_few_fields``, ``too_many_fields`` and ``not_utf8``. A malformed
    record populates as many columns as it has fields for. Lines that are not valid UTF-8 are
    decoded as Latin-1, so no bytes are lost.

    ``row_number`` adds or replaces a column of that name, which numbers the records from 1,
    ordered by file name and then by line.
    """
    scans = _read_records_by_layout(
        spark, FileSystem(spark, path).resolve(path), required
    )
    if not scans:
        raise MissingInputError(f"There is no CSV file with a header at {path}")

    records = union_all(scans, allow_missing=True)
    if row_number:
        # Nest the source columns in a struct so they cannot collide with the numbering columns.
        nested_df = records.drop(row_number).select(
            "_place", F.struct("*").alias("record")
        )
        numbered_df = running_total(nested_df, F.lit(1), ["_place"])
        records = numbered_df.select(
            "record.*", F.col("running_total").alias(row_number)
        )
    extra_columns = [
        name for name in records.columns if name not in (*required, "_place")
    ]
    return project(records, [*required, *extra_columns])


def read_csv_files(
    spark: SparkSession, files: Sequence[str], required: Collection[str] = ()
) -> DataFrame:
    """Read an explicit file list like :func:`read_csv_records`. Any or all files may be empty."""
    scans = (
        _read_records_by_layout(spark, list(map(literally, files)), required)
        if files
        else []
    )
    fields = [
        *(f"{quoted(name)} string" for name in required),
        f"{ERROR_COLUMN} {_ERROR_TYPE}",
    ]
    return union_all(
        [create_small_table(spark, [], ", ".join(fields)), *scans], True
    ).drop("_place")


def broken_records(records: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``verdict`` and ``raw_text`` of each malformed record."""
    return records.filter(F.isnotnull(ERROR_COLUMN)).select(f"{ERROR_COLUMN}.*")


def validate_records(records: DataFrame, strict: bool) -> DataFrame:
    """Drop the error column. Malformed records raise if ``strict``, else are kept with a warning."""
    errors_df = broken_records(records).select("file_name", "verdict")
    if not errors_df.isEmpty():
        count, (file, reason) = errors_df.agg(
            F.count("*"), F.min(F.struct("*"))
        ).first()
        message = f"{count} broken CSV record(s), such as one with {reason} in {file}"
        if strict:
            raise MalformedRecordError(message)
        warnings.warn(message, stacklevel=2)
    return records.drop(ERROR_COLUMN)


def _read_records_by_layout(
    spark: SparkSession, roots: list[str], required: Collection[str]
) -> list[DataFrame]:
    """Return one DataFrame per group of files with the same header, line ending and parser."""
    layout_columns = ["header", "line_end", "is_plain"]
    # Only file names are collected, and Spark's own listing already holds those on the driver.
    file_names = F.sort_array(F.collect_list("file")).alias("files")
    layouts = (
        inspect_files(spark, roots).groupBy(layout_columns).agg(file_names).collect()
    )

    scans = []
    for header, line_end, is_plain, files in sorted(
        layouts, key=lambda layout: layout.files
    ):
        columns = _parse_header(header, unquote(files[0]), required)
        paths = (
            roots if len(layouts) == 1 else [literally(unquote(file)) for file in files]
        )
        if is_plain:
            scans.append(_read_plain_records(spark, paths, columns))
        else:
            assembled_df = assemble_records(spark, paths, line_end, len(columns))
            scans.append(
                checkpoint_dataframe(_flag_malformed_records(assembled_df, columns))
            )
    return scans


def _parse_header(header: str, file: str, required: Collection[str]) -> list[str]:
    columns = [
        f"{name}{i}" if name.lower() in _RESERVED_COLUMNS else name or f"_c{i}"
        for i, name in enumerate(next(csv.reader([header])))
    ]
    if not columns or len({name.lower() for name in columns}) < len(columns):
        raise InputError(
            f"The first line of {file} is not a header of distinct column names"
        )
    if missing := [name for name in required if name not in columns]:
        raise MissingInputError(f"{file} lacks the column(s) {', '.join(missing)}")
    return columns


def _read_plain_records(
    spark: SparkSession, paths: list[str], columns: list[str]
) -> DataFrame:
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    scan = spark.read.options(**CSV_DIALECT).csv(paths, string_schema)
    null_error = F.lit(None).cast(_ERROR_TYPE)
    return scan.withColumns(
        {"_place": F.struct(file_order()), ERROR_COLUMN: null_error}
    )


def _flag_malformed_records(assembled_df: DataFrame, columns: list[str]) -> DataFrame:
    reason = (
        F.when(F.col("is_unclosed"), "unclosed_quote")
        .when(F.size("fields") < len(columns), "too_few_fields")
        .when(F.size("fields") > len(columns), "too_many_fields")
        .when(~F.col("is_utf8"), "not_utf8")
    )
    error = F.struct(decode_path("file"), reason, "raw_text").cast(_ERROR_TYPE)
    return assembled_df.select(
        *(
            F.nullif(F.get("fields", i), F.lit("")).alias(name)
            for i, name in enumerate(columns)
        ),
        F.struct("file", "split", "place").alias("_place"),
        F.when(reason.isNotNull(), error).alias(ERROR_COLUMN),
    )


@dataclass(frozen=True)
class CsvExports:
    """A folder containing the nine exports, each a ``<table>.csv`` file or a ``<table>`` folder.

    Attributes:
        folder: Root folder of the exports.
        file_names: File name or glob overrides, keyed by table name.
        number_orders: Derive ``file_row`` from the files, for order exports that lack it.
    """

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    number_orders: bool = False

    def path(self, table: str) -> str:
        """Return the glob pattern for a table's export."""
        name = self.file_names.get(table, f"{table}{{,.csv,.csv.gz,.csv.bz2}}")
        return f"{literally(self.folder.rstrip('/'))}/{name}"

    def read(
        self, spark: SparkSession, tables: Collection[str] = EXPORT_SCHEMAS
    ) -> dict[str, DataFrame]:
        """Read exports as strings. A missing file or column fails here, before any write."""
        return run_concurrently(
            spark,
            lambda name: validate_records(self.records(spark, name), False),
            tables,
        )

    def records(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one export with :func:`read_csv_records`."""
        row_number = (
            "file_row" if self.number_orders and table == "market_orders" else None
        )
        required = [name for name in EXPORT_SCHEMAS[table] if name != row_number]
        return read_csv_records(spark, self.path(table), required, row_number)
