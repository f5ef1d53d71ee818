"""File system utilities for any storage Spark is configured for: local, HDFS or object store."""

import re
import sys

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stallwise.errors import MissingInputError

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPARK_INTERNAL_DIRS = ("_temporary", "_spark_metadata")


def literally(path: str) -> str:
    """Escape glob characters in a path, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to an Arrow file system and path.

    Python workers need this because they cannot access Hadoop's classes.
    """
    scheme, host, subpath = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    storage, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return storage, root.rstrip("/") + subpath


def tasks_can_open(path: str) -> bool:
    """Return whether Arrow can access a path found by Hadoop. Some storage is Hadoop-only."""
    try:
        storage, arrow_path = resolve_arrow_path(path)
        return storage.get_file_info(arrow_path).type != arrow_fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def get_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file of a scan, without moving the list out of the JVM."""
    spark = scan.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    urls = array_seq.unsafeWrapArray(scan._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, encoder).toDF(), spark
    ).toDF("url")


class FileSystem:
    """Wrapper for a path's Hadoop file system. For listings and marker files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(self._conf)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names of matching files and folders."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def resolve(self, pattern: str) -> list[str]:
        """Return matching full paths, glob-escaped for Spark readers. Raise if none match."""
        return [literally(path) for path in self.locate(pattern)]

    def locate(self, pattern: str) -> list[str]:
        """Return matching full paths, unescaped. Raise if none match."""
        paths = [status.getPath().toString() for status in self._matches(pattern)]
        if not paths:
            raise MissingInputError(f"There is no file or folder at {pattern}")
        return paths

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def name_regex(self, name_pattern: str) -> str:
        """Convert a glob pattern to a regular expression that matches whole names."""
        compiled = getattr(self._jvm, "org.apache.hadoop.fs.GlobPattern").compile(
            name_pattern
        )
        return rf"(?s)\A(?:{compiled.pattern()})\z"

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._fs.getFileStatus(self._path(path)).isFile()

    def behind_mounts(self, path: str) -> str:
        """Resolve a path through any mount table to its full path in the underlying storage."""
        return self._fs.resolvePath(self._path(path)).toString()

    def parquet_columns(self, path: str) -> list[str]:
        """Read the column names from a Parquet file's footer without launching a Spark job."""
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_cls.open(input_file_cls.fromPath(self._path(path), self._conf))
        try:
            schema = reader.getFileMetaData().getSchema()
            return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path(f"{path}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")

    def remove_folder(self, path: str) -> None:
        """Recursively delete a folder. Use only on folders the caller created in this run."""
        self._fs.delete(self._path(path), True)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
