"""Table storage with atomic, idempotent writes, so failed jobs leave no partial or duplicate rows.

``mode("overwrite")`` deletes the old table before the new one exists, and plain Parquet has no
merge. Each write therefore goes to a new Parquet folder, followed by a one-line commit file that
lists the folders making up the table::

    sales_fact/
        data/<id>/part-*.parquet
        commits/00000002.<tag>.json

Readers use the latest commit. Writes never delete anything, and a run never removes another run's
files; :meth:`StoredTable.unused_folders` lists what a retention job can delete. A table supports
only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwise.errors import MissingInputError
from stallwise.operators.relational import union_all
from stallwise.operators.sieve import without_keys
from stallwise.session import run_concurrently, new_scratch_dir, get_shuffle_partitions
from stallwise.sources.filesystem import FileSystem, literally

# Maximum active data folders per table. Smaller folders are compacted to stay within the limit.
MAX_FOLDERS = 8

# Folders created by this run, which are the only ones it may delete.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class _Commit:
    number: int
    tag: str
    schema: dict
    key: list[str]
    folders: list[str]
    partition_by: Sequence[str] = ()


class StoredTable:
    """A Parquet table with atomic writes.

    A write may have a ``tag`` that identifies its input, such as a delivery or a micro-batch. An
    append or upsert whose tag is already committed is skipped, which makes retries idempotent.

    Set ``sole_writer`` if this instance is the table's only writer for its whole lifetime, as in
    a stream. It then lists the commits once and tracks later ones in memory.
    """

    def __init__(self, spark: SparkSession, path: str, sole_writer: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        # Cache of the latest commit file per tag. The None key holds the latest overall.
        self._known: dict[str | None, str] | None = None
        if sole_writer:
            self._known = {}
            for name in self._files.glob(f"{literally(self.path)}/commits/*.json"):
                self._remember(name)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit_file() is not None

    def has_applied(self, tag: str) -> bool:
        """Return whether a write with this tag has ever been committed."""
        return self._last_commit_file(_commit_suffix(tag)) is not None

    def commit_count(self) -> int:
        """Return the number of committed writes."""
        latest = self._latest()
        return latest.number if latest else 0

    def latest_tag(self) -> str | None:
        """Return the tag of the latest commit, or None if there are no commits."""
        latest = self._latest()
        return latest.tag if latest else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        latest = self._required()
        return self._rows(latest, latest.folders)

    def latest_rows(self) -> DataFrame:
        """Read only the rows supplied by the latest write."""
        latest = self._required()
        return self._rows(latest, latest.folders[-1:])

    def replace(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        commit = self._commit(self._latest(), tag, df, [], [], partition_by)
        return self._rows(commit, commit.folders)

    def append(self, df: DataFrame, tag: str, partition_by: Sequence[str] = ()) -> None:
        """Append ``df``, at most once per tag."""
        self._add(df, [], tag, partition_by)

    def upsert(self, df: DataFrame, key: Sequence[str], tag: str) -> None:
        """Upsert ``df``, replacing all stored rows with the same non-null key, once per tag.

        Only ``df`` is written, so the cost scales with the change rather than the table. The table
        adopts the schema of ``df``; new columns are null in existing rows.
        """
        self._add(df, list(key), tag, ())

    def folders(self) -> list[str]:
        """List the active Parquet folders, oldest first. :meth:`replace` leaves exactly one."""
        latest = self._latest()
        return [self._data_path(name) for name in (latest.folders if latest else [])]

    def unused_folders(self) -> list[str]:
        """List folders of superseded or failed writes, safe to delete if no job uses the table."""
        all_folders = map(
            self._data_path, self._files.glob(f"{literally(self.path)}/data/*")
        )
        return sorted(set(all_folders) - set(self.folders()))

    def purge(self) -> list[str]:
        """Delete unused folders written by this run and return those left by other runs.

        This invalidates DataFrames read from earlier snapshots.
        """
        _remove_owned_folders(self._files, f"{self.path}/data", spared=self.folders())
        return self.unused_folders()

    def _add(
        self, df: DataFrame, key: list[str], tag: str, partition_by: Sequence[str]
    ) -> None:
        if self.has_applied(tag):
            return
        latest = self._latest()
        folders = latest.folders if latest else []
        if len(folders) > 1 and key != latest.key:
            raise ValueError(f"{self.path} is keyed by {latest.key}, not by {key}")
        if len(folders) >= MAX_FOLDERS:
            folders = self._merge_recent(latest)
        self._commit(latest, tag, df, key, folders, partition_by)

    def _merge_recent(self, commit: _Commit) -> list[str]:
        """Compact the newest folders, including a large one only once newer ones total its size."""
        sizes = [self._files.size(self._data_path(name)) for name in commit.folders]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(sizes) - 2)
        compacted_df = self._rows(commit, commit.folders[start:])
        if commit.partition_by:
            compacted_df = cluster_for_write(compacted_df, commit.partition_by)
        return [*commit.folders[:start], self._write(compacted_df, commit.partition_by)]

    def _rows(self, commit: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)

        def read_folders(*names: str) -> DataFrame:
            paths = [literally(self._data_path(name)) for name in names]
            return self.spark.read.schema(schema).parquet(*paths)

        def read_distinct_keys(names: list[str]) -> DataFrame:
            # Spark only splits a skewed key if both sides of the join are shuffled for that join.
            # The coalesce prevents it from reusing the shuffle from distinct().
            keys_df = read_folders(*names).select(*commit.key).distinct()
            return keys_df.coalesce(get_shuffle_partitions(self.spark))

        if commit.partition_by:
            # Partition discovery only works on one root folder at a time.
            return union_all(map(read_folders, folders)).to(schema.toNullable())
        if not commit.key:
            return read_folders(*folders).to(schema.toNullable())
        retained_dfs = [
            without_keys(read_folders(name), read_distinct_keys(folders[i + 1 :]))
            for i, name in enumerate(folders[:-1])
        ]
        return union_all([read_folders(folders[-1]), *retained_dfs])

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        name = uuid.uuid4().hex
        _own_folders.add(self._data_path(name))
        write_parquet(df, self._data_path(name), partition_by)
        return name

    def _commit(
        self,
        latest: _Commit | None,
        tag: str,
        df: DataFrame,
        key: list[str],
        retained_folders: list[str],
        partition_by: Sequence[str],
    ) -> _Commit:
        """Write ``df`` to a new folder and commit it together with ``retained_folders``."""
        number = latest.number + 1 if latest else 1
        folders = [*retained_folders, self._write(df, partition_by)]
        commit = _Commit(number, tag, df.schema.jsonValue(), key, folders, partition_by)
        name = f"{number:08d}.{_commit_suffix(tag)}"
        self._files.publish_text(
            f"{self.path}/commits/{name}", json.dumps(asdict(commit))
        )
        self._remember(name)
        return commit

    def _latest(self) -> _Commit | None:
        name = self._last_commit_file()
        if name is None:
            return None
        return _Commit(
            **json.loads(self._files.read_text(f"{self.path}/commits/{name}"))
        )

    def _required(self) -> _Commit:
        latest = self._latest()
        if latest is None:
            raise MissingInputError(f"No table has been stored at {self.path}")
        return latest

    def _data_path(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _last_commit_file(self, suffix: str | None = None) -> str | None:
        if self._known is not None:
            return self._known.get(suffix)
        pattern = f"{'?' * 8}.{suffix or '*.json'}"
        return self._files.last_match(f"{literally(self.path)}/commits/{pattern}")

    def _remember(self, name: str) -> None:
        if self._known is not None:
            self._known[None] = self._known[name.partition(".")[2]] = name


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet folder, using Zstandard unless the session configures a codec.

    Spark's default codec only compresses repeated sequences, so it does not shrink random IDs.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    df.write.partitionBy(*partition_by).parquet(folder, compression=codec)


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance for fewer files per partition and sort by the first column for compression."""
    rebalanced_df = df.hint("rebalance", *partition_by)
    return rebalanced_df.sortWithinPartitions(*partition_by, df.columns[0])


def _commit_suffix(tag: str) -> str:
    return f"{quote(tag, safe='') or 'untagged'}.json"


def _remove_owned_folders(
    files: FileSystem, root: str, spared: Sequence[str] = ()
) -> None:
    for folder in _own_folders.difference(spared):
        if folder.startswith(f"{root}/"):
            files.remove_folder(folder)
            _own_folders.discard(folder)


class Warehouse:
    """A folder of stored tables. Defaults to a new scratch folder under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_dir(spark)).rstrip("/")

    def section(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at the named subfolder."""
        return Warehouse(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        return self.table(name).replace(df, partition_by=partition_by)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the stored rows of each."""
        return run_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )

    def remove_own_folders(self) -> None:
        """Delete all data folders this run wrote here, for example to clean up scratch tables."""
        _remove_owned_folders(FileSystem(self.spark, self.folder), self.folder)
