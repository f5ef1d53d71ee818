"""Tests that StoredTable writes are atomic and idempotent."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallwise import StoredTable
from stallwise.errors import MissingInputError
from stallwise.operators.relational import create_small_table
from stallwise.sources.filesystem import FileSystem
from stallwise.sources.store import MAX_FOLDERS
from tests.comparing import assert_rows
from tests.traffic import PADDING_BYTES, incompressible_padding, measure_shuffle_bytes


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "stock [new]"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_table(
        spark, pairs, "key string, amount int"
    ).coalesce(1)


def test_missing_table_has_no_metadata_and_raises_on_read(table):
    assert (table.exists(), table.latest_tag(), table.folders()) == (False, None, [])
    with pytest.raises(MissingInputError, match="stock"):
        table.read()


def test_replace_preserves_previous_snapshot_for_existing_readers(table, rows):
    snapshot_df = table.replace(rows(("a", 1)))
    (old_folder,) = table.folders()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") + 1), tag="second")
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])
    assert (table.latest_tag(), table.unused_folders()) == ("second", [old_folder])
    assert Path(old_folder).is_dir()


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(table.read(), [("a", 1)])


def test_partitioned_table_preserves_schema_even_when_empty(table, rows):
    assert_rows(
        table.replace(rows(("007", 1), (None, 2)), partition_by=["key"]),
        [("007", 1), (None, 2)],
    )
    assert table.replace(rows(), partition_by=["key"]).dtypes == rows().dtypes
    assert_rows(table.read(), [])


def test_append_is_idempotent_per_tag(table, rows):
    for tag in ("2019/06 *", "2019/06 b", "2019/06 *"):
        table.append(rows(("a", 1)), tag)
    assert_rows(table.read(), [("a", 1), ("a", 1)])


def test_upsert_replaces_all_matching_rows_and_ignores_replays(table, rows):
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3)), ["key"], "first")
    table.upsert(rows(("a", 4), ("c", 5), ("c", 5)), ["key"], "second")
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3)), ["key"], "first")
    assert_rows(table.read(), [("a", 4), ("b", 3), ("c", 5), ("c", 5)])
    with pytest.raises(ValueError, match="keyed by"):
        table.append(rows(("d", 6)), "third")


def test_upserts_are_compacted_without_rewriting_large_base_folder(table, rows):
    rng = random.Random(4)
    expected = {f"k{i}": rng.randrange(10**9) for i in range(20_000)}
    table.replace(rows(*expected.items()))
    (base_folder,) = table.folders()
    for batch_id in range(2 * MAX_FOLDERS):
        updates = {f"k{rng.randrange(-5, 20)}": batch_id for _ in range(4)}
        table.upsert(rows(*updates.items()), ["key"], f"batch-{batch_id}")
        expected |= updates
        assert len(table.folders()) <= MAX_FOLDERS
    assert table.folders()[0] == base_folder
    assert_rows(table.read(), expected.items())


def test_sole_writer_caches_commit_listing_and_limits_folder_count(spark, table, rows):
    table.append(rows(("a", 0)), "batch-0")
    writer = StoredTable(spark, table.path, sole_writer=True)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(FileSystem, "_matches")
        for batch_id in [*range(MAX_FOLDERS + 2), 3]:
            writer.append(rows(("a", batch_id)), f"batch-{batch_id}")
    assert (
        table.commit_count() == MAX_FOLDERS + 2 and len(table.folders()) <= MAX_FOLDERS
    )
    assert_rows(table.read(), [("a", batch_id) for batch_id in range(MAX_FOLDERS + 2)])


def test_compaction_preserves_partitioning_of_appended_data(table, rows):
    for batch_id in range(MAX_FOLDERS + 1):
        table.append(
            rows(("a", batch_id), ("007", batch_id)), f"batch-{batch_id}", ["key"]
        )
    assert all((Path(folder) / "key=007").is_dir() for folder in table.folders())
    assert table.read().count() == 2 * (MAX_FOLDERS + 1)
    assert_rows(table.latest_rows(), [("a", MAX_FOLDERS), ("007", MAX_FOLDERS)])


def test_random_text_is_compressed_unless_session_overrides_codec(
    spark, table, configure
):
    def measure_size_ratio() -> float:
        table.replace(
            spark.range(0, 500, 1, 1).select(incompressible_padding("id").alias("text"))
        )
        return FileSystem(spark, table.path).size(*table.folders()) / (
            500 * PADDING_BYTES
        )

    assert measure_size_ratio() < 0.7
    configure({"spark.sql.parquet.compression.codec": "uncompressed"})
    assert measure_size_ratio() > 1


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, table, as_if_large):
    base_df = spark.range(3_000).withColumn("text", incompressible_padding("id"))
    expected_df = base_df.withColumn("added", F.when(F.col("id") % 100 == 0, "new"))
    table.replace(base_df)
    table.upsert(expected_df.dropna(), ["id"], "second")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows(table.read(), expected_df)
    )
    assert 0 < shuffle_bytes < 0.2 * 3_000 * PADDING_BYTES
