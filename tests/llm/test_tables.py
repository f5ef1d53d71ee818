"""Tests for the helpers shared across operators."""

import random
from itertools import accumulate, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stallwise.llm.batches import align_batches_to_groups
from stallwise.llm.components import connected_components
from stallwise.llm.expressions import running_sums
from stallwise.llm.tables import deduplicate_by_id, temporary_tables
from stallwise.operators.relational import create_small_table
from tests.comparing import assert_rows
from tests.llm.corpora import reference_connected_components


def test_temporary_tables_are_deleted_on_exit(spark):
    with temporary_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (2, None), (2, None), (None, "c")]
    docs = create_small_table(spark, rows, "doc_id long, row string")
    assert_rows(deduplicate_by_id(docs), [(1, "a"), (2, None)])


def test_running_sums_handles_arrays_of_any_length(spark):
    arrays = [list(range(length)) for length in (0, 1, 2, 3, 4, 7, 8, 9, 100)]
    df = create_small_table(spark, [(array,) for array in arrays], "numbers array<int>")
    expected = [(list(accumulate(array)),) for array in arrays]
    assert_rows(df.select(running_sums(F.col("numbers"))), expected)


def test_groups_are_not_split_across_batches():
    keys = np.repeat([1, 2, 3, 4], [2, 7, 1, 2])
    batches = [pa.record_batch({"key": part}) for part in np.split(keys, 4)]
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert aligned == [[1, 1], [2] * 7 + [3], [4, 4]]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (999, 500),
    ]
    result = connected_components(
        create_small_table(spark, edges, "a long, b long"), links_per_task=130
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        result, [(node, root) for node, root in expected.items() if node != root]
    )
