"""Tests for sharding against a reference best-fit packing that assigns one group at a time."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from stallwise.llm import queries
from stallwise.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    pack_balanced_shards,
    write_shards,
)
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import documents, prose


def get_shard_loads(allocations) -> list[int]:
    loads = Counter()
    for size, count, shard in allocations:
        loads[shard] += size * count
    return [loads[shard] for shard in range(len(loads))]


def validate_shard_loads(assignment, texts: dict) -> Counter:
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    rows = assignment.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.size == len(text.encode()) + 16
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


@pytest.mark.parametrize("seed", range(5))
def test_histogram_packing_matches_per_item_packing(seed):
    sizes = sorted(random.Random(seed).choices(range(1, 120), k=600), reverse=True)
    loads = []
    for size in sizes:
        candidate_shards = [
            shard for shard, load in enumerate(loads) if load + size <= 100
        ]
        if candidate_shards:
            loads[max(candidate_shards, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    assert (
        get_shard_loads(best_fit_decreasing(list(Counter(sizes).items()), 100)) == loads
    )


def test_balances_trillion_groups_and_isolates_oversized_group():
    histogram = [(10**15, 1), *((size, 10**10) for size in range(200, 100, -1))]
    oversized, *others = get_shard_loads(pack_balanced_shards(histogram, 40))
    assert (
        oversized == 10**15 and len(others) == 39 and max(others) - min(others) < 10_000
    )
    assert get_shard_loads(pack_balanced_shards([(9, 2), (1, 1)], 40)) == [9, 9, 1]


@pytest.mark.parametrize("count", [41, 100, 500, 10**12 + 1])
def test_equal_size_groups_balance_shards_to_within_one_group(count):
    loads = get_shard_loads(pack_balanced_shards([(7, count)], 40))
    assert (len(loads), sum(loads), max(loads) - min(loads)) == (40, 7 * count, 7)


@pytest.mark.parametrize("seed", range(5))
def test_no_single_move_improves_shard_balance(seed):
    sizes = Counter(random.Random(seed).choices([30, 31, 50, 77], k=60 + 40 * seed))
    allocations = pack_balanced_shards(sorted(sizes.items(), reverse=True), 40)
    loads = get_shard_loads(allocations)
    assert (
        Counter(size for size, count, _ in allocations for _ in range(count)) == sizes
    )
    assert len(loads) == 40 and all(
        size >= loads[shard] - min(loads) for size, _, shard in allocations
    )


def test_assigns_equal_size_groups_deterministically(spark):
    texts = {doc_id: f"text {doc_id:03d}" for doc_id in range(100)}
    assignment = assign_shards(documents(spark, texts.items()), shards=40)
    assert Counter(validate_shard_loads(assignment, texts).values()) == {48: 20, 72: 20}
    assert_rows(
        assign_shards(documents(spark, reversed(texts.items())), shards=40), assignment
    )


def test_document_sharding_produces_forty_balanced_shards(spark, supplied_dir):
    docs = queries.read_table(spark, supplied_dir, "documents")
    texts = dict(rows_of(docs.select("doc_id", "text")))
    result = queries.document_sharding(spark, supplied_dir)
    loads = validate_shard_loads(result, texts)
    assert sorted(loads) == list(range(40))
    max_group_size = max(
        n * (len(text.encode()) + 16) for text, n in Counter(texts.values()).items()
    )
    assert max(loads.values()) <= max(max_group_size, 1.02 * min(loads.values()))
    assert_rows(
        result.select("doc_id", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )


def test_edge_case_rows_round_trip_through_fixed_capacity_shards(
    spark, as_if_large, tmp_path
):
    texts = {n: "hot" if n % 3 == 0 else prose(n, n % 40) for n in range(600)}
    texts |= {-1: None, -2: "long " * 100_000}
    docs = documents(spark, [*texts.items(), (1, texts[1]), (None, "no id")])
    assignment = assign_shards(docs, capacity=2000)
    loads = sorted(validate_shard_loads(assignment, texts).values())
    assert loads[-2:] == [200 * 19, 500_016] and loads[-3] <= 2000
    assert len(loads) - 2 <= sum(loads[:-2]) // 2000 + 2

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written.select("doc_id", "text"), texts.items())
    assert_rows(*(df.select("doc_id", "shard", "slot") for df in (written, assignment)))


@pytest.mark.parametrize("count", [0, 90])
def test_shard_files_contain_each_document_once(spark, tmp_path, count):
    texts = {n: prose(n % 70, 20) if n else None for n in range(count)}
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    written = queries.shard_files(spark, str(tmp_path), str(tmp_path / "shards"))
    expected = [
        (doc_id, zlib.crc32((text or "").encode())) for doc_id, text in texts.items()
    ]
    assert_rows(written.select("doc_id", "text_crc32"), expected)
    assert len(list(tmp_path.glob("shards/shard=*"))) == min(count, 40)


def test_handles_empty_input_and_rejects_conflicting_options(spark):
    assert_rows(assign_shards(documents(spark, []), shards=4), [])
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), capacity=10, shards=4)
