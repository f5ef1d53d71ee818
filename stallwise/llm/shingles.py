"""Word shingle sets for documents, ordered by ascending frequency across the corpus.

A shingle is identified by a 56-bit hash. Its *token* stores its frequency class in the bits above
the hash, so sorting tokens puts the rarest first. Shingles are packed into arrays rather than one
per row to reduce the size of the main shuffle. Its partitions are sized by bytes and sorted by
``route`` (the bucket id), so a task counts one bucket at a time while Spark can spill the rest.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.batches import (
    HASH_MULTIPLIER,
    iter_groups,
    mix_hashes,
    split_words,
    slice_texts_by_bytes,
    hash_words,
)
from stallwise.llm.tables import Store
from stallwise.session import get_shuffle_partitions

_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 3
_SLICE_BYTES = 2**21
_SHINGLE_BYTES = 8
_PARTITION_BYTES = 2**30
_SHINGLES_PER_BUCKET = 1_000_000
# A shingle is hot if it could fill this fraction of a bucket. The number broadcast is capped.
_HOT_SHARE = 1 / 16
_MAX_HOT_SHINGLES = 2**20

# A sketch stores one parity bit for each of 1,024 token classes in these 64-bit fields.
SKETCH_FIELDS = [f"bits_{i}" for i in range(16)]

_SKETCH_SCHEMA = ", ".join(f"{name} long" for name in SKETCH_FIELDS)
_PACKED_ROW_SCHEMA = (
    "route int, doc_ids array<long>, counts array<int>, values array<long>"
)
_PROFILE_SCHEMA = (
    "doc_id long, size long, fingerprint binary, shingle long, repeats long"
)


def profile_shingles(
    docs: DataFrame, width: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Profile all texts in a single pass and return two small DataFrames.

    The first has the ``size`` and ``fingerprint`` of each document's shingle set. The second has
    the count (``repeats``) of each ``shingle`` found in multiple documents of the same input slice.
    """

    def profile_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _iter_shingle_sets(batches, width):
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            doc_stats = {
                "doc_id": ids,
                "size": [len(s) for s in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets
                ],
            }
            repeated = {"shingle": shingles[counts > 1], "repeats": counts[counts > 1]}
            tables = [pa.table(doc_stats), pa.table(repeated)]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    profile = store(docs.mapInArrow(profile_slices, _PROFILE_SCHEMA))
    return (
        profile.filter("doc_id is not null").select("doc_id", "size", "fingerprint"),
        profile.filter("doc_id is null")
        .groupBy("shingle")
        .agg(F.sum("repeats").alias("repeats")),
    )


def find_shared_tokens(
    docs: DataFrame,
    width: int,
    total_shingles: int,
    repeated_shingles: DataFrame,
    store: Store,
) -> DataFrame:
    """Count all shingles and return tokens for those that occur in multiple documents.

    Each ``doc_id`` with shared shingles gets its sorted ``tokens`` and their ``sketch``. Shingles
    are bucketed by hash for counting. Hot shingles are bucketed by document instead and use the
    count from :func:`profile_shingles`, which undercounts by at most one per slice.
    """
    spark = docs.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark),
        total_shingles * _SHINGLE_BYTES // _PARTITION_BYTES,
    )
    num_buckets = num_partitions * max(
        1, round(total_shingles / num_partitions / _SHINGLES_PER_BUCKET)
    )
    hot_shingles = (
        repeated_shingles.filter(
            F.col("repeats") >= _HOT_SHARE * total_shingles / num_buckets
        )
        .orderBy(F.desc("repeats"), "shingle")
        .limit(min(_MAX_HOT_SHINGLES, math.ceil(num_buckets / _HOT_SHARE)))
    )
    hot_broadcast = spark.sparkContext.broadcast(hot_shingles.toArrow())

    def get_doc_buckets(doc_ids: np.ndarray) -> np.ndarray:
        return mix_hashes(doc_ids.view(np.uint64)) % num_buckets

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingle_sets in _iter_shingle_sets(batches, width):
            doc_ids = np.repeat(ids, [len(s) for s in shingle_sets])
            shingles = np.concatenate(shingle_sets)
            is_hot = np.isin(shingles, hot_broadcast.value["shingle"].to_numpy())
            routes = shingles % num_buckets
            routes[is_hot] = get_doc_buckets(doc_ids[is_hot])
            yield _pack_by_route(routes, doc_ids, shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed_batches in iter_groups(batches, "route"):
            doc_ids, tokens = _count_bucket(
                *_unpack_rows(packed_batches), hot_broadcast.value
            )
            yield _pack_by_route(get_doc_buckets(doc_ids), doc_ids, tokens)

    def group_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed_batches in iter_groups(batches, "route"):
            yield _group_tokens_by_document(*_unpack_rows(packed_batches))

    def shuffle_by_route(packed_df: DataFrame) -> DataFrame:
        partitioned = packed_df.repartitionById(
            num_partitions, F.col("route") % num_partitions
        )
        return partitioned.sortWithinPartitions("route")

    # Materialise the tokens to free the shingle shuffle files before the next shuffle starts.
    shuffled_shingles = shuffle_by_route(
        docs.mapInArrow(bucket_shingles, _PACKED_ROW_SCHEMA)
    )
    shuffled_tokens = shuffle_by_route(
        store(shuffled_shingles.mapInArrow(count_shingles, _PACKED_ROW_SCHEMA))
    )
    return shuffled_tokens.mapInArrow(
        group_tokens,
        f"doc_id long, tokens array<long>, sketch struct<{_SKETCH_SCHEMA}>",
    )


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch["doc_id"][rows].to_numpy(), _compute_shingle_sets(
                batch["text"][rows], width
            )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. Fewer than ``width`` words form one shingle."""
    vocabulary, word_ids, counts = split_words(pc.ascii_lower(texts))
    hashes = hash_words(vocabulary)[word_ids]
    ends = np.cumsum(counts)
    words_left = np.repeat(ends, counts) - np.arange(len(word_ids))

    shingles = hashes
    for offset in range(1, width):
        shingles = shingles * HASH_MULTIPLIER + np.roll(hashes, -offset) * (
            words_left > offset
        )
    shingles = (mix_hashes(shingles) >> (64 - _HASH_BITS)).view(np.int64)

    starts = ends - counts
    stops = starts + np.maximum(counts - width + 1, counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [
        doc_shingles[_is_run_start(doc_shingles)] for doc_shingles in sorted_shingles
    ]


def _is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start


def _to_list_array(values: np.ndarray, is_start: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_start), len(values)), values
    )


def _pack_by_route(
    routes: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack values into one row per route, with run-length encoded document ids."""
    # Downcast because NumPy sorts narrow integers in linear time.
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    routes = routes[order]
    doc_ids = doc_ids[order]
    values = values[order]
    is_new_route = _is_run_start(routes)
    is_new_doc = is_new_route | _is_run_start(doc_ids)
    counts = np.diff(np.flatnonzero(is_new_doc), append=len(doc_ids)).astype(np.int32)
    return pa.record_batch(
        {
            "route": routes[is_new_route].astype(np.int32),
            "doc_ids": _to_list_array(doc_ids[is_new_doc], is_new_route[is_new_doc]),
            "counts": _to_list_array(counts, is_new_route[is_new_doc]),
            "values": _to_list_array(values, is_new_route),
        }
    )


def _unpack_rows(packed_batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten packed rows into parallel arrays of document ids and values."""
    table = pa.Table.from_batches(packed_batches).select(
        ["doc_ids", "counts", "values"]
    )
    ids, counts, values = (
        pc.list_flatten(column).to_numpy() for column in table.columns
    )
    return np.repeat(ids, counts), values


def _count_bucket(
    doc_ids: np.ndarray, shingles: np.ndarray, hot: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ids and tokens of shingles that occur more than once."""
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    hot_counts = hot["repeats"].take(pc.index_in(distinct, hot["shingle"]))
    frequencies = pc.coalesce(hot_counts, counts).to_numpy()[inverse]
    is_shared = frequencies > 1
    freq_classes = (np.log2(frequencies[is_shared]) * _CLASSES_PER_DOUBLING).astype(
        np.int64
    )
    return doc_ids[is_shared], freq_classes << _HASH_BITS | shingles[is_shared]


def _group_tokens_by_document(
    doc_ids: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((tokens, doc_ids))
    doc_ids, tokens = doc_ids[order], tokens[order]
    is_new_doc = _is_run_start(doc_ids)
    sketches = np.zeros((len(SKETCH_FIELDS), is_new_doc.sum()), np.int64)
    sketch_indices = (tokens >> 6) % len(SKETCH_FIELDS), np.cumsum(is_new_doc) - 1
    np.bitwise_xor.at(sketches, sketch_indices, 1 << (tokens & 63))
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_new_doc],
            "tokens": _to_list_array(tokens, is_new_doc),
            "sketch": pa.StructArray.from_arrays(list(sketches), SKETCH_FIELDS),
        }
    )
