"""Term-at-a-time BM25 search using integer arithmetic.

The index is split into *segments* of a few thousand documents, which bounds the length of posting
lists even for common terms. Within each segment, query evaluation follows Moffat and Zobel,
"Self-Indexing Inverted Files for Fast Text Retrieval" (1996). Terms are processed rarest first, and
every matching document gets an accumulator. Once the remaining terms combined cannot raise a new
document to the k-th best partial score, no more accumulators are created. The long posting lists of
common terms are then probed only for the remaining candidates, whose scores stay exact.
"""

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.batches import (
    find_key_runs,
    split_words,
    get_text_buffers,
    slice_texts_by_bytes,
)
from stallwise.llm.expressions import sanitised_text
from stallwise.llm.tables import Store, deduplicate_by_id, stored, temporary_tables
from stallwise.operators.ranking import top_rows_per_group

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# UTF-8 byte translation: lower-case A-Z, and map bytes that cannot be part of a term to a space.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SEGMENT_BYTES = 2**23
# Queries are run against a segment in blocks of about this many query terms.
_TERMS_PER_BLOCK = 2**16

# Sentinel term for a segment's document ids and lengths. No text can contain the empty term.
_DOCUMENT_LIST_TERM = ""
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])
_POSTING_DTYPE = np.dtype([("document", "<u4"), ("count", "<u4")])
_INDEX_SCHEMA = (
    "segment long, term string, documents long, occurrences long, postings binary"
)


class Bm25Params(NamedTuple):
    """BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75


class _Postings(NamedTuple):
    """A term's postings in one segment: documents in ascending order and unweighted scores."""

    documents: np.ndarray
    impacts: np.ndarray
    best_impact: int


def build_index(docs: DataFrame, store: Store = stored) -> DataFrame:
    """Build and materialise an inverted index with one row per ``segment`` and ``term``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Texts
    are never truncated; those that are null or have no terms do not count as documents.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input produces an empty index. Indexing requires no shuffle.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return store(
        docs.withColumn("text", sanitised_text()).mapInArrow(
            _invert_batches, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, params: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per ``item_id``.

    A term found in ``df`` of ``N`` documents has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``,
    multiplied by its count in the query's ``text``. A document with term frequency ``tf`` scores
    that weight times ``tf / (tf + k1 (1 - b + b length / mean length))``, with the ratio expressed
    in millionths and rounded down.

    Ties are broken by ascending ``doc_id``. Documents that score 0 are omitted, so a query that
    is null or has no indexed term returns no rows. There is no limit on query length or count.
    Queries with a null id are dropped, the rest are deduplicated by id, and other columns are
    ignored.
    """
    if k < 1 or params.k1_tenths < 0 or not 0 <= params.b_percent <= 100:
        raise ValueError("k must be positive, k1 at least 0 and b a percentage")
    segments = index.filter(F.col("term") == _DOCUMENT_LIST_TERM)
    num_docs, num_tokens = segments.agg(
        F.sum("documents"), F.sum("occurrences")
    ).first()

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_segment(tile, num_docs, num_tokens, k, params)

    with temporary_tables(index.sparkSession) as store:
        query_terms = store(
            _weight_query_terms(
                store(_count_query_terms(queries)), index, num_docs or 0
            )
        )
        segment_hits = (
            index.select("segment", "term", "postings")
            .join(query_terms, "term")
            .groupBy("segment", "block")
            .applyInArrow(search_tile, "item_id long, doc_id long, score long")
        )
        top_hits = top_rows_per_group(segment_hits, "item_id", "score", "doc_id", k)
        return stored(
            top_hits.select(
                "item_id", F.col("rank_no").alias("rank"), "doc_id", "score"
            )
        )


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"], _SEGMENT_BYTES):
            offsets, data = get_text_buffers(pa.concat_arrays([batch["text"][rows]]))
            buffers = map(
                pa.py_buffer,
                (offsets, data.tobytes().translate(_BYTE_NORMALISATION_TABLE)),
            )
            normalised = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
            terms, occurrences, lengths = split_words(normalised)
            if len(terms):
                ids = batch["doc_id"][rows].to_numpy()
                yield _build_segment(
                    ids[lengths > 0], lengths[lengths > 0], terms, occurrences
                )


def _build_segment(
    ids: np.ndarray, lengths: np.ndarray, terms: pa.Array, occurrences: np.ndarray
) -> pa.RecordBatch:
    """Build the index rows for one segment, using its first document id as the segment id."""
    doc_indices = np.repeat(np.arange(len(ids)), lengths)
    pairs, counts = np.unique(
        occurrences.astype(np.int64) * len(ids) + doc_indices, return_counts=True
    )
    doc_freqs = np.bincount(pairs // len(ids))

    doc_list = np.rec.fromarrays([ids, lengths], _DOCUMENT_DTYPE).tobytes()
    postings = np.rec.fromarrays([pairs % len(ids), counts], _POSTING_DTYPE).tobytes()
    offsets = np.cumsum(
        np.append([0, len(doc_list)], doc_freqs * _POSTING_DTYPE.itemsize)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(doc_list + postings)]
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, ids[0]),
            "term": pa.concat_arrays(
                [pa.array([_DOCUMENT_LIST_TERM]), terms.cast(pa.string())]
            ),
            "documents": np.append(len(ids), doc_freqs),
            "occurrences": np.append(len(occurrences), np.bincount(occurrences)),
            "postings": pa.Array.from_buffers(
                pa.large_binary(), len(terms) + 1, buffers
            ),
        }
    )


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``term`` in each query."""
    queries = deduplicate_by_id(
        queries.select(F.col("item_id").cast("long"), "text"), "item_id"
    )
    lowercased = F.translate(
        sanitised_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)).alias(
        "term"
    )
    return queries.select("item_id", term).groupBy("item_id", "term").count()


def _weight_query_terms(
    terms: DataFrame, index: DataFrame, documents: int
) -> DataFrame:
    """Return document frequency (``holders``) and query weights (``uses``) per block and term."""
    num_blocks = max(1, math.ceil(terms.count() / _TERMS_PER_BLOCK))
    doc_freqs = (
        index.join(terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("documents").alias("holders"))
    )
    idf = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("holders") + 1)))
    query_weight = F.struct("item_id", (idf * F.col("count")).alias("weight"))
    weighted_terms = (
        terms.join(doc_freqs.filter(idf > 0), "term")
        .groupBy(
            F.pmod(F.xxhash64("item_id"), num_blocks).alias("block"), "term", "holders"
        )
        .agg(F.collect_list(query_weight).alias("uses"))
    )
    all_blocks = terms.sparkSession.range(num_blocks).toDF("block")
    return weighted_terms.unionByName(
        all_blocks.withColumn("term", F.lit(_DOCUMENT_LIST_TERM)), True
    )


def _search_segment(
    tile: pa.Table, documents: int, occurrences: int, k: int, params: Bm25Params
) -> pa.Table:
    """Return the top ``k`` documents in one segment for each query in one block."""
    # The document list has null ``holders``, so it sorts first, followed by terms, rarest first.
    tile = tile.sort_by("holders", null_placement="at_start")
    doc_list, *posting_buffers = tile["postings"].to_pylist()
    doc_list = np.frombuffer(doc_list, _DOCUMENT_DTYPE)
    # Use Python integers to avoid overflow on large corpora.
    relative_lengths = (
        doc_list["length"].astype(object) * params.b_percent * documents // occurrences
    )
    length_norms = params.k1_tenths * (
        100 - params.b_percent + relative_lengths.astype(np.int64)
    )
    postings = [
        _with_impacts(np.frombuffer(buffer, _POSTING_DTYPE), length_norms)
        for buffer in posting_buffers
    ]

    query_weights = tile["uses"][1:].combine_chunks()
    item_ids, weights = (
        field.to_numpy() for field in query_weights.flatten().flatten()
    )
    terms = query_weights.value_parent_indices().to_numpy()
    item_order = np.argsort(item_ids, kind="stable")
    hits = [np.empty((3, 0), np.int64)]
    for query_rows in (
        item_order[rows] for rows in find_key_runs(item_ids[item_order])
    ):
        query = [postings[term] for term in terms[query_rows]]
        candidates, scores = _accumulate_scores(
            query, weights[query_rows].tolist(), len(doc_list), k
        )
        ids = doc_list["doc_id"][candidates]
        top_k = np.lexsort((ids, -scores))[:k]
        hits.append(
            [np.full(len(top_k), item_ids[query_rows[0]]), ids[top_k], scores[top_k]]
        )
    return pa.table(list(np.hstack(hits)), ["item_id", "doc_id", "score"])


def _with_impacts(postings: np.ndarray, length_norms: np.ndarray) -> _Postings:
    documents, term_freqs = (
        postings[name].astype(np.int64) for name in _POSTING_DTYPE.names
    )
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[documents])
    return _Postings(documents, impacts, int(impacts.max()))


def _accumulate_scores(
    query: Sequence[_Postings], weights: Sequence[int], documents: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a superset of the top ``k`` documents, including all ties, with exact scores."""
    upper_bounds = [weight * term.best_impact for term, weight in zip(query, weights)]
    max_remaining = np.cumsum(upper_bounds[::-1])[::-1]
    scores = np.zeros(documents, np.int64)
    candidates = np.empty(0, np.int64)
    i = 0
    while i < len(query) and max_remaining[i] >= _kth_best_score(scores[candidates], k):
        scores[query[i].documents] += weights[i] * query[i].impacts
        candidates, i = np.flatnonzero(scores), i + 1

    scores = scores[candidates]
    for term, weight, max_gain in zip(query[i:], weights[i:], max_remaining[i:]):
        can_reach_top_k = scores + max_gain >= _kth_best_score(scores, k)
        candidates = candidates[can_reach_top_k]
        scores = scores[can_reach_top_k]
        positions = term.documents[:-1].searchsorted(candidates)
        scores += (
            weight * term.impacts[positions] * (term.documents[positions] == candidates)
        )
    return candidates, scores


def _kth_best_score(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0
