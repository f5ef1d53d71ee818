"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With shingles sorted by ascending frequency, two similar sets must share a token in their prefixes.
Documents are joined on prefix tokens, candidates are pruned by length, position and suffix filters,
and each remaining pair is verified once. Bitmap sketches (Sandes et al., "Bitmap Filter", 2020)
eliminate most false positives before the full sets are fetched.

Thousands of near-duplicates would produce millions of pairs, although a few edges per document are
enough to connect them. Each posting list is therefore processed in rounds: a few *leaders* are
compared with all other postings and then removed. Pairs already in the same component are skipped,
so the search usually ends early, but every pair that could merge two components is eventually
checked. This is sufficient for :func:`jaccard_components`; :func:`jaccard_links` finds every edge
by using all indexed postings as leaders in one pass. In both cases, comparisons for a frequent
shingle are split into tiles and distributed across the cluster to mitigate skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.components import connected_components
from stallwise.llm.expressions import uniform, sanitised_text
from stallwise.llm.shingles import SKETCH_FIELDS, find_shared_tokens, profile_shingles
from stallwise.llm.tables import (
    Store,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    temporary_tables,
)
from stallwise.llm.tiles import BLOCK_SIZE, TILE_COLUMNS, assign_tiles
from stallwise.session import get_shuffle_partitions

_INITIAL_LEADERS = 2
_LEADER_GROWTH = 1024
# Number of pivot tokens the suffix filter uses to split a pair of sets.
_SUFFIX_PIVOTS = 8
# Target sketch comparisons per task. Larger joins use more than the configured shuffle partitions.
_PAIRS_PER_TASK = 2**31


class JaccardLinks(NamedTuple):
    """Similarity graph of a corpus. The smallest id represents documents with identical sets."""

    # One row per ``doc_id``: ``n_shingles``, ``representative`` and ``n_links`` (duplicates included).
    members: DataFrame
    # One row per edge between representatives: ``low``, ``high`` and ``similarity``.
    pairs: DataFrame


def jaccard_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles`` and ``component_id`` for each ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct ``width``-word shingles, without truncation; a shorter text forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``percent`` percent. The component
    id is the smallest id in the connected component. Null and blank texts are never linked.

    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    Empty input returns no rows.
    """
    with temporary_tables(docs.sparkSession) as store:
        doc_sets, representatives, records = _prepare_shingle_sets(
            docs, percent, width, store
        )
        set_components = representatives.join(
            broadcast_if_small(_find_components(records, percent, store)),
            "node",
            "left",
        )
        return stored(
            doc_sets.join(set_components, ["fingerprint", "size"], "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "node", "doc_id").alias("component_id"),
            )
        )


def jaccard_links(docs: DataFrame, percent: int = 80, width: int = 5) -> JaccardLinks:
    """Return all edges between distinct sets, for inspecting clusters or tuning the threshold.

    Matching and input handling are the same as in :func:`jaccard_components`. Prefer that function
    for deduplication: edges grow quadratically with cluster size, and this one verifies them all.
    """
    with temporary_tables(docs.sparkSession) as store:
        doc_sets, representatives, records = _prepare_shingle_sets(
            docs, percent, width, store
        )
        candidates = store(_generate_all_candidates(records, percent, store))
        pairs = stored(_verify(candidates, records, percent).dropna())

        directed_edges = (
            pairs.select("low", "high")
            .union(pairs.select("high", "low"))
            .toDF("own", "node")
        )
        neighbour_counts = (
            directed_edges.join(representatives, "node")
            .groupBy("own")
            .sum("copies")
            .toDF("node", "partners")
        )
        set_stats = store(representatives.join(neighbour_counts, "node", "left"))
        members = doc_sets.join(set_stats, ["fingerprint", "size"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("node", "doc_id").alias("representative"),
            (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
        )
        return JaccardLinks(stored(members), pairs)


def _prepare_shingle_sets(
    docs: DataFrame, percent: int, width: int, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document set profiles, one representative per distinct set, and records to join."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must lie in 1..100, and width must be positive")
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    docs = docs.withColumn("text", sanitised_text())

    doc_sets, repeated = profile_shingles(docs, width, store)
    total_shingles = doc_sets.agg(F.sum("size")).first()[0] or 0
    # Deduplicate identical sets so that only the smallest doc_id of each enters the join.
    representatives = store(
        doc_sets.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    tokens = find_shared_tokens(docs, width, total_shingles, repeated, store)
    return (
        doc_sets,
        representatives,
        store(_records(tokens, representatives.select("node", "size"), percent)),
    )


def _meets_threshold(overlap, size_sum, percent: int):
    """Check whether two sets' overlap meets the Jaccard threshold. Accepts columns or numbers."""
    return overlap * (100 + percent) >= size_sum * percent


def _records(tokens: DataFrame, representatives: DataFrame, percent: int) -> DataFrame:
    """Return ``size``, shared ``tokens`` and ``sketch`` for sets with enough shared tokens to match.

    Shingles unique to one document sort first and can never match, so they are omitted.
    """
    return (
        tokens.withColumnRenamed("doc_id", "node")
        .join(representatives, "node")
        .filter(F.size("tokens").cast("long") * 100 >= F.col("size") * percent)
    )


def _find_components(records: DataFrame, percent: int, store: Store) -> DataFrame:
    """Find connected components, using more leaders each round until no merges remain possible."""
    postings = _build_prefix_postings(records, percent).withColumn(
        "component", F.col("node")
    )
    components = postings.select("node", "component").limit(0)
    verified_pairs = components.toDF("low", "high").withColumn("similarity", F.lit(1.0))
    num_leaders = _INITIAL_LEADERS

    while True:
        posting_lists = store(_find_unresolved_posting_lists(postings, percent))
        leaders_per_token = F.least("eligible", F.lit(num_leaders))
        max_eligible, num_comparisons = posting_lists.agg(
            F.max("eligible"), _comparison_count(leaders_per_token)
        ).first()
        if max_eligible is None:
            return components
        postings = store(
            _choose_leaders(
                postings,
                _with_block_counts(posting_lists, leaders_per_token),
                num_leaders,
                percent,
            )
        )
        # With many leaders, first verify only each one's best candidate per component, which resolves
        # most of them. Leaders that had a candidate then check everything still outside their component.
        candidate_nodes = None
        for best_only in (True, False) if num_leaders > _INITIAL_LEADERS else (False,):
            active_leaders = postings.filter("leads")
            active_leaders = (
                active_leaders
                if candidate_nodes is None
                else active_leaders.join(candidate_nodes, "node", "left_semi")
            )
            candidates = _generate_candidate_pairs(
                active_leaders, postings, num_comparisons, percent, best_only
            )
            if best_only:
                candidates = store(candidates)
                if candidates.isEmpty():
                    break
                candidate_nodes = candidates.select(
                    F.explode(F.array("low", "high")).alias("node")
                )
            unverified_pairs = candidates.join(
                verified_pairs, ["low", "high"], "left_anti"
            )
            verified_pairs = verified_pairs.union(
                store(_verify(unverified_pairs, records, percent))
            )
            components = connected_components(
                verified_pairs.dropna().drop("similarity"), store
            )
            postings = (
                postings.drop("component")
                .join(broadcast_if_small(components), "node", "left")
                .withColumn("component", F.coalesce("component", "node"))
            )
        if max_eligible <= num_leaders:
            return components
        postings = postings.filter("not leads").drop(
            "leads", "left_blocks", "right_blocks"
        )
        num_leaders *= _LEADER_GROWTH


def _generate_all_candidates(
    records: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Generate all candidate pairs by treating every indexed posting as a leader."""
    postings = _build_prefix_postings(records, percent).withColumn(
        "component", F.col("node")
    )
    posting_lists = _with_block_counts(
        store(_find_unresolved_posting_lists(postings, percent)), F.col("indexed")
    )
    num_comparisons = (
        posting_lists.agg(_comparison_count(F.col("indexed"))).first()[0] or 0
    )
    postings = store(
        postings.join(
            posting_lists.select("token", "left_blocks", "right_blocks"), "token"
        )
    )
    return _generate_candidate_pairs(
        postings.filter(_is_in_index_prefix(percent)),
        postings,
        num_comparisons,
        percent,
    )


def _with_block_counts(
    posting_lists: DataFrame, leaders_per_token: Column
) -> DataFrame:
    """Add the number of leader (left) and member (right) blocks for each posting list."""
    counts = {"left_blocks": leaders_per_token, "right_blocks": F.col("members")}
    return posting_lists.withColumns(
        {name: F.ceil(count / BLOCK_SIZE) for name, count in counts.items()}
    )


def _comparison_count(leaders_per_token: Column) -> Column:
    return F.sum(leaders_per_token.cast("double") * F.col("members"))


def _build_prefix_postings(records: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``token``; ``rest`` counts the tokens from it to the end of the set."""
    num_shared = F.size("tokens").cast("long")
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice("tokens", 1, (num_shared - min_overlap + 1).cast("int"))
    return (
        records.select(
            "*",
            num_shared.alias("shared"),
            F.posexplode(prefix).alias("position", "token"),
        )
        .withColumn("rest", F.col("shared") - F.col("position"))
        .select("token", "node", "size", "shared", "rest", "sketch")
    )


def _is_in_index_prefix(percent: int) -> Column:
    """Check whether a token is early enough to be the first match with a set at least as large."""
    return _meets_threshold(F.col("rest"), F.col("size") * 2, percent)


def _leader_priority() -> Column:
    """Score how typical a set is of its posting list: an earlier token means fewer rare shingles."""
    return F.col("rest") / F.col("size") + uniform("node") * 1e-6


def _find_unresolved_posting_lists(postings: DataFrame, percent: int) -> DataFrame:
    """Return statistics for the posting lists that could still link two components."""
    is_indexed = _is_in_index_prefix(percent)
    return (
        postings.groupBy("token", "component")
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_indexed).alias("indexed"),
            F.min(F.when(is_indexed, F.col("size"))).alias("smallest"),
            F.max(_leader_priority()).alias("best_promise"),
        )
        .groupBy("token")
        .agg(
            F.max_by("component", "members").alias("main"),
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.sum("indexed").alias("indexed"),
            F.min("smallest").alias("smallest"),
            F.max("best_promise").alias("best_promise"),
        )
        .withColumn("eligible", F.least("indexed", "outsiders"))
        .filter("eligible > 0")
    )


def _choose_leaders(
    postings: DataFrame, posting_lists: DataFrame, leaders: int, percent: int
) -> DataFrame:
    """Flag about ``leaders`` postings per token, and drop postings that fail the position filter.

    Any pair that merges components has an indexed member and a member outside the token's largest
    component. Leaders are sampled from the smaller of these groups. Sampling is keyed by document,
    so a cluster uses the same leaders across its tokens. The highest-priority set is always a leader.
    """
    num_indexed = F.col("indexed")
    num_outside_main = F.col("outsiders")
    is_outside_main = F.col("component") != F.col("main")
    is_eligible = F.when(
        num_indexed <= num_outside_main, _is_in_index_prefix(percent)
    ).otherwise(is_outside_main)
    is_sampled = uniform("node", F.lit(leaders)) * F.col("eligible") < leaders
    is_leader = (is_eligible & is_sampled) | (
        _leader_priority() == F.col("best_promise")
    )
    return (
        postings.join(posting_lists, "token")
        .filter(
            _meets_threshold(F.col("rest"), F.col("size") + F.col("smallest"), percent)
        )
        .select(
            *postings.columns, "left_blocks", "right_blocks", is_leader.alias("leads")
        )
    )


def _met(leaders: DataFrame, others: DataFrame, meetings: float) -> DataFrame:
    """Join leaders (``a``) to postings (``b``) on token and tile.

    ``meetings`` is the estimated number of comparisons. Repartitioning explicitly prevents Spark
    from coalescing small inputs into a single task that runs all of them.
    """
    num_partitions = max(
        get_shuffle_partitions(others.sparkSession), int(meetings // _PAIRS_PER_TASK)
    )
    left, right = (
        side.repartition(num_partitions, "token", *TILE_COLUMNS)
        for side in assign_tiles(leaders, others)
    )
    return (
        left.alias("a").hint("merge").join(right.alias("b"), ["token", *TILE_COLUMNS])
    )


def _generate_candidate_pairs(
    leaders: DataFrame,
    others: DataFrame,
    meetings: float,
    percent: int,
    best_only: bool = False,
) -> DataFrame:
    """Join leaders to other postings on prefix tokens, then apply length, position and sketch filters.

    Each bit that differs between two sketches implies a token present in only one of the sets.
    """
    sizes = F.col("a.size"), F.col("b.size")
    hamming_distance_sql = " + ".join(
        f"bit_count(a.sketch.{field} ^ b.sketch.{field})" for field in SKETCH_FIELDS
    )
    overlap_bound = F.expr(f"(a.shared + b.shared - ({hamming_distance_sql})) div 2")
    candidate_score = (overlap_bound / (sizes[0] + sizes[1])).alias("hope")
    matches = (
        _met(leaders, others, meetings)
        .filter(F.col("a.component") != F.col("b.component"))
        .filter(F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
        .filter(
            _meets_threshold(F.least("a.rest", "b.rest"), sizes[0] + sizes[1], percent)
        )
        .filter(_meets_threshold(overlap_bound, sizes[0] + sizes[1], percent))
        .select(
            F.col("a.node").alias("leader"),
            "b.node",
            "b.component",
            "token",
            candidate_score,
        )
    )
    first_token = F.min("token").alias("token")
    if best_only:
        best_node = F.max_by("node", "hope").alias("node")
        matches = matches.groupBy("leader", "component").agg(best_node, first_token)
    pair_key = F.least("leader", "node").alias("low"), F.greatest(
        "leader", "node"
    ).alias("high")
    return matches.groupBy(*pair_key).agg(first_token, F.min("leader").alias("leader"))


def _verify(pairs: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    """Compute each pair's exact Jaccard ``similarity``, or null if it is below the threshold.

    The leader key can be heavily skewed. Its tokens are joined last, when the rows are large enough
    for adaptive query execution to detect and split the skewed partitions.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_sums = batch["size"].to_numpy() + batch["leader_size"].to_numpy()
            left = batch["tokens"]
            right = batch["leader_tokens"]
            overlaps = _overlap_upper_bounds(left, right, batch["token"].to_numpy())
            passes_filter = _meets_threshold(overlaps, size_sums, percent)
            overlaps[passes_filter] = _count_overlaps(
                left.filter(passes_filter), right.filter(passes_filter)
            )
            is_linked = _meets_threshold(overlaps, size_sums, percent)
            similarities = pa.array(overlaps / (size_sums - overlaps), mask=~is_linked)
            yield batch.select(["low", "high"]).append_column(
                "similarity", similarities
            )

    other_node = F.when(F.col("leader") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    records = records.select("node", "size", "tokens")
    return (
        pairs.withColumn("node", other_node)
        .join(records, "node")
        .join(records.toDF("leader", "leader_size", "leader_tokens"), "leader")
        .mapInArrow(verify_batches, "low long, high long, similarity double")
    )


def _overlap_upper_bounds(
    left: pa.ListArray, right: pa.ListArray, matched_tokens: np.ndarray
) -> np.ndarray:
    """Compute the suffix filter's upper bound on the overlap of each pair of sorted sets.

    Both sets are split around pivots taken from the right set, starting at the matched token.
    Within each segment, the overlap is bounded by the shorter side.
    """
    end_offsets = right.offsets.to_numpy()[1:, None]
    suffix_starts = np.minimum(
        _batch_searchsorted(right, matched_tokens[:, None]), end_offsets - 1
    )
    pivot_offsets = (
        (end_offsets - suffix_starts) * np.arange(_SUFFIX_PIVOTS) // _SUFFIX_PIVOTS
    )
    pivots = right.values.to_numpy()[suffix_starts + pivot_offsets]
    boundaries = np.sort(np.hstack([pivots, pivots + 1]))

    def get_segment_sizes(sets: pa.ListArray) -> np.ndarray:
        offsets = sets.offsets.to_numpy()[:, None]
        return np.diff(
            np.hstack(
                [offsets[:-1], _batch_searchsorted(sets, boundaries), offsets[1:]]
            )
        )

    return np.minimum(get_segment_sizes(left), get_segment_sizes(right)).sum(axis=1)


def _batch_searchsorted(sets: pa.ListArray, tokens: np.ndarray) -> np.ndarray:
    """Binary-search each sorted set for its row of tokens; return insertion points in ``sets.values``."""
    values = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().astype(np.int64)[:, None]
    positions = np.repeat(offsets[:-1], tokens.shape[1], axis=1)
    for power in reversed(range(int(np.diff(offsets, axis=0).max()).bit_length())):
        next_positions = np.minimum(positions + (1 << power), offsets[1:])
        positions = np.where(
            values[next_positions - 1] < tokens, next_positions, positions
        )
    return positions


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute each pair's intersection size by counting duplicate (pair, token) keys."""
    tokens = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    pair_indices = np.concatenate(
        [sets.value_parent_indices().to_numpy() for sets in (left, right)]
    )
    keys = np.sort(pair_indices << 32 | tokens.indices.to_numpy())
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(left))
