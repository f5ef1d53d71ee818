"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

At a sampling rate of 1.4, each document gets one guaranteed copy and a second with probability 0.4.
Independent Bernoulli sampling would miss the target by about the square root of the source size.
The pivotal method (Deville and Tillé, 1998) instead pairs two undecided documents and randomly
transfers probability mass between them so that one is decided. This preserves the pair's total word
mass and each document's expectation. The undecided document moves up a reduction tree, leaving at
most one per source at the root. That document supplies the remaining words to meet the target.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.dealing import with_row_index
from stallwise.llm.expressions import uniform, sanitised_text
from stallwise.llm.tables import (
    Store,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    temporary_tables,
)
from stallwise.operators.relational import union_all

_ROWS_PER_BATCH = 10_000


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), "turn", [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("turn") % len(cycle)).cast("int")
    return sources.select("source", F.lit(list(cycle))[weight_index].alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
    whole_documents: bool = False,
) -> DataFrame:
    """Compute the number of full ``copies`` and total words to sample from each document.

    A document's ``size`` is its word count, split on ASCII whitespace. The word budget is ``share``
    times the corpus size, allocated to sources by ``weight``. Each ``target`` is capped at
    ``max_copies`` times ``source_size``, and the excess is redistributed to the other sources. The
    sampled word count, ``taken``, depends on ``seed`` but not on partitioning.

    One document per source may contribute an extra partial copy, bringing the source within half a
    word of its target. With ``whole_documents``, the partial copy is rounded to zero or one copy,
    so text is never truncated but a source may miss its target by half a document.

    Null is a valid source, and sources without a positive weight are not sampled. Null and blank
    texts have size 0 and are not sampled; very long texts are counted in full. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns
    no rows.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "share must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text", "source")
    )
    word_count = (
        F.regexp_count(sanitised_text(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")

    with temporary_tables(docs.sparkSession) as store:
        doc_sizes = store(docs.select("doc_id", source_key, word_count))
        weights = (
            weights.filter("weight > 0")
            .groupBy(source_key)
            .agg(F.max("weight").alias("weight"))
        )
        source_stats = store(
            doc_sizes.groupBy("origin")
            .agg(
                F.sum("size").alias("source_size"),
                F.count("*").alias("documents"),
                F.min("doc_id").alias("source_no"),
            )
            .join(weights, "origin", "left")
            .withColumn("weight", F.zeroifnull("weight").cast("double"))
        )
        targets = broadcast_if_small(
            _with_source_targets(source_stats, share, max_copies)
        )

        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        base_copies = doc_sizes.join(targets, "origin").withColumn(
            "sure", F.floor(sampling_rate)
        )
        undecided = base_copies.withColumn(
            "mass", (sampling_rate - F.col("sure")) * F.col("size")
        )
        extra_words = _round_hierarchically(
            undecided.filter("mass > 0"), source_stats, seed, fan_in, store
        )
        if whole_documents:
            rounded_extra = F.when(2 * F.col("extra") >= F.col("size"), F.col("size"))
            extra_words = extra_words.withColumn("extra", rounded_extra)

        sampled_words = F.col("sure") * F.col("size") + F.zeroifnull(
            F.round("extra").cast("long")
        )
        return stored(
            base_copies.join(extra_words.drop("size"), "doc_id", "left")
            .withColumn("taken", sampled_words)
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                F.expr("taken div greatest(size, 1)").alias("copies"),
                "origin.source",
            )
        )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document ``copies`` times, preserving all columns.

    A partial copy adds one row whose ``text`` is truncated to the remaining word count.
    """
    remaining_words = (F.col("taken") - F.col("copies") * F.col("size")).alias("rest")
    copy_counts = broadcast_if_small(
        mix.filter("taken > 0").select("doc_id", "copies", remaining_words)
    )
    prefix_pattern = F.format_string(
        r"\A(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){%d}+", "rest"
    )
    truncated_row = F.col("row").withField(
        "text", F.regexp_substr(F.make_valid_utf8("row.text"), prefix_pattern)
    )
    num_rows = F.col("copies") + (F.col("rest") > 0).cast("int")
    return (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(copy_counts, "doc_id")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), num_rows)))
        .withColumn(
            "row",
            F.when(F.col("copy") > F.col("copies"), truncated_row).otherwise(
                F.col("row")
            ),
        )
        .select("row.*")
    )


def _with_source_targets(
    source_stats: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess from capped sources."""
    max_words = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = source_stats.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return source_stats.withColumn(
                "target", F.least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _round_hierarchically(
    undecided: DataFrame, source_stats: DataFrame, seed: int, fan_in: int, store: Store
) -> DataFrame:
    """Return ``extra`` words per selected document: a full copy, or the remainder at the tree root.

    ``mass`` is the probability of an extra copy multiplied by the document size. Each tree node
    processes about ``fan_in`` documents from one source and passes at most one to the next level.
    """
    columns = ["source_no", "documents", "doc_id", "size", "mass"]
    schema = undecided.select(columns).schema

    def sample_per_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        rows_by_node = groupby(rows, lambda row: (row["source_no"], row["node"]))
        rounded_rows = (
            row for _, node_rows in rows_by_node for row in _pivotal_sample(node_rows)
        )
        while chunk := list(islice(rounded_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk).select(columns)

    max_source_docs = source_stats.agg(F.max("documents")).first()[0] or 0
    selected_dfs, subtree_size = [], 1
    while subtree_size < max_source_docs:
        subtree_size *= fan_in
        salt = F.lit(seed), F.lit(subtree_size)
        shuffle_key = uniform("doc_id", *salt)
        node = F.floor(shuffle_key * F.ceil(F.col("documents") / subtree_size)).alias(
            "node"
        )
        level_df = store(
            undecided.select(
                *columns, node, uniform(*salt, "doc_id", "size").alias("draw")
            )
            .repartition("source_no", "node")
            .sortWithinPartitions("source_no", "node", shuffle_key, "doc_id")
            .mapInArrow(sample_per_node, schema)
        )
        selected_dfs.append(level_df.filter("mass >= size"))
        undecided = level_df.filter("mass > 0 and mass < size")
    extra = F.col("mass").alias("extra")
    return union_all(
        df.select("doc_id", "size", extra) for df in (*selected_dfs, undecided)
    )


def _pivotal_sample(rows: Iterable[dict]) -> Iterator[dict]:
    """Round ``mass`` to 0 or ``size`` for all but one row, preserving the sum and expected values."""
    pending = None
    for row in rows:
        if pending is not None:
            total_mass = pending["mass"] + row["mass"]
            min_mass = max(total_mass - row["size"], 0.0)
            max_mass = min(total_mass, float(pending["size"]))
            if row["draw"] * (max_mass - min_mass) < pending["mass"] - min_mass:
                pending["mass"], row["mass"] = max_mass, total_mass - max_mass
            else:
                pending["mass"], row["mass"] = min_mass, min(
                    total_mass, float(row["size"])
                )
            if 0 < pending["mass"] < pending["size"]:
                pending, row = row, pending
            yield pending
        pending = row
    yield pending
