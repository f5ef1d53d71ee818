"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with the schema unchanged, regardless of column names. Texts
are never truncated, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stallwise.llm.exact_dedup import find_exact_duplicates
from stallwise.llm.jaccard import jaccard_components
from stallwise.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from stallwise.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    packed_tokens,
    quality_score,
    read_table,
)
from stallwise.llm.tables import broadcast_if_small, deduplicate_by_id, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier rejects, scoring each on its text only.

    The classifier is trained on the labelled documents in ``sf_dir``; if there are none, all rows
    are kept. Rows with a null or duplicate id are scored like any other.
    """
    return docs.filter(quality_score(spark, sf_dir) >= MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Rows with a null id are dropped, and one row is kept per id.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, find_exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the smallest id in each cluster.

    Texts with no words are all kept. Rows with a null id are dropped, and one row is kept per id.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_docs(
        docs, jaccard_components(docs).filter("doc_id != component_id")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, keeping its id, to match the target source weights.

    Texts are not truncated, so a source may miss its target by half a document. Null counts as a
    source. Texts with no words and rows with a null id are dropped; duplicate ids count once.
    """
    docs = deduplicate_by_id(docs)
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return repeat_documents(docs, mix_sources(docs, weights, whole_documents=True))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences, including duplicate rows and null ids.

    Each segment has ``ids``, ``sequence_id`` and ``offset``. The only input column retained is
    ``doc_id``. :func:`~stallwise.llm.packing.assemble_sequences` combines the segments into one
    padded row per sequence.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(stored(excluded_docs.select("doc_id")))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
