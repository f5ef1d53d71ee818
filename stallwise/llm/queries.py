"""Predefined jobs that run each operator with production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark`` and
``conversations`` as Parquet. Results identify documents by id and include content digests
instead of the full text.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.chat import collapse_snapshots, render_conversations
from stallwise.llm.embedding_dedup import find_near_duplicate_vectors
from stallwise.llm.exact_dedup import find_exact_duplicates, normalised_text
from stallwise.llm.expressions import sanitised_text
from stallwise.llm.jaccard import jaccard_components
from stallwise.llm.mixing import cyclic_weights, mix_sources
from stallwise.llm.packing import assemble_sequences, pack_pieces
from stallwise.llm.pii import find_personal_data
from stallwise.llm.pii_patterns import VALIDATED_PATTERNS
from stallwise.llm.quality import fit_quality_model
from stallwise.llm.search import build_index, search_index
from stallwise.llm.sharding import assign_shards, write_shards
from stallwise.llm.tables import deduplicate_by_id, temporary_tables
from stallwise.llm.token_files import read_token_files, write_token_files
from stallwise.llm.tokens import ID_TYPE, tokenize_into_pieces
from stallwise.llm.url_filter import filter_urls, create_rule_table
from stallwise.session import new_scratch_dir
from stallwise.sources.filesystem import literally

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
# End-of-document token ids for packed sequences and token files, respectively.
END_ID = 1
FILE_END_ID = 0
PAD_ID = 0
SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    If a page's URL path ends in a document id, the page inherits that document's quality label.
    """
    pages = read_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract("url", r"^[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|\z)", 1)
    quality = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    labels = (
        pages.select("page_id", url_doc_id.try_cast("long").alias("doc_id"))
        .join(quality, "doc_id")
        .select("page_id", (F.col("quality") == 1).alias("good"))
    )
    return filter_urls(pages, create_rule_table(spark, URL_RULES), labels)


def packing_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return packed_tokens(docs, tokenizer_dir).drop("ids")


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the :func:`packing_index` together with the token ``ids`` of each piece."""
    pieces = tokenize_into_pieces(
        docs, _tokenizer_file(tokenizer_dir), SEQUENCE_LENGTH, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces_with_checksum = pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "ids"
    )
    return pack_pieces(pieces_with_checksum, SEQUENCE_LENGTH)


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing_index(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all documents into padded token id sequences ready for training."""
    packed = packed_tokens(read_table(spark, data_dir, "documents"))
    return assemble_sequences(packed, SEQUENCE_LENGTH, PAD_ID)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Train on 80% of the labelled documents and return a column expression that scores text."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_quality_model(docs, labels).score(spark)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag the 20% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        quality_score(spark, data_dir).alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that sources match their target weights."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity of at least 0.95, keeping one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not prefixes of other conversations."""
    return render_conversations(
        collapse_snapshots(read_table(spark, data_dir, "conversations"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each validated PII kind per document, and list and count all detected spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in VALIDATED_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*VALIDATED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates after whitespace normalisation, keeping the first of each group."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digests = docs.select("doc_id", F.sha2(normalised_text(), 256).alias("text_sha256"))
    return find_exact_duplicates(docs).join(digests, "doc_id")


def document_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to shards of roughly equal byte size, co-locating identical texts."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    checksums = docs.select("doc_id", F.crc32(sanitised_text()).alias("text_crc32"))
    return (
        assign_shards(docs, shards=SHARDS)
        .join(checksums, "doc_id")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"
        )
        .withColumn("grown_shard", F.lit(None).cast("int"))
    )


def shard_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new directory partitioned by shard, then checksum the output."""
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_dir(spark)
    write_shards(docs, assign_shards(docs, shards=SHARDS), output_path)
    schema = (
        docs.select("doc_id", "text").schema.add("slot", "long").add("shard", "integer")
    )
    written = spark.read.schema(schema).parquet(literally(output_path))
    return written.select(
        "doc_id", F.crc32(sanitised_text()).alias("text_crc32"), "shard", "slot"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    with temporary_tables(spark) as store:
        index = build_index(read_table(spark, data_dir, "documents"), store)
        return search_index(index, read_table(spark, data_dir, "benchmark"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a new directory of ORC files, then checksum the output."""

    @F.arrow_udf("long")
    def checksums(token_lists: pa.Array) -> pa.Array:
        offsets = token_lists.offsets.to_numpy()
        ids = token_lists.values.to_numpy().astype(ID_TYPE)
        documents = (ids[start:stop] for start, stop in zip(offsets, offsets[1:]))
        return pa.array(map(zlib.crc32, documents), pa.int64())

    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_dir(spark)
    write_token_files(docs, output_path, _tokenizer_file(tokenizer_dir), FILE_END_ID)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", checksums("ids"))
        .drop("ids")
    )
