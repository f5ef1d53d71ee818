"""Store token ids in ORC files that support both full scans and point lookups by document.

Each document is one row, with its ids in an integer array. ORC run-length encodes all integers,
which bit-packs the token ids and delta-encodes the sorted ``doc_id``. A file consists of *stripes*
that tasks can read in parallel. Within a stripe, each row group has a row index entry and a Bloom
filter on ``doc_id``, so readers can skip row groups that do not match.
"""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.expressions import sanitised_text
from stallwise.llm.tables import broadcast_if_small, deduplicate_by_id
from stallwise.llm.tokens import ID_TYPE, make_batch_encoder
from stallwise.operators.ranking import running_total
from stallwise.session import set_conf_defaults, get_shuffle_partitions
from stallwise.sources.filesystem import literally

# ``part`` is the writer's partition id, and ``offset`` is the document's token offset within it.
_ROW_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
# Index of the token count ``before`` each ``part``. Readers of the ORC files ignore this directory.
_PARTS_INDEX_PATH = "_index/parts"

# Rows hold whole documents, so Spark's default of thousands per batch would use too much memory.
_ROWS_PER_BATCH = 128
_SMALL_BATCH_CONF = {
    "spark.sql.orc.columnarWriterBatchSize": str(_ROWS_PER_BATCH),
    "spark.sql.orc.columnarReaderBatchSize": str(_ROWS_PER_BATCH),
}


class OrcLayout(NamedTuple):
    """ORC writer settings that control file splitting and data skipping."""

    stripe_bytes: int = 2**25
    # Documents per row index entry and per Bloom filter. ORC requires at least 1,000.
    stride: int = 1000
    # Bloom filter false positive probability.
    false_positives: float = 0.01
    compression: str = "zstd"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
    files: int | None = None,
) -> None:
    """Tokenize each document, append ``eos_id``, and write a new directory sorted by ``doc_id``.

    The sort is global across files in name order. The file count defaults to the larger of the
    input and shuffle partition counts. Texts are sorted before tokenization to avoid shuffling the
    larger token arrays. Finally, a small table with each file's starting token offset is written
    under ``_index``.

    A null or empty text yields only the EOS id, and each document is one row regardless of length.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input writes an empty dataset. If ``path`` exists, the job fails without modifying it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    files = files or max(get_shuffle_partitions(spark), docs.rdd.getNumPartitions())
    encode_batches = make_batch_encoder(spark, tokenizer_file, eos_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, encoded in encode_batches(batches):
            offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
            ids = np.frombuffer(b"".join(encoded), ID_TYPE).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    set_conf_defaults(spark, _SMALL_BATCH_CONF)
    (
        deduplicate_by_id(docs)
        .repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id")
        .select(
            "doc_id",
            F.spark_partition_id().alias("part"),
            sanitised_text().alias("text"),
        )
        .mapInArrow(encode_partition, _ROW_SCHEMA)
        .write.options(**_writer_options(layout))
        .orc(path)
    )
    part_sizes = _scan(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offset = (F.col("running_total") - F.col("size")).alias("before")
    part_index = running_total(part_sizes, F.col("size"), ["part"]).select(
        "part", part_offset
    )
    part_index.write.parquet(f"{path}/{_PARTS_INDEX_PATH}")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset, computed without reading other documents.
    Large files are split across tasks by stripe. The ``doc_ids`` filter, like any later filter on
    ``doc_id``, is pushed down to the ORC metadata. Unknown ids return no rows.
    """
    set_conf_defaults(spark, _SMALL_BATCH_CONF)
    docs = _scan(spark, path)
    part_index = spark.read.parquet(f"{literally(path)}/{_PARTS_INDEX_PATH}")
    if doc_ids is not None:
        docs = docs.filter(F.col("doc_id").isin(list(doc_ids)))
    start = (F.col("before") + F.col("offset")).alias("start")
    return docs.join(broadcast_if_small(part_index), "part").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ROW_SCHEMA).orc(literally(path))


def _writer_options(layout: OrcLayout) -> dict[str, object]:
    return {
        "compression": layout.compression,
        # Format 0.12 uses RLE v2, which supports bit packing.
        "orc.write.format": "0.12",
        "orc.stripe.size": layout.stripe_bytes,
        "orc.rows.between.memory.checks": _ROWS_PER_BATCH,
        "orc.create.index": True,
        "orc.row.index.stride": layout.stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": layout.false_positives,
    }
