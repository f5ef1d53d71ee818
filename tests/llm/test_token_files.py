"""Tests that ORC token files round-trip token IDs in order and support data skipping."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stallwise.llm import queries
from stallwise.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.comparing import assert_rows, rows_of
from tests.interruptions import unreadable
from tests.llm.corpora import TOKENIZER, TOKENIZER_FILE, documents, prose

EVEN_ID_TEXTS = {2 * n: prose(n, 12) for n in range(12_000)}


def reference_token_rows(texts: dict) -> list[tuple]:
    rows, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        rows.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return rows


def count_scanned_rows(df) -> int:
    """Execute the query and return the number of rows decoded by its ORC scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "orc" in scan.nodeName()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def one_file(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("orc") / "ids")
    layout = OrcLayout(stripe_bytes=2**18)
    write_token_files(
        documents(spark, EVEN_ID_TEXTS.items()),
        path,
        TOKENIZER_FILE,
        0,
        layout,
        files=1,
    )
    return path


def test_token_files_match_tokenizer_output(spark, supplied_dir):
    docs = queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    encoded = reference_token_rows(dict(rows_of(docs)))
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in encoded]
    assert_rows(queries.token_files(spark, supplied_dir), expected)


def test_edge_case_rows_are_sorted_and_readable_by_spark_and_pyarrow(
    spark, as_if_large, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = {n * 7919 % 101 - 50: "same" if n % 3 else prose(n, n) for n in range(90)}
    texts |= {
        -(2**63): None,
        2**63 - 1: "",
        60: prose(1, 100_000),
        61: "😐\x00<|endoftext|>",
    }
    docs = documents(spark, [*texts.items(), (61, texts[61]), (None, "no id")])
    output_dir = tmp_path / "ids [1]"
    expected = reference_token_rows(texts)
    write_token_files(docs, str(output_dir), TOKENIZER_FILE, 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs.limit(1), str(output_dir), TOKENIZER_FILE, 0)
    assert_rows(read_token_files(spark, str(output_dir)), expected)

    arrow_tables = [
        orc.read_table(file, ["doc_id", "ids"])
        for file in sorted(output_dir.glob("*.orc"))
    ]
    assert len(arrow_tables) == 3
    assert rows_of(pa.concat_tables(arrow_tables)) == [
        (row[0], row[3]) for row in expected
    ]


def test_all_integers_are_run_length_encoded(spark, one_file):
    (file,) = Path(one_file).glob("*.orc")
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    orc_file_cls = jvm.org.apache.orc.OrcFile
    path = jvm.org.apache.hadoop.fs.Path(str(file))
    reader = orc_file_cls.createReader(path, orc_file_cls.readerOptions(hadoop_conf))
    _, *columns = (
        reader.rows()
        .readStripeFooter(reader.getStripes()[0])
        .getColumnsList()
        .toArray()
    )
    assert {column.getKind().name() for column in columns} == {"DIRECT_V2"}
    assert reader.getRowIndexStride() == 1000
    reader.close()


def test_stripes_of_one_file_are_read_by_multiple_tasks(spark, one_file, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    (file,) = Path(one_file).glob("*.orc")
    df = read_token_files(spark, one_file)
    assert (
        df.select(F.spark_partition_id()).distinct().count()
        == orc.ORCFile(file).nstripes
        > 2
    )
    assert_rows(df, reference_token_rows(EVEN_ID_TEXTS))


def test_row_index_and_bloom_filters_skip_row_groups(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    path = str(tmp_path / "ids")
    layout = OrcLayout(false_positives=1e-5)
    write_token_files(
        documents(spark, EVEN_ID_TEXTS.items()),
        path,
        TOKENIZER_FILE,
        0,
        layout,
        files=1,
    )
    result = read_token_files(spark, path, [10_000])
    assert_rows(result, [reference_token_rows(EVEN_ID_TEXTS)[5000]])
    assert count_scanned_rows(result) == 1000
    assert (
        count_scanned_rows(read_token_files(spark, path).filter("doc_id < 3000"))
        == 2000
    )
    # Each odd ID is within a row group's min/max range, so only the Bloom filter can exclude it.
    assert (
        count_scanned_rows(read_token_files(spark, path, range(1001, 24_000, 2000)))
        == 0
    )


def test_lookup_resolves_start_offsets_without_scanning_files(spark, tmp_path):
    texts = dict(list(EVEN_ID_TEXTS.items())[:300])
    output_dir = tmp_path / "ids"
    write_token_files(
        documents(spark, texts.items()), str(output_dir), TOKENIZER_FILE, 0, files=4
    )
    with unreadable(output_dir.glob("*.orc")):
        result = read_token_files(spark, str(output_dir), [0, 598])
    assert_rows(result, reference_token_rows(texts)[::299])


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"), TOKENIZER_FILE, 0)
    assert_rows(read_token_files(spark, str(tmp_path / "ids")), [])
