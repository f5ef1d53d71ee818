"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np
import pytest

import corpus_pipeline
from stallwise.llm.packing import assemble_sequences
from stallwise.llm.queries import END_ID, SEQUENCE_LENGTH, packing_index
from stallwise.llm.tokens import ID_TYPE
from stallwise.operators.relational import create_small_table
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import TOKENIZER, junk, prose, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_doc_row(doc_id, text, source="a"):
    return doc_id, text, None, source, None


@pytest.fixture
def stage_inputs(monkeypatch):
    inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            inputs.append(docs)
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return inputs


def run_pipeline(spark, data_dir, rows, labels):
    docs = table(spark, rows, SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs, corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path, stage_inputs):
    clean = [
        make_doc_row(n, prose(n, 100), ["a", "a", "a", "b", None][n % 5])
        for n in range(100)
    ]
    clean += [
        make_doc_row(100, prose(100, 3000)),
        make_doc_row(101, None),
        make_doc_row(102, " "),
    ]
    low_quality = [make_doc_row(n, junk(n, 100)) for n in range(200, 240)]
    duplicates = [
        make_doc_row(300, prose(1, 100).replace(" ", "\n")),
        make_doc_row(301, ""),
        clean[2],
        make_doc_row(None, None),
    ]
    near_duplicates = [
        make_doc_row(400, prose(3, 100) + " ba"),
        make_doc_row(401, prose(100, 2900)),
    ]
    labels = [(n, 1) for n in range(20, 103)] + [(n, 0) for n in range(200, 230)]
    docs, packed = run_pipeline(
        spark, tmp_path, clean + low_quality + duplicates + near_duplicates, labels
    )

    _, *filtered, mixed = stage_inputs
    assert all(output.dtypes == docs.dtypes for output in (*filtered, mixed))
    for output, expected in zip(
        filtered,
        (clean + duplicates + near_duplicates, clean + near_duplicates, clean),
        strict=True,
    ):
        assert_rows(output.select(docs.columns[:5]), expected)

    sampled = rows_of(mixed.select(docs.columns[:5]))
    assert set(sampled) < set(clean)
    assert sum(source is None for *_, source, _ in sampled) == 60
    assert sum(source == "b" for *_, source, _ in sampled) == 47
    assert_rows(packed.filter("start = 0").select("doc_id"), mixed.select("doc_id"))


def test_stages_process_long_texts_without_truncation(spark, tmp_path, stage_inputs):
    prefix = prose(1, 2_000)
    long_text = prose(1, 60_000)
    training_rows = [
        make_doc_row(n, (prose if n % 3 else junk)(n + n // 3, 100))
        for n in range(100, 160)
    ]
    texts = [
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text} ba",
        f"{prefix} {prose(2, 60_000)}",
    ]
    rows = [
        make_doc_row(n, text)
        for n, text in enumerate([*texts, f"{prefix} {junk(3, 60_000)}"])
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(100, 160)]
    _, packed = run_pipeline(spark, tmp_path, rows + training_rows, labels)

    ids_by_stage = [
        sorted(row[0] for row in rows_of(docs.filter("doc_id < 9")))
        for docs in stage_inputs
    ]
    assert ids_by_stage == [[0, 1, 2, 3, 4], [0, 1, 2, 3], [0, 2, 3], [0, 3], [0, 3]]
    lengths = [
        (n, len(TOKENIZER.encode(texts[n], add_special_tokens=False)) + 1)
        for n in (0, 3)
    ]
    assert_rows(packed.filter("doc_id < 9").groupBy("doc_id").sum("length"), lengths)


def test_packing_stage_preserves_tokens(spark, tmp_path):
    texts = [prose(0, 1500), prose(1, 100), ""]
    docs = table(spark, [make_doc_row(n, texts[n]) for n in (0, 1, 1, 2)], SCHEMA)
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    sequences = assemble_sequences(packed, SEQUENCE_LENGTH, pad_id=0).collect()
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences
    }

    expected = [
        [*TOKENIZER.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    chunks = packing_index(docs).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(expected[n]) for n in (0, 1, 1, 2)
    )
    for chunk in chunks:
        actual = sequence_tokens[chunk.sequence_id][chunk.offset :][: chunk.length]
        assert actual == expected[chunk.doc_id][chunk.start :][: chunk.length]


def test_handles_empty_input(spark, tmp_path):
    assert_rows(run_pipeline(spark, tmp_path, [], [])[1], [])
