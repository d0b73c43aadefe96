import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from modelyard.runtime.scratch import materialize_as_files
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import data_dir

PASSAGE = generate_text(1000, 60)
ITEM = generate_text(1001, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(20, 100)}


@pytest.fixture
def tables(tmp_path):
    labels = {
        "doc_id": range(100),
        "toxic": [int(doc_id < 20) for doc_id in range(100)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, tables):
    # The insult and its obfuscated variant are synthetic test data.
    toxic_docs = {
        **{doc_id: f"{generate_text(doc_id, 150)} idiot" for doc_id in range(20)},
        100: f"{generate_text(100, 150)} 1d10t",
    }
    duplicate_docs = {101: CLEAN_DOCS[20], 102: f"{CLEAN_DOCS[21]} more", 108: ""}
    overlap_docs = {
        103: f"{generate_text(103, 90)}<{PASSAGE}>",
        104: f"{generate_text(104, 90)}[{PASSAGE}]",
        105: f"Leaked: {ITEM}",
    }
    expected = {
        **CLEAN_DOCS,
        **toxic_docs,
        **duplicate_docs,
        **overlap_docs,
        106: generate_text(106, 40_000),
        107: None,
        None: generate_text(109, 9),
    }
    docs = documents(spark, [*expected.items(), (22, CLEAN_DOCS[22])]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes = docs.dtypes
    dropped_by_stage = {
        "toxicity": toxic_docs,
        "minhash_near_dedup": duplicate_docs,
        "benchmark_decontamination": [105],
    }

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_files(stage(spark, docs, tables))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_by_stage.get(name, ())
        }
        if name == "suffix_array_dedup":
            expected[104] = f"{generate_text(104, 90)}[]"
        rows = docs.collect()
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id: row.text for row in rows} == expected
        )
        assert len(rows) == len(expected) + (name == "toxicity")
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
        assert {row[2:-1] for row in rows} == {
            tuple(f"own {column}" for column in COLLIDING_COLUMNS)
        }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, tables).collect()
    } == set(expected)


def test_empty_input_produces_empty_output(spark, tables):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_files(stage(spark, docs, tables))
        assert docs.isEmpty()


def test_end_to_end_run_removes_duplicates_and_packs_most_clean_documents(spark):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir("sf0.01")).collect()
    }
    texts = dict(read_table_rows("sf0.01", "documents", "doc_id", "text"))
    toxic_labels = dict(read_table_rows("sf0.01", "labels", "doc_id", "toxic"))
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
    assert sum(toxic_labels.get(doc_id, 0) for doc_id in packed_ids) < 0.2 * sum(
        toxic_labels.values()
    )
