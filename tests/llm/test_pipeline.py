import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.corpus import read_documents, materialise
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import SCHEMA, collect_by_id, generate_text, write_documents

PASSAGE = generate_text(1, 80)
TEXTS = {
    1: f"{generate_text(2, 3000)}\n{PASSAGE}",
    2: generate_text(3, 200),
    3: "12 34 " * 50,
    4: None,
    5: "too short",
    6: f"{generate_text(4, 30)} " * 4,
    7: generate_text(3, 200).upper(),
    8: f"{generate_text(5, 100)}\n{PASSAGE}\n{generate_text(6, 100)}",
}


@pytest.fixture
def planted_dir(tmp_path) -> str:
    documents = [
        {"doc_id": doc_id, "text": text, "lang": "en", "n_chars": len(text or "")}
        for doc_id, text in TEXTS.items()
    ]
    return write_documents(tmp_path, documents)


def test_pipeline_chains_stages_and_resumes_interrupted_run(
    spark, planted_dir, tmp_path
):
    output_dir = tmp_path / "output"
    (output_dir / "near_dedup/attempt-0001/_temporary").mkdir(parents=True)
    chunks = collect_rows(corpus_pipeline.run(spark, planted_dir, str(output_dir)))
    stage_dfs = [
        spark.read.parquet(str(max((output_dir / name).iterdir())))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == SCHEMA.names for df in stage_dfs)
    assert [set(collect_by_id(df)) for df in stage_dfs] == [
        {1, 2, 5, 6, 7, 8},
        {1, 2, 7, 8},
        {1, 2, 8},
        {1, 2, 8},
    ]
    expected_texts = {
        1: TEXTS[1],
        2: TEXTS[2],
        8: f"{generate_text(5, 100)}\n{generate_text(6, 100)}",
    }
    assert all(
        (row["text"], row["n_chars"])
        == (expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id, row in collect_by_id(stage_dfs[-1]).items()
    )
    assert {chunk["doc_id"] for chunk in chunks} == {1, 2, 8}
    assert all(len(chunk["ids"]) == 4 * chunk["length"] for chunk in chunks)

    written_paths = sorted(output_dir.rglob("*"))
    assert_same_rows(corpus_pipeline.run(spark, planted_dir, str(output_dir)), chunks)
    assert sorted(output_dir.rglob("*")) == written_paths

    shutil.copy(
        tmp_path / "documents.parquet/0.parquet",
        tmp_path / "documents.parquet/late.parquet",
    )
    with pytest.raises(ValueError, match="other files"):
        corpus_pipeline.run(spark, planted_dir, str(output_dir))


def test_stages_handle_duplicate_rows_null_ids_and_extra_columns(spark, planted_dir):
    docs_df = read_documents(spark, planted_dir)
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", F.lit(None)))
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["row", "draw", "kept", "fingerprint", "start", "length"], F.lit("mine")
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialise(
            stage(spark, docs_df, planted_dir)
        )
        assert docs_df.dtypes == input_dtypes
    assert collect_by_id(docs_df).keys() == {
        row["doc_id"]
        for row in collect_rows(corpus_pipeline.packing(spark, docs_df, planted_dir))
    }
    assert collect_by_id(docs_df).keys() == {1, 2, 8}


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(corpus_pipeline.run(spark, no_corpus_dir)) == []
