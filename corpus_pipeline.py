"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last preserve
their input columns. Null and blank texts are dropped in the first stage, and duplicate rows in the third.
A row with a null id is kept unless it is a near duplicate of a row that has an id. See each operator's
docstring for details. Empty input produces empty output.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.language import filter_by_language, train_with_holdout
from tallyhouse.llm.packing import (
    chunk_documents,
    get_bucket_count,
    assign_chunks_to_sequences,
    with_checksums,
    word_encoding,
)
from tallyhouse.llm.repetition import drop_repetitive
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substrings import drop_repeated_passages
from tallyhouse.session import build_session
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import create_scratch_dir

_CORPUS_RECORD = "corpus.json"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one of the corpus's labelled languages."""
    return filter_by_language(docs, train_with_holdout(docs))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short or repetitive documents."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return drop_repeated_passages(docs, window=50)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return assign_chunks_to_sequences(
        with_checksums(chunk_documents(docs, word_encoding())), get_bucket_count(docs)
    )


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the final output.

    Each stage is written as Parquet under ``output_dir`` (default: a scratch directory) and read back for the next.
    Rerunning with the same ``output_dir`` resumes after the last completed stage. Raises ``ValueError``
    if the list of input files has changed, since the stored stage outputs would be stale.
    """
    output = Folder(spark, output_dir or create_scratch_dir(spark))
    docs = read_documents(spark, sf_dir)
    _validate_corpus_identity(output, docs)
    for name, stage in STAGES:
        attempts = (output / name).names("attempt-")
        attempt_dir = output / name / f"attempt-{len(attempts):04d}"
        if not (attempt_dir / "_SUCCESS").exists():
            attempt_dir = output / name / f"attempt-{len(attempts) + 1:04d}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
        docs = spark.read.parquet(attempt_dir.path)
    return docs


def _validate_corpus_identity(output: Folder, docs: DataFrame) -> None:
    fingerprint = {
        "files_sha256": sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
    }
    if (stored_fingerprint := output.read_json(_CORPUS_RECORD)) is None:
        output.publish_json(_CORPUS_RECORD, fingerprint)
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"{output.path} holds stages that were made from other files; choose a new folder"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.corpus, arguments.output).count()} pieces were packed"
    )
