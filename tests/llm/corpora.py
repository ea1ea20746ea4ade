"""Test documents and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  two   words\n",
    "12 345 -- 6.7",
    "Ünï ÜNÏ no break space   \u0085 \x1c x 　\n\n y",
    "é ́x ΟΔΟΣ İ ﬁ 漢字のテキスト 🙂🙃 ▁ mark nul\x00byte",
    "it's  <|endoftext|> 'll \n<|startoftext|>\n\n # $ % & * | <b>",
    "same line\nsame line\n \n \nsame line \nsame line\r\nsame line",
    "la " * 3000,
    "x" * 5000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents(first_id: int) -> list[dict]:
    """Build documents covering edge-case texts, a text longer than one block, and many exact and near duplicates.

    All columns other than ``doc_id`` and ``text`` are null.
    """
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 150_000), *[generate_text(1, 60)] * 100]
    texts += [
        f"{generate_text(2, 400)} {generate_text(seed, 2)}" for seed in range(3, 150)
    ]
    return [
        dict.fromkeys(SCHEMA.names) | {"doc_id": first_id + n, "text": text}
        for n, text in enumerate(texts)
    ]


def write_documents(output_dir: Path, documents: list[dict], num_files: int = 3) -> str:
    (output_dir / "documents.parquet").mkdir()
    for n in range(num_files):
        pq.write_table(
            pa.Table.from_pylist(documents[n::num_files], SCHEMA),
            output_dir / f"documents.parquet/{n}.parquet",
        )
    return str(output_dir)


def create_texts_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *conflicting_cols: str,
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, adding each of ``conflicting_cols`` with the value 'mine'."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .select("*", *(F.lit("mine").alias(name) for name in conflicting_cols))
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
