import random
from itertools import accumulate, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    BestFitPacker,
    pack_documents,
    packed_pieces,
    assign_chunks_to_sequences,
    word_encoding,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import create_texts_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(word_encoding().definition)
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
    )


def group_contiguous_chunks(
    chunks: list[dict], group_col: str, offset_col: str
) -> dict[int, list[dict]]:
    """Group chunks by document or sequence and assert that each group is contiguous."""
    groups = {
        key: list(group)
        for key, group in groupby(
            sorted(chunks, key=itemgetter(group_col, offset_col)), itemgetter(group_col)
        )
    }
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == [
            0,
            *accumulate(chunk["length"] for chunk in group[:-1]),
        ]
    return groups


def test_best_fit_packer_matches_linear_scan():
    rng, packer, sequence_lengths = random.Random(0), BestFitPacker(100), []
    for length in (rng.randint(1, 100) for _ in range(2000)):
        expected_offset = max(
            (size for size in sequence_lengths if size + length <= 100), default=0
        )
        sequence_lengths += [] if expected_offset else [0]
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == expected_offset
        sequence_lengths[sequence_id] += length


def test_every_token_is_packed_once_with_little_padding(
    spark, corpus, corpus_dir, ids_of
):
    chunks = collect_rows(packed_pieces(spark, corpus_dir))
    chunks_by_doc = group_contiguous_chunks(chunks, "doc_id", "start")
    chunks_by_sequence = group_contiguous_chunks(chunks, "sequence_id", "offset")
    assert len(chunks_by_doc) == len(corpus)
    for document in corpus:
        token_ids = ids_of(document["text"])
        windows = [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
        actual = list(
            map(
                itemgetter("length", "ids_crc32", "doc_tokens"),
                chunks_by_doc[document["doc_id"]],
            )
        )
        assert actual == [
            (len(window), crc32(window), len(token_ids)) for window in windows
        ]
    sequence_lengths = [
        sum(chunk["length"] for chunk in group) for group in chunks_by_sequence.values()
    ]
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )


def test_longest_chunks_are_packed_first_regardless_of_partitioning(spark):
    chunks_df = spark.createDataFrame(
        list(enumerate([3, 3, 3, 7, 7, 7])), "doc_id int, length int"
    )
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["lane", "piece", "offset"], F.lit("mine"))
    )
    assignments = collect_rows(
        assign_chunks_to_sequences(chunks_df.coalesce(1), lanes=1, window=10)
    )
    assert {(row["length"], row["offset"], row["lane"]) for row in assignments} == {
        (7, 0, "mine"),
        (3, 7, "mine"),
    }
    assert_same_rows(
        assign_chunks_to_sequences(chunks_df.repartition(3), lanes=1, window=10),
        assignments,
    )


def test_sequence_ids_are_unique_across_lanes(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "1 + id * id % 61 AS length"
    )
    chunks_by_sequence = group_contiguous_chunks(
        collect_rows(assign_chunks_to_sequences(chunks_df, lanes=20, window=64)),
        "sequence_id",
        "offset",
    )
    assert sum(map(len, chunks_by_sequence.values())) == 3000
    assert all(
        group[-1]["offset"] + group[-1]["length"] <= 64
        for group in chunks_by_sequence.values()
    )


def test_sequences_contain_chunk_tokens_followed_by_padding(spark, ids_of):
    texts = {1: "a " * 7, 2: "b " * 20, 3: None, None: "no id"}
    docs_df = create_texts_df(
        spark, [*texts.items(), (1, texts[1])], "ids", "length", "start"
    )
    sequences = collect_rows(
        pack_documents(docs_df, word_encoding(), window=8, pad_id=9)
    )
    total_tokens = 0
    for sequence in sequences:
        chunk_tokens = [
            ids_of(texts[chunk["doc_id"]])[chunk["start"] :][: chunk["length"]]
            for chunk in sequence["pieces"]
        ]
        token_ids = np.concatenate(chunk_tokens).tolist()
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == token_ids + [9] * (
            8 - len(token_ids)
        )
        total_tokens += len(token_ids)
    assert (total_tokens, len(sequences)) == (8 + 8 + 21 + 1 + 3, 6)


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(packed_pieces(spark, no_corpus_dir)) == []
