import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.neighbours import (
    CONFIDENCE,
    Quantizer,
    build_index,
    load_index,
    nearest_neighbours,
    save_index,
    search,
)
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def create_vectors_df(spark, rows):
    table = pa.Table.from_pylist(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows], SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def recall(results: list[dict], matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against an exact search. Also assert that ranks and scores are correct."""
    hits = 0
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        scores = matrix.astype(float) @ matrix[query_id].astype(float)
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: (-row["score"], row["vec_id"]),
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert [row["score"] for row in neighbours] == pytest.approx(
            [scores[row["vec_id"]] for row in neighbours], rel=1e-12
        )
        hits += len(
            {row["vec_id"] for row in neighbours} & set(np.argsort(-scores)[:k])
        )
    return hits / len(results)


def test_recall_on_sample_data(spark, large_sample_dir):
    embeddings = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(embeddings["embedding"].to_pylist())
    assert (
        recall(
            collect_rows(nearest_neighbours(spark, large_sample_dir)),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        > 0.99
    )


def test_recall_across_blocks_with_uncentred_unnormalised_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        (rng.normal(size=(3000, 300)) + 2) * rng.lognormal(0, 0.1, (3000, 1))
    ).astype(np.float32)
    vectors_df = create_vectors_df(spark, enumerate(matrix))
    result_df = search(
        build_index(vectors_df),
        vectors_df.where("vec_id % 50 = 0"),
        10,
        block_bits=320 * 500,
    )
    assert recall(collect_rows(result_df), matrix, range(0, 3000, 50), 10) > 0.99


def test_estimates_are_unbiased_with_calibrated_bounds_that_prune_candidates():
    matrix = np.random.default_rng(2).normal(size=(5000, 64)) + 1
    quantizer = Quantizer(matrix.mean(axis=0), bits=256, seed=0)
    encoded = quantizer.encode(matrix[50:])
    estimates, errors = map(np.array, zip(*quantizer.estimate(matrix[:50], **encoded)))
    exact_scores = matrix[:50] @ matrix[50:].T
    z_scores = (estimates - exact_scores) / errors
    assert (
        encoded["code"].shape == (4950, 32)
        and abs(z_scores.mean()) < 0.02
        and 0.9 < z_scores.std() < 1.05
    )
    assert (
        estimates + CONFIDENCE * errors >= np.sort(exact_scores)[:, [-20]]
    ).mean() < 0.05


def test_search_handles_ties_invalid_vectors_and_duplicate_rows(spark):
    valid_rows = [
        (5, [1, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (4, [1]),
        (0, [2, 1]),
        (9, [-1, 0]),
    ]
    invalid_rows = [
        *enumerate([None, [], [0, 0], [9, None], [9, np.nan], [np.inf, 1]], start=10),
        (None, [9, 9]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["code", "band", "score"], F.lit("mine"))
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id IN (0, 3) OR vec_id > 9"), 20
    )
    assert sorted(result_df.collect()) == [
        *[(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 9, -2.0)],
        *[(3, 1, 0, 2.0), (3, 2, 4, 1.0), (3, 3, 5, 1.0), (3, 4, 9, -1.0)],
    ]


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = create_vectors_df(spark, [(n, [0.1, 0.7, -0.3]) for n in range(2000)])
    result_df = search(build_index(vectors_df), vectors_df.where("vec_id = 1"), 3)
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_skewed_id_is_deduplicated_by_best_score_across_blocks(spark):
    rows = [
        (0, [1, 0]),
        (1, [3, 1]),
        *[(2, [2, 1])] * 500,
        *((3, [n / 100, 1]) for n in range(401)),
    ]
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df)
    result_df = search(index, vectors_df.where("vec_id = 0"), 5, block_bits=256 * 50)
    assert index.size == 404 and sorted(result_df.collect()) == [
        (0, 1, 3, 4.0),
        (0, 2, 1, 3.0),
        (0, 3, 2, 2.0),
    ]


def test_reloaded_index_returns_same_results(spark, tmp_path):
    vectors_df = create_vectors_df(
        spark,
        enumerate(
            np.random.default_rng(3).normal(1, size=(300, 16)).astype(np.float32)
        ),
    )
    index = build_index(vectors_df, seed=5)
    queries_df = vectors_df.where("vec_id < 5")
    with pytest.raises(FileNotFoundError):
        load_index(spark, str(tmp_path))
    save_index(index, str(tmp_path))
    assert_same_rows(
        search(load_index(spark, str(tmp_path)), queries_df, 3),
        collect_rows(search(index, queries_df, 3)),
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [])
    assert collect_rows(search(build_index(vectors_df), vectors_df, 5)) == []
