import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import materialise
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    cluster_near_duplicates,
    simhash_classes,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import collect_by_id, generate_text, split_words, create_texts_df
from tests.plans import get_executed_plan


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: np.ndarray, distance: int
) -> list[list[int]]:
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    ).tolist()


def reference_component_roots(num_nodes: int, edges: list) -> list[int]:
    roots = list(range(num_nodes))
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def collect_edges(
    spark, fingerprints: np.ndarray, distance: int, crowd: int
) -> list[tuple[int, int]]:
    signed_fingerprints = fingerprints.view(np.int64)
    index_by_fingerprint = {
        value: index for index, value in enumerate(signed_fingerprints.tolist())
    }
    edges_df = find_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        distance,
        crowd,
    )
    return [
        (index_by_fingerprint[edge["fingerprint"]], index_by_fingerprint[edge["other"]])
        for edge in collect_rows(edges_df)
    ]


def test_clusters_match_all_pairs_comparison(spark, corpus, corpus_dir):
    actual = collect_by_id(simhash_classes(spark, corpus_dir))
    doc_ids = [document["doc_id"] for document in corpus]
    fingerprints = [reference_fingerprint(document["text"]) for document in corpus]
    roots = reference_component_roots(
        len(doc_ids), find_pairs_within_distance(np.array(fingerprints, np.uint64), 2)
    )
    assert doc_ids == sorted(doc_ids) and len(set(roots)) < len(set(fingerprints))
    assert actual == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": doc_ids[root],
        }
        for doc_id, value, root in zip(doc_ids, fingerprints, roots)
    }


@pytest.mark.parametrize(
    "distance, crowd", [(0, 3), (1, 3), (2, 1), (2, 4), (2, 1000), (3, 4), (4, 12)]
)
def test_edges_are_valid_and_connect_all_pairs_within_distance(
    spark, as_if_huge, distance, crowd
):
    rng = random.Random(distance)
    values = [0, 1 << 63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(900):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = np.unique(np.array(values, np.uint64))
    edges = collect_edges(spark, fingerprints, distance, crowd)
    close_pairs = find_pairs_within_distance(fingerprints, distance)
    assert set(edges) <= set(map(tuple, close_pairs))
    assert reference_component_roots(
        len(fingerprints), edges
    ) == reference_component_roots(len(fingerprints), close_pairs)


def test_edge_count_stays_linear_for_skewed_fingerprints(spark):
    fingerprints = np.unique(
        np.random.default_rng(0).integers(0, 1 << 18, 2000).astype(np.uint64)
    )
    edges = collect_edges(spark, fingerprints, 2, crowd=32)
    assert len(edges) <= 65 * len(fingerprints)
    assert reference_component_roots(
        len(fingerprints), list(set(edges))
    ) == reference_component_roots(
        len(fingerprints), find_pairs_within_distance(fingerprints, 2)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(1, 5000)
    other_text = generate_text(2, 80)
    rows = [
        (7, long_text),
        (3, long_text + " end"),
        (9, long_text.upper()),
        (5, other_text),
        (5, other_text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    docs_df = create_texts_df(spark, rows, "fingerprint", "component_id", "row")
    deduplicated = collect_by_id(drop_near_duplicates(docs_df))
    assert deduplicated.keys() == {3, 5, 8} and all(
        row in collect_rows(docs_df) for row in deduplicated.values()
    )


def test_deduplication_keeps_every_cluster_with_duplicate_or_null_ids(
    spark, as_if_huge
):
    a_text = f"a {generate_text(1, 80)}"
    z_text = f"z {generate_text(2, 80)}"
    other_text = generate_text(3, 80)
    expected_rows = [
        (1, a_text),
        (2, z_text),
        (2, other_text),
        (None, generate_text(4, 80)),
        (None, generate_text(5, 80)),
    ]
    duplicate_rows = [
        (2, a_text),
        (None, z_text),
        *[(2, other_text)] * 300,
        expected_rows[-1],
    ]
    assert_same_rows(
        drop_near_duplicates(create_texts_df(spark, duplicate_rows + expected_rows)),
        collect_rows(create_texts_df(spark, expected_rows)),
    )


def test_fingerprint_variants_from_small_file_are_not_broadcast(spark):
    fingerprints_df = materialise(
        spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert "Broadcast" not in get_executed_plan(find_fingerprint_edges(fingerprints_df))


def test_deduplication_does_not_broadcast_retained_rows(spark):
    deduplicated_df = drop_near_duplicates(
        create_texts_df(
            spark,
            [
                (1, generate_text(1, 80)),
                (2, generate_text(2, 80)),
                (3, generate_text(1, 80)),
            ],
        )
    )
    assert "Broadcast" not in get_executed_plan(deduplicated_df)
    assert collect_by_id(deduplicated_df).keys() == {1, 2}


def test_cluster_table_is_not_broadcast(spark):
    clusters_df = cluster_near_duplicates(
        create_texts_df(
            spark,
            [
                (1, generate_text(1, 80)),
                (2, generate_text(2, 80)),
                (3, generate_text(1, 80)),
            ],
        )
    )
    assert "Broadcast" not in get_executed_plan(clusters_df)
    assert {
        doc_id: row["component_id"]
        for doc_id, row in collect_by_id(clusters_df).items()
    } == {1: 1, 2: 2, 3: 1}


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(simhash_classes(spark, no_corpus_dir)) == []
