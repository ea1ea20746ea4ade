from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.sharding import assign_shards, balanced_shards, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import collect_by_id, generate_text, create_texts_df


def group_by_shard(rows) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    actual = collect_by_id(balanced_shards(spark, sample_dir))
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(read_documents(spark, sample_dir)).items()
    }
    shards = group_by_shard(actual.values())
    shard_ids_by_content = defaultdict(list)
    assert actual.keys() == texts.keys() and shards.keys() == set(range(16))
    for doc_id, row in actual.items():
        content = texts[doc_id].encode()
        assert (row["size"], row["text_crc32"]) == (len(content) + 1, crc32(content))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shard_ids_by_content[content].append(row["shard"])
    shard_sizes = [sum(row["size"] for row in shard) for shard in shards.values()]
    max_doc_size = max(row["size"] for row in actual.values())
    assert all(
        abs(size - sum(shard_sizes) / 16) <= max_doc_size for size in shard_sizes
    )
    assert all(
        len(set(shard_ids)) == 1
        for content, shard_ids in shard_ids_by_content.items()
        if (len(content) + 1) * len(shard_ids) <= max_doc_size
    )


def test_grid_is_split_at_median_of_widest_dimension(spark):
    grid_df = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "1 AS size", "id % 64 AS x", "id div 64 AS y", "7 AS flat"
    )
    shards = group_by_shard(
        collect_rows(assign_shards(grid_df, ["flat", "x", "y"], target_bytes=1024))
    )
    quadrants = [
        {(row["x"] // 32, row["y"] // 32) for row in shards[shard_id]}
        for shard_id in sorted(shards)
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_medians_are_weighted_and_odd_shard_counts_split_proportionally(spark):
    df = spark.range(120).selectExpr(
        "id AS doc_id", "if(id < 20, 10, 1) AS size", "id AS x"
    )
    shards = group_by_shard(collect_rows(assign_shards(df, ["x"], target_bytes=100)))
    assert [len(shards[shard_id]) for shard_id in range(3)] == [10, 10, 100]


def test_skewed_group_is_split_across_shards(spark, as_if_huge):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "5 AS size", "greatest(id - 2000, 0) AS copy", "'a' AS source"
    )
    shards = group_by_shard(
        collect_rows(assign_shards(df, ["source", "size"], shards=4, group="copy"))
    )
    assert all(abs(len(shards[shard_id]) - 1000) <= 3 for shard_id in range(4))


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, 5, None, float("nan")),
        (1, 5, None, float("nan")),
        (None, None, "a", None),
        (2, 9, "b", float("inf")),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, size int, source string, x double")
    df = df.withColumns(
        dict.fromkeys(["node", "weight", "place", "row", "shard"], F.lit("mine"))
    )
    assignments = collect_rows(assign_shards(df, ["source", "x"], shards=4))
    assert len(assignments) == 4 and group_by_shard(assignments).keys() <= set(range(4))
    assert {
        (row["node"], row["weight"], row["place"], row["row"]) for row in assignments
    } == {("mine",) * 4}


def test_written_shards_contain_every_document(spark, tmp_path):
    docs_df = create_texts_df(
        spark, [(n, generate_text(n, 20)[:99]) for n in range(40)]
    )
    write_shards(docs_df, str(tmp_path / "shards"), target_bytes=2000)
    shards = [
        collect_by_id(spark.read.parquet(str(shard_dir)))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert list(map(len, shards)) == [20, 20] and shards[0] | shards[
        1
    ] == collect_by_id(docs_df)


def test_written_shards_are_balanced_with_duplicate_or_null_ids(spark, tmp_path):
    docs_df = create_texts_df(
        spark,
        [(7 if n % 4 else None, generate_text(n, 20)[:99]) for n in range(40)],
        "row",
        "text_hash",
    )
    write_shards(docs_df, str(tmp_path / "shards"), target_bytes=2000)
    shards = [
        collect_rows(spark.read.parquet(str(shard_dir)))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert list(map(len, shards)) == [20, 20]
    assert_same_rows(docs_df, shards[0] + shards[1])


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(balanced_shards(spark, no_corpus_dir)) == []


def test_requires_target_size_or_shard_count(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), ["id"])
