"""Cluster near duplicates by 64-bit SimHash fingerprint, using a deletion-variant index.

Fingerprints within Hamming distance *k*, split into *k // 2 + 1* segments, differ by at most one bit in some
segment (Zhang et al., "HmSearch", 2013). Each segment value is indexed once per bit, with that bit as a wildcard.
An equi-join on these variants finds candidate pairs, which are then verified by exact Hamming distance.

Fingerprints and segment values are deduplicated before indexing, so a variant has at most two entries.
Fingerprints in hot buckets are connected without enumerating all pairs, and the result is still exact.
"""

from functools import partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tallyhouse.llm.corpus import read_documents, materialise
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import apply_block_udf
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A segment value with more fingerprints than this is a hot bucket. This affects the strategy, not the clusters.
HOT_BUCKET_THRESHOLD = 32

# ``version`` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_MAX_DOC_ID = (1 << 63) - 1
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with too few words forms a
    single shingle; a null or blank text has fingerprint 0.
    """
    return apply_block_udf(
        partial(_compute_fingerprints, shingle_words), "bigint", text
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and its ``component_id``.

    The component id is the minimum ``doc_id`` reachable in steps of at most ``max_distance`` bits. Duplicate rows
    are preserved. Rows with a null id still connect others; a cluster of only such rows has a null ``component_id``.
    """
    fingerprints = materialise(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_fingerprint_edges(nodes, max_distance, hot_threshold)
    )
    members = materialise(
        components.withColumnRenamed("node", "fingerprint").join(
            _with_shuffle_hint(nodes), "fingerprint"
        )
    )
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("least_id"))
    clusters = lookup_join(
        nodes,
        _with_shuffle_hint(
            lookup_join(members.drop("first_id"), _with_shuffle_hint(min_ids), ["root"])
        ),
        ["fingerprint"],
    )
    clusters = materialise(
        clusters.select(
            "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
        )
    )
    return lookup_join(fingerprints, _with_shuffle_hint(clusters), ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each cluster, with all its columns.

    Rows with the same id are each clustered by their own text, and a text hash breaks ties within a cluster.
    Among rows with the same id and text, an arbitrary one is kept. Null and blank texts form one cluster.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias(
        "doc_id"
    )
    keyed_docs = docs.select(
        doc_id, F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    fingerprints = materialise(
        keyed_docs.select(
            *_DOCUMENT_KEY, fingerprint("row.text", shingle_words).alias("fingerprint")
        )
    )
    representatives = _with_shuffle_hint(
        materialise(_get_cluster_representatives(fingerprints, max_distance))
    )
    # Only duplicate input rows need their texts aggregated; usually there are none, and Spark skips that join.
    unique_docs = keyed_docs.join(
        representatives.where(F.col("copies") == 1), _DOCUMENT_KEY, "left_semi"
    )
    duplicate_docs = keyed_docs.join(
        representatives.where(F.col("copies") > 1), _DOCUMENT_KEY, "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(_DOCUMENT_KEY)).select(
        "row.*"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return enough edges to connect all pairs within ``max_distance``. ``fingerprint`` values must be distinct."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must lie between 0 and 6")
    members = fingerprints.select(
        "fingerprint", F.inline(_segments(max_distance // 2 + 1))
    )
    buckets = materialise(members.groupBy("segment", "width", "value").count())
    is_hot = F.col("count") > hot_threshold

    exact_matches = buckets.where((F.col("count") > 1) & ~is_hot).select(
        "segment", "value", F.col("value").alias("near")
    )
    other_members = members.select(
        "segment", F.col("value").alias("near"), F.col("fingerprint").alias("other")
    )
    candidates = (
        _find_one_bit_neighbours(buckets.withColumn("crowded", is_hot))
        .unionByName(exact_matches)
        .join(_with_shuffle_hint(members), ["segment", "value"])
        .join(_with_shuffle_hint(other_members), ["segment", "near"])
        .where(
            (F.col("value") != F.col("near")) | (F.col("fingerprint") < F.col("other"))
        )
    )
    verified = candidates.where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )

    hot_members = members.join(
        buckets.where(is_hot), ["segment", "value"], "left_semi"
    ).select("fingerprint")
    return verified.select("fingerprint", "other").union(
        _find_hot_bucket_edges(materialise(hot_members.distinct()), max_distance)
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, so that Spark broadcasts neither side.

    Spark estimates table size from the Parquet files. A fingerprint takes a few bytes there but over a hundred
    in a hash table, and the estimate stays the same when each row is exploded into dozens of variants.
    """
    return df.hint("merge")


def _get_cluster_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return the minimum document key in each cluster, with its input row count as ``copies``."""
    doc_counts = fingerprints.groupBy("fingerprint", *_DOCUMENT_KEY).agg(
        F.count("*").alias("copies")
    )
    nodes = materialise(
        doc_counts.groupBy("fingerprint").agg(
            F.min(F.struct(*_DOCUMENT_KEY, "copies")).alias("first")
        )
    )
    components = connected_components(
        find_fingerprint_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clusters = lookup_join(
        nodes, _with_shuffle_hint(components), ["fingerprint"]
    ).groupBy(F.coalesce("root", "fingerprint"))
    return clusters.agg(F.min("first").alias("first")).select("first.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    rows = parent_indices(lengths_to_offsets(shingle_counts))
    shingles = words.passages(
        starts, np.minimum(starts + shingle_words, words.bounds[rows + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    byte_counts = (
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256)
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in byte_counts]
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _segments(n_segments: int) -> Column:
    """Split the fingerprint into near-equal segments, returning the index, ``width`` and ``value`` of each."""
    segments = []
    for index, (low, high) in enumerate(
        pairwise(64 * i // n_segments for i in range(n_segments + 1))
    ):
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - high + low
        ).alias("value")
        segments.append(
            F.struct(
                F.lit(index).alias("segment"), F.lit(high - low).alias("width"), value
            )
        )
    return F.array(*segments)


def _find_one_bit_neighbours(buckets: DataFrame) -> DataFrame:
    """Return the (``value``, ``near``) pairs in each ``segment`` that differ by one bit, unless both buckets are hot."""
    variants = buckets.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    variants = variants.withColumn(
        "variant", F.expr("value & ~shiftleft(1L, wildcard)")
    )
    join_keys = ["variant", "wildcard", "segment"]
    is_bit_clear = F.col("variant") == F.col("value")
    zero_variants = variants.where(is_bit_clear).select(*join_keys, "crowded")
    one_variants = variants.where(~is_bit_clear).select(
        *join_keys, F.col("crowded").alias("near_crowded")
    )
    matches = zero_variants.join(_with_shuffle_hint(one_variants), join_keys).where(
        ~(F.col("crowded") & F.col("near_crowded"))
    )
    return matches.selectExpr(
        "segment", "variant AS value", "variant | shiftleft(1L, wildcard) AS near"
    )


def _find_hot_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints through their Hamming midpoints, with work linear in the number of fingerprints.

    Two fingerprints are within distance *k* if some point is within *floor(k / 2)* of one and *ceil(k / 2)* of the
    other. The smallest fingerprint in a point's inner radius is therefore within *k* of all in its outer radius.
    """
    hubs = (
        _expand_hamming_ball(fingerprints, max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    edges = _expand_hamming_ball(fingerprints, (max_distance + 1) // 2).join(
        _with_shuffle_hint(hubs), "point"
    )
    return edges.where(F.col("fingerprint") != F.col("other")).select(
        "fingerprint", "other"
    )


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into one row per ``point`` within Hamming distance ``radius``."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    masks = [
        reduce(int.__or__, subset, 0)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]
    exploded = fingerprints.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(masks)), "array<bigint>"))
    )
    return exploded.select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
