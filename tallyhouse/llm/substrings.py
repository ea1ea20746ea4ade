"""Deduplicate long substrings that occur in an earlier document, using a compacted de Bruijn graph.

Each window of *k* words is an edge from its first to its last *k - 1* words, so a text is a walk in the graph.

1. **Regions.** Identical windows have the same minimizer, the minimum hash of their short word n-grams. A window
   whose minimizer occurs in only one document cannot be a duplicate. The rest form the candidate regions.
   A region identical to one in an earlier document is a full duplicate and skips the graph. All other regions
   enter the graph, including each copy within a document, since a document is never its own source.
2. **Junctions.** One aggregation finds the edges where walks merge or branch: those that don't always have the
   same predecessor and successor (Minkin, Pham and Medvedev, "TwoPaCo", 2017).
3. **Paths.** Joining the junctions to the walks compacts the walks into nonbranching paths. A walk that includes
   one edge of a path includes all of it, so a path of any length is one row.
4. **Spans.** Each path is joined to its earliest occurrence, its source. It is a repeated span if the source is
   in an earlier document and the words at both locations have the same SHA-256.

Skewed keys, such as a passage in a third of the corpus, are partially aggregated before each shuffle and split
by Spark in each join.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    strings_to_bytes,
    span_coverage_mask,
    list_sums,
    mixed,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.corpus import read_documents, materialise
from tallyhouse.llm.words import WHITESPACE_PATTERN, Words
from tallyhouse.llm.workers import get_lengths, map_text_blocks, apply_block_udf
from tallyhouse.operators.joins import lookup_join

WINDOW_WORDS = 50

# ``version`` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_REGION_KEY = [*_DOCUMENT_KEY, "region"]
_KEY_SCHEMA = "doc_id bigint, version int"
_PATH_SCHEMA = f"{_KEY_SCHEMA}, start int, end int, path binary, digest binary"
_TRIMMED_SCHEMA = "text string, n_words bigint, n_removed bigint"


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return spans that together cover exactly the windows also found in a document with a smaller ``doc_id``.

    Each span is the half-open word range from ``start`` to ``end`` in one ``version`` of a ``doc_id``, and matches
    the words from ``source_start`` in ``source_id``. Spans may overlap. Repeats within the same id and rows with
    a null id are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.where(F.isnotnull("doc_id")).select(*_document_keys(), "text")
    regions = materialise(_shared_regions(texts, window))
    earliest_docs = materialise(
        regions.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    source_regions = regions.join(earliest_docs, ["digest", "doc_id"], "left_semi")
    walks = materialise(
        source_regions.select(*_DOCUMENT_KEY, F.col("start").alias("region"), "text")
    )
    paths = materialise(_nonbranching_paths(walks, window)).unionByName(
        regions.drop("text")
    )
    sources = paths.groupBy("path").agg(
        F.min(F.struct("doc_id", "start", "digest")).alias("source")
    )
    is_verified = (F.col("source.doc_id") < F.col("doc_id")) & (
        F.col("source.digest") == F.col("digest")
    )
    source_cols = [
        F.col("source.doc_id").alias("source_id"),
        F.col("source.start").alias("source_start"),
    ]
    return (
        lookup_join(paths, sources, ["path"])
        .where(is_verified)
        .select(*_DOCUMENT_KEY, "start", "end", *source_cols)
    )


def trim_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each input ``row`` as a struct, its ``text`` with repeated spans removed, ``n_words`` and ``n_removed``.

    Windows are matched against the untrimmed input. Words are removed with their trailing whitespace, and all
    other text is preserved; null text stays null and has no words. Duplicate rows each get the same result.
    """
    spans = repeated_spans(docs, window).groupBy(*_DOCUMENT_KEY).agg(_collect_spans())
    joined = docs.select(F.struct("*").alias("row"), *_document_keys()).join(
        materialise(spans), _DOCUMENT_KEY, "left"
    )
    trimmed = joined.select(
        "row",
        apply_block_udf(_remove_spans, _TRIMMED_SCHEMA, "row.text", "spans").alias(
            "trimmed"
        ),
    )
    return trimmed.select("row", "trimmed.*").withColumn(
        "text", F.coalesce("text", "row.text")
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated spans from ``text`` and update ``n_chars`` if present. Drop rows that lose all their words."""
    is_trimmed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_trimmed, n_chars).otherwise(F.col("row.n_chars"))
        )
    retained_docs = trim_repeats(docs, window).where(
        ~is_trimmed | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(row.alias("row")).select("row.*")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of its remaining words, space-joined."""
    irregular_whitespace = (
        rf"(?: {WHITESPACE_PATTERN}|[\x09-\x0D]){WHITESPACE_PATTERN}*"
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), irregular_whitespace, " ")
    )
    trimmed = trim_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return trimmed.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def _document_keys() -> list[Column]:
    return [F.col("doc_id").cast("bigint"), F.hash("text").alias("version")]


def _collect_spans() -> Column:
    return F.collect_set(F.struct("start", "end")).alias("spans")


def _shared_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return each run of windows whose minimizers also occur in other documents, as a path row with its ``text``."""
    runs = map_text_blocks(
        texts,
        partial(_minimizer_runs, window),
        f"{_KEY_SCHEMA}, start int, end int, minimizer bigint",
    )
    runs = materialise(runs)
    minimizers = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_runs = runs.join(
        materialise(minimizers.where("is_shared")), "minimizer", "left_semi"
    )
    candidates = texts.join(
        materialise(shared_runs.groupBy(*_DOCUMENT_KEY).agg(_collect_spans())),
        _DOCUMENT_KEY,
    )
    return map_text_blocks(
        candidates.dropDuplicates(_DOCUMENT_KEY),
        partial(_extract_regions, window),
        f"{_PATH_SCHEMA}, text string",
    )


def _nonbranching_paths(regions: DataFrame, window: int) -> DataFrame:
    """Return the location of each occurrence of a nonbranching ``path``, and the ``digest`` of its words."""
    edges = map_text_blocks(
        regions,
        partial(_extract_edges, window),
        f"{_KEY_SCHEMA}, region int, start int, edge bigint, neighbours bigint",
    )
    graph = edges.groupBy("edge").agg(
        (F.min("neighbours") < F.max("neighbours")).alias("is_junction")
    )
    # There are far fewer junctions than edges, so use a shuffle hash join to avoid sorting the edges.
    junction_edges = edges.join(
        materialise(graph.where("is_junction")).hint("shuffle_hash"),
        "edge",
        "left_semi",
    )
    junctions = materialise(
        junction_edges.groupBy(*_REGION_KEY).agg(
            F.collect_list("start").alias("junctions")
        )
    )
    return map_text_blocks(
        regions.join(junctions, _REGION_KEY, "left"),
        partial(_split_into_paths, window),
        _PATH_SCHEMA,
    )


def _minimizer_runs(window: int, block: pa.RecordBatch) -> dict:
    """Return the ranges of consecutive windows that have the same minimizer."""
    words = Words.of(block["text"])
    ngram_size = max(1, window // 4)
    starts, offsets = _window_starts(words, window)
    ngram_hashes = _sliding_reduce(mixed, _word_hashes(words), ngram_size)
    minimizers = _sliding_reduce(np.minimum, ngram_hashes, window - ngram_size + 1)[
        starts
    ]
    rows, start, end = find_runs(minimizers, offsets)
    minimizer = minimizers[start].view(np.int64)
    return _keys(block, rows) | {
        "start": start - offsets[rows],
        "end": end - offsets[rows],
        "minimizer": minimizer,
    }


def _extract_regions(window: int, block: pa.RecordBatch) -> dict:
    words = Words.of(block["text"])
    is_shared = _in_spans(block["spans"], words.bounds)
    runs = find_runs(is_shared, words.bounds)
    rows, start, end = (values[is_shared[runs[1]]] for values in runs)
    passages = list(words.passages(start, end + window - 1))
    return _keys(block, rows) | {
        "start": start - words.bounds[rows],
        "end": end + window - 1 - words.bounds[rows],
        "path": [xxh3_128_digest(passage, seed=1) for passage in passages],
        "digest": [sha256(passage).digest() for passage in passages],
        "text": pa.array(passages, pa.binary()).view(pa.string()),
    }


def _extract_edges(window: int, block: pa.RecordBatch) -> dict:
    """Return each region's edges with a hash of their predecessor and successor, using 0 at region boundaries."""
    words = Words.of(block["text"])
    starts, offsets = _window_starts(words, window)
    edges = _sliding_reduce(mixed, _word_hashes(words), window)[starts]
    rows = parent_indices(offsets)
    prev_edges = np.roll(edges, 1)
    next_edges = np.roll(edges, -1)
    prev_edges[offsets[:-1]] = next_edges[offsets[1:] - 1] = 0
    return _keys(block, rows) | {
        "region": block["region"].take(rows),
        "start": starts - words.bounds[rows],
        "edge": edges.view(np.int64),
        "neighbours": mixed(prev_edges, next_edges).view(np.int64),
    }


def _split_into_paths(window: int, block: pa.RecordBatch) -> dict:
    """Split each walk before and after its junctions. A path is identified by a 128-bit hash of its first edge."""
    words = Words.of(block["text"])
    starts, offsets = _window_starts(words, window)
    junctions = block["junctions"].flatten().to_numpy() + np.repeat(
        offsets[:-1], get_lengths(block["junctions"])
    )
    labels = np.full(len(starts), -1)
    labels[junctions] = junctions
    rows, run_start, run_end = find_runs(labels, offsets)
    start = starts[run_start]
    end = starts[run_end - 1] + window
    shift = (block["region"].to_numpy() - words.bounds[:-1])[rows]
    return _keys(block, rows) | {
        "start": start + shift,
        "end": end + shift,
        "path": list(map(xxh3_128_digest, words.passages(start, start + window))),
        "digest": [sha256(passage).digest() for passage in words.passages(start, end)],
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Remove the spans from each text. Unchanged texts are returned as null to avoid sending them back to the JVM."""
    data, byte_offsets = strings_to_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.append(True, is_space)
    can_start_word[byte_offsets] = True
    word_starts = np.flatnonzero(can_start_word[:-1] & ~is_space)
    offsets = np.searchsorted(word_starts, byte_offsets)
    is_removed = _in_spans(spans, offsets)
    runs = find_runs(is_removed, offsets)
    rows, start, end = (values[is_removed[runs[1]]] for values in runs)
    byte_starts = word_starts[start]
    byte_lengths = (
        np.minimum(np.append(word_starts, len(data))[end], byte_offsets[rows + 1])
        - byte_starts
    )
    trimmed_offsets = (
        byte_offsets
        - lengths_to_offsets(byte_lengths)[
            np.searchsorted(rows, np.arange(len(offsets)))
        ]
    )
    trimmed = to_binary_array(
        np.delete(data, concat_ranges(byte_starts, byte_lengths)), trimmed_offsets
    ).view(pa.large_string())
    n_removed = list_sums(is_removed, offsets)
    changed_texts = trimmed.take(pa.array(np.arange(len(texts)), mask=n_removed == 0))
    return {"text": changed_texts, "n_words": np.diff(offsets), "n_removed": n_removed}


def _keys(block: pa.RecordBatch, rows: np.ndarray) -> dict:
    return {name: block[name].take(rows) for name in _DOCUMENT_KEY}


def _in_spans(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a block that fall within one of their text's spans."""
    shift = np.repeat(offsets[:-1], get_lengths(spans))
    starts, ends = (field.to_numpy() + shift for field in spans.flatten().flatten())
    return span_coverage_mask(starts, ends, offsets[-1])


def _window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of every full window, and the per-text offsets into that array."""
    counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), lengths_to_offsets(counts)


def _word_hashes(words: Words) -> np.ndarray:
    vocabulary, codes = words.vocabulary()
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary))[
        codes
    ]


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The last step may include some values twice."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
