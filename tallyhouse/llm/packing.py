"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-window chunks and a remainder. Chunks are
processed longest first, and each is assigned to the open sequence with the smallest sufficient capacity, found with
a segment tree indexed by remaining capacity (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Chunks are hashed into buckets (the ``lane`` column) of a few thousand, which are packed independently. Spark sorts
the chunks and streams them through the packer, which tracks only the remaining capacity of one bucket's open sequences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    build_struct_lists,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.tokens import ID_TYPE, TOKEN_BLOCK_BYTES, Encoding, tokenizer_file
from tallyhouse.llm.workers import map_batches, apply_block_udf

SEQUENCE_LENGTH = 2048
DOCS_PER_BUCKET = 4096

_CHUNKS_SCHEMA = (
    "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
)


class BestFitPacker:
    """Best-fit bin packer for one bucket, backed by a segment tree over the sequences' remaining capacities."""

    def __init__(self, window: int):
        self._window = window
        self._opened = 0
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or a new one. Return the sequence index and chunk offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens doesn't suit a window of {self._window}"
            )
        if self._most_room[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self._with_room[capacity].pop()
            self._update(capacity)
        else:
            capacity = self._window
            sequence_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence_index)
            self._update(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._most_room[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def chunk_documents(
    docs: DataFrame, encoding: Encoding, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text`` and split it into full-window chunks and a remainder.

    Returns ``doc_id``, the chunk's ``start`` and ``length``, the document's token count ``doc_tokens``, and the
    chunk's packed ``ids``. Null or empty text yields only the end token. Rows with null or duplicate ids are kept.
    """
    chunks = apply_block_udf(
        partial(_chunk_texts, encoding, window),
        _CHUNKS_SCHEMA,
        F.make_valid_utf8("text"),
        block_size=TOKEN_BLOCK_BYTES,
    )
    return docs.select("doc_id", F.inline(chunks))


def assign_chunks_to_sequences(
    chunks: DataFrame, lanes: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``. ``length`` must be from 1 to ``window``.

    The result depends only on the rows and the bucket count ``lanes``, not on partitioning or retries, because
    ties in length are broken by row hash. Sequence ids are not consecutive. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    hashed_df = chunks.select(
        F.struct("*").alias("piece"), "length", F.xxhash64("*").alias("turn")
    )
    sorted_df = (
        hashed_df.withColumn("lane", F.pmod("turn", F.lit(lanes)))
        .repartition("lane")
        .sortWithinPartitions("lane", F.desc("length"), "turn")
    )
    schema = f"{hashed_df.select('piece').schema.toNullable().toDDL()}, sequence_id bigint, offset bigint"
    assigned_df = map_batches(sorted_df, partial(_pack_buckets, lanes, window), schema)
    chunk = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return assigned_df.select(chunk.alias("piece")).select("piece.*")


def get_bucket_count(docs: DataFrame, docs_per_bucket: int = DOCS_PER_BUCKET) -> int:
    """Return the number of buckets needed. Each bucket may end with one sequence that is mostly padding."""
    return max(1, math.ceil(docs.count() / docs_per_bucket))


def pack_documents(
    docs: DataFrame, encoding: Encoding, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build training sequences: ``sequence_id``, packed ``ids`` padded to ``window``, and chunk metadata ``pieces``."""
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(docs, encoding, window), get_bucket_count(docs), window
    )
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    chunk_metadata = F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
    sequences_df = assigned_df.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), chunk_metadata.alias("pieces")
    )


def word_encoding(tokenizer_dir: str | None = None) -> Encoding:
    """Load the default encoding for packing: a lowercase BPE with end-of-word markers."""
    return Encoding.from_file(
        tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each chunk's token ids so readers can verify them."""
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs = read_documents(spark, data_dir)
    chunks = with_checksums(chunk_documents(docs, word_encoding(tokenizer_dir)))
    return assign_chunks_to_sequences(chunks.drop("ids"), get_bucket_count(docs))


def _chunk_texts(encoding: Encoding, window: int, texts: pa.Array) -> pa.Array:
    ids, text_offsets = encoding.encode(texts)
    token_counts = np.diff(text_offsets)
    first_chunk = lengths_to_offsets(-(-token_counts // window))
    text_indices = parent_indices(first_chunk)
    starts = (np.arange(len(text_indices)) - first_chunk[text_indices]) * window
    offsets = np.append(text_offsets[text_indices] + starts, len(ids))
    fields = {
        "start": starts,
        "length": np.diff(offsets),
        "doc_tokens": token_counts[text_indices],
        "ids": to_binary_array(ids, offsets),
    }
    return build_struct_lists(text_indices, len(texts), **fields)


def _pack_buckets(
    lanes: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    current_bucket, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for bucket, length in zip(
            batch["lane"].to_pylist(), batch["length"].to_pylist()
        ):
            if bucket != current_bucket:
                current_bucket = bucket
                packer = BestFitPacker(window)
            sequence_index, offset = packer.place(length)
            sequence_ids.append(sequence_index * lanes + bucket)
            offsets.append(offset)
        yield {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}
