"""Write a corpus as compressed token files, and read back all documents or a subset.

    files/      seekable Zstandard files with one frame per document (see ``frames``)
    index/      Parquet: each document's file and frame
    manifest/   Parquet: each file's document count, token count and ``start`` offset in the global token stream

Each task attempt writes uniquely named files, and only those that Spark commits to the index are visible to readers.
A lost executor or a speculative task therefore leaves at worst an orphaned file. The manifest is written last.
Executors access the files through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.
"""

import io
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, islice, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.frames import FrameReader, FrameWriter
from tallyhouse.llm.tokens import ID_TYPE, TOKEN_BLOCK_BYTES, Encoding, tokenizer_file
from tallyhouse.llm.workers import (
    BLOCK_BYTES,
    iter_block_slices,
    get_lengths,
    map_batches,
)
from tallyhouse.operators.ordered import OrderedRows, running_sum
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import create_scratch_dir

FILE_BYTES = 256 << 20
FRAMES_PER_FILE = 250_000

_INDEX_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
_MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoding: Encoding,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> None:
    """Tokenize each ``text`` and write the token ids to a new directory, in ascending ``doc_id`` order.

    A null or empty text encodes to just the end id. Every row is written: null ``doc_id`` values sort first, and
    duplicates are ordered by text hash. Token ids use two bytes if the vocabulary fits, and four otherwise.
    """
    spark = docs.sparkSession
    root = Folder(spark, output_dir)
    if root.names():
        raise FileExistsError(f"{output_dir} is not empty")
    files_dir = root / "files"
    files_dir.create()
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    open_writer = partial(
        FrameWriter, id_bytes=2 if encoding.greatest_id() < 1 << 16 else 4, level=level
    )
    write_fn = partial(
        _write_partition, files_dir.qualified_path(), encoding, open_writer, file_bytes
    )
    index = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_fn,
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{output_dir}/index")

    file_stats = _read_table(spark, output_dir, "index", _INDEX_SCHEMA).groupBy("file")
    file_stats = file_stats.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    manifest = (
        OrderedRows.of(file_stats, [], ["file"]).add(start=running_sum("tokens")).rows
    )
    manifest.withColumn("start", F.col("start") - F.col("tokens")).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and packed ``ids`` for all documents, or those in ``doc_ids.doc_id``.

    Only the requested frames are decompressed, and each is verified. Unknown and null document ids match
    nothing, and duplicate requests are read once.
    """
    manifest = _read_table(spark, input_dir, "manifest", _MANIFEST_SCHEMA)
    num_partitions = max(1, manifest.count())
    if doc_ids is None:
        requests = manifest.withColumn("frames", F.lit(None).cast("array<int>"))
    else:
        locations = _read_table(spark, input_dir, "index", _INDEX_SCHEMA).join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        requests = manifest.join(
            locations.groupBy("file").agg(F.collect_list("frame").alias("frames")),
            "file",
        )
    read_fn = partial(
        _read_requests, Folder(spark, f"{input_dir}/files").qualified_path()
    )
    return map_batches(
        requests.repartitionByRange(num_partitions, "file"), read_fn, _DOCUMENTS_SCHEMA
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and return each one's offset, length and checksum."""
    scratch_dir = create_scratch_dir(spark)
    encoding = Encoding.from_file(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    write_token_files(read_documents(spark, data_dir), scratch_dir, encoding)
    return read_token_files(spark, scratch_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _write_partition(
    files_uri: str,
    encoding: Encoding,
    open_writer: partial,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Write one range partition to files whose names sort in document order, and yield their index rows."""
    (fs, path), documents, file_numbers = (
        _resolve_file_system(files_uri),
        _encode_documents(encoding, batches),
        count(),
    )
    for first_doc in documents:
        name = f"{TaskContext.get().partitionId():07d}-{next(file_numbers):07d}-{uuid4().hex}.zst"
        doc_ids, lengths = [], []
        with fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=BLOCK_BYTES
        ) as file:
            writer = open_writer(file)
            for doc_id, ids in islice(chain([first_doc], documents), FRAMES_PER_FILE):
                writer.add(doc_id, ids)
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                if file.tell() >= file_bytes:
                    break
            writer.finish()
        yield {
            "doc_id": doc_ids,
            "file": [name] * len(lengths),
            "frame": range(len(lengths)),
            "n_tokens": lengths,
        }


def _encode_documents(
    encoding: Encoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for block in iter_block_slices(get_lengths(batch["text"]), TOKEN_BLOCK_BYTES):
            ids, offsets = encoding.encode(batch["text"][block])
            yield from zip(
                batch["doc_id"][block].to_pylist(),
                (ids[start:end] for start, end in pairwise(offsets)),
            )


def _read_requests(files_uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    fs, path = _resolve_file_system(files_uri)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        full_scan = request["frames"] is None
        frames = (
            np.arange(request["documents"]) if full_scan else np.sort(request["frames"])
        )
        with fs.open_input_file(f"{path}/{request['file']}") as file:
            reader = FrameReader(
                io.BufferedReader(file, BLOCK_BYTES) if full_scan else file
            )
            lengths = np.diff(reader.starts)[frames]
            for block in iter_block_slices(lengths, BLOCK_BYTES):
                documents = reader.documents[frames[block]]
                ids = np.concatenate(
                    [reader.ids(frame) for frame in frames[block].tolist()],
                    dtype=ID_TYPE,
                )
                yield {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": reader.starts[frames[block]] + request["start"],
                    "n_tokens": lengths[block],
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths[block])),
                }


def _read_table(
    spark: SparkSession, base_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base_dir}/{name}")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
