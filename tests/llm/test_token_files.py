import io
from zlib import crc32

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tallyhouse.llm.frames import CorruptFileError, FrameReader, FrameWriter
from tallyhouse.llm.token_files import (
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from tallyhouse.llm.tokens import Encoding, tokenizer_file
from tests.comparing import collect_rows
from tests.llm.corpora import collect_by_id, generate_text, create_texts_df

DOCUMENTS = {None: [1, 2, 3], -5: [70_000] * 50, 9: [4]}


@pytest.fixture(scope="module")
def encoding() -> Encoding:
    return Encoding.from_file(tokenizer_file("byte_bpe_50k.json"), end_id=2)


@pytest.fixture
def content() -> bytes:
    writer = FrameWriter(buffer := io.BytesIO(), id_bytes=4, level=3)
    for doc_id, token_ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return buffer.getvalue()


def read_all_documents(content: bytes) -> dict:
    reader = FrameReader(io.BytesIO(content))
    doc_ids = [
        doc_id if has_id else None for doc_id, has_id in reader.documents.tolist()
    ]
    return {
        doc_id: reader.ids(frame_index).tolist()
        for frame_index, doc_id in enumerate(doc_ids)
    }


def test_file_is_valid_zstandard_with_seek_table(content):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == sum(DOCUMENTS.values(), [])
    assert (
        content.endswith(bytes.fromhex("04000000 80 b1ea928f"))
        and read_all_documents(content) == DOCUMENTS
    )


def test_corrupt_file_never_returns_wrong_ids(content):
    # Simulate corruption at each offset by truncating the file there and, separately, by inverting that byte.
    for offset in range(len(content)):
        with pytest.raises(CorruptFileError):
            read_all_documents(content[:offset])
        try:
            assert (
                read_all_documents(
                    content[:offset]
                    + bytes([content[offset] ^ 0xFF])
                    + content[offset + 1 :]
                )
                == DOCUMENTS
            )
        except CorruptFileError:
            continue


def test_corpus_round_trips_in_doc_id_order(spark, corpus, corpus_dir, encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    start = 0
    actual = collect_by_id(token_file_round_trip(spark, corpus_dir))
    assert len(actual) == len(corpus)
    for document in sorted(corpus, key=lambda document: document["doc_id"]):
        token_ids = np.array(
            tokenizer.encode(document["text"] or "", add_special_tokens=False).ids
            + [2],
            "<u4",
        )
        assert list(actual[document["doc_id"]].values()) == [
            document["doc_id"],
            start,
            len(token_ids),
            crc32(token_ids),
        ]
        start += len(token_ids)


def test_only_requested_documents_are_decompressed(spark, tmp_path, encoding):
    output_dir = tmp_path / "token files"
    docs_df = create_texts_df(spark, [(n, generate_text(n, 50)) for n in range(60)])
    write_token_files(docs_df, str(output_dir), encoding, file_bytes=3000)
    all_docs = collect_by_id(read_token_files(spark, str(output_dir)))
    files = sorted((output_dir / "files").iterdir())
    # Simulate a corrupt frame for the first document and an orphan file left by a failed task.
    files[0].write_bytes(bytes(20) + files[0].read_bytes()[20:])
    (output_dir / "files" / "0000000-0000000-lost.zst").write_bytes(b"half a file")
    requested_df = create_texts_df(spark, [(n, None) for n in (1, 41, 41, 1000, None)])
    assert len(files) > 3 and collect_by_id(
        read_token_files(spark, str(output_dir), requested_df)
    ) == {n: all_docs[n] for n in (1, 41)}
    with pytest.raises(Exception, match="frame 0 cannot be decompressed"):
        read_token_files(
            spark, str(output_dir), create_texts_df(spark, [(0, None)])
        ).collect()
    with pytest.raises(FileExistsError):
        write_token_files(requested_df, str(output_dir), encoding)


def test_null_and_duplicate_ids_are_all_written(spark, tmp_path, encoding):
    docs_df = create_texts_df(
        spark, [(4, "a"), (None, "b c"), (4, "a"), (-1, None)], "file", "frame", "start"
    )
    write_token_files(docs_df, str(tmp_path), encoding)
    actual = (
        read_token_files(spark, str(tmp_path))
        .select("start", "doc_id", "n_tokens")
        .collect()
    )
    assert sorted(actual) == [(0, None, 3), (3, -1, 1), (4, 4, 2), (6, 4, 2)]


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(token_file_round_trip(spark, no_corpus_dir)) == []
