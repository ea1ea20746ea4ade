"""Read and write token files in the public Zstandard Seekable Format, with one frame per document.

    frame of document 0 | frame of document 1 | ... | catalogue | seek table

The last two are skippable frames, so any Zstandard tool decompresses a file to the raw stream of token ids. The
catalogue stores the token id width in bytes and the document ids. The seek table stores each frame's compressed
size, decompressed size and checksum (the low 32 bits of its content's XXH64). All numbers are little-endian.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import lengths_to_offsets

# The format's magic numbers, and its flag for a seek table with checksums.
_CATALOGUE_FRAME = 0x184D2A50
_SEEK_TABLE_FRAME = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CATALOGUE_HEADER = struct.Struct("<BI")
_SEEK_ENTRY = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)
_CATALOGUE_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


class FrameWriter:
    """Writes documents to an open file. Call ``finish`` to complete the file."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int):
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        content = ids.astype(self._id_type).tobytes()
        self._write(self._compressor.compress(content), content)
        self._documents.append((doc_id or 0, doc_id is not None))

    def finish(self) -> None:
        documents = np.array(self._documents, _CATALOGUE_ENTRY).tobytes()
        header = _CATALOGUE_HEADER.pack(
            self._id_type.itemsize, _checksum(documents, self._id_type.itemsize)
        )
        self._write(_build_skippable_frame(_CATALOGUE_FRAME, header + documents), b"")
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _SEEKABLE)
        self._file.write(
            _build_skippable_frame(
                _SEEK_TABLE_FRAME,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Reads individual documents from an open, seekable file. Only the catalogue and seek table are read up front.

    ``documents`` holds each frame's ``doc_id`` and ``has_id``, and ``starts`` holds its offset in tokens.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE):
            raise CorruptFileError("the file doesn't end in a seek table")
        table_offset = footer_offset - n_frames * _SEEK_ENTRY.itemsize
        self._frames = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), _SEEK_ENTRY
        )
        self._offsets = lengths_to_offsets(self._frames["compressed"])
        if self._offsets[-1] != table_offset - _SKIPPABLE_HEADER.size:
            raise CorruptFileError("the seek table doesn't fit the file")
        catalogue = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        (id_bytes, checksum), documents = (
            _CATALOGUE_HEADER.unpack_from(catalogue),
            catalogue[_CATALOGUE_HEADER.size :],
        )
        if _checksum(documents, id_bytes) != checksum:
            raise CorruptFileError("the catalogue fails its checksum")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.documents = np.frombuffer(documents, _CATALOGUE_ENTRY)
        self.starts = lengths_to_offsets(self._frames["decompressed"][:-1] // id_bytes)

    def ids(self, frame_idx: int) -> np.ndarray:
        """Read one document's token ids and verify their size and checksum against the seek table."""
        try:
            content = self._decompressor.decompress(self._frame(frame_idx))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != self._frames[frame_idx].item()[1:]:
            raise CorruptFileError(f"frame {frame_idx} fails its checksum")
        return np.frombuffer(content, self._id_type)

    def _frame(self, frame_idx: int) -> bytes:
        start, end = self._offsets[frame_idx : frame_idx + 2].tolist()
        return self._read(start, end - start)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
