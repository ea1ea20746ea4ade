"""Split a block of texts into words on ASCII whitespace. A null text has no words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_offsets

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """A flat word array with per-text offsets: the words of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        return cls.from_lists(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        return cls(
            word_lists.flatten(),
            lengths_to_offsets(
                pc.list_value_length(word_lists).fill_null(0).to_numpy()
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each non-empty, half-open span, joined by single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self.values)], self.values)
        joined = (
            pc.binary_join(all_words, pa.scalar(" ", self.values.type))[0]
            .as_buffer()
            .to_pybytes()
        )
        offsets = lengths_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        return (
            joined[start:end]
            for start, end in zip(
                offsets[starts].tolist(), (offsets[ends] - 1).tolist()
            )
        )
