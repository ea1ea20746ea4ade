"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. Spark transfers that
far more cheaply than an array. Unpack it with ``numpy.frombuffer(value, ID_TYPE)``.
"""

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, strings_to_bytes
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import get_or_build_cached

ID_TYPE = np.dtype("<u4")
TOKEN_BLOCK_BYTES = 6 << 20

# Approximate capacity of each worker's LRU cache of encoded words, in bytes of word text.
CACHE_BYTES = 12 << 20

# Word-by-word encoding is enabled only if this text pre-tokenizes the same way in parts as it does whole.
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 345 \r\n(Ünï) é ́x ΟΔΟΣ 漢字 a  b - 'll ... end.\n Next  "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id.

    By default, a special token that appears literally in a text is encoded as that token's id. With
    ``specials_as_text`` it is encoded as plain text, so that no document can inject an end-of-text token.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, specials_as_text: bool = False
    ) -> "Encoding":
        """Load the file on the driver. Its content is serialised with the tasks, so executors don't need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def greatest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the per-text offsets.

        Null is treated as empty. No other special tokens are added.
        """
        encoder = get_or_build_cached(
            _PlainTextEncoder if self.specials_as_text else _CachingEncoder,
            self.definition,
        )
        ids, offsets = encoder.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


class _CachingEncoder:
    """A tokenizer with an LRU cache of encoded words."""

    def __init__(self, definition: str):
        # Spark allocates one core to this worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = _split_before_whitespace(pa.array([_PROBE_TEXT])).values.to_pylist()
        self._wordwise = self._split(_PROBE_TEXT) == [
            word for part in parts for word in self._split(part)
        ]
        self._words, self._ids = pa.array([], pa.large_string()), self._encode_each(
            pa.array([])
        )
        self._last_used = np.empty(0, np.int32)
        self._clock = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._wordwise:
            ids = self._encode_each(texts.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = _split_before_whitespace(texts)
        vocab, codes = words.vocabulary()
        ids = self._recall(vocab).take(codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(words.take(misses))])
        self._clock += 1
        self._last_used = np.pad(self._last_used, (0, len(misses)))
        self._last_used[cache_indices] = self._clock
        ids = self._ids.take(cache_indices)
        if (size := len(strings_to_bytes(self._words)[0])) > CACHE_BYTES:
            retained = np.argsort(-self._last_used, kind="stable")[
                : len(self._words) * CACHE_BYTES * 3 // (size * 4)
            ]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._last_used = self._last_used[retained]
        return ids

    def _encode_each(self, texts: pa.Array, batch_size: int = 256) -> pa.Array:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size].to_pylist()
            batch_ids = [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            lengths.extend(map(len, batch_ids))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(ids)
        )

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class _PlainTextEncoder(_CachingEncoder):
    """A caching encoder that treats special tokens as plain text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenizer.encode_special_tokens = True


def _split_before_whitespace(texts: pa.Array) -> Words:
    """Split the texts before each space or line feed whose preceding character is definitely not whitespace."""
    data, offsets = strings_to_bytes(texts)
    candidates = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_safe = (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_safe]] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        to_binary_array(data, word_offsets).view(pa.large_string()),
        np.searchsorted(word_offsets, offsets),
    )
