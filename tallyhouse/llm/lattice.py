"""Segmentation lattice for sampling subword tokenizations from a SentencePiece model."""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    strings_to_bytes,
    concat_ranges,
)
from tallyhouse.llm.words import Words

# Random draws are integers in [0, DRAW_RANGE).
DRAW_RANGE = 1 << 32

_SPACE_MARK = "▁"
_NOT_UTF8 = 0xFF
_PROBE_TEXT = "  Ａﬁ  é\t\n"

# Lower bounds of the lead byte for two-, three- and four-byte UTF-8 characters.
_LEAD_BYTES = [0xC0, 0xE0, 0xF0]

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Pieces:
    """A SentencePiece vocabulary as byte strings, with log-probabilities and a trie for prefix matching.

    Unigram scores are already log-probabilities. BPE scores are only ranks, so probabilities are approximated
    with Zipf's law. Pieces must not cross word boundaries.

    An out-of-vocabulary character is encoded as bytes if the model has byte fallback, and as unknown otherwise.
    Four extra pieces represent unknown characters, one per UTF-8 length; ``ids`` maps each piece to its token id.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        tokens = processor.id_to_piece(list(range(processor.vocab_size())))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_vocab = {
            token.replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id, token in enumerate(tokens)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if any(b" " in piece_bytes.lstrip(b" ") for piece_bytes in regular_vocab):
            raise ValueError("the model's pieces must stay within a word")
        id_to_bytes = {
            piece_id: piece_bytes for piece_bytes, piece_id in regular_vocab.items()
        }
        self._fallback = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if processor.unk_id() in self._fallback:
            self._fallback = len(tokens) + np.searchsorted(
                _LEAD_BYTES, np.arange(256), "right"
            )
        else:
            id_to_bytes |= {
                piece_id: bytes([byte])
                for byte, piece_id in enumerate(self._fallback.tolist())
            }
        self.ids = np.array([*range(len(tokens)), *[processor.unk_id()] * 4], np.int32)
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(tokens))]
        )
        self.lengths = np.append(
            pc.binary_length(self.spellings).to_numpy(), [1, 2, 3, 4]
        )
        self.log_probs = self._log_probs(list(regular_vocab.values()))
        self.prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self._is_verbatim = self._normalize(_PROBE_TEXT) == self.prefix + _PROBE_TEXT

        # The matches at a position are exactly the longest matching piece and the pieces that are its prefixes.
        prefix_matches = [[piece_id] for piece_id in range(len(self.ids))] + [[]]
        states = {b"": 0}
        for piece_bytes, piece_id in regular_vocab.items():
            prefixes = [piece_bytes[:size] for size in range(len(piece_bytes), 0, -1)]
            prefix_matches[piece_id] = [
                regular_vocab[prefix] for prefix in prefixes if prefix in regular_vocab
            ]
            if piece_bytes.decode()[0].encode() not in regular_vocab:
                prefix_matches[piece_id].append(self._fallback[piece_bytes[0]])
            for prefix in prefixes:
                states.setdefault(prefix, len(states))
        self._fitting = pa.array(prefix_matches, pa.list_(pa.int32()))
        self._steps = pd.Index(
            [
                states[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in states
            ]
        )
        self._piece_at = np.array(
            [regular_vocab.get(prefix, -1) for prefix in states], np.int32
        )

    def words(self, texts: pa.Array) -> Words:
        """Apply the model's normalisation and split each text before every run of spaces."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._is_verbatim:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_join_element_wise(self.prefix, texts, ""),
            )
        else:
            texts = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        data, offsets = strings_to_bytes(texts)
        is_space = np.append(data == ord(" "), False)
        is_boundary = is_space & ~np.roll(is_space, 1)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def fitting(self, data: np.ndarray) -> pa.Array:
        """Return the pieces matching at each byte offset, plus the fallback for out-of-vocabulary characters."""
        longest_match = np.where(
            data == _NOT_UTF8, len(self.lengths), self._fallback[data]
        )
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        for depth in count():
            if not len(starts):
                return self._fitting.take(longest_match)
            states = self._steps.get_indexer(states * 256 + data[starts + depth])
            active = np.flatnonzero(states > 0)
            starts, states = starts[active], states[active]
            piece_ids = self._piece_at[states]
            longest_match[starts] = np.where(
                piece_ids < 0, longest_match[starts], piece_ids
            )

    def _normalize(self, text: str) -> str:
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def _log_probs(self, regular_ids: list[int]) -> np.ndarray:
        scores = np.array(
            [self._processor.get_score(piece_id) for piece_id in regular_ids]
        )
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(weights / weights.sum())
        log_probs = np.full(len(self.lengths), scores.min())
        log_probs[regular_ids] = scores
        log_probs[len(self.spellings) :] -= _UNKNOWN_PENALTY
        return log_probs


class Lattice:
    """A segmentation lattice with one node per byte and per word end, and one edge per matching piece.

    A node has ``degree[node]`` consecutive outgoing edges, starting at ``first_edge[node]``. A path's probability
    is the product of its piece probabilities raised to ``alpha``, normalised. ``log_prob[edge]`` is the transition
    log-probability. It includes the backward score, so summing it along a path gives the path's log-probability.
    """

    def __init__(self, pieces: Pieces, words: pa.Array, alpha: float):
        data, offsets = strings_to_bytes(words)
        edges = pieces.fitting(np.insert(data, offsets[1:], _NOT_UTF8))
        self.piece = edges.values.to_numpy()
        self.first_edge = edges.offsets.to_numpy().astype(np.int64)
        self.degree = np.diff(self.first_edge)
        self.word_start = offsets[:-1] + np.arange(len(words))
        self.source = np.arange(len(self.degree)).repeat(self.degree)
        self.target = self.source + pieces.lengths[self.piece]
        self.ends_word = self.degree[self.target] == 0

        self.log_prob, backward_scores = alpha * pieces.log_probs[self.piece], np.zeros(
            len(self.degree)
        )
        nodes = self.word_start + np.diff(offsets) - 1
        while len(nodes):
            degrees = self.degree[nodes]
            out_edges = concat_ranges(self.first_edge[nodes], degrees)
            log_weights = (
                self.log_prob[out_edges] + backward_scores[self.target[out_edges]]
            )
            backward_scores[nodes] = np.logaddexp.reduceat(
                log_weights, degrees.cumsum() - degrees
            )
            nodes = nodes[self.degree[nodes - 1] > 0] - 1
        self.log_prob += backward_scores[self.target] - backward_scores[self.source]

        # Integer sums are exact, so a word's sampling thresholds don't depend on the other words in the lattice.
        cum_weights = lengths_to_offsets(
            (np.exp(self.log_prob) * DRAW_RANGE).astype(np.int64)
        )
        self._limit = cum_weights[1:] - cum_weights[self.first_edge[:-1]].repeat(
            self.degree
        )
        self._limit[self.first_edge[1:] - 1] = DRAW_RANGE

    def choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node using the corresponding random draw."""
        edges = self.first_edge[nodes]
        pending = np.flatnonzero(draws >= self._limit[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[draws[pending] >= self._limit[edges[pending]]]
        return edges

    def finish_word(self, edge: int, rng: np.random.Generator) -> list[int]:
        """Sample a path that starts with ``edge`` and runs to the end of its word."""
        edges = [edge]
        while not self.ends_word[edge]:
            edge = self.first_edge[self.target[edge]]
            draw = rng.random() * DRAW_RANGE
            while draw >= self._limit[edge]:
                edge += 1
            edges.append(edge)
        return edges
