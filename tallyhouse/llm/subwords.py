"""Sample distinct SentencePiece segmentations of each text, and decode token ids back to text.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top *k* samples them without
replacement. A* search finds the top *k* without enumerating the rest (Maddison et al., "A* Sampling", 2014; Kool et
al., "Stochastic Beams and Where to Find Them", 2019). Its priority queue holds prefixes, each with the best perturbed
score of any completion. The best completion inherits that score and is an ordinary random walk, so the search
rolls out a full path and queues the alternative branches with their noise truncated at that score.

Rollouts are vectorised over a block of texts. Texts are processed independently, so no shuffle is needed.
"""

import heapq
from functools import lru_cache, partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, build_struct_lists
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.lattice import DRAW_RANGE, Lattice, Pieces
from tallyhouse.llm.tokens import tokenizer_file
from tallyhouse.llm.workers import get_lengths, apply_block_udf

NUM_SAMPLES = 2
ALPHA = 0.5

# Upper bound on Gumbel noise generated from a double.
_MAX_NOISE = 37.0
_NO_EDGES = np.empty(0, np.int64)
_SEGMENTATIONS_SCHEMA = "array<struct<ids: array<int>, log_prob: double, log_inclusion: double, round_trips: boolean>>"


def sample_segmentations(
    text: ColumnOrName,
    key: ColumnOrName,
    model_file: str | Path,
    num_samples: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> Column:
    """Return ``num_samples`` distinct segmentations of the full text in sampling order, or all if fewer exist.

    Each array element has the token ``ids``, their ``log_prob``, and ``log_inclusion``: the log inclusion probability
    given the highest unsampled perturbed score. Weighting by probability over inclusion probability gives an unbiased
    estimate of a mean over all segmentations. ``round_trips`` is true if the ids decode to exactly the input text,
    which may not hold for a model that normalises. A lower ``alpha`` flattens the distribution.

    The result depends only on the text, the row's ``key`` and the ``seed``, so retries and duplicate rows match; null
    is a valid key. A null or empty text has one segmentation with no ids. A model without byte fallback emits one
    unknown id per out-of-vocabulary character.
    """
    if num_samples < 1:
        raise ValueError("samples must be at least 1")
    sample_fn = partial(_sample, Path(model_file).read_bytes(), num_samples, alpha)
    return apply_block_udf(
        sample_fn,
        _SEGMENTATIONS_SCHEMA,
        F.make_valid_utf8(text),
        F.xxhash64(key, F.lit(seed)),
    )


def decode_pieces(ids: ColumnOrName, model_file: str | Path) -> Column:
    """Decode an array of token ids to text, as normalised by the model. A null array decodes to null.

    Null, unknown and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoded = apply_block_udf(
        partial(_decode_ids, Path(model_file).read_bytes()), "binary", ids
    )
    return F.make_valid_utf8(decoded.cast("string"))


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document and sampled segmentation, with its scores and round-trip flag."""
    model_file = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    sampled = F.posexplode(sample_segmentations("text", "doc_id", model_file)).alias(
        "sample", "drawn"
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", sampled)
        .select("doc_id", "sample", "drawn.*")
    )


@lru_cache(maxsize=1)
def _load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _sample(
    model: bytes, num_samples: int, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    words = _load_pieces(model).words(texts)
    vocab, codes = words.vocabulary()
    lattice = Lattice(_load_pieces(model), vocab, alpha)
    word_offsets = lengths_to_offsets(get_lengths(words.values))
    rngs = [
        np.random.default_rng(seed)
        for seed in seeds.to_numpy().view(np.uint64).tolist()
    ]
    sizes = np.diff(word_offsets[words.bounds]).tolist()
    draws = np.hstack(
        [
            rng.integers(0, DRAW_RANGE, (num_samples, size), np.uint32)
            for rng, size in zip(rngs, sizes)
        ]
    )
    rollouts = [
        _sample_word_paths(lattice, lattice.word_start[codes], word_offsets, row)
        for row in draws
    ]
    results = [
        (text_idx, *segmentation)
        for text_idx, (rng, start, end) in enumerate(
            zip(rngs, words.bounds.tolist(), words.bounds[1:].tolist())
        )
        for segmentation in _search_top_paths(
            lattice,
            [(edges, offsets[start : end + 1]) for edges, offsets in rollouts],
            rng,
        )
    ]
    text_idx, paths, log_probs, thresholds = zip(*results)
    piece_indices = lattice.piece[np.concatenate(paths)]
    ids = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, paths))),
        _load_pieces(model).ids[piece_indices],
    )
    margin = np.array(log_probs) - thresholds
    return build_struct_lists(
        np.array(text_idx),
        len(texts),
        ids=ids,
        log_prob=np.array(log_probs),
        log_inclusion=np.where(
            margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
        ),
        round_trips=pc.equal(
            _decode_ids(model, ids),
            texts.fill_null("").cast(pa.binary()).take(text_idx),
        ),
    )


def _sample_word_paths(
    lattice: Lattice, nodes: np.ndarray, word_offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sample a path through each word, given one random draw per byte. Return the edges and per-word offsets."""
    chosen_edges = np.full(len(draws), -1)
    positions = word_offsets[:-1]
    while len(nodes):
        chosen_edges[positions] = edges = lattice.choose(nodes, draws[positions])
        active = np.flatnonzero(~lattice.ends_word[edges])
        targets = lattice.target[edges[active]]
        nodes, positions = targets, (positions - nodes)[active] + targets
    edges = chosen_edges[np.flatnonzero(chosen_edges >= 0)]
    return edges, np.append(0, np.flatnonzero(lattice.ends_word[edges]) + 1)


def _search_top_paths(
    lattice: Lattice, rollouts: list[tuple], rng: np.random.Generator
) -> list[tuple[np.ndarray, float, float]]:
    """Return a text's top paths by perturbed score, each with its log-probability and the highest unsampled score."""
    tiebreaker, results = count(), []
    heap = [(-rng.gumbel(), next(tiebreaker), _NO_EDGES, None)]
    for edges, edge_offsets in rollouts:
        if not heap:
            break
        cost, _, prefix, edge = heapq.heappop(heap)
        fixed_steps = 0
        if edge is not None:
            fixed_steps = len(prefix) + 1
            prefix = np.concatenate([prefix, lattice.finish_word(edge, rng)])
        suffix = edges[
            edge_offsets[np.count_nonzero(lattice.ends_word[prefix])] : edge_offsets[-1]
        ]
        path = np.concatenate([prefix, suffix])
        cum_log_probs = np.concatenate([[0.0], lattice.log_prob[path].cumsum()])
        results.append((path, cum_log_probs[-1]))
        for score, step, alt_edge in _best_deviations(
            lattice,
            path,
            cum_log_probs,
            fixed_steps,
            len(rollouts) + 1 - len(results),
            rng,
        ):
            heapq.heappush(
                heap,
                (np.logaddexp(cost, -score), next(tiebreaker), path[:step], alt_edge),
            )
    return [
        (path, log_prob, -heap[0][0] if heap else -np.inf) for path, log_prob in results
    ]


def _best_deviations(
    lattice: Lattice,
    path: np.ndarray,
    cum_log_probs: np.ndarray,
    start: int,
    limit: int,
    rng: np.random.Generator,
) -> list[tuple[float, int, int]]:
    """Return the perturbed score, step and edge of the top deviations from a path at or after step ``start``.

    Prefix probability never increases, so the scan stops once even maximum noise cannot produce a top score.
    """
    best, stride = [], 128
    while start < len(path) and (
        len(best) < limit or cum_log_probs[start] + _MAX_NOISE > best[-1][0]
    ):
        segment = path[start : start + stride]
        nodes = lattice.source[segment]
        alt_counts = lattice.degree[nodes] - 1
        edges = concat_ranges(lattice.first_edge[nodes], alt_counts)
        steps = np.arange(start, start + len(segment)).repeat(alt_counts)
        edges += edges >= path[steps]
        scores = (
            cum_log_probs[steps] + lattice.log_prob[edges] + rng.gumbel(size=len(edges))
        )
        top = scores.argsort()[-limit:]
        best = sorted(
            [
                *best,
                *zip(scores[top].tolist(), steps[top].tolist(), edges[top].tolist()),
            ]
        )[::-1][:limit]
        start, stride = start + stride, 2 * stride
    return best


def _decode_ids(model: bytes, ids: pa.Array) -> pa.Array:
    pieces = _load_pieces(model)
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    piece_bytes = pieces.spellings.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(pieces.spellings)))
    )
    texts = pc.binary_join(
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(get_lengths(ids)), piece_bytes.fill_null(b"")
        ),
        b"",
    )
    if pieces.prefix:
        texts = pc.if_else(
            pc.starts_with(texts, pieces.prefix),
            pc.binary_replace_slice(texts, 0, 1, b""),
            texts,
        )
    return pc.if_else(ids.is_valid(), texts, None)
