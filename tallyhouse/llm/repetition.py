"""Repetition-based text quality filters, computed with a word-level suffix array.

Suffixes that share a prefix form an interval of the suffix array. The deepest longest-common-prefix (LCP)
interval containing a suffix gives the longest repeat that starts there, and a repeat that can't be extended to
the left is maximal. The rules limit the fraction of the text these repeats cover and the length of the longest.
Each text is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import (
    strings_to_bytes,
    span_coverage_mask,
    list_sums,
    is_run_start,
    parent_indices,
    find_runs,
    build_struct_lists,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import apply_block_udf

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_REPORT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat bigint,
    repeated_spans array<struct<start_word: bigint, end_word: bigint>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A text exactly at a threshold passes."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def repetition_report(
    text: ColumnOrName, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct of repetition metrics and pass/fail flags. Null and blank texts fail, with all metrics 0.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeats of three words or more. Every occurrence counts, overlapping or not.
    - ``base_failed``: the text has too few words, or too many of them are in such repeats.
    - ``repeated_spans``: the union of the maximal repeats of ``min_repeat_words`` or more, as zero-based,
      half-open word ranges. ``covered_fraction`` is the fraction of ``word_chars`` they cover.
    - ``longest_repeat``: the length of the longest word sequence that occurs at least twice.
    - ``kept``: not ``base_failed``, and within the ``covered_fraction`` and ``longest_repeat`` thresholds.
    """
    return apply_block_udf(partial(_compute_metrics, rules), _REPORT_SCHEMA, text)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to rows whose ``text`` passes the rules. Only ``text`` is checked, and duplicate rows are treated alike."""
    return docs.where(repetition_report("text", rules)["kept"])


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the training data quality filter."""
    reports = read_documents(spark, data_dir).select(
        "doc_id", repetition_report("text").alias("report")
    )
    return reports.select("doc_id", F.col("report.*"))


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> dict:
    words = Words.of(texts)
    offsets = words.bounds
    word_lengths = pc.utf8_length(words.values).to_numpy()
    starts, lengths = _find_maximal_repeats(words)
    in_short_repeat, in_long_repeat = (
        span_coverage_mask(
            starts[lengths >= min_length],
            (starts + lengths)[lengths >= min_length],
            len(word_lengths),
        )
        for min_length in (SHORT_REPEAT_WORDS, rules.min_repeat_words)
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, parent_indices(offsets)[starts], lengths)
    word_chars = list_sums(word_lengths, offsets)
    repeat_words = list_sums(in_short_repeat, offsets)
    covered_fraction = list_sums(word_lengths * in_long_repeat, offsets) / np.maximum(
        word_chars, 1
    )
    failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_short_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "kept": ~failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest <= rules.max_repeat_words),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest,
        "repeated_spans": _mask_to_spans(in_long_repeat, offsets),
    }


def _find_maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence that is not contained in a longer one."""
    # Terminate each text with a sentinel token so that common prefixes can't cross text boundaries.
    tokens = np.insert(words.vocabulary()[1] + 1, words.bounds[1:], 0)
    offsets = words.bounds + np.arange(len(words.bounds))
    suffix_array, ranks = _suffix_array(parent_indices(offsets) * len(tokens) + tokens)
    lcp = np.pad(_lcp_array(suffix_array, ranks), 1)
    repeat_lengths = np.empty_like(suffix_array)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    is_maximal = (repeat_lengths > 0) & (np.roll(repeat_lengths, 1) <= repeat_lengths)
    return np.flatnonzero(is_maximal[tokens > 0]), repeat_lengths[is_maximal]


def _suffix_array(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. Also return the suffix ranks for prefix lengths 1, 2, 4, ...

    Each pass sorts only the suffixes that are still tied, as in Larsson and Sadakane, "Faster Suffix Sorting".
    """
    size = len(keys)
    suffix_array = np.arange(size)
    positions = np.arange(size)
    rank = np.empty(size, np.int64)
    ranks = []
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[positions][sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffix_array[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + (1 << len(ranks))]
        ranks.append(rank.astype(np.int32))
    return suffix_array, ranks


def _lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length of each pair of adjacent suffixes by binary lifting."""
    candidates = np.flatnonzero(
        ranks[0][suffix_array[:-1]] == ranks[0][suffix_array[1:]]
    )
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    for level in reversed(range(len(ranks) - 1)):
        step = (ranks[level][left] == ranks[level][right]) * (1 << level)
        left, right = left + step, right + step
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    lcp[candidates] = left - suffix_array[candidates]
    return lcp


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    runs = find_runs(mask, offsets)
    rows, start, end = (values[mask[runs[1]]] for values in runs)
    return build_struct_lists(
        rows,
        len(offsets) - 1,
        start_word=start - offsets[rows],
        end_word=end - offsets[rows],
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = strings_to_bytes(texts)
    return np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    distinct_lines, codes = lines.vocabulary()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[codes]
    keys = np.sort((parent_indices(lines.bounds) << 32 | codes)[has_word])
    return np.bincount(keys[~is_run_start(keys)] >> 32, minlength=len(texts))
