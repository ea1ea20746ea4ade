"""Detect licence texts and notices anywhere in a document using the Dice coefficient over word bigrams.

A span of *p* bigrams scores *2s / (p + t)* against a template of *t* bigrams, where *s* is the size of their multiset
intersection. To reach the threshold *d*, both *p* and *s* must be at least *t·d / (2 - d)*, and *p* at most
*t·(2 - d) / d*. These size bounds prune most candidate templates and spans without false negatives.
Each document is scanned independently, so no shuffle is needed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.license_templates import (
    CATEGORIES,
    COMMON_TEMPLATES,
    PROPRIETARY,
    Template,
)
from tallyhouse.llm.words import Words
from tallyhouse.llm.workers import apply_block_udf

MIN_DICE = 0.9

# Maps spelling variants and synonyms in licence text to the canonical form used for matching.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "owner": "holder",
    "https": "http",
}

_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "array<struct<license: string, category: string, dice: double, start_word: bigint, end_word: bigint>>"


class _Match(NamedTuple):
    """A span that matches a template. ``first`` and ``last`` are inclusive bigram positions."""

    strength: float
    dice: float
    template: int
    first: int
    last: int


def license_matches(
    text: ColumnOrName,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> Column:
    """Return an array of the spans that match a template, strongest first; empty for null or blank text.

    Each match has a ``license``, ``category``, ``dice`` and a zero-based, half-open word range. Matching ignores
    case, punctuation, comment markers and line breaks, and normalises ``EQUIVALENT_WORDS``. Strength is the shared
    bigram count times the Dice coefficient. When spans overlap, only the strongest is kept; ties are broken by
    template order, then by position.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    return apply_block_udf(
        _Scanner(templates, min_dice).scan, _MATCHES_SCHEMA, F.make_valid_utf8(text)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, strongest ``license`` and its ``dice``, ``category``, and all ``matches``.

    ``category`` is the most restrictive one matched, except that proprietary ("All rights reserved") applies only
    if no other category matches. ``license``, ``dice`` and ``category`` are null when there is no match.
    Rows with null or duplicate ids are kept.
    """
    matches_df = docs.select(
        "doc_id", license_matches("text", templates, min_dice).alias("matches")
    )
    category_priority = [
        category for category in reversed(CATEGORIES) if category != PROPRIETARY
    ]
    best = F.get("matches", 0)
    matched_categories = F.array_intersect(F.lit(category_priority), "matches.category")
    category = F.coalesce(F.get(matched_categories, 0), best["category"]).alias(
        "category"
    )
    return matches_df.select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        category,
        "matches",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected licences and their positions for every document in the corpus."""
    return scan_licenses(read_documents(spark, data_dir))


class _Scanner:
    """An inverted index of template bigrams, each encoded as an integer from its two indices in ``_terms``."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        self._templates = list(templates)
        self._min_dice = min_dice
        terms = _normalise_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._terms, term_ids = terms.vocabulary()
        positions, bigrams = self._bigrams(term_ids, parent_indices(terms.bounds))
        self._bags = [Counter() for _ in templates]
        self._templates_with = defaultdict(set)
        for template_id, bigram in zip(
            parent_indices(terms.bounds)[positions].tolist(), bigrams.tolist()
        ):
            self._bags[template_id][bigram] += 1
            self._templates_with[bigram].add(template_id)
        self._fewest = [
            bag.total() * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
            for bag in self._bags
        ]
        self._most = [
            bag.total() * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
            for bag in self._bags
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words.of(texts)
        vocab, word_ids = words.vocabulary()
        terms = _normalise_words(vocab)
        counts = terms.counts[word_ids]
        term_ids = (
            pc.index_in(terms.values, self._terms)
            .fill_null(-1)
            .to_numpy()[concat_ranges(terms.bounds[word_ids], counts)]
        )
        word_indices = parent_indices(lengths_to_offsets(counts))
        text_indices = parent_indices(words.bounds)[word_indices]
        positions, bigrams = self._bigrams(term_ids, text_indices)
        results = [[] for _ in range(len(texts))]
        for _, start, end in zip(
            *find_runs(text_indices[positions], np.array([0, len(positions)]))
        ):
            row = text_indices[positions[start]]
            for match in self._matches(
                positions[start:end].tolist(), bigrams[start:end].tolist()
            ):
                start_word, last_word = (
                    word_indices[[match.first, match.last + 1]] - words.bounds[row]
                ).tolist()
                results[row].append(
                    (
                        *self._templates[match.template][:2],
                        match.dice,
                        start_word,
                        last_word + 1,
                    )
                )
        return results

    def _bigrams(
        self, term_ids: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and encoded bigrams of adjacent in-vocabulary terms within the same text."""
        positions = np.flatnonzero(
            (term_ids[:-1] >= 0)
            & (term_ids[1:] >= 0)
            & (text_indices[:-1] == text_indices[1:])
        )
        return (
            positions,
            term_ids[positions].astype(np.int64) * len(self._terms)
            + term_ids[positions + 1],
        )

    def _matches(self, positions: list[int], bigrams: list[int]) -> Iterator[_Match]:
        hits = defaultdict(list)
        for position, bigram in zip(positions, bigrams):
            for template_id in self._templates_with.get(bigram, ()):
                hits[template_id].append((position, bigram))
        candidates = (
            template_id
            for template_id, entries in hits.items()
            if self._may_match(template_id, entries)
        )
        matches = [
            match
            for template_id in candidates
            for match in self._passages(template_id, hits[template_id])
        ]
        covered_positions: set[int] = set()
        for match in sorted(
            matches, key=lambda match: (-match.strength, match.template, match.first)
        ):
            if covered_positions.isdisjoint(range(match.first, match.last + 1)):
                covered_positions.update(range(match.first, match.last + 1))
                yield match

    def _may_match(self, template_id: int, hits: list[tuple[int, int]]) -> bool:
        """Check whether the full text shares enough bigrams with the template for any span to match."""
        min_overlap = self._fewest[template_id]
        bag = self._bags[template_id]
        return (
            len(hits) >= min_overlap
            and (Counter(bigram for _, bigram in hits) & bag).total() >= min_overlap
        )

    def _passages(
        self, template_id: int, hits: list[tuple[int, int]]
    ) -> Iterator[_Match]:
        """Yield the best-scoring span starting at each shared bigram, if it meets the Dice threshold."""
        bag = self._bags[template_id]
        positions = np.array([position for position, _ in hits])
        template_size = bag.total()
        ends = np.searchsorted(
            positions, positions + self._most[template_id] - 1, "right"
        )
        starts = np.flatnonzero(
            ends - np.arange(len(hits)) >= self._fewest[template_id]
        ).tolist()
        if not starts:
            return
        min_starts = _earliest_starts([bigram for _, bigram in hits], bag)
        for start in starts:
            shared = positions[start : ends[start]][
                min_starts[start : ends[start]] <= start
            ]
            scores = (
                2
                * np.arange(1, len(shared) + 1)
                / (shared - shared[0] + 1 + template_size)
            )
            best_index = len(scores) - 1 - int(scores[::-1].argmax())
            if (dice := float(scores[best_index])) >= self._min_dice:
                yield _Match(
                    (best_index + 1) * dice,
                    dice,
                    template_id,
                    int(shared[0]),
                    int(shared[best_index]),
                )


def _earliest_starts(bigrams: list[int], bag: Counter) -> np.ndarray:
    """Return, for each bigram occurrence, the earliest span start that keeps it within the template's count."""
    occurrences, starts = defaultdict(list), []
    for index, bigram in enumerate(bigrams):
        previous = occurrences[bigram]
        starts.append(previous[-bag[bigram]] + 1 if len(previous) >= bag[bigram] else 0)
        previous.append(index)
    return np.array(starts)


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into NFKC-normalised, lowercase alphanumeric terms and apply ``EQUIVALENT_WORDS``."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKC")), r"[^\p{L}\p{N}]+", " "
    )
    terms = Words.of(normalised.cast(pa.string()))
    variant_indices = pc.index_in(terms.values, pa.array(EQUIVALENT_WORDS.keys()))
    return Words(
        pc.coalesce(
            pa.array(EQUIVALENT_WORDS.values()).take(variant_indices), terms.values
        ),
        terms.bounds,
    )
