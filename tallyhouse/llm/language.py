"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition weights
disambiguate words from their context, and forward-backward gives each word's marginal probabilities. A
document's language is the one with the largest expected share of its words.

Corpora only have document-level labels, so training builds synthetic code-switched sequences by splicing runs of
words from a bounded sample of labelled documents. Inference covers every word of every text and needs no shuffle.
"""

import json
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm import crf
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    mixed,
    is_run_start,
    parent_indices,
    concat_ranges,
    find_runs,
    build_struct_lists,
)
from tallyhouse.llm.corpus import read_documents, materialise
from tallyhouse.llm.words import WORD_PATTERN, Words
from tallyhouse.llm.workers import BLOCK_BYTES, apply_block_udf
from tallyhouse.operators.newest import top_per_key

UNDETERMINED = "und"
MIN_SCORE = 0.5

# Maximum number of documents sampled for training, and the excerpt length in words taken from each.
SAMPLE_DOCS, EXCERPT_WORDS = 1600, 100

_LETTER_PATTERN = r"\p{L}"
_HASHED_FEATURES = 1 << 16
_LONGEST_GRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_DOCS = 3
_EPOCHS = 2
_BATCH_WORDS = 4096
_MEAN_RUN_WORDS = 25
_RUNS_PER_CHAIN = 4
_LEARNING_RATES = 0.2, 0.8
_MODEL_SCHEMA = "lang string, prior double, transitions array<double>, weights array<double>, lexicon array<string>"
_LABELS_SCHEMA = "lang string, score double, spans array<struct<start_word: bigint, end_word: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: ``weights[language, feature]``, ``transitions[language, next]`` and a first-word ``prior``.

    ``listed[entry, language]`` is true if that language's lexicon contains the word ``lexicon[entry]``.
    """

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    prior: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and feature indices."""
        normalised = _normalise_words(words)
        lengths = pc.utf8_length(normalised).to_numpy()
        offsets = lengths_to_offsets(lengths)
        codepoints = np.frombuffer(
            "".join(normalised.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        word_idx, ngrams, pairs = (
            parent_indices(offsets),
            np.zeros(len(codepoints) + 1, np.uint64),
            [],
        )
        for n in range(1, _LONGEST_AFFIX + 1):
            ngrams = mixed(ngrams[:-1], codepoints[n - 1 :])
            eligible_idx = np.flatnonzero(lengths >= n)
            pairs.append((eligible_idx, mixed(1, ngrams[offsets[eligible_idx]])))
            pairs.append(
                (eligible_idx, mixed(2, ngrams[offsets[eligible_idx + 1] - n]))
            )
            if n <= _LONGEST_GRAM:
                within_word = np.flatnonzero(
                    word_idx[: len(ngrams)] == word_idx[n - 1 :]
                )
                pairs.append((word_idx[within_word], ngrams[within_word]))
        pairs = [
            (indices, hashes.view(np.int64) & (_HASHED_FEATURES - 1))
            for indices, hashes in pairs
        ]
        lexicon_idx = pc.index_in(normalised, self.lexicon).fill_null(-1).to_numpy()
        match_idx, lang_idx = np.nonzero(self.listed[lexicon_idx[lexicon_idx >= 0]])
        pairs.append(
            (np.flatnonzero(lexicon_idx >= 0)[match_idx], _HASHED_FEATURES + lang_idx)
        )
        return tuple(map(np.concatenate, zip(*pairs)))

    def scores(
        self, word_idx: np.ndarray, feature_idx: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Compute emission scores by summing each word's feature weights per language."""
        return np.column_stack(
            [
                np.bincount(word_idx, weights[feature_idx], n_words)
                for weights in self.weights
            ]
        )


def train_language_model(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    excerpt_words: int = EXCERPT_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    If no rows qualify, the model has no languages. Each language gets an equal sample quota, while priors come
    from all qualifying rows. Duplicates count once. Documents and excerpts are selected by text hash, so the
    result is independent of ids, row order and partitioning.
    """
    labelled_df = docs.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    labelled_df = labelled_df.select(
        "lang", "text", F.xxhash64("text", F.lit(seed)).alias("draw")
    )
    hashes_df = materialise(labelled_df.select("lang", "draw").distinct())
    doc_counts = dict(sorted(hashes_df.groupBy("lang").count().take(sample_docs + 1)))
    if len(doc_counts) > sample_docs:
        raise ValueError(
            f"a sample of {sample_docs} documents cannot cover all languages"
        )
    sample_keys = _sample_per_language(
        hashes_df, doc_counts, sample_docs // max(len(doc_counts), 1)
    )
    words = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(WORD_PATTERN), 0)
    excerpt_start = (
        F.pmod("draw", F.greatest(F.size("words") - excerpt_words + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sample_df = (
        labelled_df.join(F.broadcast(sample_keys), ["lang", "draw"], "left_semi")
        .dropDuplicates(["lang", "draw"])
        .withColumn("words", F.filter(words, lambda word: word.rlike(_LETTER_PATTERN)))
        .select(
            "lang",
            "draw",
            F.array_join(F.slice("words", excerpt_start, excerpt_words), " "),
        )
    )
    rows = sorted(sample_df.collect())
    languages = list(doc_counts)
    excerpts = Words.of(pa.array([excerpt for _, _, excerpt in rows], pa.string()))
    labels = np.array([languages.index(lang) for lang, _, _ in rows], np.int64)
    model = _fit(
        languages, excerpts, labels.repeat(excerpts.counts), np.random.default_rng(seed)
    )
    return replace(model, prior=np.log(list(doc_counts.values())))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory as Parquet, with one row per language, for reuse on other corpora."""
    lexicons = [model.lexicon.filter(mask).to_pylist() for mask in model.listed.T]
    rows = zip(
        model.languages,
        model.prior.tolist(),
        model.transitions.tolist(),
        model.weights.tolist(),
        lexicons,
    )
    spark.createDataFrame(list(rows), _MODEL_SCHEMA).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    lexicons = [set(row.lexicon) for row in rows]
    n_langs = len(rows)
    words = sorted(set().union(*lexicons))
    return LanguageModel(
        languages=[row.lang for row in rows],
        lexicon=pa.array(words, pa.string()),
        listed=np.array(
            [[word in vocab for vocab in lexicons] for word in words], bool
        ).reshape(len(words), n_langs),
        weights=np.reshape(
            [row.weights for row in rows], (n_langs, _HASHED_FEATURES + n_langs)
        ),
        transitions=np.reshape([row.transitions for row in rows], (n_langs, n_langs)),
        prior=np.array([row.prior for row in rows]),
    )


def identify_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang``, its expected share of the words as ``score``, and ``spans``.

    Spans are zero-based, half-open ranges of words with the same predicted language. Words without letters are
    skipped. Ties go to the language that sorts first. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with score 0 and no spans.
    """
    block_size = 8 * BLOCK_BYTES // max(8, len(model.languages))
    return apply_block_udf(
        partial(_predict_languages, model),
        _LABELS_SCHEMA,
        F.make_valid_utf8(text),
        block_size=block_size,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    scored_df = docs.select(
        F.struct("*").alias("row"), identify_language("text", model).alias("found")
    )
    is_target_lang = F.col("found.lang").isin(
        model.languages if languages is None else languages
    )
    return scored_df.where(is_target_lang & (F.col("found.score") >= min_score)).select(
        "row.*"
    )


def train_with_holdout(docs: DataFrame) -> LanguageModel:
    """Train a model, holding out a deterministic 20% of the documents for evaluation."""
    return train_language_model(docs.where(~_is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and spans, and whether it was held out of training."""
    docs = read_documents(spark, data_dir)
    prediction = identify_language("text", train_with_holdout(docs)).alias("found")
    scored_df = docs.select("doc_id", _is_held_out().alias("held_out"), prediction)
    return scored_df.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _sample_per_language(
    hashes_df: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` smallest hashes per language. Hashes are uniform, so only the lowest need sorting."""
    fractions = json.dumps(
        {lang: (2 * sample_size + 100) / count for lang, count in doc_counts.items()}
    )
    is_candidate = (
        F.col("draw") / 2.0**64 + 0.5
        <= F.from_json(F.lit(fractions), "map<string, double>")[F.col("lang")]
    )
    return top_per_key(
        hashes_df.where(is_candidate), ["lang"], ["draw"], sample_size, "turn"
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip leading and trailing ASCII punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words), "!\"'(),.:;?[]{}")


def _fit(
    languages: list[str], excerpts: Words, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Maximise the conditional likelihood of spliced sequences with AdaGrad."""
    n_langs = len(languages)
    parameters = np.zeros((n_langs, _HASHED_FEATURES + n_langs)), np.zeros(
        (n_langs, n_langs)
    )
    model = LanguageModel(
        languages,
        *_build_lexicons(excerpts, labels, n_langs),
        *parameters,
        np.zeros(n_langs),
    )
    # Initialise the squared-gradient accumulators above zero to damp early updates to rare features.
    accumulators = [np.full_like(param, 10.0) for param in parameters]
    for _ in range(_EPOCHS if n_langs else 0):
        order, is_start = _splice_excerpts(excerpts, rng)
        for batch_start in range(0, len(order), _BATCH_WORDS):
            batch = slice(batch_start, batch_start + _BATCH_WORDS)
            is_start[batch_start] = True
            word_idx, feature_idx = model.features(excerpts.values.take(order[batch]))
            scores = model.scores(word_idx, feature_idx, len(order[batch]))
            score_grad, transition_grad = crf.gradients(
                scores, model.transitions, is_start[batch], labels[order[batch]]
            )
            weight_grad = np.array(
                [
                    np.bincount(feature_idx, grad[word_idx], _HASHED_FEATURES + n_langs)
                    for grad in score_grad.T
                ]
            )
            gradients = weight_grad, transition_grad
            for param, gradient, acc, learning_rate in zip(
                parameters, gradients, accumulators, _LEARNING_RATES
            ):
                acc += gradient**2
                param += learning_rate * gradient / np.sqrt(acc)
    return model


def _build_lexicons(
    excerpts: Words, labels: np.ndarray, languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Build per-language lexicons, with a minimum document frequency so that a word cannot leak its own label."""
    vocab, word_ids = Words(
        _normalise_words(excerpts.values), excerpts.bounds
    ).vocabulary()
    first_idx = np.unique(
        parent_indices(excerpts.bounds) << 32 | word_ids, return_index=True
    )[1]
    doc_freq = np.zeros((len(vocab), languages), np.int32)
    np.add.at(doc_freq, (word_ids[first_idx], labels[first_idx]), 1)
    in_lexicon = doc_freq >= _LEXICON_DOCS
    return vocab.filter(in_lexicon.any(axis=1)), in_lexicon[in_lexicon.any(axis=1)]


def _splice_excerpts(
    excerpts: Words, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split the excerpts into runs and shuffle them. Return the new word order and a mask of sequence starts."""
    n_words = len(excerpts.values)
    starts = np.flatnonzero(
        is_run_start(parent_indices(excerpts.bounds))
        | (rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    )
    run_order = rng.permutation(len(starts))
    lengths = np.diff(starts, append=n_words)[run_order]
    return concat_ranges(starts[run_order], lengths), is_run_start(
        parent_indices(lengths_to_offsets(lengths)) // _RUNS_PER_CHAIN
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> dict:
    words = Words.of(texts)
    vocab, word_ids = words.vocabulary()
    valid_idx = np.flatnonzero(
        pc.match_substring_regex(vocab, _LETTER_PATTERN).to_numpy(zero_copy_only=False)[
            word_ids
        ]
    )
    if not model.languages or not len(valid_idx):
        return {
            "lang": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "spans": [[]] * len(texts),
        }
    offsets = np.searchsorted(valid_idx, words.bounds)
    doc_idx = parent_indices(offsets)
    word_counts = np.diff(offsets)
    scores = model.scores(*model.features(vocab), len(vocab))[word_ids[valid_idx]]
    is_start = is_run_start(doc_idx)
    scores[is_start] += model.prior
    probs = crf.marginals(scores, model.transitions, is_start)
    shares = np.array(
        [np.bincount(doc_idx, prob, len(texts)) for prob in probs.T]
    ) / np.maximum(word_counts, 1)
    shares = shares.round(6)
    word_labels = probs.argmax(axis=1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    span_doc_idx, starts, ends = find_runs(word_labels, offsets)
    return {
        "lang": lang_codes.take(
            np.where(word_counts, shares.argmax(axis=0), len(model.languages))
        ),
        "score": shares.max(axis=0),
        "spans": build_struct_lists(
            span_doc_idx,
            len(texts),
            start_word=valid_idx[starts] - words.bounds[span_doc_idx],
            end_word=valid_idx[ends - 1] + 1 - words.bounds[span_doc_idx],
            lang=lang_codes.take(word_labels[starts]),
        ),
    }
