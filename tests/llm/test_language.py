import random
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import crf
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.language import (
    document_languages,
    identify_language,
    filter_by_language,
    load_language_model,
    save_language_model,
    train_language_model,
    train_with_holdout,
)
from tests.comparing import collect_rows
from tests.llm.corpora import collect_by_id, split_words, create_texts_df


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def labelling_probabilities(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    """Compute the probability of every label sequence for a single CRF chain by brute force."""
    label_sequences = list(product(range(len(transitions)), repeat=len(scores)))
    weights = np.exp(
        [
            scores[range(len(y)), y].sum() + transitions[y[:-1], y[1:]].sum()
            for y in label_sequences
        ]
    )
    return dict(zip(label_sequences, weights / weights.sum()))


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_with_holdout(read_documents(spark, corpus_dir))


@pytest.fixture(scope="module")
def unseen(corpus) -> list[tuple[str, list[str]]]:
    """Return the language and alphabetic words of each held-out document with more than 100 such words."""
    held_out = (
        document
        for document in corpus
        if document["lang"] and is_held_out(document["doc_id"])
    )
    texts = [
        (document["lang"], list(filter(str.isalpha, split_words(document["text"]))))
        for document in held_out
    ]
    return [(lang, words) for lang, words in texts if len(words) > 100]


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    labels = (0, 2, 2, 1, 0)
    expected_marginals = np.zeros((5, 3))
    expected_transition_grad = np.zeros((3, 3))
    for sequence, probability in labelling_probabilities(scores, transitions).items():
        expected_marginals[range(5), sequence] += probability
        np.add.at(
            expected_transition_grad,
            (sequence[:-1], sequence[1:]),
            (sequence == labels) - probability,
        )
    two_chains = np.tile(scores, (2, 1)), transitions, np.arange(10) % 5 == 0
    score_grad, transition_grad = crf.gradients(*two_chains, np.tile(labels, 2))
    assert np.allclose(crf.marginals(*two_chains), np.tile(expected_marginals, (2, 1)))
    assert np.allclose(
        score_grad[5:], np.eye(3)[list(labels)] - expected_marginals
    ) and np.allclose(transition_grad, 2 * expected_transition_grad)


def test_marginals_propagate_evidence_along_long_chain():
    scores = np.zeros((1000, 2))
    self_transition_prob = 0.999
    scores[300, 0] = 50
    marginals = crf.marginals(
        scores,
        np.log(
            [
                [self_transition_prob, 1 - self_transition_prob],
                [1 - self_transition_prob, self_transition_prob],
            ]
        ),
        np.arange(1000) == 0,
    )
    assert np.allclose(
        marginals[:, 0],
        (1 + (2 * self_transition_prob - 1) ** abs(np.arange(1000) - 300)) / 2,
    )


def test_held_out_accuracy_and_edge_case_texts(spark, corpus, corpus_dir):
    predictions = collect_by_id(document_languages(spark, corpus_dir))
    assert len(predictions) == len(corpus)
    for document in corpus:
        row = predictions[document["doc_id"]]
        has_letter = any(map(str.isalpha, document["text"] or ""))
        assert (
            row["held_out"] == is_held_out(document["doc_id"])
            and 0 <= row["score"] <= 1
        )
        assert row["lang_pred"] in (
            ("de", "en", "es", "fr") if has_letter else ("und",)
        )
    held_out = [
        document
        for document in corpus
        if document["lang"] and is_held_out(document["doc_id"])
    ]
    assert (
        np.mean(
            [
                predictions[document["doc_id"]]["lang_pred"] == document["lang"]
                for document in held_out
            ]
        )
        > 0.97
    )


def test_labels_words_in_code_switched_texts(spark, model, unseen):
    rng = random.Random(0)
    texts = [
        [(word, lang) for lang, words in rng.sample(unseen, 5) for word in words[20:32]]
        for _ in range(60)
    ]
    docs = create_texts_df(
        spark, enumerate(" ".join(word for word, _ in text) for text in texts)
    )
    predictions = collect_by_id(
        docs.select("doc_id", identify_language("text", model)["spans"].alias("spans"))
    )
    num_correct = sum(
        lang == span["lang"]
        for doc_id, text in enumerate(texts)
        for span in predictions[doc_id]["spans"]
        for _, lang in text[span["start_word"] : span["end_word"]]
    )
    assert num_correct > 0.93 * sum(map(len, texts))
    assert (model.transitions.argmax(axis=1) == range(4)).all()


def test_training_ignores_held_out_labels_source_and_partitioning(
    spark, corpus_dir, model
):
    lang = F.expr("if(crc32(cast(doc_id AS string)) % 5 = 0, 'xx', lang)")
    modified_df = (
        read_documents(spark, corpus_dir)
        .withColumns({"lang": lang, "source": F.lit("x")})
        .repartition(5)
    )
    retrained_model = train_with_holdout(modified_df)
    assert retrained_model.languages == model.languages and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_filter_drops_texts_without_dominant_language_and_preserves_others(
    spark, model, unseen
):
    texts = {lang: " ".join(words[:30]) for lang, words in unseen}
    monolingual_rows = [(1, texts["fr"]), (1, texts["fr"]), (None, texts["de"])]
    docs = create_texts_df(
        spark,
        [*monolingual_rows, (2, " ".join(texts.values())), (3, "12 34"), (4, None)],
        "found",
        "row",
        "score",
    )
    assert collect_rows(filter_by_language(docs, model)) == collect_rows(docs)[:3]
    assert (
        collect_rows(filter_by_language(docs, model, languages=["de"]))
        == collect_rows(docs)[2:3]
    )


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = create_texts_df(spark, [(1, "some words"), (2, "12")])
    untrained_model = train_language_model(docs)
    assert docs.select(
        identify_language("text", untrained_model)["lang"]
    ).collect() == [("und",), ("und",)]
    assert collect_by_id(filter_by_language(docs, untrained_model)).keys() == {1}


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(document_languages(spark, no_corpus_dir)) == []


def test_save_and_load_preserves_predictions_of_trained_and_untrained_models(
    spark, model, unseen, tmp_path
):
    docs = create_texts_df(
        spark, enumerate([None, *(" ".join(words[:3]) for _, words in unseen)])
    )
    for name, original_model in {
        "trained": model,
        "blank": train_language_model(docs),
    }.items():
        save_language_model(spark, original_model, str(tmp_path / name))
        before, after = (
            collect_by_id(
                docs.select(
                    "doc_id", identify_language("text", lang_model).alias("found")
                )
            )
            for lang_model in (
                original_model,
                load_language_model(spark, str(tmp_path / name)),
            )
        )
        assert before == after
