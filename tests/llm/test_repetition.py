from collections import Counter

from tallyhouse.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    repetition_quality,
    repetition_report,
)
from tests.comparing import collect_rows
from tests.llm.corpora import collect_by_id, generate_text, split_words, create_texts_df


def repeated_ngram_positions(words: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def test_metrics_match_brute_force_ngram_counts(spark, corpus, corpus_dir):
    actual = collect_by_id(repetition_quality(spark, corpus_dir))
    assert len(actual) == len(corpus)
    for document in corpus:
        row, text, words = (
            actual[document["doc_id"]],
            document["text"] or "",
            split_words(document["text"]),
        )
        lines, repeated_positions = [
            line for line in text.split("\n") if split_words(line)
        ], repeated_ngram_positions(words, 5)
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated_ngram_positions(words, 3))
        assert row["base_failed"] == (
            len(words) < 50 or 100 * row["n_repeat_words"] > 50 * len(words)
        )
        assert {
            position
            for span in row["repeated_spans"]
            for position in range(*span.values())
        } == repeated_positions
        assert row["covered_fraction"] == sum(
            len(words[position]) for position in repeated_positions
        ) / max(row["word_chars"], 1)
        assert not (row["kept"] and row["base_failed"])


def test_longest_repeat_matches_brute_force(spark):
    texts = [
        generate_text(seed, seed % 70, vocabulary=1 + seed % 4) for seed in range(300)
    ]
    docs_df = create_texts_df(spark, enumerate(texts))
    actual = collect_by_id(
        docs_df.select(
            "doc_id", repetition_report("text")["longest_repeat"].alias("longest")
        )
    )
    for doc_id, words in enumerate(map(split_words, texts)):
        repeat_lengths = [
            size
            for size in range(1, len(words))
            if repeated_ngram_positions(words, size)
        ]
        assert actual[doc_id]["longest"] == max(repeat_lengths, default=0)


def test_documents_are_dropped_only_beyond_each_threshold(spark):
    def make_text_with_repeat(num_repeated: int, num_unique: int) -> str:
        words = [f"{number:05d}" for number in range(num_repeated + num_unique)]
        return " ".join(words + words[:num_repeated])

    passing = [
        make_text_with_repeat(0, 50),
        make_text_with_repeat(15, 70),
        make_text_with_repeat(200, 5000),
    ]
    failing = [
        make_text_with_repeat(0, 49),
        make_text_with_repeat(15, 69),
        make_text_with_repeat(201, 5000),
        None,
        "",
    ]
    docs_df = create_texts_df(spark, enumerate(passing + failing))
    assert collect_by_id(drop_repetitive(docs_df)).keys() == {0, 1, 2}
    assert collect_by_id(
        drop_repetitive(docs_df, RepetitionRules(max_repeat_words=14))
    ).keys() == {0}


def test_filter_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = create_texts_df(
        spark,
        [(1, generate_text(1, 60))] * 2 + [(None, generate_text(2, 60))],
        "kept",
        "report",
    )
    assert collect_rows(drop_repetitive(docs_df)) == collect_rows(docs_df)


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(repetition_quality(spark, no_corpus_dir)) == []
