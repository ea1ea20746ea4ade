import struct
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.lattice import Pieces
from tallyhouse.llm.subwords import (
    NUM_SAMPLES,
    decode_pieces,
    sample_segmentations,
    sampled_segmentations,
)
from tallyhouse.llm.tokens import tokenizer_file
from tests.comparing import collect_rows
from tests.llm.corpora import generate_text, create_texts_df

ALPHA = 0.2


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def chances(model_file, processor) -> dict[tuple, float]:
    """Return the probability of every segmentation of 'the cat'."""

    def iter_segmentations(suffix: str) -> Iterator[tuple]:
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:size]):
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[size:])
                )

    log_probs = Pieces(model_file.read_bytes()).log_probs
    weights = {
        ids: np.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in iter_segmentations("▁the▁cat")
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """Write a synthetic unigram model in SentencePiece format. It collapses spaces and has no byte fallback."""

    def encode_field(payload: bytes) -> bytes:
        return b"\x0a" + bytes([len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            encode_field(piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + b"\x18"
            + bytes([piece_type])
        )

    vocabulary = ["▁", "a", "b", "é", "▁a", "ab", "ba", "▁ab", "aba", "bé", "ßa"]
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(
        encode_piece("<unk>", 0, piece_type=2)
        + b"".join(
            encode_piece(piece, -1.3 - n / 4) for n, piece in enumerate(vocabulary)
        )
    )
    return path


def drawn(spark, model_file, rows, num_samples: int, seed: int = 0) -> list[list[dict]]:
    samples_col = sample_segmentations(
        "text", "doc_id", model_file, num_samples, ALPHA, seed
    )
    return [
        row["drawn"]
        for row in collect_rows(
            create_texts_df(spark, rows, "ids", "drawn").select(
                samples_col.alias("drawn")
            )
        )
    ]


def test_samples_are_distinct_and_decode_to_original_text(
    spark, corpus, corpus_dir, processor
):
    samples_by_doc = defaultdict(list)
    for row in collect_rows(sampled_segmentations(spark, corpus_dir)):
        assert (
            row["round_trips"]
            and -np.inf < row["log_inclusion"] <= 0
            and row["log_prob"] <= 1e-9
        )
        samples_by_doc[row["doc_id"]].append(row["ids"])
    for document in corpus:
        samples, text = samples_by_doc[document["doc_id"]], document["text"] or ""
        assert (
            len(set(map(tuple, samples)))
            == len(samples)
            == (NUM_SAMPLES if text else 1)
        )
        assert all(processor.decode(ids) == text for ids in samples if ids)


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, model_file, chances
):
    (samples,) = drawn(spark, model_file, [(1, "the cat")], len(chances) + 5)
    assert len(samples) == len(chances) and {
        sample["log_inclusion"] for sample in samples
    } == {0}
    assert {
        tuple(sample["ids"]): np.exp(sample["log_prob"]) for sample in samples
    } == pytest.approx(chances)


def test_sampling_is_without_replacement_and_inclusion_weights_remove_bias(
    spark, model_file, chances
):
    rows = drawn(spark, model_file, [(key, "the cat") for key in range(12_000)], 3)
    second_draw_probs = {
        ids: p
        * sum(q / (1 - q) for other_ids, q in chances.items() if other_ids != ids)
        for ids, p in chances.items()
    }
    for draw_index, expected_probs in enumerate([chances, second_draw_probs]):
        counts = Counter(tuple(samples[draw_index]["ids"]) for samples in rows)
        chi_square = sum(
            (counts[ids] - len(rows) * p) ** 2 / (len(rows) * p)
            for ids, p in expected_probs.items()
        )
        assert chi_square < len(chances) + 4 * np.sqrt(2 * len(chances))
    length_estimates = [
        sum(len(s["ids"]) * np.exp(s["log_prob"] - s["log_inclusion"]) for s in samples)
        for samples in rows
    ]
    assert np.mean(length_estimates) == pytest.approx(
        sum(len(ids) * p for ids, p in chances.items()), rel=0.025
    )


def test_samples_depend_only_on_text_key_and_seed(spark, model_file):
    text = "Sampling several segmentations regularises a language model. " * 5
    (single_result,) = drawn(spark, model_file, [(7, text)], 3)
    batch_results = drawn(
        spark,
        model_file,
        [(1, generate_text(1, 500)), (7, text), (7, text), (8, text), (None, text)],
        3,
    )
    assert (
        single_result == batch_results[1] == batch_results[2]
        and single_result not in batch_results[3:]
    )
    assert [single_result] != drawn(spark, model_file, [(7, text)], 3, seed=1)


@pytest.mark.parametrize(
    "text", ["abab abé", "  aba   ba ", "axb ñab漢 🙂aba", "ßab aß"]
)
def test_unigram_segmentations_match_sentencepiece_nbest(spark, unigram_file, text):
    processor = SentencePieceProcessor(model_file=str(unigram_file))
    (samples,) = drawn(spark, unigram_file, [(1, text)], 100)
    nbest_ids = processor.nbest_encode_as_ids(text, 100)
    samples.sort(key=lambda sample: nbest_ids.index(sample["ids"]))
    log_probs = [sample["log_prob"] for sample in samples]
    assert [sample["ids"] for sample in samples] == nbest_ids and (
        np.diff(log_probs) < 1e-6
    ).all()
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(processor.vocab_size())]
    )
    scores[processor.unk_id()] = scores.min() - 10
    log_weights = np.array([ALPHA * scores[ids].sum() for ids in nbest_ids])
    assert log_probs == pytest.approx(log_weights - np.logaddexp.reduce(log_weights))
    assert {sample["round_trips"] for sample in samples} == {text == "abab abé"}


def test_decoding_handles_special_invalid_and_null_ids(spark, model_file, processor):
    hello_ids = processor.encode(" Hello  wörld\n")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    rows = [
        (hello_ids,),
        ([1, *hello_ids, None, -4, 10**6, 2],),
        ([lead_byte_id],),
        ([],),
        (None,),
    ]
    decoded_df = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(decode_pieces("ids", model_file))
    )
    assert [text for (text,) in decoded_df.collect()] == [
        " Hello  wörld\n",
        " Hello  wörld\n",
        "�",
        "",
        None,
    ]


def test_handles_all_blank_texts_and_empty_corpus(spark, model_file, no_corpus_dir):
    empty_sample = {"ids": [], "log_prob": 0, "log_inclusion": 0, "round_trips": True}
    assert drawn(spark, model_file, [(1, None), (2, "")], 2) == [[empty_sample]] * 2
    assert collect_rows(sampled_segmentations(spark, no_corpus_dir)) == []
