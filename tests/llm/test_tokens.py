import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm import tokens
from tallyhouse.llm.tokens import Encoding, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\xa0   　aBéΣ1.'́漢—«🙂",
    "'s",
    "the",
    "<|endoftext|>",
]


def assert_matches_tokenizer(tokenizer: Tokenizer, passes: int) -> None:
    encoding = Encoding(tokenizer.to_str(), 7, tokenizer.encode_special_tokens)
    rng = random.Random(0)
    for _ in range(passes):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))
                for _ in range(1500)
            ),
        ]
        token_ids, offsets = encoding.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_despite_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 60_000)
    assert_matches_tokenizer(Tokenizer.from_file(str(tokenizer_file(name))), passes=4)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_tokenizer(tokenizer, passes=1)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_specials_as_text_prevents_special_token_injection(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    assert_matches_tokenizer(tokenizer, passes=1)
    for specials_as_text in (False, True):
        token_ids, _ = Encoding.from_file(
            tokenizer_file(name), 7, specials_as_text
        ).encode(pa.array(["a <|endoftext|>"]))
        assert (tokenizer.token_to_id("<|endoftext|>") in token_ids) != specials_as_text


def test_null_and_empty_texts_encode_to_end_token_only():
    encoding = Encoding.from_file(tokenizer_file("byte_bpe_50k.json"), end_id=2)
    token_ids, offsets = encoding.encode(pa.array([None, ""], pa.string()))
    assert (token_ids.tolist(), offsets.tolist()) == ([2, 2], [0, 1, 2])
