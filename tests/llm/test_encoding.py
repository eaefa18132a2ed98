"""Test that word-by-word encoding yields the same ids as the tokenizers library on whole texts."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import encoding
from rollbook.llm.encoding import Encoder, Vocabulary
from rollbook.llm.queries import TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    load_reference_tokenizer,
    prose,
)

WHITESPACE_AND_CONTROL_CHARS = "  \n\t\r\x00\x1c\x7f\x85\xa0\u1680\u2003\u3000"
FRAGMENTS = [
    *WHITESPACE_AND_CONTROL_CHARS,
    *"'sé東😀1.<",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_texts(encoder, texts, eos_id=None):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], eos_id
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def both(vocabulary):
    return Encoder(vocabulary), load_reference_tokenizer()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)))
def test_matches_reference_on_whitespace_and_special_tokens(both, texts):
    encoder, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(encoder, texts) == expected


def test_appends_eos_to_every_text_before_and_after_cache_eviction(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 1000)
    encoder = Encoder(vocabulary)
    texts = [*EDGE_CASE_TEXTS, prose(Random(0), 3000), None]
    for _ in range(2):
        assert encode_texts(encoder, texts, 2) == [
            [*ids, 2] for ids in reference_token_ids(texts)
        ]


def test_normalizing_tokenizer_encodes_whole_texts():
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    assert not vocabulary.is_by_word
    assert encode_texts(Encoder(vocabulary), EDGE_CASE_TEXTS) == reference_token_ids(
        EDGE_CASE_TEXTS, "word_bpe_49k.json"
    )


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    plain_text_vocabulary = Vocabulary.load(TOKENIZER, special_tokens_as_text=True)
    assert encode_texts(Encoder(vocabulary), ["<|endoftext|>"]) == [[50256]]
    [ids] = encode_texts(Encoder(plain_text_vocabulary), ["a <|endoftext|> b"])
    assert (
        load_reference_tokenizer().decode(ids, skip_special_tokens=True)
        == "a <|endoftext|> b"
    )


def test_single_whitespace_text_is_not_merged_with_adjacent_texts(vocabulary):
    texts = ["a\n", "\n", "b\xa0", " ", "c"]
    assert encode_texts(Encoder(vocabulary), texts) == reference_token_ids(texts)
