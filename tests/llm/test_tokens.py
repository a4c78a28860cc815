from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourmill.llm import tokens
from hourmill.llm.tokens import DocumentEncoder, default_tokenizer_path

TEXT_FRAGMENTS = [
    *" \n\t  　\x85\x1c'<1é語😀",
    "  ",
    " the",
    "'s",
    "ll",
    "word",
    "<|endoftext|>",
    " <|endoftext|> ",
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, default_tokenizer_path(), end_id=7)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=600)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_encoding_is_correct_after_word_cache_eviction(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 2)
    for text in ("one two three four", "four three five", "one"):
        assert encode_texts(encoder, [text]) == [[*plain_ids(text), 7]]


def test_text_cannot_inject_end_of_document_token(spark):
    [ids] = encode_texts(
        DocumentEncoder(spark, default_tokenizer_path(), end_id=50256),
        ["a <|endoftext|> b"],
    )
    assert ids.index(50256) == len(ids) - 1
    assert (
        Tokenizer.from_file(default_tokenizer_path()).decode(ids) == "a <|endoftext|> b"
    )


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(path).encode("Two  Words é", add_special_tokens=False).ids
    )
    assert encode_texts(
        DocumentEncoder(spark, path, end_id=1), ["Two  Words é", ""]
    ) == [[*expected, 1], [1]]
