from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm.chunks import slices_by_weight
from hourmill.llm.words import WordArray, rolling_hashes
from tests.llm.support import split_words

TEXTS = st.lists(st.text("ab é\n\t\x00 😀", max_size=30), min_size=1, max_size=6)


@given(TEXTS, st.randoms())
@settings(deadline=None)
def test_word_split_and_join_match_regex_reference(texts, rng):
    words = WordArray(pa.array(["cut off", *texts])[1:])
    flagged = [
        [(word, rng.random() < 0.6) for word in split_words(text)] for text in texts
    ]
    assert words.counts.tolist() == list(map(len, flagged))
    keep_mask = np.array([flag for text in flagged for _, flag in text], bool)
    assert words.joined(keep_mask).to_pylist() == [
        " ".join(word for word, flag in text if flag) for text in flagged
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = WordArray(pa.array(texts))
    starts = words.window_starts(ngram_size)
    ngrams = list(words.passages(starts, starts + ngram_size))
    hashes = rolling_hashes(words.hashes(), ngram_size)[starts]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_respect_soft_weight_limit(weights):
    parts = [
        weights[part] for part in slices_by_weight(np.array(weights, np.int64), 20)
    ]
    assert sum(parts, []) == weights
    assert all(sum(part[:-1]) < 20 for part in parts)
