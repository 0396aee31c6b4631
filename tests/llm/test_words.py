from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfshare.llm.words import RollingHash, TokenizedTexts, build_shingle_sets
from tests.llm.corpora import shingles

TEXTS_STRATEGY = st.lists(
    st.text("abA\x00é \n\x0b", max_size=60).map(str.encode), max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_split_and_hashes_match_only_for_equal_words(texts):
    tokenized = TokenizedTexts(texts)
    actual = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert actual == [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(actual, tokenized.hashes())))
        == len(set(actual))
        == len(set(tokenized.hashes()))
    )


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_set_sizes_count_distinct_shingles(texts, shingle_size):
    assert build_shingle_sets(texts, shingle_size)[1].tolist() == [
        len(shingles(text, shingle_size)) for text in texts
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * i + b"b" + b"a" * (39 - i) for i in range(40)]
    assert len(set(TokenizedTexts(variants).hashes())) == 40


def test_rolling_hash_depends_on_word_order_not_offset():
    original, swapped, repeated = RollingHash(
        TokenizedTexts([b"a b c b a c a b c"]).hashes()
    )(np.array([0, 3, 6]), 3)
    assert original == repeated != swapped
