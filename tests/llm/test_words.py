"""Tests for vectorised tokenization, using regular expressions as the reference."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemirror.llm.texts import text_slices
from lakemirror.llm.words import TokenizedTexts
from tests.llm.corpus import build_shingles, split_words

_TEXTS = st.lists(st.text("abAÉé1 \t\n\x0b,’\xa0漢🙂", max_size=30), max_size=6)


def _decode_words(words):
    return [
        words.vocabulary.take(words.ids[i]).to_pylist() for i in range(len(words.ids))
    ]


def _make_sliced_array(texts):
    return pa.array(["before", *texts, "after"])[1:-1]


@settings(deadline=None, database=None)
@given(_TEXTS)
def test_raw_tokens_match_reference(texts):
    assert _decode_words(TokenizedTexts.as_written(_make_sliced_array(texts))) == [
        split_words(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(_TEXTS)
def test_normalised_tokens_and_offsets_match_regex(texts):
    words = TokenizedTexts.normalised(_make_sliced_array(texts))
    for i, text in enumerate(texts):
        matches = list(regex.finditer(r"[\pL\pN]+", text))
        assert _decode_words(words)[i] == [match[0].lower() for match in matches]
        assert list(zip(*words.code_points(i), strict=True)) == [
            m.span() for m in matches
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab ", max_size=40), max_size=6), st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hashes = (
        TokenizedTexts.as_written(_make_sliced_array(texts)).shingles(width).distinct()
    )
    expected = [build_shingles(split_words(text), width) for text in texts]
    for i, left_shingles in enumerate(expected):
        assert len(hashes[i]) == len(left_shingles)
        for j, right_shingles in enumerate(expected):
            assert len(np.intersect1d(hashes[i], hashes[j])) == len(
                left_shingles & right_shingles
            )


def test_large_batches_are_sliced_at_row_boundaries():
    batch = pa.record_batch({"text": ["x" * 2**20] * 10 + ["y" * 2**23, ""]})
    slices = list(text_slices([batch]))
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    assert max(map(len, slices)) <= 4
