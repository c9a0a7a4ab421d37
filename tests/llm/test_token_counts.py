"""Tests for token counts against an exhaustive search and a reference unigram tokenizer."""

import math
import random
from functools import cache

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from lakemirror.llm import plans
from lakemirror.llm.token_counts import (
    SPACE_MARKER,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)
from lakemirror.llm.words import RaggedArray
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, load_sample_rows


def _find_best_segmentation(text, pieces):
    """Return the best segmentation's score and token count, using a memoised exhaustive search."""

    @cache
    def segment_prefix(end):
        splits = (
            (segment_prefix(i), text[i:end])
            for i in range(end)
            if text[i:end] in pieces
        )
        candidates = (
            (score + pieces[piece], count + 1) for (score, count), piece in splits
        )
        return max(candidates, default=(0.0, 0))

    return segment_prefix(len(text))


def test_finds_best_segmentation_when_pieces_span_spaces(spark):
    rng = random.Random(1)
    alphabet = f"abé{SPACE_MARKER}"
    multi_char_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(12)
    )
    pieces = {piece: -rng.uniform(1, 5) for piece in (*alphabet, *multi_char_pieces)}
    texts = ["".join(rng.choices("abé ", k=rng.randint(1, 60))) for _ in range(200)]

    for text, row in zip(
        texts,
        collect_sorted_by_id(count_tokens(make_documents_df(spark, texts), pieces)),
        strict=True,
    ):
        score, n_tokens = _find_best_segmentation(
            f" {text}".replace(" ", SPACE_MARKER), pieces
        )
        assert (row.n_tokens, row.log_probability) == (n_tokens, pytest.approx(score))


def test_handles_ties_unknown_characters_and_null_text(spark):
    pieces = {SPACE_MARKER: -1.0, "a": -1.0, "b": -1.0, "ab": -2.0}
    counts_df = count_tokens(
        make_documents_df(spark, ["ab", "a漢", "", None, "ab" * 3000]), pieces
    )
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == [
        2,
        5,
        0,
        0,
        3001,
    ]


def test_trie_stores_shared_prefixes_once():
    vocabulary = UnigramVocabulary.of({"ab": -1.0, "c": -1.0, "d": -1.0})
    trie = PrefixTrie(
        RaggedArray.of_bytes(pa.array(["abc", "abd", "ab", "c"])), vocabulary
    )
    assert trie.size == len(["", "a", "ab", "abc", "abd", "c"])
    assert trie.tokens[trie.terminals].tolist() == [2, 2, 1, 1]


def test_sample_counts_match_tokenizers_library(spark, data_dir):
    pieces = plans.load_tokenizer_pieces()
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    byte_pieces = [(f"<0x{byte:02X}>", -20.0) for byte in range(256)]
    reference = Unigram(
        [("<unk>", 0.0), *byte_pieces, *pieces.items()], 0, byte_fallback=True
    )

    docs = load_sample_rows(data_dir, "documents")
    counts = {
        row.doc_id: row.n_tokens
        for row in plans.token_counts(spark, data_dir).collect()
    }
    normalised = {
        doc_id: f" {doc['text']}".replace(" ", SPACE_MARKER)
        for doc_id, doc in docs.items()
    }
    assert counts == {
        doc_id: len(reference.tokenize(text)) for doc_id, text in normalised.items()
    }
