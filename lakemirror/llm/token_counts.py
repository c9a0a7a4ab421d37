"""Count document tokens with a unigram tokenizer, reusing work across common prefixes.

A unigram tokenizer segments a text into the pieces with the highest total score. Each task splits
its texts into pre-tokens, inserts the distinct ones into a trie, and computes the Viterbi forward
score once per trie node. A pre-token's terminal node then holds its token count, and a document's
count is a sum of lookups. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.llm.texts import (
    DOC_ID,
    Columns,
    annotate,
    kept,
    unpack_struct,
    normalized_text,
)
from lakemirror.llm.words import RaggedArray, find_sorted

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A byte that no piece covers becomes a fallback token scoring this much below the lowest score.
_FALLBACK_PENALTY = 10.0


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces and their log-probabilities from a SentencePiece model file.

    Unigram models store log-probabilities. BPE models store only ranks, which are converted using
    Zipf's law, so the model's own merges may segment a text slightly differently.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        n
        for n in range(model.vocab_size())
        if not any(check(n) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        normalizer = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * normalizer) for rank in ranks]
    return dict(zip(map(model.id_to_piece, ids), scores, strict=True))


@dataclass(frozen=True)
class UnigramVocabulary:
    """A trie of reversed, scored pieces, for finding those that end at a given text position.

    State 0 is the root. The next state is one plus the index of ``256 * state + byte`` in the
    transition table ``steps``. ``scores`` holds the score of the piece that each state completes.
    ``inner_pairs`` marks the adjacent byte pairs that occur within any piece.
    """

    steps: np.ndarray
    scores: np.ndarray
    inner_pairs: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> UnigramVocabulary:
        fallback_score = min(pieces.values()) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)}
        scores |= {
            piece.replace(SPACE_MARKER, " ").encode()[::-1]: pieces[piece]
            for piece in pieces
        }
        suffixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        sorted_suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix))
        states = {suffix: state for state, suffix in enumerate(sorted_suffixes)}
        inner_pairs = np.zeros(256 * 256, bool)
        inner_pairs[[256 * a + b for piece in scores for b, a in pairwise(piece)]] = (
            True
        )
        return cls(
            np.array(
                [
                    256 * states[suffix[:-1]] + suffix[-1]
                    for suffix in sorted_suffixes[1:]
                ]
            ),
            np.array([scores.get(suffix, -np.inf) for suffix in sorted_suffixes]),
            inner_pairs,
        )

    def pre_tokens(self, texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the distinct pre-tokens of ``texts``, and each text encoded as pre-token ids.

        Texts are split at boundaries no piece can span, such as between a word and the next space.
        The best segmentations of the pre-tokens therefore form the best one of the whole text.
        """
        data = texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inner_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        ids = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
        )
        return RaggedArray.of_bytes(encoded.dictionary), ids


class PrefixTrie:
    """A trie of pre-tokens, built level by level.

    Each of its ``size`` nodes represents a prefix, and holds the ``score`` and the number of
    ``tokens`` of that prefix's best segmentation. ``terminals`` maps each pre-token to its node.
    """

    def __init__(self, pre_tokens: RaggedArray, vocabulary: UnigramVocabulary) -> None:
        self._bytes = pre_tokens.values
        self._vocabulary = vocabulary
        # The node reached at each byte of each pre-token. Node 0 is the root (the empty prefix).
        self._node_at = np.zeros(len(self._bytes), np.int64)
        self.score = np.zeros(len(self._bytes) + 1)
        self.tokens = np.zeros(len(self._bytes) + 1, np.int64)
        self.size = 1
        positions = pre_tokens.offsets[:-1]
        ends = pre_tokens.offsets[1:]
        for depth in range(1, pre_tokens.lengths.max(initial=0) + 1):
            self._add_level(positions, depth)
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
        self.terminals = self._node_at[pre_tokens.offsets[1:] - 1]

    def _add_level(self, positions: np.ndarray, depth: int) -> None:
        edges = 256 * self._ancestors(positions, depth, 1) + self._bytes[positions]
        _, first_indices, children = np.unique(
            edges, return_index=True, return_inverse=True
        )
        self._node_at[positions] = self.size + children
        self._score_nodes(
            self.size + np.arange(len(first_indices)), positions[first_indices], depth
        )
        self.size += len(first_indices)

    def _score_nodes(
        self, nodes: np.ndarray, positions: np.ndarray, depth: int
    ) -> None:
        """Run the Viterbi step for ``nodes``, trying final pieces in order of increasing length."""
        self.score[nodes] = -np.inf
        states = np.zeros(len(nodes), np.int64)
        for length in range(1, depth + 1):
            transitions = 256 * states + self._bytes[positions - length + 1]
            states = find_sorted(self._vocabulary.steps, transitions) + 1
            active = np.flatnonzero(states)
            if not len(active):
                return
            nodes = nodes[active]
            positions = positions[active]
            states = states[active]
            ancestors = self._ancestors(positions, depth, length)
            scores = self.score[ancestors] + self._vocabulary.scores[states]
            is_best = scores >= self.score[nodes]
            self.score[nodes[is_best]] = scores[is_best]
            self.tokens[nodes[is_best]] = self.tokens[ancestors[is_best]] + 1

    def _ancestors(
        self, positions: np.ndarray, depth: int, distance: int
    ) -> np.ndarray:
        return (
            self._node_at[positions - distance]
            if distance < depth
            else np.zeros_like(positions)
        )


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Return the ``n_tokens`` and ``log_probability`` of each document's best segmentation.

    As in SentencePiece, a space is prepended to the text, and an out-of-vocabulary character takes
    one token per byte. Ties go to the segmentation with the longer final piece. Null and empty
    texts have no tokens, and long texts are not truncated. Duplicate rows and rows with null ids
    are preserved. Only the ``keep`` columns are passed through. Empty input gives empty output.
    """
    vocabulary = UnigramVocabulary.of(pieces)

    def segment(batch: pa.RecordBatch) -> Columns:
        pre_tokens, ids = vocabulary.pre_tokens(RaggedArray.of_bytes(batch["text"]))
        trie = PrefixTrie(pre_tokens, vocabulary)
        terminal_values = (trie.tokens[trie.terminals], trie.score[trie.terminals])
        return [ids.holding(values[ids.values]).sums() for values in terminal_values]

    prefixed_text = expr(
        f"if(text = '', '', ' ' || replace(text, '{SPACE_MARKER}', ' '))"
    )
    texts = docs.select(kept(keep), normalized_text()).withColumn("text", prefixed_text)
    token_counts = annotate(texts, segment, "n_tokens bigint, log_probability double")
    return unpack_struct(token_counts, "n_tokens", "log_probability")
