"""Score documents by how well a masked language model predicts each of their words.

A word's probability is its class probability, predicted by a window network from the context on
both sides, times the word's relative frequency within that class. The most frequent words each
get their own class; the rest are classified by capitalisation and suffix.

Both factors are learned from the whole corpus. Word counts stay in a DataFrame, and only those of
frequent words are shipped to tasks. Rare words are looked up with a join, where their low frequency
rules out hot keys. Training is data-parallel: each task trains the network on its own partition,
and Spark averages the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lakemirror.frames import collect_bounded
from lakemirror.llm.tables import with_row_id, materialize
from lakemirror.llm.texts import (
    DOC_ID,
    Columns,
    annotate,
    kept,
    map_slices,
    text_slices,
    unpack_struct,
    normalized_text,
)
from lakemirror.llm.window_network import NetworkConfig, WindowNetwork
from lakemirror.llm.words import RaggedArray, TokenizedTexts, find_sorted, hashes

_SHAPE_CLASSES, _WORD_CLASSES = 32, 32
# Points in each epoch, in sixteenths of the corpus, at which weights are averaged. Averaging is
# more frequent early on, while the per-task networks still diverge.
_AVERAGING_POINTS = (0, 1, 4, 16)


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Hyperparameters for the masked language model.

    The context window spans ``reach`` words on either side, and the top ``embedded_words`` words
    get their own embeddings. Each of the ``epochs`` trains on every word once. Tasks receive the
    counts of words with a relative frequency of at least ``1 / carried_words``, which bounds that
    lookup to ``carried_words`` entries.
    """

    reach: int = 2
    embedding: int = 8
    hidden: int = 32
    embedded_words: int = 8192
    rate: float = 0.5
    epochs: int = 1
    carried_words: int = 2_000_000

    @property
    def shape(self) -> NetworkConfig:
        n_inputs = _SHAPE_CLASSES + self.embedded_words
        n_classes = _SHAPE_CLASSES + _WORD_CLASSES
        return NetworkConfig(
            n_inputs, n_classes, self.reach, self.embedding, self.hidden
        )


class Tokens(NamedTuple):
    """Each word's network input id, class, hash and corpus count (0 for rare words)."""

    inputs: RaggedArray
    classes: np.ndarray
    hashes: RaggedArray
    counts: np.ndarray


class FrequentWords(NamedTuple):
    """The sorted ``hashes`` of the frequent words, with their ``counts`` and ``ranks``."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray

    def tokens(self, texts: pa.Array, network_config: NetworkConfig) -> Tokens:
        words = TokenizedTexts.as_written(texts)
        word_hashes = hashes(words.vocabulary)
        shape_ids = _shape_classes(words.vocabulary)
        indices = find_sorted(self.hashes, word_hashes)
        word_ids = np.full(len(indices), np.iinfo(np.int64).max)
        counts = np.zeros(len(indices), np.int64)
        word_ids[indices >= 0] = _SHAPE_CLASSES + self.ranks[indices[indices >= 0]]
        counts[indices >= 0] = self.counts[indices[indices >= 0]]
        return Tokens(
            words.look_up(
                np.where(word_ids < network_config.inputs, word_ids, shape_ids)
            ),
            words.look_up(
                np.where(word_ids < network_config.classes, word_ids, shape_ids)
            ).values,
            words.look_up(word_hashes),
            words.look_up(counts).values,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``class_counts`` uses add-one smoothing to allow for unseen words."""

    word_counts: DataFrame
    frequent: FrequentWords
    class_counts: np.ndarray
    shape: NetworkConfig
    weights: np.ndarray


def train_masked_model(
    corpus: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> MaskedModel:
    """Count and train on every word in ``corpus``. A corpus with no words gives an untrained model.

    The weights vary slightly with partitioning, because each task trains independently.
    """

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.as_written(batch["text"])
        counts = np.bincount(words.ids.values)
        return [hashes(words.vocabulary), _shape_classes(words.vocabulary), counts]

    texts = corpus.select(normalized_text())
    partial_counts = map_slices(
        texts, count_words, "word bigint, shape bigint, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count")),
        "words",
    )
    frequent_words, class_counts = _collect_frequent_words(word_counts, config)
    weights = WindowNetwork.untrained(config.shape, class_counts).weights
    for epoch in range(config.epochs):
        bucket = expr(f"pmod(xxhash64({epoch}, text), {_AVERAGING_POINTS[-1]})")
        for start, end in pairwise(_AVERAGING_POINTS):
            weights = _train_and_average(
                texts.where(bucket.between(start, end - 1)),
                frequent_words,
                weights,
                config,
            )
    return MaskedModel(word_counts, frequent_words, class_counts, config.shape, weights)


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Compute ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per document.

    The log-likelihood is the sum of each word's natural log probability given its context. Words
    are split on whitespace, and out-of-vocabulary words get a count of 1.

    Null and empty texts have no tokens, a log-likelihood of 0 and a null perplexity. Long texts are
    not truncated. Duplicate rows and rows with null ids are preserved, and identical texts get
    identical scores. Columns not in ``keep`` are ignored. Empty input produces empty output.
    """
    frequent_words = model.frequent
    network_config = model.shape
    weights = model.weights
    class_counts = model.class_counts

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = frequent_words.tokens(batch["text"], network_config)
        log_probs = WindowNetwork(network_config, weights).log_probabilities(
            tokens.inputs, tokens.classes
        )
        log_probs += np.log(np.maximum(tokens.counts, 1) / class_counts[tokens.classes])
        rare_hashes = tokens.hashes.where(tokens.counts == 0)
        return [
            tokens.inputs.lengths,
            tokens.inputs.holding(log_probs).sums(),
            rare_hashes.to_lists(),
        ]

    result_schema = "n_tokens bigint, partial double, rare_words array<bigint>"
    partial_scores = annotate(
        docs.select(kept(keep), normalized_text()), score_batch, result_schema
    )
    partial_scores = materialize(with_row_id(partial_scores, "row"), "predicted")
    # Sum as decimals so that rounding does not depend on row order.
    rare_word_scores = (
        partial_scores.selectExpr("row", "explode(rare_words) as word")
        .join(model.word_counts.where("count > 1"), "word")
        .groupBy("row")
        .agg(expr("double(sum(cast(ln(count) as decimal(8, 6)))) as rest"))
    )
    scores = partial_scores.join(rare_word_scores, "row", "left").selectExpr(
        *("kept", "n_tokens"),
        "partial + coalesce(rest, 0) as pseudo_log_likelihood",
        "exp(-try_divide(pseudo_log_likelihood, n_tokens)) as pseudo_perplexity",
    )
    return unpack_struct(
        scores, "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def _shape_classes(vocabulary: pa.Array) -> np.ndarray:
    """Classify words by initial capital, trailing punctuation and their last two bytes."""
    word_bytes = RaggedArray.of_bytes(vocabulary)
    first_offsets = word_bytes.offsets[:-1]
    last_offsets = word_bytes.offsets[1:] - 1
    is_capitalised = pc.utf8_is_upper(pc.utf8_slice_codeunits(vocabulary, 0, 1))
    last_byte = word_bytes.values[last_offsets].astype(np.int64)
    suffix_class = (
        2
        + (
            31 * last_byte
            + word_bytes.values[np.maximum(last_offsets - 1, first_offsets)]
        )
        % 14
    )
    suffix_class[np.isin(last_byte, list(b".!?"))] = 0
    suffix_class[np.isin(last_byte, list(b",;:"))] = 1
    return 2 * suffix_class + is_capitalised.to_numpy(zero_copy_only=False)


def _collect_frequent_words(
    word_counts: DataFrame, config: MaskedTrainingConfig
) -> tuple[FrequentWords, np.ndarray]:
    """Collect the frequent words to ship to tasks, along with the count of each class."""
    class_counts = np.ones(config.shape.classes, np.int64)
    shape_counts = dict(
        collect_bounded(
            word_counts.groupBy("shape").sum("count"), _SHAPE_CLASSES, "shapes"
        )
    )
    class_counts[list(shape_counts)] += np.array(list(shape_counts.values()), np.int64)

    is_frequent = col("count") >= sum(shape_counts.values()) / config.carried_words
    table = word_counts.where(is_frequent).toArrow().sort_by("word")
    word_hashes, shape_ids, counts = (column.to_numpy() for column in table.columns)
    rank_order = np.argsort(-counts, kind="stable")
    for class_id, word_index in enumerate(rank_order[:_WORD_CLASSES], _SHAPE_CLASSES):
        class_counts[class_id] += counts[word_index]
        class_counts[shape_ids[word_index]] -= counts[word_index]
    return FrequentWords(word_hashes, counts, np.argsort(rank_order)), class_counts


def _train_and_average(
    texts: DataFrame,
    frequent_words: FrequentWords,
    weights: np.ndarray,
    config: MaskedTrainingConfig,
) -> np.ndarray:
    """Train one network replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(config.shape, weights)
        n_tokens = 0
        for batch in text_slices(batches):
            tokens = frequent_words.tokens(batch["text"], config.shape)
            network.learn(tokens.inputs, tokens.classes, config.rate)
            n_tokens += len(tokens.classes)
        if n_tokens:
            trained_weights = RaggedArray.of_lengths(
                network.weights, [len(weights)]
            ).to_lists()
            yield pa.record_batch({"seen": [n_tokens], "weights": trained_weights})

    averaged = (
        texts.mapInArrow(train_partition, "seen bigint, weights array<float>")
        .selectExpr("seen", "posexplode(weights) as (place, weight)")
        .groupBy("place")
        .agg(expr("sum(double(weight) * seen) / sum(seen) as weight"))
        .toArrow()
    )
    return averaged.sort_by("place")["weight"].to_numpy() if len(averaged) else weights
