"""Find toxic passages as maximal scoring segments, and score documents by their significance.

Each word is scored by its log-odds between toxic and clean documents. Dirichlet priors shrink a
word towards other words with its stem, and a stem towards the corpus, so rare and unseen forms of
an insult count while spurious correlations don't. A linear scan finds all maximal segments. An
extreme-value distribution from clean documents gives each segment's surprisal for the text length,
and Platt scaling converts the total surprisal into a probability. Both are fitted on out-of-fold
scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    xxhash64,
)

from lakemirror.frames import collect_bounded
from lakemirror.llm.segments import ExtremeValueDistribution, Segment, maximal_segments
from lakemirror.llm.tables import Store, scratch
from lakemirror.llm.texts import (
    DOC_ID,
    Columns,
    annotate,
    kept,
    map_slices,
    unpack_struct,
    normalized_text,
)
from lakemirror.llm.words import TokenizedTexts, find_sorted, hashes
from lakemirror.operators.skew import join_skewed

_NUM_FOLDS = 3
# Bin width and maximum number of bins of the log-evidence histogram used for calibration.
_EVIDENCE_STEP, _EVIDENCE_STEPS = 0.01, 10_000
_PASSAGES_TYPE = "array<struct<start:bigint,end:bigint,score:double,expected:double>>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training a model on a sample of at most ``max_labels`` labelled documents.

    ``prior_weight`` is the priors' pseudo-count in documents, and a stem is the first
    ``stem_length`` characters of a word. Words below ``min_log_odds`` all score ``-gap_cost``,
    which limits how far a passage extends over clean text. The lexicons hold the ``max_terms``
    terms with the highest support.
    """

    max_labels: int = 200_000
    prior_weight: float = 5.0
    stem_length: int = 4
    min_log_odds: float = 2.3
    gap_cost: float = 0.02
    max_terms: int = 1_000_000


class Lexicon(NamedTuple):
    """Word and stem ``scores``, keyed by the sorted hashes in ``terms``."""

    terms: np.ndarray
    scores: np.ndarray
    stem_length: int
    gap_cost: float

    def segments(self, words: TokenizedTexts) -> list[list[Segment]]:
        """Return each text's maximal segments. Unknown words fall back to their stem's score."""
        vocab_scores = np.full(len(words.vocabulary), -self.gap_cost)
        for terms in (_stem_hashes(words, self.stem_length), hashes(words.vocabulary)):
            indices = find_sorted(self.terms, terms)
            vocab_scores[indices >= 0] = self.scores[indices[indices >= 0]]
        scores = words.look_up(vocab_scores)
        hit_counts = scores.where(scores.values > 0).lengths
        return [
            maximal_segments(scores[i]) if count else []
            for i, count in enumerate(hit_counts)
        ]


class ToxicityModel(NamedTuple):
    """A trained model. A document's log-odds are ``intercept + slope * log(1 + evidence)``."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model to the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels and ids are ignored. Texts are deduplicated, and count as toxic if any copy is
    labelled toxic. Unless both classes are present, the model scores every text 0.5.
    """
    with scratch(docs.sparkSession, "toxicity") as store:
        sample = store(_sample_labelled_texts(docs, labels, config.max_labels))
        *fold_lexicons, lexicon = _build_lexicons(sample, config, store)

        def score_folds(batch: pa.RecordBatch) -> Columns:
            n_words = np.zeros(len(batch), np.int64)
            scores = [[] for _ in range(len(batch))]
            for fold, fold_lexicon in enumerate(fold_lexicons):
                held_out = np.flatnonzero(batch["fold"].to_numpy() == fold)
                words = TokenizedTexts.normalised(batch["text"].take(held_out))
                n_words[held_out] = words.ids.lengths
                for row, segments in zip(
                    held_out, fold_lexicon.segments(words), strict=True
                ):
                    scores[row] = [segment.score for segment in segments]
            return [n_words, scores]

        scored = store(
            annotate(
                sample, score_folds, "n_words bigint, scores array<double>", ["toxic"]
            )
        )
        totals = (
            "sum(n_words)",
            "sum(cardinality(scores))",
            f"sum({_sum_sql('scores', 'x')})",
        )
        clean = (
            scored.where("not toxic")
            .selectExpr(*(f"coalesce({x}, 0)" for x in totals))
            .first()
        )
        null_dist = ExtremeValueDistribution.fit(config.min_log_odds, *clean)
        return ToxicityModel(lexicon, null_dist, *_calibrate(scored, null_dist))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Return each document's toxicity probability as ``score``, and its significant ``passages``.

    A passage has ``start`` and ``end`` code point offsets, a ``score``, and the ``expected`` number
    of segments scoring at least as high in a clean text of that length. Scores depend only on text.

    Null and empty texts score like any text without a passage, and long texts are not truncated.
    Duplicate rows and rows with null ids are preserved. Only the ``keep`` columns are passed
    through. Empty input gives empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.normalised(batch["text"])
        evidence = np.zeros(len(batch))
        passages = [[] for _ in range(len(batch))]
        for row, segments in enumerate(model.lexicon.segments(words)):
            if segments:
                scores = (segment.score for segment in segments)
                evidence[row] = model.chance.evidence(scores, len(words.ids[row]))
                passages[row] = _significant_passages(
                    words, row, segments, model.chance
                )
        return [_logistic(model.intercept + model.slope * np.log1p(evidence)), passages]

    texts = docs.select(kept(keep), normalized_text())
    scored = annotate(texts, score_batch, f"score double, passages {_PASSAGES_TYPE}")
    return unpack_struct(scored, "score", "passages")


def _significant_passages(
    words: TokenizedTexts,
    row: int,
    segments: Sequence[Segment],
    null_dist: ExtremeValueDistribution,
) -> list[tuple]:
    starts, ends = words.code_points(row)
    return [
        (
            starts[segment.start],
            ends[segment.end - 1],
            segment.score,
            np.exp(log_expected),
        )
        for segment in segments
        if (log_expected := null_dist.log_expected(segment.score, len(starts))) < 0
    ]


def _stem_hashes(words: TokenizedTexts, stem_length: int) -> np.ndarray:
    """Hash each vocabulary entry's stem, inverting the bits to distinguish it from a whole word."""
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, stem_length
    ).dictionary_encode()
    return ~hashes(stems.dictionary)[stems.indices.to_numpy()]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` labels; return the distinct texts with ``toxic`` and ``fold``."""
    valid_labels = labels.where("doc_id is not null and toxic is not null")
    sample_key = "pmod(xxhash64(doc_id), 1000000007) / 1000000007"
    sample = (
        valid_labels.where(
            expr(sample_key) < 2 * max_labels / max(valid_labels.count(), 1)
        )
        .groupBy("doc_id")
        .agg(expr("bool_or(boolean(toxic)) as toxic"))
        .orderBy(expr(sample_key), "doc_id")
        .limit(max_labels)
    )
    return (
        docs.select("doc_id", normalized_text())
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"))
        .withColumn("fold", expr(f"pmod(xxhash64(text), {_NUM_FOLDS})"))
    )


def _log_odds(counts: DataFrame, prior_weight: float, store: Store) -> DataFrame:
    """Compute smoothed log-odds (``odds``, ``stem_odds``) and ``support`` per word and stem."""
    all_folds = counts.where(f"left_out = {_NUM_FOLDS}")
    base_rate = all_folds.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(total) + 2), 0.5D)"
    ).first()[0]

    def smooth(toxic: str, total: str, prior: str) -> str:
        return f"({toxic} + {prior_weight}D * {prior}) / ({total} + {prior_weight}D)"

    def to_log_odds(rate: str) -> str:
        return f"ln({rate} / (1 - {rate}) / {base_rate / (1 - base_rate)}D)"

    # Weight a stem's words equally, so that one frequent insult doesn't bias the others.
    stem_counts = counts.groupBy("left_out", "stem", "family").agg(
        expr("sum(toxic / total) as toxic_words"), F.count("*").alias("words")
    )
    stem_odds = to_log_odds(smooth("toxic_words", "words", f"{base_rate}D"))
    stems = store(stem_counts).selectExpr("*", f"{stem_odds} as stem_odds")
    stem_prior = smooth("toxic_words - toxic / total", "words - 1", f"{base_rate}D")
    word_odds = to_log_odds(smooth("toxic", "total", stem_prior))
    return (
        join_skewed(
            counts, stems.drop("left_out", "stem"), "family", "word", counted_in="words"
        )
        .selectExpr("left_out", "word", word_odds, "stem_odds", "total")
        .union(stems.select("left_out", "stem", "stem_odds", "stem_odds", "words"))
        .toDF("left_out", "term", "odds", "stem_odds", "support")
    )


def _build_lexicons(
    sample: DataFrame, config: ToxicityTrainingConfig, store: Store
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one from the full ``sample``."""
    counts = store(_word_counts(sample, config.stem_length))
    terms = _log_odds(counts, config.prior_weight, store)
    score_sql = (
        f"if(odds >= {config.min_log_odds}D, odds, {-config.gap_cost}D) as score"
    )
    table = (
        terms.where(f"greatest(odds, stem_odds) >= {config.min_log_odds}D")
        .orderBy(desc("support"), "term", "left_out")
        .limit(config.max_terms)
        .selectExpr("left_out", "term", score_sql)
        .toArrow()
        .sort_by("term")
    )
    left_out, term, scores = (column.to_numpy() for column in table.columns)
    return [
        Lexicon(
            term[left_out == n],
            scores[left_out == n],
            config.stem_length,
            config.gap_cost,
        )
        for n in range(_NUM_FOLDS + 1)
    ]


def _word_counts(sample: DataFrame, stem_length: int) -> DataFrame:
    """Count the ``toxic`` and ``total`` texts containing each word, excluding fold ``left_out``."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.normalised(batch["text"])
        distinct_ids = words.ids.distinct()
        group_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        bins = (
            group_ids[distinct_ids.owners] * len(words.vocabulary) + distinct_ids.values
        )
        counts = np.bincount(bins, minlength=2 * _NUM_FOLDS * len(words.vocabulary))
        return [
            hashes(words.vocabulary),
            _stem_hashes(words, stem_length),
            *np.split(counts, 2 * _NUM_FOLDS),
        ]

    def exclude_fold(left_out: int) -> str:
        toxic, clean = (
            " + ".join(
                f"{label}{fold}" for fold in range(_NUM_FOLDS) if fold != left_out
            )
            for label in ("toxic", "clean")
        )
        return f"struct({left_out} as left_out, {toxic} as toxic, {toxic} + {clean} as total)"

    count_cols = [
        f"{label}{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]
    schema = ", ".join(f"{name} bigint" for name in ("word", "stem", *count_cols))
    return (
        map_slices(sample, count_words, schema)
        .groupBy("word", "stem")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .selectExpr(
            "word",
            "stem",
            f"inline(array({', '.join(map(exclude_fold, range(_NUM_FOLDS + 1)))}))",
        )
        .where("total > 0")
        .withColumn("family", xxhash64("left_out", "stem"))
    )


def _calibrate(
    scored: DataFrame, null_dist: ExtremeValueDistribution
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope to the labelled documents by Newton's method."""
    surprisal = f"greatest({null_dist.decay}D * (x - {null_dist.floor}D) - ln({null_dist.rate}D * n_words), 0)"
    evidence_bin = expr(
        f"round(log1p({_sum_sql('scores', surprisal)}) / {_EVIDENCE_STEP}D)"
    )
    histogram = scored.groupBy(evidence_bin).agg(
        count_if("toxic"), count_if(~col("toxic"))
    )
    rows = collect_bounded(histogram, _EVIDENCE_STEPS, "levels of evidence")
    bins, toxic, clean = np.array(sorted(rows), float).reshape(-1, 3).T
    if not toxic.any() or not clean.any():
        return 0.0, 0.0
    # Platt's smoothed targets avoid 0 and 1, keeping the weights finite for separable classes.
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    features = np.array([np.ones_like(bins), bins * _EVIDENCE_STEP])
    weights = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(weights @ features)
        hessian = features * ((toxic + clean) * fitted * (1 - fitted)) @ features.T
        weights += (
            np.linalg.pinv(hessian)
            @ features
            @ (targets - (toxic + clean) * fitted)
            / 2
        )
    return float(weights[0]), float(weights[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sum_sql(array_sql: str, element_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, x) -> total + {element_sql})"
