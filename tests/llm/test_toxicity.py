"""Tests for maximal-scoring segments against brute force, and toxicity on held-out documents.

The insults are nonsense words invented for these tests.
"""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemirror.frames import create_local_df
from lakemirror.llm import plans
from lakemirror.llm.segments import ExtremeValueDistribution, maximal_segments
from lakemirror.llm.toxicity import (
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    load_sample_rows,
)

_INSULTS = ["zorp", *(f"xylf{suffix}" for suffix in "abcdefghijklmnop")]


def _brute_force_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    segments = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        segments, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (a, b, sum(scores[a:b]))
    return [
        *_brute_force_segments(scores, start, a),
        best,
        *_brute_force_segments(scores, b, end),
    ]


def _make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        words = generate_words(rng, rng.randrange(20, 200))
        words += rng.sample(_INSULTS, 3 * (doc_id < 50))
        texts.append(rng.sample(words, len(words)))
    labels_df = _make_labels_df(
        spark, [(doc_id, int(doc_id < 50)) for doc_id in range(600)]
    )
    return train_toxicity(
        make_documents_df(spark, texts),
        labels_df,
        ToxicityTrainingConfig(max_labels=500),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    actual = [
        (s.start, s.end, s.score) for s in maximal_segments(np.array(scores, float))
    ]
    assert actual == _brute_force_segments(scores, 0, len(scores))


def test_extreme_value_fit_predicts_high_scoring_segment_count_in_noise():
    scores = np.random.default_rng(1).normal(-1, 1.5, 200_000)
    high_scores = [
        segment.score for segment in maximal_segments(scores) if segment.score >= 3
    ]
    distribution = ExtremeValueDistribution.fit(
        3, len(scores), len(high_scores), sum(high_scores)
    )
    expected = np.exp(distribution.log_expected(6, len(scores)))
    assert sum(score >= 6 for score in high_scores) == pytest.approx(expected, rel=0.3)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    passages = ["Zorp, bade XYLFA zorp", "xylfunseen! xylfb zorp xylfc"]
    fillers = [" ".join(generate_words(rng, 3000)) for _ in range(3)]
    text = f"🙂 {fillers[0]} “{passages[0]}” {fillers[1]} {passages[1]}. {fillers[2]}"
    toxic, clean, empty = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, [text, fillers[0], None]), model)
    )

    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert toxic.score > 0.9 and clean.score < 0.1
    assert (empty.score, empty.passages) == (clean.score, [])


def test_unseen_word_form_is_scored_by_stem(spark, model):
    (row,) = score_toxicity(
        make_documents_df(spark, ["ba xylfish ba xylfing"]), model
    ).collect()
    assert row.score >= plans.TOXICITY_THRESHOLD


@pytest.mark.parametrize("labels", [[], [(0, 1), (0, 0), (1, None), (None, 0)]])
def test_scores_are_neutral_when_a_label_class_is_missing(spark, labels):
    docs_df = make_documents_df(spark, ["zorp zorp", "bade"])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, _make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]


def test_precision_and_recall_on_held_out_sample(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    labels = load_sample_rows(data_dir, "labels")
    scored_rows = plans.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )

    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    toxic_ids = {row.doc_id for row in held_out_rows if labels[row.doc_id]["toxic"]}
    predicted_ids = {row.doc_id for row in held_out_rows if row.predicted}
    assert len(toxic_ids & predicted_ids) >= max(
        0.9 * len(toxic_ids), 0.98 * len(predicted_ids)
    )
