"""Test text statistics against a Python reference, and learned rules on held-out data."""

import random
import re
from collections import Counter

from lakemirror.frames import create_local_df
from lakemirror.llm import plans
from lakemirror.llm.decision_list import first_matching_rule, learn_rules
from lakemirror.llm.quality import COUNT_COLUMNS, filter_quality, text_statistics
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    load_sample_rows,
    split_words,
)


def _expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _generate_labeled_points(spark, seed, noise):
    rng, rows = random.Random(seed), []
    for _ in range(3000):
        x = rng.random()
        y = rng.randrange(1000)
        z = rng.choice([None, rng.random()])
        rows.append(
            (x, y, z, (x > 0.8 or (x <= 0.3 and y > 600)) != (rng.random() < noise))
        )
    return create_local_df(spark, rows, "x double, y bigint, z double, label boolean")


def test_counts_match_python_reference(spark):
    rng, alphabet = random.Random(1), "abA🙂#   \n\r\xa0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(60)]
    texts += [None, "", "a " * 8, "a " * 9, "x\n \n \nx\nx\r\n"]
    texts.append(" ".join(generate_words(rng, 30_000) * 2))
    stats_df = text_statistics(make_documents_df(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert [tuple(row[1:]) for row in collect_sorted_by_id(stats_df)] == [
        *map(_expected_counts, texts)
    ]


def test_learns_short_accurate_rule_list_from_noisy_labels(spark):
    rules = learn_rules(
        _generate_labeled_points(spark, seed=1, noise=0.03), ["x", "y", "z"], "label"
    )
    held_out_df = _generate_labeled_points(spark, seed=2, noise=0).withColumn(
        "rule", first_matching_rule(rules)
    )

    assert (
        collect_sorted_rows(held_out_df, "avg(int(label = (rule is not null)))")[0][0]
        > 0.97
    )
    assert 2 <= len(rules) <= 5
    assert all(
        re.fullmatch(r"([xyz] (>|<=) [\d.]+( and |$))+", str(rule)) for rule in rules
    )


def test_fixed_rules_apply_at_exact_thresholds_without_labels(spark):
    unique_words = [f"w{i}" for i in range(70)]
    repeated_words = [f"r{i}" for i in range(15)]
    texts = [
        unique_words[:19],
        unique_words[:20],
        [*repeated_words, *unique_words, *repeated_words],
    ]
    texts.append([*repeated_words, *unique_words[1:], *repeated_words])
    labels_df = create_local_df(
        spark, [(None, 0), (1, None)], "doc_id bigint, quality int"
    )
    result_df, rules = filter_quality(make_documents_df(spark, texts), labels_df)

    assert rules == []
    assert [row.kept for row in collect_sorted_by_id(result_df)] == [
        False,
        True,
        True,
        False,
    ]


def test_sample_counts_are_exact_and_held_out_predictions_are_accurate(
    spark, sample_tables
):
    data_dir = str(sample_tables / "sf0.1")
    docs, labels = (
        load_sample_rows(data_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = plans.read_table(spark, data_dir, "labels").where(
        "doc_id % 2 = 0"
    )
    predictions = filter_quality(
        plans.read_documents(spark, data_dir), train_labels_df
    )[0].collect()

    counts = {
        row.doc_id: tuple(row[name] for name in COUNT_COLUMNS) for row in predictions
    }
    assert counts == {
        doc_id: _expected_counts(doc["text"]) for doc_id, doc in docs.items()
    }
    held_out = [
        r
        for r in predictions
        if r.doc_id % 2 and r.doc_id in labels and not r.base_failed
    ]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in held_out
    ) > 0.99 * len(held_out)
