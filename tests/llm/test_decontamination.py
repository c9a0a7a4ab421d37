"""Test containment search against a brute-force comparison of all items and documents."""

import random

import pyarrow as pa
import pytest
import regex

from lakemirror.frames import create_local_df
from lakemirror.llm import plans
from lakemirror.llm.decontamination import (
    ContainmentConfig,
    ItemIndex,
    find_contamination,
)
from lakemirror.llm.words import TokenizedTexts
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    load_sample_rows,
    build_shingles,
)


def _shingle_text(text):
    return build_shingles(regex.findall(r"[\pL\pN]+", (text or "").lower()))


def _brute_force_matches(texts, items):
    shingled_items = [(item_id, _shingle_text(text)) for item_id, text in items]
    return [
        [
            (item_id, containment)
            for item_id, item in shingled_items
            if (containment := len(item & doc) / len(item)) >= 0.75
        ]
        for doc in map(_shingle_text, texts)
    ]


def _make_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def _generate_contaminated_docs(rng, items, count):
    """Yield documents containing an item prefix, some just below the containment threshold."""
    for _ in range(count):
        item_words = rng.choice(items).split()
        excerpt = item_words[: round(4 + rng.uniform(0.65, 1) * (len(item_words) - 4))]
        before, after = (
            generate_words(rng, rng.choice([0, 3, 40, 2000])) for _ in range(2)
        )
        yield " ".join([*before, ", ".join(excerpt).upper(), *after])


@pytest.mark.parametrize(
    "index_shingles", [1_000_000, 700], ids=["one_pass", "several"]
)
def test_contamination_matches_brute_force(spark, index_shingles):
    rng = random.Random(1)
    items = [
        " ".join(generate_words(rng, length))
        for length in (5, 6, 9, 13, 20, 37, 70, 300) * 4
    ]
    texts = [*_generate_contaminated_docs(rng, items, 300), " ".join(items)]
    config = ContainmentConfig(index_shingles=index_shingles)
    result_df = find_contamination(
        make_documents_df(spark, texts), _make_items_df(spark, enumerate(items)), config
    )

    expected = _brute_force_matches(texts, enumerate(items))
    assert 100 < sum(map(bool, expected)) < 280
    assert [
        (row.contaminated, row.matches) for row in collect_sorted_by_id(result_df)
    ] == [(bool(matches), matches) for matches in expected]


def test_index_partitions_items_by_size_and_yields_no_candidates_for_clean_texts():
    rng = random.Random(2)

    def generate_shingles(lengths):
        return TokenizedTexts.normalised(
            pa.array(" ".join(generate_words(rng, n)) for n in lengths)
        ).shingles(5)

    index = ItemIndex([1, 2, 3], generate_shingles([14, 20, 60]), ContainmentConfig())
    assert [partition.stride for partition in index.partitions] == [16, 64]
    assert not list(index.candidates(generate_shingles([500] * 50)))


def test_handles_short_empty_and_duplicate_items(spark):
    items = [
        (1, "Yes."),
        (2, ""),
        (3, None),
        *[(4, "a b c d e")] * 2,
        (None, "f g h i j"),
    ]
    texts = ["yes", "yes or no", "", None, "x a b c d e f g h i j"]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts), _make_items_df(spark, items)
        )
    )
    assert [row.matches for row in rows] == [
        [(1, 1.0)],
        [],
        [],
        [],
        [(None, 1.0), (4, 1.0)],
    ]

    no_items_result_df = find_contamination(
        make_documents_df(spark, texts), _make_items_df(spark, [])
    )
    assert [row.contaminated for row in collect_sorted_by_id(no_items_result_df)] == [
        False
    ] * len(texts)


def test_sample_has_full_recall(spark, data_dir):
    docs, items = (
        load_sample_rows(data_dir, name) for name in ("documents", "benchmark")
    )
    rows = collect_sorted_by_id(plans.benchmark_contamination(spark, data_dir))
    texts = [docs[row.doc_id]["text"] for row in rows]
    expected = _brute_force_matches(
        texts, [(item_id, items[item_id]["text"]) for item_id in sorted(items)]
    )

    assert len(rows) == len(docs) and any(expected)
    assert [row["items"] for row in rows] == [
        ",".join(str(item_id) for item_id, _ in matches) for matches in expected
    ]
