"""Test every operator and stage on edge-case input.

Covers nulls, duplicates, long texts, column name collisions and empty DataFrames.
"""

import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from corpus_pipeline import STAGES
from lakemirror.frames import create_local_df
from lakemirror.llm.credentials import scan_secrets
from lakemirror.llm.decontamination import find_contamination
from lakemirror.llm.near_duplicates import near_duplicates
from lakemirror.llm.packing import pack_sequences
from lakemirror.llm.plans import DOCUMENT_COLUMNS
from lakemirror.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from lakemirror.llm.quality import filter_quality, text_statistics
from lakemirror.llm.sanitisation import sanitise
from lakemirror.llm.token_counts import count_tokens
from lakemirror.llm.toxicity import score_toxicity, train_toxicity
from lakemirror.llm.url_filter import classify_urls
from lakemirror.operators.lookup import BROADCAST_BYTES_SETTING
from tests.builders import in_order, collect_sorted_rows
from tests.explain import get_query_plan
from tests.llm.corpus import generate_words

_LONG_TEXT = " ".join(generate_words(random.Random(1), 60_000))
_EDGE_CASE_ROWS = [
    (-1, "one two three four five six", "en", "a", 27),
    (-1, "one two three four five six", "en", "a", 27),
    (-1, "the same id with another text", None, None, None),
    (None, "a text without any id", "en", "a", 21),
    (None, None, None, None, None),
    (-2, "", "en", "a", 0),
    (-3, " \n\t", "en", "a", 3),
    (-4, _LONG_TEXT, "en", "a", len(_LONG_TEXT)),
]
# Names that collide with the operators' output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "kept Score spans clean_text n_tokens row digest words rule count matches host bucket key rank"
    " component_id set_id weight toxic quality term found a.b"
).split()


def _make_labels_df(docs_df):
    rows = [(-1, 0, 1), (-1, 1, 0), (None, 0, 1), (-2, None, None), (-4, 1, 0)]
    return create_local_df(
        docs_df.sparkSession, rows, "doc_id bigint, quality int, toxic int"
    )


def _add_page_columns(docs_df):
    return docs_df.withColumns(
        {"url": concat(lit("x://a.b/"), "text"), "is_good": lit(True)}
    )


_OPERATORS = {
    "likelihood": lambda df, keep: score_pseudo_likelihood(
        df, train_masked_model(df), keep
    ),
    "tokens": lambda df, keep: count_tokens(df, {"a": -1.0}, keep),
    "urls": lambda df, keep: classify_urls(_add_page_columns(df), keep=keep),
    "quality": lambda df, keep: filter_quality(df, _make_labels_df(df), keep=keep)[0],
    "toxicity": lambda df, keep: score_toxicity(
        df, train_toxicity(df, _make_labels_df(df)), keep
    ),
    "personal_data": lambda df, keep: sanitise(df, keep=keep),
    "secrets": lambda df, keep: scan_secrets(df, keep=keep),
    "contamination": lambda df, keep: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id"), keep=keep
    ),
    "near_duplicates": lambda df, keep: near_duplicates(df, keep=keep),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return edge-case documents, with lookup broadcasts disabled to simulate a large corpus."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = create_local_df(session, _EDGE_CASE_ROWS, schema).repartition(2)
    return docs_df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


@pytest.mark.parametrize("name", _OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(odd_docs, name):
    result_df = _OPERATORS[name](odd_docs, odd_docs.columns)
    rows = result_df.collect()

    assert in_order(row[: len(DOCUMENT_COLUMNS)] for row in rows) == in_order(
        _EDGE_CASE_ROWS
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert {column.lower() for column in _CONFLICTING_COLUMNS} < {
        column.lower() for column in result_df.columns
    }
    assert {row["a.b"] for row in rows} == {"extra"}


@pytest.mark.parametrize("name", _OPERATORS)
def test_empty_input_returns_empty_output(odd_docs, name):
    assert _OPERATORS[name](odd_docs.where("false"), ["doc_id"]).collect() == []


def test_packing_ignores_extra_columns_and_handles_empty_input(odd_docs):
    token_counts_df = odd_docs.withColumn("n_tokens", lit(3))
    assert collect_sorted_rows(
        pack_sequences(token_counts_df), "doc_id"
    ) == collect_sorted_rows(odd_docs, "doc_id")
    assert pack_sequences(token_counts_df.where("false")).collect() == []


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_preserves_clean_edge_case_rows(odd_docs, data_dir, name, stage):
    result_df = stage(odd_docs.sparkSession, odd_docs, data_dir)
    if name == "packing":
        assert collect_sorted_rows(
            result_df.where("part = 0"), "doc_id"
        ) == collect_sorted_rows(odd_docs, "doc_id")
    else:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        assert collect_sorted_rows(result_df) == in_order(
            set(_EDGE_CASE_ROWS) if name == "near_duplicates" else _EDGE_CASE_ROWS
        )
    assert (
        stage(odd_docs.sparkSession, odd_docs.where("false"), data_dir).collect() == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.range(1).selectExpr("id as doc_id", "string(x'61ff2062') as text")
    assert collect_sorted_rows(text_statistics(docs_df), "n_words", "word_chars") == [
        (2, 3)
    ]
    assert collect_sorted_rows(count_tokens(docs_df, {"a": -1.0}), "n_tokens") == [(7,)]


@pytest.mark.parametrize("operator", [text_statistics, sanitise, scan_secrets])
def test_expression_operators_avoid_python_udfs_and_cross_joins(odd_docs, operator):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(operator(odd_docs))
    )
