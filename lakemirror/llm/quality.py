"""Filter documents with human-readable quality rules learned from labels.

Statistics are computed once per document. Two fixed rules reject very short or repetitive texts,
and a decision list over the same statistics classifies the rest. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.frames import evaluate_once
from lakemirror.llm.decision_list import (
    CoveringConfig,
    Rule,
    first_matching_rule,
    learn_rules,
)
from lakemirror.llm.tables import with_row_id, scratch, materialize
from lakemirror.llm.texts import DOC_ID, kept, unpack_struct, normalized_text
from lakemirror.operators.skew import join_skewed

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features available to rules in addition to the word count, as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    # The log type-token ratio is nearly independent of text length.
    "word_variety": ("ln(n_distinct_words)", "ln(n_words)"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("n_words", *_RATIOS)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame, keep: Sequence[str] = DOC_ID) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``FEATURES`` per document; all are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols``
    counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts the words covered by any repeated 8-gram.
    """
    return unpack_struct(
        _compute_statistics(docs.select(kept(keep), normalized_text())),
        *COUNT_COLUMNS,
        *_RATIOS,
    )


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the verdict columns of :func:`filter_quality` to :func:`text_statistics` output."""
    base_failed_sql = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    verdicts = statistics.withColumns(
        {"base_failed": expr(base_failed_sql), "rule": first_matching_rule(rules)}
    )
    return verdicts.withColumn("kept", expr("not base_failed and rule is null"))


def filter_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoveringConfig = CoveringConfig(),
    keep: Sequence[str] = DOC_ID,
) -> tuple[DataFrame, list[Rule]]:
    """Learn and apply rules from ``labels``, which give some ``doc_id``s a ``quality`` of 0 or 1.

    Returns the per-document verdicts and the rules. Verdicts contain ``COUNT_COLUMNS``,
    ``base_failed`` (rejected by a fixed rule), ``kept`` and the first learned ``rule`` that rejects
    the document.

    Null and empty texts are rejected as too short. Long texts are not truncated. Duplicate rows and
    rows with null ids are preserved. Null labels are ignored, and conflicting labels resolve to 0.
    Without labels, only the fixed rules apply. Columns not in ``keep`` are ignored. Empty input
    produces empty output.
    """
    raw_statistics = _compute_statistics(
        docs.select(kept(keep).alias("carried"), "doc_id", normalized_text())
    )
    statistics = materialize(with_row_id(raw_statistics, "row"), "statistics")
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(not boolean(quality)) as is_poor")
    )
    with scratch(docs.sparkSession, "quality") as store:
        labelled = join_skewed(statistics.drop("carried"), doc_labels, "doc_id", "row")
        rules = learn_rules(
            store(labelled.hint("rebalance")), FEATURES, "is_poor", config
        )
    result_columns = (*COUNT_COLUMNS, "base_failed", "kept", "rule")
    return (
        unpack_struct(
            apply_quality_rules(statistics, rules), *result_columns, source="carried"
        ),
        rules,
    )


def _compute_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its count and ratio columns."""
    ngram_words_sql = ", ".join(
        f"words[start + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    starts_sql = f"sequence(0, cardinality(words) - {REPEAT_WINDOW})"
    tokenized = evaluate_once(
        texts,
        words=f"regexp_extract_all(text, r'{_WORD_PATTERN}', 0)",
        lines=rf"filter(split(text, '\n'), line -> line rlike r'{_WORD_PATTERN}')",
    )
    with_ngrams = evaluate_once(
        tokenized,
        windows=f"""if(cardinality(words) < {REPEAT_WINDOW}, array(),
            transform({starts_sql}, start -> concat_ws(' ', {ngram_words_sql})))""",
    )
    count_exprs = {
        "n_words": "cardinality(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "cardinality(lines) - cardinality(array_distinct(lines))",
        "n_repeat_words": _repeat_words_sql("windows"),
        "n_lines": "cardinality(lines)",
        "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_digits": "regexp_count(text, '[0-9]')",
        "n_distinct_words": "cardinality(array_distinct(words))",
        "n_stutters": "cardinality(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    with_counts = evaluate_once(
        with_ngrams, **{name: f"bigint({sql})" for name, sql in count_exprs.items()}
    )
    ratio_exprs = (
        f"coalesce(try_divide({num}, {denom}), 0) as {name}"
        for name, (num, denom) in _RATIOS.items()
    )
    return with_counts.selectExpr(
        *(name for name in texts.columns if name != "text"),
        *COUNT_COLUMNS,
        *ratio_exprs,
    )


def _repeat_words_sql(ngrams_col: str) -> str:
    """Build SQL that sorts n-grams, finds adjacent duplicates and counts the words they cover."""
    sorted_sql = f"sort_array(transform({ngrams_col}, (own, i) -> struct(own as words, i as start)))"
    starts_sql = """sort_array(filter(ordered, (own, i) ->
        own.words = get(ordered, i - 1).words or own.words = get(ordered, i + 1).words).start)"""
    new_words_sql = f"transform(starts, (own, i) -> least(own - get(starts, i - 1), {REPEAT_WINDOW}))"
    coverage_sql = f"aggregate({new_words_sql}, 0, (total, count) -> total + count)"
    # Transforming a one-element array acts as a let binding, so each step is evaluated only once.
    count_sql = f"transform(transform(array({sorted_sql}), ordered -> {starts_sql}), starts -> {coverage_sql})[0]"
    return f"if(cardinality(array_distinct({ngrams_col})) = cardinality({ngrams_col}), 0, {count_sql})"
