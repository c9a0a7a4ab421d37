"""Redact personal data (PII) from documents, along with the terms that could re-identify it.

Regexes detect the protected entities: email and IP addresses, card and phone numbers. Redacting an
entity is not enough if the words around it occur nowhere else. Each nearby term therefore gets a
disclosure score from corpus statistics: its pointwise mutual information (PMI) with the entity,
divided by the entity's information content. A term that scores too high is generalised to a prefix,
or removed if the prefix also scores too high. Everything runs as Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    forall,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from lakemirror.llm.findings import join_findings
from lakemirror.llm.spans import (
    SpanKind,
    to_code_points,
    excerpt,
    find_spans,
    let,
    placeholder,
    replace_spans,
    drop_covered_spans,
)
from lakemirror.llm.tables import Store, with_row_id, scratch, materialize
from lakemirror.llm.texts import (
    DOC_ID,
    with_computed_columns,
    kept,
    text_digest,
    unpack_struct,
    normalized_text,
)
from lakemirror.operators.lookup import LookupTable
from lakemirror.operators.skew import join_skewed

GENERALISED, REMOVED = "generalised", "removed"

_TERM = SpanKind("term", r"[\p{L}\p{N}\p{M}]+")
_ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"
# A term is common if it makes up at least 1/N of all occurrences, so at most N terms are common.
_MAX_COMMON_TERMS = 1_000_000


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        to_code_points(reverse(_extract_digits(value))), weight_digit
    )
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid deep recursion on very long runs of letters or digits.
IDENTIFIERS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    SpanKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, clue=r"\.[0-9]"),
    SpanKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    SpanKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


def named_entities(kind: str, names: Iterable[str]) -> SpanKind:
    """Build a case-insensitive, whole-word matcher for extra entities, e.g. people or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return SpanKind(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and generalising unsafe terms.

    A term is unsafe if it discloses at least ``max_share`` of any entity's information content. It
    co-occurs with an entity if it lies within ``reach`` code points, and must do so in at least
    ``min_contexts`` distinct contexts, which rules out coincidences and duplicated passages.
    Generalising a term keeps its first ``kept_letters`` characters.
    """

    max_share: float = 0.98
    reach: int = 100
    min_contexts: int = 2
    kept_letters: int = 3

    def general_form(self, term: Column) -> Column:
        """Return the term's prefix plus an ellipsis, or null if the term is too short to mask."""
        generalised = concat(substring(term, 1, self.kept_letters), lit(_ELLIPSIS))
        return when(length(term) > self.kept_letters + 1, generalised)

    def terms_of(self, text: Column) -> Column:
        """Return the distinct lowercase terms in a text, plus their generalised forms."""
        return let(
            _distinct_terms(text),
            lambda terms: concat(
                terms,
                array_compact(array_distinct(transform(terms, self.general_form))),
            ),
        )


def find_revealing_terms(
    docs: DataFrame,
    kinds: Sequence[SpanKind] = IDENTIFIERS,
    rule: DisclosureConfig = DisclosureConfig(),
) -> DataFrame:
    """Return each unsafe ``term`` with its maximum ``disclosure`` and its redaction ``action``.

    ``with_term`` is the term's document frequency. Probabilities are fractions of all documents. An
    entity that appears in every document has no information to disclose.
    """
    texts = docs.select(normalized_text())
    with scratch(docs.sparkSession, "disclosure") as store:
        unsafe_terms = _unsafe_terms(
            texts, _term_counts(texts, rule), kinds, rule, store
        )
        return materialize(unsafe_terms, "revealing-terms")


def sanitise(
    docs: DataFrame,
    kinds: Sequence[SpanKind] = IDENTIFIERS,
    rule: DisclosureConfig = DisclosureConfig(),
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Redact entities and revealing terms, returning ``spans`` and ``clean_text`` per document.

    Terms are selected as in :func:`find_revealing_terms`. Spans are sorted by start, then in the
    order of ``kinds``, with terms last. A term's kind is ``generalised`` or ``removed``, and a term
    inside an entity gets no separate span. Overlapping spans share one replacement in the text.

    Null and empty texts have no spans and an empty ``clean_text``. Long texts are not truncated.
    Duplicate rows and rows with null ids are counted and preserved. Columns not in ``keep`` are
    ignored. Empty input produces empty output.
    """
    corpus = docs.select(normalized_text())
    with scratch(docs.sparkSession, "disclosure") as store:
        term_counts = store(_term_counts(corpus, rule))
        unsafe_terms = store(_unsafe_terms(corpus, term_counts, kinds, rule, store))
        text_actions = materialize(
            _actions_per_text(corpus, term_counts, unsafe_terms), "unsafe-terms"
        )
    texts = docs.select(kept(keep), normalized_text()).withColumn(
        "digest", text_digest()
    )
    with_actions = join_findings(texts, text_actions, "digest", to_json("kept"))

    text, actions = col("text"), col("actions")
    term_spans = transform(
        find_spans(text, [_TERM], len(kinds)),
        lambda span: span.withField(
            "kind", try_element_at(actions, lower(span["value"]))
        ),
    )
    unsafe_spans = when(
        actions.isNotNull(), F.filter(term_spans, lambda span: span["kind"].isNotNull())
    )
    spans = sort_array(concat(find_spans(text, kinds), coalesce(unsafe_spans, array())))
    with_spans = with_computed_columns(
        with_actions,
        found=drop_covered_spans(spans, lambda span: span["rank"] == len(kinds)),
    )

    def build_replacement(span: Column) -> Column:
        generalised = when(
            span["kind"] == GENERALISED, rule.general_form(span["value"])
        )
        return coalesce(generalised, placeholder(span))

    redacted = with_spans.select(
        "kept",
        transform("found", lambda span: span.dropFields("rank", "value")).alias(
            "spans"
        ),
        replace_spans(text, col("found"), build_replacement).alias("clean_text"),
    )
    return unpack_struct(redacted, "spans", "clean_text")


def _distinct_terms(text: Column) -> Column:
    raw_terms = array_distinct(regexp_extract_all(text, lit(_TERM.pattern), 0))
    return array_distinct(transform(raw_terms, lambda term: lower(term)))


def _term_counts(texts: DataFrame, rule: DisclosureConfig) -> DataFrame:
    """Compute the document frequency (``with_term``) of every ``term`` and generalised form."""
    terms = texts.select(explode(rule.terms_of(col("text"))).alias("term"))
    return terms.groupBy("term").agg(count("*").alias("with_term"))


def _unsafe_terms(
    texts: DataFrame,
    term_counts: DataFrame,
    kinds: Sequence[SpanKind],
    rule: DisclosureConfig,
    store: Store,
) -> DataFrame:
    unsafe_terms = store(
        _compute_disclosures(texts, term_counts, kinds, rule, store)
        .where(col("disclosure") >= rule.max_share)
        .groupBy("term", "with_term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    full_terms = unsafe_terms.where(~col("term").endswith(_ELLIPSIS))
    # A term with no generalised form is its own join key, so it matches itself and is removed.
    full_terms = full_terms.withColumn(
        "general", coalesce(rule.general_form(col("term")), "term")
    )
    unsafe_forms = unsafe_terms.selectExpr("term as general", f"'{REMOVED}' as action")
    return join_skewed(full_terms, unsafe_forms, "general", "term", "left").selectExpr(
        "term",
        "with_term",
        "disclosure",
        f"coalesce(action, '{GENERALISED}') as action",
    )


def _actions_per_text(
    texts: DataFrame, term_counts: DataFrame, unsafe_terms: DataFrame
) -> DataFrame:
    """Return a ``digest`` and an ``actions`` map, keyed by term, for each text with unsafe terms.

    If ``unsafe_terms`` is too large to broadcast, common safe terms are filtered out before the
    shuffle. They account for most of the words in any text, regardless of corpus size.
    """
    terms = with_computed_columns(texts, digest=text_digest())
    terms = terms.select("digest", explode(_distinct_terms(col("text"))).alias("term"))
    lookup = LookupTable(unsafe_terms.select("term", "action"))
    if lookup.is_small:
        matches = lookup.join(terms, ["term"])
    else:
        n_occurrences = term_counts.selectExpr("coalesce(sum(with_term), 0)").first()[0]
        common_terms = term_counts.where(
            col("with_term") >= n_occurrences / _MAX_COMMON_TERMS
        )
        safe_terms = common_terms.join(unsafe_terms, "term", "left_anti").select("term")
        candidates = terms.join(broadcast(safe_terms), "term", "left_anti")
        matches = join_skewed(
            candidates, unsafe_terms, "term", "digest", counted_in="with_term"
        )
    # The collected set is bounded by the number of words in the text.
    actions = map_from_entries(collect_set(struct("term", "action")))
    return matches.groupBy("digest").agg(actions.alias("actions"))


def _compute_disclosures(
    texts: DataFrame,
    term_counts: DataFrame,
    kinds: Sequence[SpanKind],
    rule: DisclosureConfig,
    store: Store,
) -> DataFrame:
    """Compute the ``disclosure`` score of each ``term`` for every entity it co-occurs with."""
    text_mentions = store(with_row_id(_find_entity_mentions(texts, kinds, rule), "row"))
    mentions = text_mentions.selectExpr("row", "inline(mentions)")
    cooccurrences = store(
        mentions.select(
            *("row", "entity", xxhash64("context").alias("context")),
            explode(rule.terms_of(col("context"))).alias("term"),
        )
        .groupBy("entity", "term")
        .agg(
            count_distinct("row").alias("both"),
            count_distinct("context").alias("contexts"),
        )
        .where(col("contexts") >= rule.min_contexts)
    )
    entity_counts = mentions.groupBy("entity").agg(
        count_distinct("row").alias("with_entity")
    )
    with_term_counts = store(join_skewed(cooccurrences, term_counts, "term", "entity"))
    n_docs = texts.count()
    pmi_sql = f"ln({n_docs}D / with_entity * (both / with_term))"
    disclosure_sql = f"try_divide({pmi_sql}, ln({n_docs}D / with_entity)) as disclosure"
    with_entity_counts = join_skewed(with_term_counts, entity_counts, "entity", "term")
    return with_entity_counts.selectExpr("term", "with_term", disclosure_sql)


def _find_entity_mentions(
    texts: DataFrame, kinds: Sequence[SpanKind], rule: DisclosureConfig
) -> DataFrame:
    """For each text with entities, list every ``entity`` hash and its whole-word ``context``."""

    def build_mention(code_points: Column, span: Column) -> Column:
        # Take one extra code point on each side and drop any word touching it, as it may be cut.
        start, end = span["start"] + 1, span["end"] + 1
        left_context = excerpt(code_points, start - rule.reach - 1, start)
        right_context = excerpt(code_points, end, end + rule.reach + 1)
        raw_context = concat_ws(" ", left_context, right_context)
        context = regexp_replace(
            raw_context, rf"\A{_TERM.pattern}|{_TERM.pattern}+\z", ""
        )
        normalized_value = regexp_replace(lower(span["value"]), r"[\x20()-]", "")
        entity_hash = xxhash64(span["kind"], normalized_value)
        return struct(entity_hash.alias("entity"), context.alias("context"))

    mentions = let(
        to_code_points(concat(lit(" "), "text", lit(" "))),
        lambda code_points: transform(
            "spans", lambda span: build_mention(code_points, span)
        ),
    )
    with_spans = with_computed_columns(texts, spans=find_spans(col("text"), kinds))
    return with_spans.where("cardinality(spans) > 0").select(mentions.alias("mentions"))
