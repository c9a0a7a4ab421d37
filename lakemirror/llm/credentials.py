"""Find secrets in documents, including those that are only recognisable as parts of a credential.

Strong patterns are reliable enough to report alone. Others are weak: a short password, a
random-looking string, a user name, a server. A credential usually pairs a secret with a companion
(an identifier or an endpoint), so an interval join links such parts within a scope, and a weak part
is reported only if it is linked. Everything runs as Spark expressions.

Only texts that contain both a secret and a companion enter the join. All others are processed
map-side, so the full corpus is not shuffled, whatever its size.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    zip_with,
)

from lakemirror.llm.spans import (
    SpanKind,
    find_spans,
    let,
    matches_any,
    placeholder,
    replace_spans,
    prefix_scan,
    drop_covered_spans,
)
from lakemirror.llm.tables import with_row_id, scratch, materialize
from lakemirror.llm.texts import (
    DOC_ID,
    with_computed_columns,
    kept,
    unpack_struct,
    normalized_text,
)

DEFAULT_MAX_DISTANCE = 200

_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_ANY_VALUE = r"""[^\s"',;]+"""


class CredentialPart(NamedTuple):
    """A span kind and its role. Parts that aren't secrets are identifiers or endpoints."""

    kind: SpanKind
    is_secret: bool


def _is_long_assignment(value: Column) -> Column:
    return length(regexp_replace(value, rf"\A{_SECRET_NAME}{_ASSIGNMENT}", "")) >= 8


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


def _assignment_kind(name: str, key_pattern: str) -> SpanKind:
    """Build a span kind for assignments to keys that match ``key_pattern``, ignoring case."""
    return SpanKind(
        name, f"(?<![A-Za-z])(?i:{key_pattern}){_ASSIGNMENT}{_ANY_VALUE}", clue="[:=]"
    )


STRONG_PARTS = (
    CredentialPart(
        SpanKind(
            "assign",
            f"{_SECRET_NAME}{_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
            _is_long_assignment,
            "[:=]",
        ),
        is_secret=True,
    ),
    CredentialPart(SpanKind("access", "AKIA[A-Z0-9]{12,}"), is_secret=False),
    CredentialPart(SpanKind("hex", "[0-9a-f]{32,}"), is_secret=True),
)
_WEAK_SECRETS = (
    _assignment_kind(
        "password", "password|passwd|pass|pwd|secret|token|(?:api|access|secret)_?key"
    ),
    SpanKind("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", clue="://"),
    SpanKind(
        "opaque",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
        _looks_random,
        "[0-9]",
    ),
)
_WEAK_COMPANIONS = (
    _assignment_kind(
        "identifier", "user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id"
    ),
    _assignment_kind("endpoint", "host(?:name)?|server|endpoint|url"),
    # A URL's scheme, with its host unless a password comes first; then an IP address.
    SpanKind(
        "endpoint",
        r"(?<![a-z0-9+])[a-z0-9+]++://(?:(?![^\s/@]*+@)[\w.:-]++)?",
        clue="://",
    ),
    SpanKind(
        "endpoint",
        r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])(?::[0-9]+)?",
        clue=r"\.[0-9]",
    ),
)
_PARTS = (
    *STRONG_PARTS,
    *(CredentialPart(kind, is_secret=True) for kind in _WEAK_SECRETS),
    *(CredentialPart(kind, is_secret=False) for kind in _WEAK_COMPANIONS),
)
# A scope ends at a blank line or before a section header.
_SCOPE_END = SpanKind("scope_end", r"\n[\x20\t\r]*+(?:\n|(?=\[))")


def scan_secrets(
    docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Return each document's secret ``spans`` and its redacted ``clean_text``.

    Spans are ordered by start, then by kind in declaration order, strong kinds first. A secret
    links to an identifier or endpoint in the same paragraph or section, at most ``reach`` code
    points away. ``linked_to`` is the start of the nearest linked span; ties go to the earlier one.
    A weak part inside another reported span is omitted. Overlapping spans are redacted as one.

    Null and empty texts have no spans and an empty clean text. Long texts are not truncated, and
    duplicate rows and null ids are preserved. Columns outside ``keep`` are ignored. Empty input
    returns no rows.
    """
    text = col("text")
    has_companion, has_secret = (
        matches_any(text, [part.kind for part in _PARTS if part.is_secret == is_secret])
        for is_secret in (False, True)
    )
    texts = with_computed_columns(
        docs.select(kept(keep), normalized_text()), may_link=has_companion & has_secret
    )
    strong_spans = find_spans(text, [part.kind for part in STRONG_PARTS])
    unlinked = transform(
        strong_spans, lambda span: span.withField("linked_to", expr("int(null)"))
    )
    without_links = _redact_secrets(
        with_computed_columns(texts.where("not may_link"), spans=unlinked)
    )
    with scratch(docs.sparkSession, "credentials") as store:
        candidates = store(with_row_id(texts.where("may_link"), "row"))
        spans = _reportable_spans(store(_find_parts(candidates)), reach)
        with_links = materialize(
            _redact_secrets(candidates.join(spans, "row", "left")), "secrets"
        )
    return unpack_struct(without_links.unionByName(with_links), "spans", "clean_text")


def _redact_secrets(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the redacted ``clean_text`` and drop secret values from ``spans``."""

    def select_metadata(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("start", "end", "kind", "linked_to"))
        )

    return texts.select(
        "kept",
        coalesce(transform("spans", select_metadata), array()).alias("spans"),
        replace_spans(col("text"), col("spans"), placeholder).alias("clean_text"),
    )


def _find_parts(texts: DataFrame) -> DataFrame:
    """Explode each ``row`` into its strong and weak parts, with their ``scope`` but no value."""

    def assign_scopes(spans: Column) -> Column:
        end_flags = transform(
            spans, lambda span: (span["kind"] == _SCOPE_END.name).cast("int")
        )
        return zip_with(
            spans,
            prefix_scan(end_flags, operator.add),
            lambda span, scope: span.dropFields("value").withField("scope", scope),
        )

    all_spans = find_spans(col("text"), [*(part.kind for part in _PARTS), _SCOPE_END])
    secret_ranks = [rank for rank, part in enumerate(_PARTS) if part.is_secret]
    return (
        with_computed_columns(texts, parts=let(all_spans, assign_scopes))
        .select("row", inline("parts"))
        .where(col("kind") != _SCOPE_END.name)
        .withColumn("is_secret", col("rank").isin(secret_ranks))
    )


def _reportable_spans(parts: DataFrame, reach: int) -> DataFrame:
    """Collect the strong parts and linked weak parts of each ``row`` into ``spans``."""
    # The collected list is bounded: a text has at most one part of each kind per character.
    spans = sort_array(
        collect_list(struct("start", "rank", "end", "kind", "linked_to"))
    )
    reportable = drop_covered_spans(
        col("spans"), lambda span: span["rank"] >= len(STRONG_PARTS)
    )
    return (
        parts.join(_link_nearest_parts(parts, reach), ["row", "start", "rank"], "left")
        .where(f"rank < {len(STRONG_PARTS)} or linked_to is not null")
        .groupBy("row")
        .agg(spans.alias("spans"))
        .withColumn("spans", reportable)
    )


def _link_nearest_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the start of each part's nearest part of the opposite role as ``linked_to``.

    This is a binned range join. Each scope is split into bins of width ``reach``, and a part joins
    only on the bins within that distance, so it has few candidates even in a text with many parts.
    """

    def explode_bins(margin: int) -> DataFrame:
        bins = f"sequence(greatest(start - {margin}, 0) div {reach}, (end + {margin}) div {reach})"
        return parts.selectExpr("*", f"explode({bins}) as cell")

    partners = explode_bins(0).selectExpr(
        *("row", "scope", "cell"),
        "not is_secret as is_secret",
        "struct(start, end) as partner",
    )
    return (
        explode_bins(reach)
        .join(partners, ["row", "scope", "cell", "is_secret"])
        .withColumn("gap", expr("greatest(partner.start - end, start - partner.end)"))
        .where(col("gap").between(0, reach))
        .groupBy("row", "start", "rank")
        .agg(expr("min(struct(gap, partner.start as start)).start as linked_to"))
    )
