"""Allow or block URLs using manual rules and a tree of path templates learned for each host.

Numbers and long identifiers in a path are first replaced with wildcards. The tree is then built
level by level. Infrequent segments become ``*``, and branches whose rate of good pages doesn't
differ significantly from their largest sibling's are merged into it, including their subtrees. A
template is rejected if its rate of good pages is too low after smoothing towards its host's rate.

The tree is a table with one row per host and path shape, so no task has to hold an entire host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    trim,
    try_divide,
    when,
)

from lakemirror.llm.spans import let
from lakemirror.llm.tables import Store, with_row_id, scratch, materialize
from lakemirror.llm.texts import kept, unpack_struct
from lakemirror.operators.lookup import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "good")


class UrlRule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Settings for learning the tree of path templates.

    A segment stays literal if at least ``min_pages`` share it, and segments beyond ``max_depth``
    collapse into ``**``. A branch stays separate from its largest sibling if their G statistic
    reaches ``min_difference``; the default is the 1% significance level. ``prior_weight`` is the
    smoothing pseudo-count in labelled pages. A template below ``min_purity`` is rejected.
    """

    min_pages: int = 5
    max_depth: int = 6
    min_difference: float = 6.63
    prior_weight: float = 5.0
    min_purity: float = 0.5


def is_readable_html(html: Column) -> Column:
    """Check that the visible text has low symbol and uppercase ratios.

    This is a heuristic label for unlabelled pages. It is null for a page without visible text.
    """
    markup_regex = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )

    def is_readable(text: Column) -> Column:
        def match_ratio(pattern: str) -> Column:
            return try_divide(regexp_count(text, lit(pattern)), length(trim(text)))

        return (match_ratio(r"[#*$%|!]") < 0.05) & (match_ratio(r"\p{Lu}") < 0.3)

    return let(regexp_replace(html, markup_regex, ""), is_readable)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: TemplateTree = TemplateTree(),
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each ``url`` in ``pages``, training on rows whose boolean ``is_good`` isn't null.

    Each page gets ``host`` (ASCII-lowercased), ``path``, the longest matching ``rule`` (the first
    on ties), ``verdict``, ``template`` and its smoothed ``purity``. A rule's verdict overrides the
    template's. In a template, ``name~`` denotes a branch and any siblings merged into it.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual.
    Long URLs are not truncated. Duplicate rows and rows with null ids are counted and preserved.
    Without labels, every template is allowed. Only the ``keep`` columns are passed through. Empty
    input gives empty output.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(kept(keep), "is_good", host.alias("host"), path.alias("path"))
    urls = materialize(
        with_row_id(parsed.withColumn("shape", _path_pattern(config.max_depth)), "row"),
        "urls",
    )
    with scratch(pages.sparkSession, "url-tree") as store:
        leaves = materialize(
            _with_smoothed_purity(
                _build_template_tree(urls, config, store), config, store
            ),
            "templates",
        )

    matched_rule = when(lit(False), array(lit("")))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & col("path").startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match, array(lit(str(rule)), lit(rule.verdict))
        )
    template_verdict = when(col("purity") < config.min_purity, BLOCK).otherwise(ALLOW)
    classified = join_lookup(
        urls, leaves, ["host", "shape"], salt_by="row"
    ).withColumns(
        {
            "rule": matched_rule[0],
            "verdict": coalesce(matched_rule[1], template_verdict),
        }
    )
    return unpack_struct(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def _path_pattern(max_depth: int) -> Column:
    """Split ``path`` into segments, wildcarding ids, numbers and anything beyond ``max_depth``."""
    without_ids = regexp_replace("path", "[0-9A-Fa-f-]{16,}", "{id}")
    normalized_path = regexp_replace(without_ids, "[0-9]+", "{n}")
    return let(
        array_remove(split(normalized_path, "/"), ""),
        lambda segments: when(size(segments) <= max_depth, segments).otherwise(
            array_append(F.slice(segments, 1, max_depth), "**")
        ),
    )


def _sum_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _build_template_tree(
    urls: DataFrame, config: TemplateTree, store: Store
) -> DataFrame:
    """Return the page counts and ``template`` for each host and path shape."""
    count_exprs = (
        "count(*) as pages",
        "count(is_good) as labelled",
        "count_if(is_good) as good",
    )
    leaves = urls.groupBy("host", "shape").agg(*map(expr, count_exprs))
    leaves = store(leaves.withColumn("template", lit("")))
    for level in range(
        leaves.selectExpr("coalesce(max(cardinality(shape)), 0)").first()[0]
    ):
        segments = leaves.withColumn("segment", get("shape", level))
        names = store(
            _assign_branch_names(segments.where("segment is not null"), config, store)
        )
        joined = join_lookup(
            segments, names, ["host", "template", "segment"], "left", "shape"
        )
        extended_template = expr("coalesce(template || '/' || name, template)")
        leaves = store(
            joined.withColumn("template", extended_template).drop("segment", "name")
        )
    return leaves


def _assign_branch_names(
    leaves: DataFrame, config: TemplateTree, store: Store
) -> DataFrame:
    """Assign a branch ``name`` to each ``segment`` under each parent ``template``."""
    parent_keys = ["host", "template"]
    segments = _sum_counts(leaves, *parent_keys, "segment")
    branch = expr(f"if(pages < {config.min_pages}, '*', segment)")
    segments = store(segments.withColumn("branch", branch))
    branches = _sum_counts(segments, *parent_keys, "branch")
    # Each parent has at most one wildcard branch, so the parent's row can hold its counts.
    parents = branches.groupBy(*parent_keys).agg(
        expr("max(struct(labelled, pages, branch, good)) as largest"),
        expr("max(if(branch = '*', struct(labelled, good), null)) as variable"),
        count("*").alias("branches"),
    )
    merged_name = "if(branches = 1 or largest.branch = '*', largest.branch, largest.branch || '~')"
    is_significant = f"{_g_statistic_sql('own', 'largest')} >= {config.min_difference}"
    return (
        join_lookup(segments, store(parents), parent_keys, salt_by="segment")
        .selectExpr("*", "if(branch = '*', variable, struct(labelled, good)) as own")
        .selectExpr(
            *parent_keys,
            "segment",
            f"if({is_significant}, branch, {merged_name}) as name",
        )
    )


def _g_statistic_sql(a: str, b: str) -> str:
    """Build SQL for the likelihood-ratio (G) statistic comparing two branches' good-page rates."""

    def log_likelihood(good: str, labelled: str) -> str:
        class_counts = (f"({good})", f"(({labelled}) - ({good}))")
        return " + ".join(
            f"if({n} = 0, 0, {n} * ln({n} / ({labelled})))" for n in class_counts
        )

    separate = " + ".join(
        log_likelihood(f"{side}.good", f"{side}.labelled") for side in (a, b)
    )
    pooled = log_likelihood(f"{a}.good + {b}.good", f"{a}.labelled + {b}.labelled")
    return f"2 * ({separate} - ({pooled}))"


def _with_smoothed_purity(
    leaves: DataFrame, config: TemplateTree, store: Store
) -> DataFrame:
    """Smooth each template's rate of good pages towards that of its host's other templates."""

    def smooth(good: str, labelled: str, prior: str) -> str:
        return f"({good} + {config.prior_weight}D * {prior}) / ({labelled} + {config.prior_weight}D)"

    base_rate = leaves.selectExpr(
        "coalesce(try_divide(sum(good), sum(labelled)), 1)"
    ).first()[0]
    host_prior = smooth(
        "of_host.good - good", "of_host.labelled - labelled", f"{base_rate}D"
    )
    purity_sql = f"{smooth('good', 'labelled', host_prior)} as purity"
    hosts = store(
        _sum_counts(leaves, "host").selectExpr(
            "host", "struct(good, labelled) as of_host"
        )
    )
    templates = _sum_counts(leaves, "host", "template")
    templates = join_lookup(templates, hosts, ["host"], salt_by="template")
    templates = store(templates.selectExpr("host", "template", purity_sql))
    return join_lookup(
        leaves, templates, ["host", "template"], salt_by="shape"
    ).selectExpr(
        "host", "shape", "if(template = '', '/', template) as template", "purity"
    )
