"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    sha2,
    to_json,
    unhex,
    xxhash64,
)

from lakemirror.llm.components import connected_components
from lakemirror.llm.findings import join_findings
from lakemirror.llm.set_join import SetJoinConfig, link_sets
from lakemirror.llm.tables import Store, with_row_id, scratch, materialize
from lakemirror.llm.texts import (
    DOC_ID,
    Columns,
    annotate,
    kept,
    map_slices,
    unpack_struct,
    normalized_text,
)
from lakemirror.llm.words import RaggedArray, TokenizedTexts
from lakemirror.operators.skew import join_skewed

SHINGLE_WORDS = 5

# Oversampling factor, relative to the unique shingles needed to prove that a text has no link.
_UNIQUE_SHINGLE_MARGIN = 4 / 3


def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    join: SetJoinConfig = SetJoinConfig(),
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Link documents with similar shingle sets and label the resulting clusters.

    Texts are split on ASCII whitespace, with A-Z lowercased. Shingles have ``width`` words and are
    compared by 64-bit hash; a shorter text is a single shingle. For each document, this returns
    ``n_shingles``, the smallest ``doc_id`` in its cluster as ``component_id``, the number of linked
    documents as ``n_links``, and ``is_representative``, which is true for one row per cluster: the
    one with the smallest id.

    A null or blank text has an empty set and no links. Long texts are not truncated. Every row is a
    document, so duplicate rows link to each other. Null ids sort last, and a cluster with only null
    ids has a null ``component_id``. Columns outside ``keep`` are ignored. Empty input returns no
    rows.
    """
    texts = docs.select(kept(keep), "doc_id", normalized_text())
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with scratch(docs.sparkSession, "near-duplicates") as store:
        candidates = store(_find_candidates(texts, width, join))
        doc_sets = store(with_row_id(_shingle_sets(texts, candidates, width), "row"))
        distinct_sets = store(with_row_id(_deduplicate_sets(doc_sets), "set_id"))
        clusters = store(_cluster_sets(distinct_sets, join, store))
        clustered = join_skewed(
            doc_sets, clusters, "digest", "row", "left", "weight"
        ).selectExpr(
            "kept",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) as component_id",
            "coalesce(n_links, 0) as n_links",
            "coalesce(leader.row, row) = row as is_representative",
        )
        results = materialize(clustered, "duplicate-groups")
    return unpack_struct(
        results, "n_shingles", "component_id", "n_links", "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, join: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` cluster, with all columns of ``docs``.

    Identical rows are deduplicated too. Rows without words are in no cluster, so all are kept.
    """
    row_key = unhex(sha2(to_json("kept"), 256))
    keyed = docs.select(kept(docs.columns), "doc_id", "text").withColumn(
        "row_key", row_key
    )
    by_row_key = near_duplicates(keyed, width, join, keep=["row_key"]).groupBy(
        "row_key"
    )
    keep_flags = by_row_key.agg(
        bool_or("is_representative").alias("one_stays"),
        bool_and("is_representative").alias("all_stay"),
    )
    keep_flags = materialize(
        keep_flags.where("not all_stay").drop("all_stay"), "dropped"
    )
    flagged = join_findings(keyed.drop("text"), keep_flags, "row_key", col("doc_id"))
    retained = flagged.where("one_stays is null")
    if not keep_flags.where("one_stays").isEmpty():
        retained = retained.unionByName(
            flagged.where("one_stays").dropDuplicates(["row_key"])
        )
    return unpack_struct(retained)


def _distinct_shingles(batch: pa.RecordBatch, width: int) -> RaggedArray:
    return (
        TokenizedTexts.as_written(pc.ascii_lower(batch["text"]))
        .shingles(width)
        .distinct()
    )


def _find_candidates(texts: DataFrame, width: int, join: SetJoinConfig) -> DataFrame:
    """Return the ``text_hash`` of every text that may be a near duplicate of a different text.

    A text has no link if too many of its shingles are unique to it to reach the minimum overlap.
    Only shingles in a fixed hash range are sampled. This prunes most texts at a fraction of the
    shuffle cost, and a text that is not pruned simply proceeds to the exact join.
    """
    sample_rate = _UNIQUE_SHINGLE_MARGIN * (100 - join.percent) / 100

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        sets = _distinct_shingles(batch, width)
        text_hashes = batch["text_hash"].to_numpy()
        sampled = sets.where(sets.values & 0xFFFF < sample_rate * 0x10000)
        # Also emit each text's hash with a negative credit that its unique shingles must outweigh.
        initial_credits = join.least_overlap(sets.lengths) - sets.lengths
        return [
            np.concatenate([sampled.values, text_hashes]),
            np.concatenate([np.repeat(text_hashes, sampled.lengths), text_hashes]),
            np.concatenate([np.ones_like(sampled.values), initial_credits]),
        ]

    schema = "shingle bigint, text_hash bigint, credit bigint"
    return (
        map_slices(texts.select("text", "text_hash"), sample_shingles, schema)
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("low"),
            F.max("text_hash").alias("high"),
            F.min("credit").alias("credit"),
        )
        .where("low = high")
        .groupBy(col("low").alias("text_hash"))
        .agg(expr("sum(credit) <= 0 as is_suspect"))
        .where("is_suspect")
    )


def _shingle_sets(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Compute each document's shingle set size and ``digest``, plus ``elements`` for candidates."""

    def summarize_sets(batch: pa.RecordBatch) -> Columns:
        sets = _distinct_shingles(batch, width)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        is_candidate = batch["is_suspect"].is_valid().to_numpy(zero_copy_only=False)
        return [
            sets.lengths,
            digests,
            sets.where(np.repeat(is_candidate, sets.lengths)).to_lists(),
        ]

    flagged = join_findings(texts, candidates, "text_hash", col("doc_id"))
    schema = "n_shingles bigint, digest binary, elements array<bigint>"
    return annotate(flagged, summarize_sets, schema, ["kept", "doc_id"])


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return one row per duplicated or candidate set, with its first document as ``leader``."""
    return (
        doc_sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            expr(
                "min(struct(doc_id is null as lacks_id, doc_id, digest, row)) as leader"
            ),
            count("*").alias("weight"),
            F.max("elements").alias("elements"),
        )
        .where("weight > 1 or cardinality(elements) > 0")
    )


def _cluster_sets(sets: DataFrame, join: SetJoinConfig, store: Store) -> DataFrame:
    """Return each set's component ``leader`` and per-document link count, ``n_links``."""
    edges = link_sets(sets.where("cardinality(elements) > 0"), join, store)
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = connected_components(edges.select("set_id", "connected"), store).toDF(
        "set_id", "root"
    )
    clustered = store(
        sets.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .selectExpr(
            *("digest", "leader", "weight"),
            "coalesce(root, set_id) as root",
            "weight - 1 + coalesce(links, 0) as n_links",
        )
        .where("n_links > 0")
    )
    leaders = clustered.groupBy("root").agg(F.min("leader").alias("leader"))
    return join_skewed(clustered.drop("leader"), leaders, "root", "digest")
