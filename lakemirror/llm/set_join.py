"""An exact, size-aware Jaccard self-join of distinct sets.

With elements sorted by ascending frequency, two similar sets share an element in a short prefix,
and share two if the prefix is extended by one. *Heavy* sets, those above a size boundary, find
candidates in the inverted lists of their prefix elements. *Light* sets enumerate the two-element
subsets of their prefix, which are more numerous but far more selective. The boundary minimises
the estimated total cost.

Inverted lists are never expanded into pairs. *Twins* are sets that differ only in elements no other
set contains, such as copies of a template; each twin group is joined through one representative.
Lists with the same leading member are merged into a block, so near duplicates are compared about
once instead of once per element. :mod:`lakemirror.llm.set_blocks` finds the links in each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, count, expr, first, xxhash64

from lakemirror.frames import collect_bounded, evaluate_once
from lakemirror.llm.set_blocks import TileSize, link_blocks
from lakemirror.llm.tables import Store
from lakemirror.operators.skew import join_skewed

# Larger sets are always heavy, so that the subsets of one set fit into a row.
_MAX_LIGHT_SIZE = 2048
# Cost of scanning one inverted list entry within a task, relative to shuffling one row.
_SCAN_COST = 0.02


@dataclass(frozen=True)
class SetJoinConfig:
    """Set join settings. Two sets are linked if their Jaccard similarity is at least ``percent``.

    ``tile`` limits how much one task compares at a time, and ``boundary`` overrides the maximum
    size of a light set. These two affect only performance, not the result.
    """

    percent: int = 75
    tile: TileSize = TileSize()
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to match another set."""
        return (self.percent * sizes + 99) // 100


def link_sets(sets: DataFrame, config: SetJoinConfig, store: Store) -> DataFrame:
    """Self-join ``sets``, which has a unique ``set_id``, a ``weight`` and distinct ``elements``.

    The sets must be deduplicated. Each linked set gets one or more ``(set_id, connected, links)``
    rows. Its ``links`` sum to the total weight of its matches, and the edges from ``set_id`` to
    ``connected`` form the same connected components as the full similarity graph.
    """
    ranked = store(_rank_elements(sets, config, store))
    representatives = store(
        ranked.groupBy("twin_key").agg(
            *(F.min("set_id").alias("set_id"), F.sum("weight").alias("weight")),
            *(
                first(name).alias(name)
                for name in ("size", "spare", "shared", "list_entries")
            ),
            count("*").alias("twins"),
        )
    )
    links = _link_representatives(representatives, config, store)
    return links.union(
        store(_expand_representative_links(ranked, representatives, links, config))
    )


def optimal_size_boundary(ranked: DataFrame, total_sets: int) -> int:
    """Return the size boundary that maximises the savings of subset enumeration over list scans.

    Lists are merged before they are scanned, so a set has at most ``total_sets`` candidates.
    """
    subset_cost = "(spare + 2) * (spare + 1) / 2"
    list_cost = f"spare + 1 + {_SCAN_COST}D * least(list_entries, {total_sets})"
    savings_df = (
        ranked.where(f"size <= {_MAX_LIGHT_SIZE}")
        .groupBy("size")
        .agg(expr(f"sum({list_cost} - {subset_cost})"))
    )
    by_size = [
        (0, 0.0),
        *sorted(collect_bounded(savings_df, _MAX_LIGHT_SIZE, "set sizes")),
    ]
    sizes, savings = zip(*by_size, strict=True)
    return sizes[np.argmax(np.cumsum(savings))]


def _rank_elements(sets: DataFrame, config: SetJoinConfig, store: Store) -> DataFrame:
    """Sort each set's ``shared`` elements rarest first, dropping sets with too few to match.

    ``spare`` is the number of shared elements beyond the minimum overlap. ``list_entries`` is the
    total length of the inverted lists that the set would scan. Twins have the same ``twin_key``.
    """
    entries = sets.selectExpr("set_id", "explode(elements) as element")
    element_counts = store(entries.groupBy("element").count().where("count > 1"))
    sorted_entries = (
        join_skewed(entries, element_counts, "element", "set_id", counted_in="count")
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(struct(count, element))) as entries"))
    )
    spare_sql = f"int(cardinality(entries) - ({config.percent} * size + 99) div 100)"
    return (
        sets.selectExpr("set_id", "weight", "bigint(cardinality(elements)) as size")
        .join(sorted_entries, "set_id")
        .withColumn("spare", expr(spare_sql))
        .where("spare >= 0")
        .selectExpr(
            *("set_id", "weight", "size", "spare", "entries.element as shared"),
            "aggregate(slice(entries.count, 1, spare + 1), 0L, (a, b) -> a + b) as list_entries",
        )
        .withColumn("twin_key", array(xxhash64("size", "shared"), xxhash64("shared")))
    )


def _link_representatives(
    ranked: DataFrame, config: SetJoinConfig, store: Store
) -> DataFrame:
    # Distinct sets with similarity above 50% share at least two elements; others may share one.
    if config.percent <= 50:
        boundary = 0
    elif config.boundary is None:
        boundary = optimal_size_boundary(ranked, ranked.count())
    else:
        boundary = config.boundary
    members = store(
        _block_members(store(_build_postings(ranked, boundary, config)), store)
    )
    return link_blocks(ranked, members, config.percent, config.tile, store)


def _expand_representative_links(
    ranked: DataFrame,
    representatives: DataFrame,
    links: DataFrame,
    config: SetJoinConfig,
) -> DataFrame:
    """Propagate each representative's links to its twins, and link twins that match each other."""
    are_linked = f"100 * cardinality(shared) >= {config.percent} * (2 * size - cardinality(shared))"
    twin_groups = (
        representatives.where("twins > 1")
        .selectExpr(
            "twin_key", "twins", "set_id", "weight", f"{are_linked} as are_linked"
        )
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .selectExpr(
            "twin_key", "twins", "struct(set_id, weight, are_linked, links) as family"
        )
    )
    internal = "if(family.are_linked, family.weight - weight, 0)"
    external = "if(set_id = family.set_id, 0, coalesce(family.links, 0))"
    return (
        join_skewed(ranked, twin_groups, "twin_key", "set_id", counted_in="twins")
        .selectExpr(
            "set_id", "family.set_id as connected", f"{internal} + {external} as links"
        )
        .where("links > 0")
    )


def _build_postings(
    ranked: DataFrame, boundary: int, config: SetJoinConfig
) -> DataFrame:
    """Build postings keyed by element pairs and single elements. ``seeks`` marks the probe keys.

    A light set is indexed by single elements only so that heavy sets can find it, and only if it
    is large enough to match one.
    """
    is_light = f"size <= {boundary}"
    pair_keys = """flatten(transform(prefix, (a, i) -> transform(
        slice(prefix, i + 2, spare + 1), b -> struct(xxhash64(a, b) as key, true as seeks))))"""
    element_key = f"struct(a as key, not {is_light} as seeks)"
    element_keys = f"transform(slice(prefix, 1, spare + 1), a -> {element_key})"
    keys = f"""concat(
        if({is_light}, {pair_keys}, array()),
        if(100 * size > {config.percent * boundary}, {element_keys}, array()))"""
    prefixes = evaluate_once(ranked, prefix="slice(shared, 1, spare + 2)")
    return prefixes.selectExpr("set_id", "size", "spare", f"inline({keys})")


def _block_members(postings: DataFrame, store: Store) -> DataFrame:
    """Merge inverted lists into blocks, keyed by the member with the largest ``spare``.

    That member has the longest prefix, so it appears in most of its group's lists.
    """
    list_stats = postings.groupBy("key").agg(
        expr("max_by(set_id, shiftleft(bigint(spare), 32) + hash(set_id)) as block"),
        count("*").alias("members"),
        bool_or("seeks").alias("is_sought"),
    )
    list_stats = store(list_stats.where("members > 1 and is_sought"))
    members = join_skewed(postings, list_stats, "key", "set_id", counted_in="members")
    return members.select("block", "set_id", "size").distinct()
