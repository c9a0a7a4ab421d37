"""Link sets by Jaccard similarity within candidate blocks, without materializing the pairs.

Blocks are split into tiles of bounded size. A task computes the intersection sizes within a tile
and emits only each set's link count and the minimum set id it is connected to in that tile.

A large group of near duplicates would need a very large number of tiles. By the triangle
inequality, however, sets close enough to their group's centroid all link to each other. Such a
*clique* has its links counted in aggregate, and its members are compared only with sets outside it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr

from lakemirror.llm.tables import Store
from lakemirror.llm.words import RaggedArray, find_sorted
from lakemirror.operators.skew import join_skewed

_LISTS_PER_PRODUCT = 4096


class TileSize(NamedTuple):
    """Approximate limits on the number of ``sets`` and ``elements`` on each side of a tile."""

    sets: int = 512
    elements: int = 1_000_000

    def sides_sql(self, n_sets_sql: str, n_elements_sql: str) -> str:
        """Build SQL for the number of tile sides needed for the given set and element counts."""
        required_sql = f"greatest(({n_sets_sql}) / {self.sets}, ({n_elements_sql}) / {self.elements})"
        return f"int(least(ceil({required_sql}), {n_sets_sql}))"


def link_blocks(
    sets: DataFrame,
    members: DataFrame,
    threshold_percent: int,
    tile_size: TileSize,
    store: Store,
) -> DataFrame:
    """Return ``(set_id, connected, links)`` for links between ``members`` of the same ``block``.

    ``sets`` has the columns ``set_id``, ``weight``, ``size`` and ``shared`` (the elements that also
    occur in another set). A link is counted once, even if its two sets share several blocks.
    """
    oversized_blocks = store(
        members.groupBy("block").count().where(f"count > {tile_size.sets}")
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold_percent)

    def compute_tile_links(block_members: DataFrame) -> DataFrame:
        tiles = _build_tiles(sets, block_members, tile_size, store).groupBy(
            "block", "low", "high"
        )
        return tiles.applyInArrow(
            link_tile, "set_id bigint, connected bigint, links bigint"
        )

    if oversized_blocks.isEmpty():
        return store(
            compute_tile_links(members.selectExpr("*", "bigint(null) as clique"))
        )
    cliques = store(
        _find_cliques(sets, members, oversized_blocks, threshold_percent, store)
    )
    with_cliques = store(members.join(cliques.drop("weight"), "set_id", "left"))
    return store(compute_tile_links(with_cliques).union(_intra_clique_links(cliques)))


def _find_cliques(
    sets: DataFrame,
    members: DataFrame,
    oversized_blocks: DataFrame,
    threshold_percent: int,
    store: Store,
) -> DataFrame:
    """Find the sets near the centroid of their largest block, whose id becomes their ``clique``.

    The centroid contains the elements found in a majority of the block's members. Two sets link if
    their symmetric difference is at most a fixed fraction of their combined size. This is
    guaranteed when each differs from the centroid by at most that fraction of its own size.
    """
    largest_blocks = (
        join_skewed(members, oversized_blocks, "block", "set_id", counted_in="count")
        .groupBy("set_id")
        .agg(expr("max(struct(count as members, block as clique)) as home"))
    )
    candidates = store(sets.join(largest_blocks.select("set_id", "home.*"), "set_id"))
    centroids = store(
        candidates.selectExpr("clique", "members", "explode(shared) as element")
        .groupBy("clique", "members", "element")
        .count()
        .where("2 * count > members")
        .groupBy("clique", "members")
        .agg(collect_list("element").alias("centre"))
    )
    distance_sql = (
        "size + cardinality(centre) - 2 * cardinality(array_intersect(shared, centre))"
    )
    return (
        join_skewed(
            candidates.drop("members"),
            centroids,
            "clique",
            "set_id",
            counted_in="members",
        )
        .where(
            f"{100 + threshold_percent} * ({distance_sql}) <= {100 - threshold_percent} * size"
        )
        .select("set_id", "clique", "weight")
    )


def _intra_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("connected"), F.sum("weight").alias("total")
    )
    with_totals = join_skewed(cliques, totals, "clique", "set_id")
    return with_totals.selectExpr(
        "set_id", "connected", "total - weight as links"
    ).where("links > 0")


def _build_tiles(
    sets: DataFrame, members: DataFrame, tile_size: TileSize, store: Store
) -> DataFrame:
    """Hash-partition each block's sets into sides and replicate them into one tile per side pair.

    The block's largest clique (``core``) takes the last sides, which are never paired together.
    """
    largest_clique_sql = (
        "max(if(clique is null, null, struct(members, elements, clique))) as largest"
    )
    core_count_exprs = [
        f"coalesce(largest.{field}, 0)" for field in ("members", "elements")
    ]
    blocks = store(
        members.groupBy("block", "clique")
        .agg(count("*").alias("members"), F.sum("size").alias("elements"))
        .groupBy("block")
        .agg(
            expr(largest_clique_sql),
            *(F.sum(name).alias(name) for name in ("members", "elements")),
        )
        .selectExpr(
            *("block", "members", "largest.clique as core"),
            f"{tile_size.sides_sql(f'members - {core_count_exprs[0]}', f'elements - {core_count_exprs[1]}')} as sides",
            f"{tile_size.sides_sql(*core_count_exprs)} as core_sides",
        )
    )
    # The collected list is bounded: a set belongs to at most one block per blocking key.
    blocks_per_set = (
        join_skewed(members, blocks, "block", "set_id", counted_in="members")
        .groupBy("set_id")
        .agg(
            F.max("clique").alias("clique"),
            expr("collect_list(struct(block, core, sides, core_sides)) as blocks"),
        )
    )
    passthrough_columns = ("block", "set_id", "clique", "weight", "size", "shared")
    side_sql = "if(clique = core, sides + pmod(hash(set_id), core_sides), pmod(hash(set_id), sides))"
    return (
        sets.join(blocks_per_set, "set_id")
        .selectExpr("*", "inline(filter(blocks, own -> own.sides > 0))")
        .selectExpr(
            *passthrough_columns,
            "filter(blocks.block, other -> other < block) as earlier_blocks",
            f"{side_sql} as side",
            "explode(sequence(0, sides - 1 + if(clique = core, 0, core_sides))) as facing",
        )
        .selectExpr(
            *(*passthrough_columns, "earlier_blocks", "side"),
            *("least(side, facing) as low", "greatest(side, facing) as high"),
        )
    )


def _link_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Link the two sides of a tile, skipping pairs that share a clique or an earlier block."""
    is_diagonal = tile["low"][0] == tile["high"][0]
    left, right = (
        tile.filter(pc.equal(tile["side"], tile[column])) for column in ("low", "high")
    )
    left_ids = left["set_id"].to_numpy()
    right_ids = right["set_id"].to_numpy()
    intersection_sizes = _intersection_sizes(left["shared"], right["shared"])
    union_sizes = (
        left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection_sizes
    )
    is_self_pair = left_ids[:, None] == right_ids
    is_linked = (
        100 * intersection_sizes >= threshold_percent * union_sizes
    ) & ~is_self_pair
    is_linked &= (
        _intersection_sizes(left["earlier_blocks"], right["earlier_blocks"]) == 0
    )
    clique_ids = [side["clique"].fill_null(0).to_numpy() for side in (left, right)]
    both_in_cliques = np.outer(
        *(side["clique"].is_valid().to_numpy() for side in (left, right))
    )
    is_linked &= ~(both_in_cliques & np.equal.outer(*clique_ids))

    left_min_ids, right_min_ids = _propagate_min_ids(
        is_linked | is_self_pair, left_ids, right_ids
    )
    results = np.array([left_ids, left_min_ids, is_linked @ right["weight"].to_numpy()])
    if not is_diagonal:
        results = np.hstack(
            [results, [right_ids, right_min_ids, left["weight"].to_numpy() @ is_linked]]
        )
    return pa.table(list(results[:, results[2] > 0]), ["set_id", "connected", "links"])


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of every left set with every right set.

    Both sides' posting lists are encoded as rows of binary matrices and multiplied in batches.
    """
    sides = RaggedArray.of_lists(left), RaggedArray.of_lists(right)
    common_elements = np.intersect1d(*(side.values for side in sides))
    postings = [
        (find_sorted(common_elements, side.values), side.owners, len(side))
        for side in sides
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_elements), _LISTS_PER_PRODUCT):
        end = min(start + _LISTS_PER_PRODUCT, len(common_elements))
        matrices = []
        for element_indices, set_indices, n_sets in postings:
            in_batch = (start <= element_indices) & (element_indices < end)
            matrices.append(np.zeros((end - start, n_sets), np.float32))
            matrices[-1][element_indices[in_batch] - start, set_indices[in_batch]] = 1
        counts += (matrices[0].T @ matrices[1]).astype(np.int64)
    return counts


def _propagate_min_ids(
    is_linked: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label connected components by propagating the minimum id along links until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids,
            np.where(is_linked, left_ids[:, None], sentinel).min(0, initial=sentinel),
        )
        next_left_ids = np.minimum(
            left_ids, np.where(is_linked, right_ids, sentinel).min(1, initial=sentinel)
        )
        if np.array_equal(next_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = next_left_ids
