"""Find the documents that contain benchmark items.

An item is contained in a document if enough of the item's shingles occur there. MinHash estimates
Jaccard similarity instead, which is tiny between a short item and a long document. So the items are
partitioned by size, and each partition is compared with overlapping document windows of twice its
item size. Containment in such a window gives a lower bound on Jaccard similarity, which determines
how many hash functions the partition needs. Every candidate is verified against the whole document.

The index is sent to the executors, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from lakemirror.llm.tables import scratch, materialize
from lakemirror.llm.texts import (
    DOC_ID,
    Columns,
    annotate,
    kept,
    unpack_struct,
    normalized_text,
)
from lakemirror.llm.words import RaggedArray, TokenizedTexts, find_sorted

_MATCHES_TYPE = "array<struct<item_id:bigint,containment:double>>"
_FILTER_SLOTS_PER_KEY = 16


@dataclass(frozen=True)
class ContainmentConfig:
    """An item matches if a document has at least ``threshold`` of its ``width``-word shingles.

    ``miss_rate`` bounds the false negative rate for items contained in a single passage. About
    ``index_shingles`` shingles are indexed at a time; a larger benchmark takes several passes.
    """

    width: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-6
    index_shingles: int = 2_000_000

    def hash_functions(self, item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to meet ``miss_rate`` for these sizes."""
        min_overlap = math.ceil(self.threshold * item_size)
        min_jaccard = min_overlap / (item_size + window_size - min_overlap)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-min_jaccard))


@dataclass(frozen=True)
class SizePartition:
    """An inverted index of the MinHash signatures of items with at most ``stride`` shingles.

    The sorted ``keys`` pack the hash function index (high bits) and MinHash (low bits). ``items``
    holds each key's posting list. The ``may_be_key`` bitmap rejects most non-keys by low bits.
    """

    stride: int
    hash_functions: int
    keys: np.ndarray
    items: RaggedArray
    may_be_key: np.ndarray

    @classmethod
    def of(
        cls, stride: int, items: np.ndarray, sets: RaggedArray, rule: ContainmentConfig
    ) -> SizePartition:
        n_hashes = rule.hash_functions(sets.lengths.min(), 2 * stride)
        signatures = [
            np.minimum.reduceat(permuted, sets.offsets[:-1]) | np.int64(hash_idx << 32)
            for hash_idx, permuted in enumerate(_permutations(sets.values, n_hashes))
        ]
        entries = np.concatenate(signatures)
        keys, counts = np.unique(entries, return_counts=True)
        postings = RaggedArray.of_lengths(
            np.tile(items, n_hashes)[np.argsort(entries)], counts
        )
        may_be_key = np.zeros(
            1 << (len(keys) * _FILTER_SLOTS_PER_KEY).bit_length() - 1, bool
        )
        may_be_key[keys & len(may_be_key) - 1] = True
        return cls(stride, n_hashes, keys, postings, may_be_key)

    def probe(
        self, hash_idx: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and key indices of MinHash matches for hash function ``hash_idx``."""
        windows = np.flatnonzero(self.may_be_key[minhashes & len(self.may_be_key) - 1])
        positions = find_sorted(
            self.keys, minhashes[windows] | np.int64(hash_idx << 32)
        )
        return windows[positions >= 0], positions[positions >= 0]


class ItemIndex:
    """An index of benchmark items: their shingle sets, and signatures partitioned by size."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        shingles: RaggedArray,
        rule: ContainmentConfig,
    ) -> None:
        self._item_ids = item_ids
        self._sets = shingles.distinct()
        self._rule = rule
        strides = 2 ** np.ceil(np.log2(shingles.lengths)).astype(np.int64)
        self.partitions = []
        for stride in np.unique(strides).tolist():
            items = np.flatnonzero(strides == stride).astype(np.int32)
            self.partitions.append(
                SizePartition.of(stride, items, self._sets.take(items), rule)
            )

    def search(self, shingles: RaggedArray) -> Iterator[tuple[int, int | None, float]]:
        """Yield the text index, item id and exact containment of every match in ``shingles``."""
        for text_idx, items in self.candidates(shingles):
            sets = self._sets.take(items)
            is_shared = find_sorted(np.sort(shingles[text_idx]), sets.values) >= 0
            containment = sets.holding(is_shared).sums() / sets.lengths
            for match_idx in np.flatnonzero(containment >= self._rule.threshold):
                yield text_idx, self._item_ids[items[match_idx]], containment[match_idx]

    def candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Per partition, yield each text index and the items sharing a MinHash with its windows."""
        levels = list(self._blocks(shingles))
        hits_by_level = [[] for _ in levels]
        n_hashes = max(
            (partition.hash_functions for partition in self.partitions), default=0
        )
        for hash_idx, minhashes in enumerate(_permutations(shingles.values, n_hashes)):
            for (partition, starts, text_indices, next_blocks), hits in zip(
                levels, hits_by_level, strict=True
            ):
                minhashes = np.minimum.reduceat(minhashes, starts)
                if hash_idx < partition.hash_functions:
                    windows, keys = partition.probe(
                        hash_idx, np.minimum(minhashes, minhashes[next_blocks])
                    )
                    hits.append(text_indices[windows] << 32 | keys)
        for partition, hits in zip(self.partitions, hits_by_level, strict=True):
            pairs = np.unique(np.concatenate(hits))
            matched_texts, counts = np.unique(pairs >> 32, return_counts=True)
            keys = RaggedArray.of_lengths(pairs & 0xFFFFFFFF, counts)
            for row, text_idx in enumerate(matched_texts.tolist()):
                yield text_idx, np.unique(partition.items.take(keys[row]).values)

    def _blocks(self, shingles: RaggedArray) -> Iterator[tuple]:
        """Split texts into blocks of each partition's stride, merging the previous level's blocks.

        Yields the partition with each block's start, text index and the next block in its window.
        """
        prev_blocks, prev_stride = shingles, 1
        for partition in self.partitions:
            step = partition.stride // prev_stride
            blocks = RaggedArray.ranges(
                prev_blocks.offsets[:-1], (prev_blocks.lengths + step - 1) // step, step
            )
            text_indices = blocks.owners
            next_blocks = np.minimum(
                np.arange(len(text_indices)) + 1, blocks.offsets[text_indices + 1] - 1
            )
            yield partition, blocks.values, text_indices, next_blocks
            prev_blocks = blocks
            prev_stride = partition.stride


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Flag documents as ``contaminated`` by ``items``, which has ``item_id`` and ``text`` columns.

    ``matches`` lists the ``item_id`` and exact ``containment`` of every contained item, sorted by
    id. Case and punctuation are ignored. An item shorter than a shingle would be found almost
    anywhere, so it matches only a document with exactly its words; an item without words matches
    nothing. Items are deduplicated, and a null ``item_id`` is listed as null.

    Null and empty texts are clean. Long texts are not truncated, and duplicate rows and null ids
    are preserved. Columns outside ``keep`` are ignored. If ``items`` is empty, every document is
    clean; if ``docs`` is empty, no rows are returned.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return [
            TokenizedTexts.normalised(batch["text"]).shingles(rule.width).to_lists()
        ]

    texts = docs.select(
        kept(keep), normalized_text(), array().cast(_MATCHES_TYPE).alias("matches")
    )
    item_texts = items.select(
        col("item_id").cast("bigint"), normalized_text()
    ).distinct()
    with scratch(docs.sparkSession, "benchmark") as store:
        shingled = annotate(
            item_texts, compute_shingles, "shingles array<bigint>", ["item_id"]
        )
        shingled = store(shingled.where("cardinality(shingles) > 0"))
        n_shingles = shingled.selectExpr(
            "coalesce(sum(cardinality(shingles)), 0)"
        ).first()[0]
        n_passes = max(math.ceil(n_shingles / rule.index_shingles), 1)
        for pass_idx in range(n_passes):
            shard = shingled.where(
                f"pmod(hash(item_id, shingles), {n_passes}) = {pass_idx}"
            ).toArrow()
            ids, shingles = shard["item_id"].to_pylist(), RaggedArray.of_lists(
                shard["shingles"]
            )
            index = ItemIndex(ids, shingles, rule)
            if pass_idx < n_passes - 1:
                texts = _search_index(texts, index, rule, ["kept", "text"])
                texts = (
                    store(texts)
                    if pass_idx < n_passes - 2
                    else materialize(texts, "searched")
                )
    results = _search_index(texts, index, rule, ["kept"]).selectExpr(
        "kept",
        "cardinality(matches) > 0 as contaminated",
        "sort_array(matches) as matches",
    )
    return unpack_struct(results, "contaminated", "matches")


def _search_index(
    texts: DataFrame,
    index: ItemIndex,
    rule: ContainmentConfig,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Append the matching items from ``index`` to each text's ``matches``."""

    def search_batch(batch: pa.RecordBatch) -> Columns:
        matches = batch["matches"].to_pylist()
        shingles = TokenizedTexts.normalised(batch["text"]).shingles(rule.width)
        for text_idx, item_id, containment in index.search(shingles):
            matches[text_idx].append({"item_id": item_id, "containment": containment})
        return [matches]

    return annotate(texts, search_batch, f"matches {_MATCHES_TYPE}", passthrough_cols)


def _permutations(shingles: np.ndarray, n_hashes: int) -> Iterator[np.ndarray]:
    """Yield the shingles permuted by each of the first ``n_hashes`` hash functions."""
    truncated = shingles.astype(np.uint32)
    for multiplier in np.random.RandomState(0).randint(
        2**32, size=n_hashes, dtype=np.uint32
    ):
        yield truncated * (multiplier | 1)
