"""Group documents into training batches of similar length, with minimal padding.

Every sequence is padded to the length of its bucket. The bucket lengths come from dynamic
programming over the histogram of all sequence lengths, and each bucket is split into batches that
fit a token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

from lakemirror.frames import collect_bounded, create_local_df
from lakemirror.llm.tables import with_row_id, scratch
from lakemirror.operators.ordered import with_rank

_BUCKET_SCHEMA = "bucket int, padded_length int, batch_size bigint, first_rank bigint, first_batch bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: ``max_length`` tokens per sequence and ``token_budget`` per padded batch.

    ``end_tokens`` end-of-document tokens are added to every document. ``seed`` controls how
    sequences are shuffled into batches within a bucket.
    """

    max_length: int = 2048
    token_budget: int = 32_768
    buckets: int = 16
    end_tokens: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "need a bucket, and a token budget that holds the longest sequence"
            )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` ascending bucket lengths that minimize total padding."""
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    # costs[i] is the padded token count for the first i lengths, initially with a single bucket.
    costs = [
        0,
        *(
            length * count
            for length, count in zip(lengths, cum_counts[1:], strict=True)
        ),
    ]
    backpointers = [[0] * len(costs)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def pack_sequences(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign all tokens of ``docs``, which has ``doc_id`` and ``n_tokens`` columns, to batches.

    Returns one row per sequence: ``doc_id``, ``part``, its ``first_token`` and ``n_tokens`` within
    the document, ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` in that batch. Only the
    last batch of a bucket may be partial. The result doesn't depend on the input partitioning.

    A long document is split into several sequences, not truncated. A null or negative count is
    treated as 0, and such a document still has one sequence. Duplicate rows and null ids are packed
    like any other row. Other columns are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    with scratch(spark, "packing") as store:
        sequences = store(with_row_id(_split_into_sequences(docs, config), "row"))
        counts = sequences.groupBy(greatest("n_tokens", lit(1))).count()
        histogram = dict(collect_bounded(counts, config.max_length, "sequence lengths"))
        boundaries = optimal_boundaries(histogram, config.buckets)
        bucket = sum(
            ((col("n_tokens") > bound).cast("int") for bound in boundaries), lit(0)
        )
        key_cols = ("doc_id", "part", "n_tokens")
        sort_keys = ["bucket", xxhash64(lit(config.seed), *key_cols), *key_cols, "row"]
        ranked = with_rank(sequences.withColumn("bucket", bucket), sort_keys, "rank")
    buckets = create_local_df(
        spark, _build_bucket_rows(histogram, boundaries, config), _BUCKET_SCHEMA
    )
    return ranked.join(broadcast(buckets), "bucket").selectExpr(
        *("doc_id", "part", "first_token", "n_tokens", "bucket", "padded_length"),
        "first_batch + (rank - first_rank) div batch_size as batch_id",
        "int((rank - first_rank) % batch_size) as slot",
    )


def _add_bucket(
    costs: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return each prefix's minimum cost with one more bucket, and where that last bucket starts.

    Uses the convex hull trick: the cost of each possible start is linear in the bucket's length.
    Keeping only the lower envelope of these lines makes a step linear in the number of lengths.
    """

    def cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (cum_counts[end] - cum_counts[start])

    def is_dominated(left: int, middle: int, right: int) -> bool:
        rise = costs[middle] - costs[left]
        run = cum_counts[middle] - cum_counts[left]
        return (costs[right] - costs[left]) * run <= rise * (
            cum_counts[right] - cum_counts[left]
        )

    min_costs, starts, envelope = [0], [0], deque()
    for end in range(1, len(costs)):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end - 1):
            envelope.pop()
        envelope.append(end - 1)
        while len(envelope) > 1 and cost(envelope[1], end) <= cost(envelope[0], end):
            envelope.popleft()
        min_costs.append(cost(envelope[0], end))
        starts.append(envelope[0])
    return min_costs, starts


def _split_into_sequences(docs: DataFrame, config: PackingConfig) -> DataFrame:
    total_sql = f"greatest(bigint(n_tokens), 0) + {config.end_tokens}"
    max_length = config.max_length
    offsets_sql = f"posexplode(sequence(0L, greatest(total - 1, 0), {max_length}L)) as (part, first_token)"
    return (
        docs.selectExpr("doc_id", f"{total_sql} as total")
        .selectExpr("*", offsets_sql)
        .selectExpr(
            "* except (total)",
            f"int(least(total - first_token, {max_length})) as n_tokens",
        )
    )


def _build_bucket_rows(
    histogram: Mapping[int, int], boundaries: Sequence[int], config: PackingConfig
) -> list[tuple]:
    """Build one row per bucket, matching ``_BUCKET_SCHEMA``."""
    counts = [0] * len(boundaries)
    for length, count in histogram.items():
        counts[bisect_left(boundaries, length)] += count
    rows, first_rank, first_batch = [], 0, 0
    for bucket, (length, count) in enumerate(zip(boundaries, counts, strict=True)):
        batch_size = config.token_budget // length
        rows.append((bucket, length, batch_size, first_rank, first_batch))
        first_rank += count
        first_batch += (count + batch_size - 1) // batch_size
    return rows
