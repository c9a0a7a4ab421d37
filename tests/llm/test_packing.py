"""Test length bucket boundaries against exhaustive search, and batching within each bucket."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemirror.frames import create_local_df
from lakemirror.llm.packing import PackingConfig, optimal_boundaries, pack_sequences
from tests.builders import collect_sorted_rows

_PACKING = PackingConfig(max_length=50, token_budget=200, buckets=4)


def _count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= n) for n, count in histogram.items()
    )


def _make_lengths_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, n_tokens bigint")


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=10
    ),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert _count_padded_tokens(histogram, boundaries) == min(
        _count_padded_tokens(histogram, [*c, max_length]) for c in candidates
    )


def test_packs_every_token_once_within_budget(spark):
    rng = random.Random(1)
    lengths = [7] * 250 + [
        rng.randrange(upper_bound) for upper_bound in (60, 400) * 125
    ]
    docs_df = _make_lengths_df(spark, enumerate(lengths))
    rows = pack_sequences(docs_df, _PACKING).collect()

    token_offsets = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(rows):
        token_offsets[row.doc_id] += range(
            row.first_token, row.first_token + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert token_offsets == {
        doc_id: [*range(length + 1)] for doc_id, length in enumerate(lengths)
    }
    assert sorted(batches) == [*range(len(batches))]

    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in rows), _PACKING.buckets
    )
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert all(
            min(b for b in boundaries if b >= row.n_tokens) == length for row in batch
        )
        assert sorted(row.slot for row in batch) == [*range(len(batch))]
        assert len(batch) * length <= _PACKING.token_budget
        partial_batch_counts[length] += (
            len(batch) + 1
        ) * length <= _PACKING.token_budget
    assert max(partial_batch_counts.values()) <= 1
    assert collect_sorted_rows(
        pack_sequences(docs_df.repartition(7), _PACKING)
    ) == sorted(map(tuple, rows))


def test_assigns_slots_to_duplicate_rows_and_rows_with_missing_counts(spark):
    packed_df = pack_sequences(
        _make_lengths_df(spark, [(1, None), (2, -5), (None, 0), (3, 0), (3, 0)]),
        _PACKING,
    )
    assert collect_sorted_rows(packed_df, "doc_id", "n_tokens") == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(packed_df, "batch_id", "slot") == [
        (0, slot) for slot in range(5)
    ]


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="budget"):
        PackingConfig(max_length=100, token_budget=99)
