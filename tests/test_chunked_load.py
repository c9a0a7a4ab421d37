"""Tests for loading a table in chunks by key range."""

from collections import Counter
from datetime import datetime

import pytest

from lakemirror.frames import create_local_df
from lakemirror.jobs.chunked_load import ChunkedLoad
from lakemirror.plans.sync import snapshot_load_in_chunks
from tests.builders import collect_sorted_rows

_SCHEMA = "`a.b` string, at timestamp_ntz, note string"
_KEY = ["a.b", "at"]


def test_sample_is_loaded_exactly_once_in_balanced_chunks(spark, data_dir):
    source_df = spark.read.parquet(f"{data_dir}/catalog_columns.parquet")
    loaded_df = snapshot_load_in_chunks(spark, data_dir)
    assert collect_sorted_rows(
        loaded_df.select(source_df.columns)
    ) == collect_sorted_rows(source_df)

    rows = sorted(
        loaded_df.collect(), key=lambda row: [part.encode() for part in row[:3]]
    )
    sizes = Counter(row.chunk_no for row in rows)
    assert [row.chunk_no for row in rows] == sorted(sizes.elements())
    assert (
        list(sizes) == [*range(1, 17)]
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert all(row.load_run == 1 + (row.chunk_no > 6) for row in rows)


def test_resumed_load_reuses_key_ranges_and_skips_completed_chunks(spark, tmp_path):
    def run_load(note, names, **load_options):
        rows = [
            (name, datetime(2024, 3, 10, hour, 30), note)
            for name in names
            for hour in (1, 2)
        ]
        source_df = create_local_df(spark, rows, _SCHEMA)
        return ChunkedLoad(spark, str(tmp_path), _KEY).run(source_df, **load_options)

    assert not run_load("first", ["", "B", "a"], chunks=3, up_to=1).complete
    assert run_load("second", ["", "B", "a", "🙂"]).complete
    assert run_load("third", ["", "B", "a", "🙂"]).complete

    loaded_df = ChunkedLoad(spark, str(tmp_path), _KEY).read()
    assert collect_sorted_rows(
        loaded_df.groupBy("`a.b`", "note", "chunk_no", "load_run").count()
    ) == [
        ("", "first", 1, 1, 2),
        ("B", "second", 2, 2, 2),
        ("a", "second", 3, 2, 2),
        ("🙂", "second", 3, 2, 2),
    ]


@pytest.mark.parametrize("size", [0, 3])
def test_small_table_has_one_chunk_per_row(spark, tmp_path, size):
    load = ChunkedLoad(spark, str(tmp_path), ["id"])
    assert load.run(spark.range(size)).complete
    assert collect_sorted_rows(load.read(), "id", "chunk_no") == [
        (key, key + 1) for key in range(size)
    ]


@pytest.mark.parametrize("chunks", [2, 9])
def test_rows_with_null_key_parts_sort_first_and_are_loaded(spark, tmp_path, chunks):
    keys = [(name, number) for name in (None, "", "a") for number in (None, 1, 2)]
    load = ChunkedLoad(spark, str(tmp_path), ["name", "number"])
    assert load.run(
        create_local_df(spark, keys, "name string, number int"), chunks
    ).complete

    chunk_by_key = {row[:2]: row.chunk_no for row in load.read().collect()}
    chunk_numbers = [chunk_by_key[key] for key in keys]
    assert chunk_numbers == sorted(chunk_numbers) and set(chunk_numbers) == {
        *range(1, chunks + 1)
    }
