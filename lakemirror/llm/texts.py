"""Bring documents into the operators' common shape, and run array code over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemirror.frames import to_struct_type
from lakemirror.functions.sql_text import identifier

DOC_ID = ("doc_id",)

# Array code needs some twenty times the size of its texts, so it gets about this much at a time.
_SLICE_BYTES = 4 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]


def kept(keep: Sequence[str]) -> Column:
    """The columns ``keep`` as the one struct ``kept``, where no working column can clash."""
    return F.struct(*map(identifier, keep)).alias("kept")


def normalized_text() -> Column:
    """The column ``text``, empty in place of null and with any bytes that aren't UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_digest() -> Column:
    """A key for what is found in ``text``, which works whatever the ids are."""
    return unhex(sha2("text", 256))


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns through a one-row generator, so that Spark never copies their work."""
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline_outer(array(F.struct(*fields))))


def unpack_struct(rows: DataFrame, *results: str, source: str = "kept") -> DataFrame:
    """The columns inside the struct ``source``, then ``results``, which replace their namesakes."""
    names = [
        name
        for name in rows.schema[source].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*(col(source)[name].alias(name) for name in names), *results)


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of a few megabytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, firsts = np.unique(np.cumsum(sizes) // _SLICE_BYTES, return_index=True)
        for start, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    texts: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """The rows that ``compute`` makes of each slice of ``texts``, given column by column."""
    struct = to_struct_type(schema)
    fields = to_arrow_schema(struct)

    def each_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            yield pa.record_batch(list(compute(rows)), schema=fields)

    each_slice.__name__ = compute.__name__
    return texts.mapInArrow(each_slice, struct)


def annotate(
    texts: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    results: str,
    carry: Sequence[str] = ("kept",),
) -> DataFrame:
    """The columns ``carry`` of every row, and the ``results`` that ``compute`` finds for it."""

    def with_carried(rows: pa.RecordBatch) -> Columns:
        return [*(rows[name] for name in carry), *compute(rows)]

    with_carried.__name__ = compute.__name__
    carried = [texts.schema[name] for name in carry]
    return map_slices(
        texts, with_carried, StructType([*carried, *to_struct_type(results)])
    )
