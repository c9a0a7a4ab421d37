"""Parse raw change-log messages into events.

A *message* is a row with a JSON ``payload``, and usually a ``msg_id``, ``received_at`` and
``msg_key``. It is a *schema event* if the payload is an object with a ``historyRecord``, otherwise
a *row event* if it has an ``op``. A row event's ``before`` and ``after`` *images* map lowercase
column names to string values, and distinguish a missing column from a null one. The ``image``
column holds the image that identifies the row: ``before`` for a delete, otherwise ``after``.

*Log order* sorts by position, then ``msg_id``. Delivery is at least once, so an event may have
*duplicates*: messages with the same table, position, op and images.

Functions that only need events also accept previously parsed and stored events as ``messages``.
These are detected by the absence of a ``payload`` column.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from lakemirror.frames import evaluate_once
from lakemirror.functions.date_math import HOUR_MS, floor_to, from_millis
from lakemirror.functions.json_text import (
    is_json_object_sql,
    preserve_number_literals_sql,
    with_json_object,
)
from lakemirror.functions.sql_text import is_in_sql, literal

ROW = "dml"
SCHEMA = "ddl"
OTHER = "other"
BROKEN = "broken"
READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"
WRITE_OPS = (READ, CREATE, UPDATE)
CHANGE_OPS = (CREATE, UPDATE, DELETE)
ALL_OPS = (READ, CREATE, UPDATE, DELETE)

BOTH_IMAGES = ("before", "after")
KEY_IMAGE = ("image",)
NO_IMAGES = ()
ROW_IMAGE_SQL = f"if(op = '{DELETE}', before, after) as image"

TABLE = ("db", "tbl")
POSITION_COLUMNS = ("file_no", "pos", "row_no")
LOG_ORDER = (*POSITION_COLUMNS, "msg_id")
LOG_ORDER_TYPE = "struct<file_no:bigint,pos:bigint,row_no:int,msg_id:bigint>"

# MySQL allows any character in an identifier except NUL.
NAME_SEPARATOR = "\0"

_ENVELOPE_SCHEMA = (
    "source struct<connector string, name string, server_id bigint, db string, table string,"
    " file string, pos bigint, row int, ts_ms bigint>,"
    " op string, ts_ms bigint, historyRecord string"
)
_EVENT_COLUMNS = (
    "lower(_event.source.db) as db",
    "lower(_event.source.table) as tbl",
    "if(_event.historyRecord is null, _event.op, null) as op",
    "_event.source.connector as connector",
    "_event.source.name as source_name",
    "_event.source.server_id as server_id",
    r"try_cast(concat_ws('', '0', regexp_extract(_event.source.file, '[0-9]++\\z', 0)) as bigint)"
    " as file_no",
    "_event.source.pos as pos",
    "_event.source.row as row_no",
    "_event.source.ts_ms as commit_ms",
    "_event.ts_ms as sent_ms",
    "_event.historyRecord as history_record",
)
_IMAGE_EXPRESSIONS = {
    "before": "_event.before",
    "after": "_event.after",
    "image": f"if(_event.op = '{DELETE}', _event.before, _event.after)",
}

# Above this many values, the regex prefilter costs about as much as parsing the payload.
_MAX_PREFILTER_VALUES = 512
# A log chunk covers 128 MiB of one log file, or about a million snapshot messages.
_CHUNK_POS_BITS, _CHUNK_MESSAGE_BITS = 27, 20


def parse_messages(
    messages: DataFrame, images: Sequence[str] = BOTH_IMAGES
) -> DataFrame:
    """Add each message's ``kind`` and, for events, the flattened fields and requested ``images``.

    Each event is parsed once, regardless of how many fields are used downstream. Omitting the
    images halves the cost.
    """
    kind_sql = f"""case
        when _object.historyRecord is not null then '{SCHEMA}'
        when _object.op is not null then '{ROW}'
        when _object is not null or {is_json_object_sql("payload")} then '{OTHER}'
        else '{BROKEN}' end"""
    parsed = _with_envelope(messages, "_object", images).selectExpr(
        "* except (_object)",
        f"{kind_sql} as kind",
        "if(coalesce(_object.op, _object.historyRecord) is null, null, _object) as _event",
    )
    return _flatten_envelope(parsed, images)


def all_events(messages: DataFrame, images: Sequence[str] = BOTH_IMAGES) -> DataFrame:
    """Return row and schema events as parsed by :func:`parse_messages`, including duplicates."""
    if not is_raw(messages):
        return messages
    parsed = (
        _with_envelope(messages, "_event", images)
        .where("coalesce(_event.op, _event.historyRecord) is not null")
        .selectExpr(
            "*", f"if(_event.historyRecord is null, '{ROW}', '{SCHEMA}') as kind"
        )
    )
    return _flatten_envelope(parsed, images)


def row_events(
    messages: DataFrame,
    ops: Sequence[str] | None = None,
    images: Sequence[str] = BOTH_IMAGES,
) -> DataFrame:
    """Return the row events in ``messages``, optionally filtered to ``ops``."""
    if ops is None:
        return all_events(messages, images).where("op is not null")
    # Updates make up most of the log, so prefiltering only helps when they are excluded.
    candidates = messages if UPDATE in ops else prefilter_messages(messages, "op", ops)
    return all_events(candidates, images).where(is_in_sql("op", ops))


def prefilter_messages(
    messages: DataFrame, field: str, values: Collection[str]
) -> DataFrame:
    """Drop messages whose JSON ``field`` cannot match any of ``values``, without parsing them.

    Matching is case-insensitive. This is only an optimization: all possible matches are kept,
    including payloads with Unicode escapes.
    """
    is_regex_safe = all(re.fullmatch(r"\w+", value, re.ASCII) for value in values)
    if not is_raw(messages) or not is_regex_safe or len(values) > _MAX_PREFILTER_VALUES:
        return messages
    pattern = rf'"{field}"\s*:\s*"(?iu:{"|".join(sorted(values))})"'
    return messages.where(
        rf"payload rlike {literal(pattern)} or contains(payload, '\\u')"
    )


def is_raw(messages: DataFrame) -> bool:
    """Return whether ``messages`` still need to be parsed."""
    return "payload" in messages.columns


def commit_day() -> Column:
    """Return the UTC date on which an event was committed at the source."""
    return from_millis(col("commit_ms")).cast("date").alias("commit_day")


def commit_hour() -> Column:
    """Return an event's source commit time, truncated to the UTC hour."""
    return from_millis(floor_to(col("commit_ms"), HOUR_MS)).alias("commit_hour")


def log_order() -> Column:
    """Return a struct that sorts events in log order."""
    return expr(f"struct({', '.join(LOG_ORDER)})")


def position_chunk() -> Column:
    """Return an order-preserving chunk ID that buckets positions into task-sized ranges."""
    return expr(f"struct(file_no, shiftright(pos, {_CHUNK_POS_BITS}))")


def log_chunk() -> Column:
    """Extend :func:`position_chunk` to also split snapshot reads, which share one position."""
    is_snapshot = "file_no = 0 and pos = 0 and row_no = 0"
    message_chunk = (
        f"if({is_snapshot}, shiftright(msg_id, {_CHUNK_MESSAGE_BITS}), {2**63 - 1})"
    )
    return struct(position_chunk(), expr(message_chunk))


def images_digest() -> Column:
    """Return a SHA-256 digest of both images that is independent of column order."""
    entries = ", ".join(
        f"sort_array(map_entries({image})) as {image}" for image in BOTH_IMAGES
    )
    return expr(f"unhex(sha2(to_json(struct({entries})), 256))")


def deduplicate_events(
    events: DataFrame, *keep_columns: str, identity: str | None = None
) -> DataFrame:
    """Deduplicate events, keeping the message with the lowest ``msg_id``.

    The result contains the table, position, ``op``, ``msg_id`` and ``keep_columns``. Events at the
    same position are distinguished by the ``identity`` column, which is also returned, or else by
    a digest of their images, so images are only shuffled if they are kept. Partial aggregation
    collapses duplicates before the shuffle.
    """
    first_values = [
        expr(f"min_by({name}, msg_id) as {name}") for name in ("msg_id", *keep_columns)
    ]
    content_key = identity or images_digest().alias("_digest")
    # Position comes first because it decides most comparisons in a sort-based aggregation.
    dedup_key = ("pos", "file_no", "row_no", *TABLE, "op", content_key)
    return events.groupBy(*dedup_key).agg(*first_values).drop("_digest")


def _with_envelope(
    messages: DataFrame, output_column: str, images: Sequence[str]
) -> DataFrame:
    image_fields = BOTH_IMAGES if "image" in images else images
    schema = ", ".join(
        [_ENVELOPE_SCHEMA, *(f"{image} map<string,string>" for image in image_fields)]
    )
    payload_sql = preserve_number_literals_sql("payload") if images else "payload"
    return with_json_object(messages, output_column, payload_sql, schema)


def _flatten_envelope(parsed: DataFrame, images: Sequence[str]) -> DataFrame:
    columns = [
        *(name for name in parsed.columns if name != "_event"),
        *_EVENT_COLUMNS,
        *images,
    ]
    flattened = (_with_images(parsed, images) if images else parsed).selectExpr(
        *columns
    )
    return (
        flattened.selectExpr("*", ROW_IMAGE_SQL)
        if tuple(images) == BOTH_IMAGES
        else flattened
    )


def _with_images(parsed: DataFrame, images: Sequence[str]) -> DataFrame:
    """Add images with lowercase column names. An image whose names collide is set to null.

    Names are lowercased as one concatenated string, because a lambda would disable Spark codegen.
    """
    separator = literal(NAME_SEPARATOR)
    concat_exprs = []
    lowercase_exprs = []
    normalized_images = {}
    for name in images:
        image = _IMAGE_EXPRESSIONS[name]
        text_column = f"_{name}_text"
        names_column = f"_{name}_names"
        lowercase_names = (
            f"split(lower({text_column}), {separator}, cardinality({image}))"
        )
        concat_exprs.append(
            f"concat_ws({separator}, map_keys({image})) as {text_column}"
        )
        lowercase_exprs.append(
            f"if({text_column} = lower({text_column}), null, {lowercase_names}) as {names_column}"
        )
        normalized_images[name] = f"""case
            when {names_column} is null then {image}
            when cardinality(array_distinct({names_column})) = cardinality({image})
                then map_from_arrays({names_column}, map_values({image})) end"""
    return evaluate_once(
        parsed.selectExpr("*", *concat_exprs).selectExpr("*", *lowercase_exprs),
        **normalized_images,
    )
