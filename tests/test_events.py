"""Tests for parsing messages into change events."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from lakemirror.frames import create_local_df
from lakemirror.model import TableName
from lakemirror.operators.events import (
    BOTH_IMAGES,
    KEY_IMAGE,
    NO_IMAGES,
    all_events,
    deduplicate_events,
    parse_messages,
    row_events,
)
from lakemirror.operators.routing import table_events
from lakemirror.operators.schema_changes import parse_history_record
from lakemirror.sources.change_log import kafka_messages
from tests.builders import (
    Event,
    create,
    delete,
    make_message_df,
    read,
    collect_sorted_rows,
    make_schema_event,
    update,
)

_EVENT_PAYLOAD = create(1, {"id": 1}).payload
# Synthetic suffixes that appear to close an array wrapped around the JSON object.
_MALFORMED_JSON_SUFFIXES = (",{}]}", ",{}]} junk", ',{}],"x":[1', '],"x":[1', "]}")


def test_classifies_messages_by_kind(spark):
    # The malformed payloads are synthetic and intentionally corrupted.
    expected_kinds = {
        _EVENT_PAYLOAD: "dml",
        f" \n{_EVENT_PAYLOAD}\t": "dml",
        create(1, {"id": 1, "note": '"historyRecord": "x"'}).payload: "dml",
        create(1, {"historyRecord": "x"}).payload: "dml",
        make_schema_event(1, "DROP TABLE item").payload: "ddl",
        "{}": "other",
        '{"ts_ms": 1, "source": {"db": "shop"}}': "other",
        '{"ts_ms": "soon", "source": 5}': "other",
        None: "broken",
        "": "broken",
        "null": "broken",
        "[]": "broken",
        f"[{_EVENT_PAYLOAD}]": "broken",
        _EVENT_PAYLOAD[:-1]: "broken",
        _EVENT_PAYLOAD + "}": "broken",
        _EVENT_PAYLOAD + " and more": "broken",
        _EVENT_PAYLOAD + _EVENT_PAYLOAD: "broken",
        **{_EVENT_PAYLOAD + suffix: "broken" for suffix in _MALFORMED_JSON_SUFFIXES},
        '{}],"items":[' + _EVENT_PAYLOAD: "broken",
        f"{_EVENT_PAYLOAD},{_EVENT_PAYLOAD}": "broken",
        _EVENT_PAYLOAD.replace('"', "'"): "broken",
        _EVENT_PAYLOAD.replace('"id": 1', '"id": NaN'): "broken",
    }
    messages_df = make_message_df(spark, expected_kinds)
    for images in (BOTH_IMAGES, NO_IMAGES):
        parsed_rows = parse_messages(messages_df, images).collect()
        assert {row.payload: row.kind for row in parsed_rows} == expected_kinds
        assert all(
            (row.db is not None) == (row.kind in ("dml", "ddl")) for row in parsed_rows
        )


def test_history_record_with_malformed_suffix_is_unparsable(spark):
    log = [
        Event(None, 1, history='{"ddl": "DROP TABLE t"}' + suffix)
        for suffix in ("", *_MALFORMED_JSON_SUFFIXES)
    ]
    statements_df = parse_history_record(all_events(make_message_df(spark, log)))
    assert collect_sorted_rows(statements_df.where("ddl is not null"), "msg_id") == [
        (1,)
    ]


def test_truncated_payloads_produce_no_events(spark):
    truncated_df = make_message_df(
        spark, [_EVENT_PAYLOAD[:length] for length in range(len(_EVENT_PAYLOAD))]
    )
    assert all_events(truncated_df).isEmpty()


def test_lowercases_identifiers_but_not_values(spark):
    after = {"ID": 7, "Größe": "XL", "Nick Name": None, "vip": True}
    log = [
        update(5, after, table="Shop.ITEM", file_no=1_000_000, commit_ms=99),
        read({}),
    ]
    change, snapshot = sorted(row_events(make_message_df(spark, log)).collect())

    assert (change.db, change.tbl, change.commit_ms) == ("shop", "item", 99)
    assert change.after == {"id": "7", "größe": "XL", "nick name": None, "vip": "true"}
    assert (change.file_no, change.before) == (1_000_000, None)
    assert (snapshot.file_no, snapshot.after) == (0, {})


def test_row_image_with_duplicate_columns_is_null(spark):
    messages_df = make_message_df(
        spark, [create(1, {"id": 1, "ID": 2}), create(2, {"A\0B": 1})]
    )
    assert [row.after for row in sorted(row_events(messages_df).collect())] == [
        None,
        {"a\0b": "1"},
    ]


def test_key_image_uses_before_image_only_for_deletes(spark):
    log = [update(1, {"ID": 2}, before={"ID": 1}), delete(2, {"ID": 3})]
    for images in (KEY_IMAGE, BOTH_IMAGES):
        events_df = row_events(make_message_df(spark, log), images=images)
        assert collect_sorted_rows(events_df, "image.id") == [("2",), ("3",)]


@pytest.mark.parametrize(
    "template",
    [
        '{"after":{"note":NOTE,"amount":AMOUNT},"source":{"db":"shop"},"op":"c"}',
        '{"source":{"db":"shop"},"op":"c","after":{"amount" : AMOUNT , "note":NOTE}}',
    ],
)
def test_numeric_literals_are_preserved_verbatim(spark, template):
    rng = random.Random(1)

    def generate_literal() -> str:
        integer_part = rng.randrange(10 ** rng.choice([0, 1, 7, 8, 22]))
        fraction = "".join(rng.choices("000159", k=rng.choice([0, 1, 2, 4, 8, 9, 18])))
        exponent = rng.choice(["", "", "", "e3", "E-2", "e+400"])
        return f"{rng.choice(['', '-'])}{integer_part}{'.' * bool(fraction)}{fraction}{exponent}"

    literals = [
        "1.10",
        "-0",
        "-0.0",
        "3.0",
        "0.001",
        "0.0001",
        *(generate_literal() for _ in range(2000)),
    ]
    note = 'a": 1.50 "b'
    payloads = [
        template.replace("NOTE", json.dumps(note)).replace("AMOUNT", x)
        for x in literals
    ]

    actual = collect_sorted_rows(
        row_events(make_message_df(spark, payloads)), "after.amount", "after.note"
    )
    assert actual == sorted((literal, note) for literal in literals)


def test_payload_prefilter_keeps_all_matching_events(spark):
    log = [
        create(1, {"id": 1}, table="shop.ITEM"),
        _EVENT_PAYLOAD.replace('"item"', r'"\u0069tem"'),
        _EVENT_PAYLOAD.replace('"table": ', '"table"\n:\t').replace(
            '"op": "c"', r'"op":"\u0063"'
        ),
        create(1, {"table": "item"}, table="shop.other"),
        update(1, {"op": "c"}),
    ]
    events_df = table_events(
        make_message_df(spark, log), [TableName("shop", "item")], ["c"]
    )
    assert collect_sorted_rows(events_df, "msg_id") == [(1,), (2,), (3,)]


def test_deduplicate_events_removes_duplicates_and_keeps_similar_events(spark):
    log = [
        read({"id": 1, "name": "a"}),
        read({"NAME": "a", "ID": 1}, table="SHOP.item"),
        read({"id": 2, "name": "a"}),
        read({"id": 2, "name": None}),
        read({"id": 2, "name": "null"}),
        read({"id": 2}),
        delete(5, {"id": 1}),
        create(5, {"id": 1}),
        create(5, {"id": 1}),
    ]
    deduplicated_df = deduplicate_events(row_events(make_message_df(spark, log)))
    assert [msg_id for (msg_id,) in collect_sorted_rows(deduplicated_df, "msg_id")] == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_converts_kafka_records_to_messages(spark):
    received_at = datetime(2024, 3, 10, 2, 30)
    kafka_df = create_local_df(
        spark,
        [
            (
                b"k",
                _EVENT_PAYLOAD.encode(),
                partition,
                7,
                received_at.replace(tzinfo=UTC),
            )
            for partition in (0, 1)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    events_df = row_events(kafka_messages(kafka_df))
    assert (
        collect_sorted_rows(events_df, "received_at", "msg_key", "op")
        == [(received_at, "k", "c")] * 2
    )
    assert events_df.select("msg_id").distinct().count() == 2
    with pytest.raises(SparkRuntimeException, match="4096 partitions"):
        kafka_messages(
            kafka_df.withColumn("partition", kafka_df.partition + 4095)
        ).collect()
