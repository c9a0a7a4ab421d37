"""Tests comparing the exact mirror with an in-memory model that applies events in order."""

import json
import random
import re
from itertools import batched

import pytest

from lakemirror.functions.ddl import parse_actions_sql, strip_comments_sql
from lakemirror.model import TableName
from lakemirror.plans.result_sql import resolve_statement
from lakemirror.plans.sync import mirror_schema_changes_stream
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.streaming.true_mirror import TrueMirror
from tests.builders import (
    Event,
    make_column_catalog,
    create,
    make_message_df,
    evaluate_expression,
    collect_sorted_rows,
    make_schema_event,
)
from tests.duck import connect


class _FakeDatabase:
    """In-memory database mapping table names to (key columns, rows). Parses only simple DDL."""

    def __init__(self, keys):
        self.tables = {
            name: (list(key_columns), {}) for name, key_columns in keys.items()
        }

    def write(self, table, op, image):
        key_columns, rows = self.tables.get(table, ([None], None))
        key_values = [(image or {}).get(name) for name in key_columns]
        if None not in key_values and op == "d":
            rows.pop("|".join(key_values), None)
        elif None not in key_values and op in ("r", "c", "u"):
            rows.setdefault("|".join(key_values), {}).update(image)

    def execute(self, table, ddl):
        match re.sub(r"/\*.*?\*/|[`;,]", "", ddl.lower()).split():
            case ["truncate", *_] if table in self.tables:
                self.tables[table][1].clear()
            case ["drop", "table", *_]:
                self.tables.pop(table, None)
            case ["rename", "table", old, "to", new]:
                db = table.split(".")[0]
                self._move(
                    self.tables, *(n if "." in n else f"{db}.{n}" for n in (old, new))
                )
            case ["alter", "table", _, "drop" | "change" as action, *rest] if (
                table in self.tables
            ):
                old, new, *_ = [*rest[rest[0] == "column" :], None]
                key_columns, rows = self.tables[table]
                key_columns[:] = [
                    new if action == "change" and name == old else name
                    for name in key_columns
                ]
                for row in rows.values():
                    self._move(row, old, new if action == "change" else None)

    def cells(self):
        return sorted(
            (*table.split("."), row_key, name, value)
            for table, (_, rows) in self.tables.items()
            for row_key, row in rows.items()
            for name, value in row.items()
            if None not in (name, value)
        )

    @staticmethod
    def _move(mapping, old_key, new_key):
        renamed_entry = {new_key: mapping.pop(old_key)} if old_key in mapping else {}
        mapping.pop(new_key, None)
        mapping.update(renamed_entry)


def _generate_random_history(fake_db, seed):
    """Yield random row and DDL events for a few tables, applying each one to ``fake_db``."""
    rng = random.Random(seed)
    tables = "abcdef"
    columns = "kxyz"
    for pos in range(1, 400):
        tbl, old_column, new_column = rng.choice(tables), *rng.choices(columns, k=2)
        unused_names = [name for name in tables if f"db.{name}" not in fake_db.tables]
        if rng.random() < 0.85:
            op, image_columns = rng.choice("cuuud"), rng.sample(columns, 3)
            image = {name: rng.choice(["1", "2", "3", None]) for name in image_columns}
            fake_db.write(f"db.{tbl}", op, image)
            yield Event(op, pos, image, image, f"db.{tbl}")
            continue
        statements = [
            *[f"ALTER TABLE {tbl} CHANGE {old_column} {new_column} INT"] * 3,
            *[f"RENAME TABLE {tbl} TO {rng.choice(unused_names)}"] * 3,
            f"ALTER TABLE {tbl} DROP {old_column}",
            f"TRUNCATE {tbl}",
        ]
        fake_db.execute(f"db.{tbl}", ddl := rng.choice(statements))
        yield make_schema_event(pos, ddl, table=f"db.{tbl}")


def test_parses_ddl_into_actions(spark):
    t = ("db", "t")
    u = ("db", "u")
    other_db_table = ("o`ther", "t")
    expected = {
        "/* drop table x */ TRUNCATE `T`;": [("truncate", 0, t, None, None, None)],
        "drop table if exists t, `o``ther` . t cascade": [
            ("move_table", 0, t, None, None, None),
            ("move_table", 1, other_db_table, None, None, None),
        ],
        "RENAME TABLE t TO u, u TO `o``ther`.t": [
            ("move_table", 0, t, u, None, None),
            ("move_table", 1, u, other_db_table, None, None),
        ],
        "ALTER TABLE t DROP `key`, CHANGE a B INT COMMENT ', drop c', RENAME AS u": [
            ("move_table", 1, t, u, None, None),
            ("move_column", 0, t, None, "key", None),
            ("move_column", 0, t, None, "a", "b"),
        ],
        "ALTER TABLE t RENAME COLUMN a TO tot": [
            ("move_column", 0, t, None, "a", "tot")
        ],
        "ALTER TABLE t DROP KEY k, DROP PRIMARY KEY, RENAME INDEX i TO j, MODIFY a INT": [],
        "DROP TEMPORARY TABLE t": [],
        "CREATE TABLE t (a INT)": [],
    }
    assert (
        evaluate_expression(
            spark, expected, parse_actions_sql(strip_comments_sql("value"), "'db'")
        )
        == expected
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_mirror_matches_reference_despite_reordering_and_crashes(
    spark, landing, crashing_run, tmp_path, in_order
):
    fake_db = _FakeDatabase({f"db.{tbl}": ["k"] for tbl in "abcd"})
    mirror = TrueMirror(spark, str(tmp_path / "mirror"))
    mirror.create(make_column_catalog(spark, dict.fromkeys(fake_db.tables, "*k text")))
    events = list(_generate_random_history(fake_db, seed=1))
    if not in_order:
        events = random.Random(1).sample(
            events + events[::9], len(events + events[::9])
        )
    for batch in batched(events, 150):
        landing.add(*batch)
    crashing_run.for_each_batch(landing.stream(), mirror.apply)

    assert collect_sorted_rows(mirror.cells()) == fake_db.cells() != []
    first_table = fake_db.cells()[0][:2]
    assert collect_sorted_rows(mirror.cells([TableName(*first_table)])) == [
        c for c in fake_db.cells() if c[:2] == first_table
    ]


def test_swaps_and_replacements_are_applied_and_ddl_is_logged(spark, tmp_path):
    mirror = TrueMirror(spark, str(tmp_path))
    mirror.create(
        make_column_catalog(
            spark, dict.fromkeys(["db.a", "db.b", "db.c", "db.d"], "*k int")
        )
    )
    row_events = [
        create(1, {"k": 1, "x": tbl, "y": "y"}, table=f"db.{tbl}") for tbl in "abcd"
    ]
    applied_by_ddl = {
        "RENAME TABLE a TO tmp, b TO a, tmp TO b": True,
        "ALTER TABLE a CHANGE x y TEXT, CHANGE y x TEXT, RENAME TO c": True,
        "DROP TABLE d, unknown": True,
        "TRUNCATE a": False,
        "ALTER TABLE b MODIFY x INT": False,
    }
    ddl_events = [
        make_schema_event(pos, ddl, table="db.a")
        for pos, ddl in enumerate(applied_by_ddl, start=2)
    ]
    for batch in (row_events, ddl_events):
        mirror.apply(make_message_df(spark, batch))

    assert collect_sorted_rows(
        mirror.cells().where("column_name != 'k'").drop("db", "row_key")
    ) == [
        *(("b", "x", "a"), ("b", "y", "y")),
        *(("c", "x", "y"), ("c", "y", "b")),
    ]
    assert (
        dict(collect_sorted_rows(mirror.schema_log(), "ddl", "applied"))
        == applied_by_ddl
    )


def test_in_order_ddl_does_not_rewrite_cells(spark, tmp_path):
    mirror = TrueMirror(spark, str(tmp_path))
    mirror.create(make_column_catalog(spark, {"db.a": "*k int"}))
    row_event = create(1, {"k": 1, "x": "x", "y": "y"}, table="db.a")
    for event in (
        row_event,
        make_schema_event(2, "ALTER TABLE a DROP x, CHANGE y z TEXT", table="db.a"),
    ):
        mirror.apply(make_message_df(spark, [event]))

    assert collect_sorted_rows(mirror.cells(), "column_name", "value_text") == [
        ("k", "1"),
        ("z", "y"),
    ]
    assert VersionedTable(spark, f"{tmp_path}/cells").read().count() == 3


def test_mirror_matches_reference_on_sample_log(spark, each_sample):
    keys_sql = """-- uses: source_tables, source_columns
        SELECT db || '.' || tbl, list(column_name ORDER BY ordinal_position)
        FROM source_columns JOIN source_tables USING (db, tbl) WHERE is_key GROUP BY 1"""
    events_sql = """-- uses: log_events, first_copies
        SELECT db || '.' || tbl, op, if(op = 'd', before_image, after_image), history
        FROM log_events JOIN first_copies USING (msg_id)
        WHERE history IS NULL OR json_valid(history) ORDER BY place"""
    with connect(each_sample) as connection:
        fake_db = _FakeDatabase(
            dict(connection.sql(resolve_statement(keys_sql)).fetchall())
        )
        for table, op, image, history in connection.sql(
            resolve_statement(events_sql)
        ).fetchall():
            if history:
                fake_db.execute(table, json.loads(history)["ddl"])
            else:
                fake_db.write(table, op, image)
    assert (
        collect_sorted_rows(mirror_schema_changes_stream(spark, each_sample))
        == fake_db.cells()
    )
