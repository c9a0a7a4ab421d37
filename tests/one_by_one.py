"""A brute-force reference implementation of the sync, with a random change log generator."""

import random
from collections.abc import Iterable
from typing import Any

from lakemirror.model import DeleteMode, TableName, TargetSchema
from tests.builders import Event, create, delete, in_order, read, update

ITEM = TargetSchema.declare(
    TableName("shop", "item"),
    ["id"],
    {"id": "bigint", "name": "string", "stock": "int"},
)
ITEM_CATALOG = {"shop.item": "*id bigint, name text, stock int"}


def generate_random_log(
    seed: int, changes: int = 400, num_keys: int = 40
) -> list[Event]:
    """Generate shuffled ``ITEM`` change events with partial row images, duplicates and nulls.

    The log is skewed: one hot key receives about a third of the changes.
    """
    rng = random.Random(seed)

    def make_row_image(key: int) -> dict[str, Any]:
        values = {"name": ["a", "", "null", None], "stock": [1, 2, None]}
        included_columns = [name for name in values if rng.random() < 0.6]
        return {"id": key} | {
            name: rng.choice(values[name]) for name in included_columns
        }

    log = [read(make_row_image(key)) for key in range(0, num_keys, 2)]
    for i in range(changes):
        key = 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)
        make_event = rng.choice([create, update, update, delete])
        file_no = 999_997 + i // 50
        pos = i % 50 * 20_000_000
        log.append(make_event(pos, make_row_image(key), file_no=file_no, commit_ms=i))
    log += rng.choices(log, k=changes // 10)
    rng.shuffle(log)
    return log


def deduplicate_and_sort_events(log: Iterable[Event]) -> list[tuple[int, Event]]:
    """Return distinct events in log position order, each with its first delivery's ``msg_id``."""
    first_deliveries: dict[str, tuple[int, Event]] = {}
    for msg_id, event in enumerate(log, start=1):
        first_deliveries.setdefault(event.payload, (msg_id, event))
    return sorted(
        first_deliveries.values(), key=lambda entry: (entry[1].position, entry[0])
    )


def get_event_key(event: Event) -> Any:
    return (event.before if event.op == "d" else event.after)["id"]


def expected_items(
    log: Iterable[Event],
    delete_mode: DeleteMode = DeleteMode.IGNORE,
    full_images: bool = False,
) -> list[tuple]:
    """Return the ``ITEM`` rows after replaying the log sequentially, including snapshot reads."""
    rows: dict[int, dict[str, Any]] = {}
    for _, event in deduplicate_and_sort_events(log):
        key = get_event_key(event)
        if event.op != "d":
            base_row = {} if full_images else rows.get(key, {})
            rows[key] = (
                base_row | event.after | {"is_deleted": False, "deleted_ms": None}
            )
        elif delete_mode == DeleteMode.APPLY:
            rows.pop(key, None)
        elif delete_mode == DeleteMode.FLAG:
            soft_delete_values = {"is_deleted": True, "deleted_ms": event.commit_ms}
            rows[key] = rows.get(key, {"id": key}) | soft_delete_values
    soft_delete_columns = (
        ["is_deleted", "deleted_ms"] if delete_mode == DeleteMode.FLAG else []
    )
    columns = ["id", "name", "stock", *soft_delete_columns]
    return in_order([row.get(name) for name in columns] for row in rows.values())
