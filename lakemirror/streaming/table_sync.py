"""Incrementally sync one message stream into a typed target for each configured table."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from lakemirror.frames import cached, evaluate_once, create_local_df, side_by_side
from lakemirror.functions.ddl import only_adds_columns_sql
from lakemirror.model import TABLE_NO, BatchId, StartMode, TableName, format_update_time
from lakemirror.operators.batch_summary import (
    BatchSummary,
    TableBatchStats,
    summarise_batch,
    find_unstorable_values,
)
from lakemirror.operators.events import (
    KEY_IMAGE,
    LOG_ORDER,
    POSITION_COLUMNS,
    TABLE,
    all_events,
    prefilter_messages,
    parse_messages,
)
from lakemirror.operators.keys import with_row_key
from lakemirror.operators.portions import repartition_by_size
from lakemirror.operators.routing import (
    UNROUTED,
    applied_ops,
    is_listed,
    rejection_reason,
)
from lakemirror.operators.row_state import KEY
from lakemirror.operators.schema_changes import parse_history_record
from lakemirror.sinks.commits import Commit
from lakemirror.sinks.target import Target, get_row_layout, with_layout, with_progress
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.sources.change_log import MESSAGE_COLUMNS

_log = logging.getLogger(__name__)

DDL_NOT_APPLIED = "ddl_not_applied"

_LAYOUTS_PER_GROUP = 32
_EVENTS_PER_PARTITION = 250_000
_ROUTE_SCHEMA = (
    f"db string, tbl string, {TABLE_NO} int, next_version int, key_columns array<string>,"
    " ops array<string>, start struct<file_no:bigint, pos:bigint, row_no:int>"
)


@dataclass(frozen=True)
class TableSync:
    """Applies batches of raw messages to existing ``targets``.

    Snapshot reads are applied only to the tables in ``initial``. Messages that cannot be applied,
    including those for ``keyless`` tables, go to the ``set_aside`` dead-letter table with a reason.
    If ``shared`` is false, messages for other tables are skipped, mostly without being parsed.
    ``stamp`` sets the rows' update timestamp and defaults to the write time. If ``is_load`` is
    true, load progress is stored with every commit.
    """

    targets: Mapping[TableName, Target]
    set_aside: VersionedTable
    initial: Collection[TableName] = ()
    keyless: Collection[TableName] = ()
    shared: bool = True
    stamp: datetime | None = None
    is_load: bool = False

    def apply(
        self, messages: DataFrame, batch_id: BatchId | None = None
    ) -> dict[TableName, TableBatchStats]:
        """Apply a batch in at most one commit per target, skipping those that already have it."""
        targets = dict(enumerate(self.targets.values()))
        with cached(self._route(messages)) as routed, side_by_side(
            routed.sparkSession
        ) as submit:
            summary = summarise_batch(
                routed, {n: target.schema for n, target in targets.items()}
            )
            if any(stats.kept_whole for stats in summary.tables.values()):
                submit(
                    lambda: self.set_aside.append(
                        _get_rejected_messages(routed), batch_id
                    )
                )
            merge = _BatchMerge(targets, summary, batch_id, self.stamp, self.is_load)
            merge.run(routed.where("image is not null"), merge.drafts_by_layout())
        tables = enumerate(self.targets)
        return {table: summary.tables[n] for n, table in tables if n in summary.tables}

    def _route(self, messages: DataFrame) -> DataFrame:
        """Parse the batch once and route its events to their targets.

        Applicable changes have an ``image``. Rejections and DDL retain the original ``message``.
        """
        table_filter = is_listed([*self.targets, *self.keyless])
        if self.shared:
            parsed = parse_messages(repartition_by_size(messages), KEY_IMAGE)
        else:
            candidates = prefilter_messages(
                messages, "table", {table.tbl for table in self.targets}
            )
            parsed = all_events(repartition_by_size(candidates), KEY_IMAGE).where(
                table_filter
            )
        # Safe to broadcast: one row per target, and all targets are already in driver memory.
        rows = [
            self._route_of(table_no, table)
            for table_no, table in enumerate(self.targets)
        ]
        routes = create_local_df(parsed.sparkSession, rows, _ROUTE_SCHEMA)
        keyed_events = with_row_key(parsed.join(broadcast(routes), list(TABLE), "left"))

        unrouted_reason = expr(f"if(ops is null, '{UNROUTED}', null)")
        should_apply = f"""
            row_key is not null
            and array_contains(ops, op)
            and struct({", ".join(POSITION_COLUMNS)}) >= start"""
        needs_raw_message = "reason is not null or history_record is not null"
        routed = keyed_events.withColumn(
            "reason", coalesce(rejection_reason(table_filter), unrouted_reason)
        )
        routed = routed.selectExpr(
            *(*TABLE, TABLE_NO, "next_version", *LOG_ORDER),
            *("op", "commit_ms", "reason", "history_record"),
            f"if({should_apply}, image, null) as image",
            f"if({needs_raw_message}, struct({', '.join(MESSAGE_COLUMNS)}), null) as message",
        )
        # Sort by table so each target's scan of the cached batch can skip other tables' blocks.
        return (
            routed.sortWithinPartitions(TABLE_NO) if len(self.targets) > 1 else routed
        )

    def _route_of(self, table_no: int, table: TableName) -> tuple:
        """Build a target's routing row, matching ``_ROUTE_SCHEMA``."""
        head = self.targets[table].table.commit()
        options = self.targets[table].options
        mode = StartMode.INITIAL if table in self.initial else StartMode.INCREMENTAL
        key_columns = get_row_layout(head).schema.key_names
        ops = applied_ops(mode, options.deletes)
        return (
            *table,
            table_no,
            head.version + 1,
            key_columns,
            ops,
            options.start._asdict(),
        )


@dataclass(frozen=True)
class _BatchMerge:
    """Merges one batch into ``targets``, which are keyed by table number.

    Targets with the same layout, such as the shards of a table, are merged in a single Spark job.
    """

    targets: Mapping[int, Target]
    summary: BatchSummary
    batch: BatchId | None
    stamp: datetime | None
    is_load: bool

    def drafts_by_layout(self) -> list[dict[int, Commit]]:
        """Draft a commit for each changed target, grouped by layout. No rows are written yet."""
        drafts = defaultdict(dict)
        for table_no in self.summary.tables.keys() - {None}:
            target = self.targets[table_no]
            stats = self.summary.tables[table_no]
            head = target.table.commit()
            layout = get_row_layout(head).widened(self.summary.schemas[table_no].added)
            needs_commit = (
                stats.events or layout != get_row_layout(head) or self.is_load
            )
            if needs_commit and not head.includes(self.batch):
                draft = head.successor("merge", self.batch, report=stats.report)
                layout_drafts = drafts[layout.signature, target.options.hash_partitions]
                layout_drafts[table_no] = with_layout(draft, layout)
        return list(drafts.values())

    def run(
        self, changes: DataFrame, drafts_by_layout: Sequence[Mapping[int, Commit]]
    ) -> None:
        """Merge the changes and publish the draft commits for every layout.

        Each merge scans the cached changes. To avoid hundreds of layouts each launching a task per
        batch partition, the changes are filtered and cached for one group of layouts at a time.
        """
        if len(drafts_by_layout) <= _LAYOUTS_PER_GROUP:
            with side_by_side(changes.sparkSession) as submit:
                for drafts in drafts_by_layout:
                    submit(
                        partial(
                            self._merge,
                            changes.where(_build_table_filter(drafts)),
                            drafts,
                        )
                    )
            return
        for group in batched(drafts_by_layout, _LAYOUTS_PER_GROUP):
            table_numbers = [table_no for drafts in group for table_no in drafts]
            message_count = sum(
                self.summary.tables[table_no].messages for table_no in table_numbers
            )
            filtered = changes.where(_build_table_filter(table_numbers))
            repartitioned = filtered.repartition(
                1 + message_count // _EVENTS_PER_PARTITION, "msg_id"
            )
            with cached(repartitioned.sortWithinPartitions(TABLE_NO)) as group_changes:
                self.run(group_changes, group)

    def _merge(self, changes: DataFrame, drafts: Mapping[int, Commit]) -> None:
        """Merge changes into targets that share a layout and publish their commits.

        Unstorable values are committed before the target, so a retry skips neither write.
        """
        with side_by_side(changes.sparkSession) as submit:
            submit(partial(self._keep_lost_values, changes, drafts))
            commits = self._with_rows(changes, drafts)
        for table_no, commit in commits.items():
            target = self.targets[table_no]
            stats = self.summary.tables[table_no]
            if self.is_load:
                table_changes = changes.where(_build_table_filter([table_no]))
                commit = with_progress(
                    commit, target.progress_after(table_changes, stats.messages)
                )
            target.table.log.publish(commit)
            level = logging.WARNING if stats.has_losses else logging.INFO
            _log.log(
                level, "%s: %s", self.summary.schemas[table_no].table, commit.report
            )

    def _with_rows(
        self, changes: DataFrame, drafts: Mapping[int, Commit]
    ) -> Mapping[int, Commit]:
        """Write the changed rows, backfilling newly added columns with values received earlier."""
        first, *others = drafts
        layout = get_row_layout(drafts[first])
        backfills = []
        for table_no in drafts:
            target = self.targets[table_no]
            new_columns = layout.extras[len(target.layout.extras) :]
            if new_columns and target.lost_values.commit().segments:
                backfills.append(
                    target.parked(new_columns).withColumn(TABLE_NO, lit(table_no))
                )
        if not backfills and not any(
            self.summary.tables[table_no].events for table_no in drafts
        ):
            return drafts
        merge_events = partial(
            layout.from_events,
            stamp=format_update_time(self.stamp, layout.zone),
            version="next_version",
            parked=backfills,
        )
        tables = {table_no: self.targets[table_no].table for table_no in drafts}
        if others:
            return VersionedTable.add_to_each(tables, drafts, merge_events(changes))
        return {
            first: tables[first].add(
                drafts[first], merge_events(changes.drop(TABLE_NO))
            )
        }

    def _keep_lost_values(
        self, changes: DataFrame, drafts: Mapping[int, Commit]
    ) -> None:
        tables = {table_no: self.targets[table_no].lost_values for table_no in drafts}
        commits = {
            table_no: table.commit().successor("append", self.batch)
            for table_no, table in tables.items()
            if self.summary.tables[table_no].has_losses
            and not table.commit().includes(self.batch)
        }
        if not commits:
            return
        layout = get_row_layout(drafts[min(drafts)])
        key_sql = f"{layout.image_key_sql} as {KEY}"
        order_sql = f"struct({', '.join(LOG_ORDER)}) as at"
        filtered = changes.where(_build_table_filter(commits))
        unstorable = find_unstorable_values(
            filtered, layout.schema, TABLE_NO, key_sql, order_sql, "op"
        )
        staged_commits = VersionedTable.add_to_each(
            tables, commits, unstorable.hint("rebalance", TABLE_NO)
        )
        for table_no, commit in staged_commits.items():
            tables[table_no].log.publish(commit)


def _build_table_filter(table_numbers: Collection[int]) -> str:
    return f"{TABLE_NO} in ({', '.join(map(str, table_numbers))})"


def _get_rejected_messages(routed: DataFrame) -> DataFrame:
    """Return rejected messages and DDL that does more than add columns, each with its reason."""
    ddl_reason = f"if({only_adds_columns_sql('ddl')}, null, '{DDL_NOT_APPLIED}')"
    messages = parse_history_record(routed.where("message is not null"))
    return (
        evaluate_once(messages, final_reason=f"coalesce(reason, {ddl_reason})")
        .where("final_reason is not null")
        .selectExpr("message.*", "final_reason as reason", *TABLE)
    )
