"""End-to-end sync pipelines that start from empty or existing targets and return the results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakemirror.frames import conformed_columns, union_all
from lakemirror.functions.conversion import TIME_COLUMN_KEYWORD
from lakemirror.jobs.chunked_load import ChunkedLoad
from lakemirror.jobs.sync import (
    create_targets,
    initial_load,
    load_snapshot,
    create_standalone_sync,
    sync_tables,
)
from lakemirror.jobs.sync_reports import describe_targets, loss_report
from lakemirror.jobs.widening import WIDENED_CELL_SCHEMA, widen_targets, widened_cells
from lakemirror.model import DeleteMode, Position, StartMode, TableName, TargetColumn
from lakemirror.operators.catalog import target_schemas
from lakemirror.operators.events import POSITION_COLUMNS
from lakemirror.plans.inputs import (
    MEMBERS,
    PARCELS,
    DEFAULT_UPDATE_TIME,
    STOCK_ITEM,
    TXN,
    TYPED_KEYS,
    InputTables,
    catch_up_run,
    schema_from_ddl,
)
from lakemirror.session import new_work_folder
from lakemirror.sinks.target import CELL_SCHEMA, DEFAULT_OPTIONS, Target, TargetOptions
from lakemirror.sinks.warehouse import Warehouse
from lakemirror.streaming.database_sync import DatabaseMirror
from lakemirror.streaming.true_mirror import TrueMirror

_WITH_DELETES = TYPED_KEYS._replace(deletes=DeleteMode.APPLY)
_LATER_START = Position(1_000_000, 0, 0)
_WIDENED_MEMBERS = schema_from_ddl(
    "crm.members",
    "member_id bigint",
    "address string, tier int, credit string, renew_time string, rating double",
)


def sync_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the target of each configured table and return the target schemas."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    statuses = create_targets(
        inputs.existing_columns(), inputs.to_sync(), warehouse, drop=True
    )
    return describe_targets(warehouse, statuses)


def sync_all_tables_stream(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_UPDATE_TIME
) -> DataFrame:
    """Sync all configured tables from one stream and return every non-null target cell."""
    targets = _sync_listed_tables(
        InputTables(spark, data_dir), new_warehouse(spark), stamp
    )
    return union_all(
        spark, (target.cells() for target in targets.values()), CELL_SCHEMA
    )


def sync_local_time_stream(
    spark: SparkSession,
    data_dir: str,
    zone: str = "America/New_York",
    stamp: datetime = DEFAULT_UPDATE_TIME,
) -> DataFrame:
    """Sync all configured tables with times formatted in ``zone`` and return the time string cells."""
    inputs = InputTables(spark, data_dir)
    options = TargetOptions(zone=zone)
    targets = _sync_listed_tables(inputs, new_warehouse(spark), stamp, options)
    cells_df = union_all(
        spark, (target.cells() for target in targets.values()), CELL_SCHEMA
    )
    time_cells_df = cells_df.where(
        f"text_value is not null and contains(column_name, '{TIME_COLUMN_KEYWORD}')"
    )
    return time_cells_df.selectExpr(
        "db", "tbl", "row_key", "column_name", "text_value as time_text"
    )


def widen_and_backfill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all configured tables, widen columns that lost values, and return the backfilled cells."""
    inputs = InputTables(spark, data_dir)
    targets = _sync_listed_tables(inputs, new_warehouse(spark), DEFAULT_UPDATE_TIME)
    widenings_by_target = widen_targets(targets.values(), inputs.messages())
    cell_dfs = (
        widened_cells(target, widenings)
        for target, widenings in widenings_by_target.items()
    )
    return union_all(spark, cell_dfs, WIDENED_CELL_SCHEMA)


def sync_loss_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all configured tables and report the values and messages not written to any target."""
    warehouse = new_warehouse(spark)
    return loss_report(
        warehouse,
        _sync_listed_tables(
            InputTables(spark, data_dir), warehouse, DEFAULT_UPDATE_TIME
        ),
    )


def sync_whole_databases_stream(
    spark: SparkSession, data_dir: str, databases: list[str] | None = None
) -> DataFrame:
    """Mirror every keyed table in ``databases`` (default: all) and return the non-null cells."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "databases")
    mirror = DatabaseMirror(spark, work_dir)
    mirror.start(inputs.existing_columns(), databases)
    catch_up_run(work_dir).for_each_batch(inputs.message_stream(), mirror.apply)
    return mirror.cells()


def mirror_schema_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every keyed table, applying truncates, drops and renames, and return the final cells."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "true-mirror")
    mirror = TrueMirror(spark, work_dir)
    mirror.create(inputs.existing_columns())
    catch_up_run(work_dir).for_each_batch(inputs.message_stream(), mirror.apply)
    return mirror.cells()


def snapshot_load_in_chunks(
    spark: SparkSession, data_dir: str, stop_after: int = 6
) -> DataFrame:
    """Load the column catalog in key-range chunks, stopping early and resuming in a second run."""
    source_df = spark.read.parquet(InputTables(spark, data_dir).path("catalog_columns"))
    work_dir = new_work_folder(spark, "chunks")
    key_columns = ("table_schema", "table_name", "column_name")
    for chunk_limit in (stop_after, None):
        ChunkedLoad(spark, work_dir, key_columns).run(source_df, up_to=chunk_limit)
    metadata_columns = (
        "is_nullable",
        "data_type",
        "column_type",
        "column_key",
        "column_comment",
    )
    loaded_df = ChunkedLoad(spark, work_dir, key_columns).read()
    return loaded_df.select(
        *key_columns, "ordinal_position", *metadata_columns, "chunk_no", "load_run"
    )


def sync_initial_load(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_UPDATE_TIME
) -> DataFrame:
    """Run the initial load of the members table from the stream's snapshot and change events."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    initial_load(
        inputs.message_stream(),
        inputs.columns(),
        MEMBERS.table,
        warehouse,
        catch_up_run(warehouse.location),
        source_rows=inputs.table("member_dump").count(),
        options=TYPED_KEYS,
        stamp=stamp,
    )
    return _read_with_columns(warehouse.target(MEMBERS.table), MEMBERS.columns)


def sync_added_columns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the members table with schema evolution and return the added columns and a dropped one."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    schemas = target_schemas(inputs.columns(), [MEMBERS.table])
    sync = create_standalone_sync(warehouse, schemas, options=TYPED_KEYS)
    catch_up_run(warehouse.location).for_each_batch(inputs.message_stream(), sync.apply)
    return _read_with_columns(warehouse.target(MEMBERS.table), _WIDENED_MEMBERS.base)


def sync_merge_into_replica(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_UPDATE_TIME
) -> DataFrame:
    """Merge the landed change log into the existing payments replica in a single commit."""
    return _read_with_columns(
        build_merged_replica(InputTables(spark, data_dir), stamp), TXN.columns
    )


def sync_snapshot_then_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the members table from its snapshot, then apply the change log, including deletes."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sync = create_standalone_sync(warehouse, [MEMBERS], options=_WITH_DELETES)
    target = warehouse.target(MEMBERS.table)
    load_snapshot(target, inputs.table("member_dump"))
    catch_up_run(warehouse.location).for_each_batch(inputs.message_stream(), sync.apply)
    return target.read_traced().selectExpr(
        *(column.name for column in MEMBERS.base),
        "if(_trace.upserts > 0, 'log', 'snapshot') as origin",
    )


def start_from_position(
    spark: SparkSession, data_dir: str, start: Position = _LATER_START
) -> DataFrame:
    """Sync the payments table from ``start`` and return each row with its latest log position."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sync = create_standalone_sync(
        warehouse, [TXN], options=TYPED_KEYS._replace(start=start)
    )
    catch_up_run(warehouse.location).for_each_batch(inputs.message_stream(), sync.apply)
    traced_df = warehouse.target(TXN.table).read_traced()
    position_columns = (f"_trace.{name}" for name in POSITION_COLUMNS)
    return traced_df.selectExpr(
        "txn_id",
        "status",
        "amount",
        "_trace.created as created_since",
        *position_columns,
    )


def apply_deletes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the stock table with hard deletes, which remove a row and all of its values."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    sync = create_standalone_sync(
        warehouse, [STOCK_ITEM], StartMode.INITIAL, _WITH_DELETES
    )
    catch_up_run(warehouse.location).for_each_batch(inputs.message_stream(), sync.apply)
    return _read_with_columns(warehouse.target(STOCK_ITEM.table), STOCK_ITEM.base)


def keyed_table_from_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the parcel tables using full row images, with one commit per table per batch."""
    inputs = InputTables(spark, data_dir)
    warehouse = new_warehouse(spark)
    options = _WITH_DELETES._replace(whole_images=True)
    sync = create_standalone_sync(warehouse, PARCELS, StartMode.INITIAL, options)
    catch_up_run(warehouse.location).for_each_batch(inputs.message_stream(), sync.apply)
    shard_dfs = (
        warehouse.target(schema.table)
        .read()
        .select(
            lit(schema.table.tbl).alias("tbl"), *(column.name for column in schema.base)
        )
        for schema in PARCELS
    )
    return reduce(DataFrame.union, shard_dfs)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse under the shared directory."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def load_replica(inputs: InputTables, warehouse: Warehouse) -> Target:
    """Load the payments replica into a target, preserving its update timestamps."""
    target = warehouse.target(TXN.table).create(TXN, TYPED_KEYS)
    target.load(inputs.table("txn_replica"))
    return target


def build_merged_replica(
    inputs: InputTables, stamp: datetime = DEFAULT_UPDATE_TIME
) -> Target:
    """Load the payments replica and upsert the change log's create and update events."""
    warehouse = new_warehouse(inputs.spark)
    target = load_replica(inputs, warehouse)
    create_standalone_sync(warehouse, [TXN], stamp=stamp).apply(inputs.messages())
    return target


def _sync_listed_tables(
    inputs: InputTables,
    warehouse: Warehouse,
    stamp: datetime,
    options: TargetOptions = DEFAULT_OPTIONS,
) -> dict[TableName, Target]:
    stream_df = inputs.message_stream()
    runner = catch_up_run(warehouse.location)
    columns = inputs.existing_columns()
    tables = inputs.to_sync()
    return sync_tables(
        stream_df, columns, tables, warehouse, runner, options=options, stamp=stamp
    )


def _read_with_columns(target: Target, columns: Iterable[TargetColumn]) -> DataFrame:
    """Read only ``columns`` from the target, ignoring any others added by the change log."""
    df = target.read()
    return df.select(
        *conformed_columns(df, ", ".join(f"{c.name} {c.type}" for c in columns))
    )
