"""Message-level change log plans: parsing, routing, type conversion and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from lakemirror.functions.conversion import VALUE_COLUMNS
from lakemirror.functions.names import route
from lakemirror.jobs import log_outputs
from lakemirror.model import DeleteMode, StartMode
from lakemirror.operators.catalog import map_column_types
from lakemirror.operators.cells import (
    convert_cells,
    explode_image_cells,
    with_target_type,
)
from lakemirror.operators.events import (
    NO_IMAGES,
    POSITION_COLUMNS,
    ROW,
    SCHEMA,
    TABLE,
    row_events,
)
from lakemirror.operators.routing import row_action, table_events, tables_to_df
from lakemirror.plans.inputs import InputTables, catch_up_run
from lakemirror.session import new_work_folder
from lakemirror.sinks.versioned import VersionedTable
from lakemirror.sources.change_log import MESSAGE_SCHEMA
from lakemirror.streaming.log_intake import DistinctLog, ParsedEventStore


def parse_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row event as a flat record with column counts for its before and after images."""
    return row_events(InputTables(spark, data_dir).messages()).selectExpr(
        *("msg_id", *TABLE, "op", "connector", "source_name", "server_id"),
        *(*POSITION_COLUMNS, "commit_ms", "sent_ms"),
        "array_size(map_keys(before)) as before_columns",
        "array_size(map_keys(after)) as after_columns",
        "array_size(filter(map_values(after), text -> text is null)) as after_nulls",
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that the sync cannot process and return the reason for each."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_folder(spark, "quarantine")
    table = log_outputs.quarantine(
        inputs.messages(), inputs.columns(), inputs.listed(), work_dir
    )
    return table.read().select("msg_id", "reason", *TABLE)


def route_events_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the change log to one output per synced table and count the events in each."""
    inputs = InputTables(spark, data_dir)
    synced_tables = inputs.listed()
    routes = log_outputs.fan_out(
        inputs.messages(), synced_tables, new_work_folder(spark, "routes")
    )
    return (
        routes.read()
        .unionByName(tables_to_df(spark, synced_tables), allowMissingColumns=True)
        .groupBy(*TABLE)
        .agg(route().alias("route"), *_counts_by_kind())
    )


def unrouted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events for tables that are not in the sync list and summarize them per table."""
    inputs = InputTables(spark, data_dir)
    synced_tables = inputs.listed()
    unrouted = log_outputs.store_unrouted(
        inputs.messages(), synced_tables, new_work_folder(spark, "unrouted")
    )
    return (
        unrouted.read()
        .fillna({"tbl": ""})
        .groupBy(*TABLE)
        .agg(
            *_counts_by_kind(),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            route()
            .isin(tables_to_df(spark, synced_tables).select(route()))
            .alias("route_clash"),
        )
    )


def dispatch_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row event's action for an incremental sync, an initial load and a full mirror."""
    inputs = InputTables(spark, data_dir)
    return table_events(inputs.messages(), inputs.listed(), images=NO_IMAGES).select(
        *("msg_id", *TABLE, "op"),
        row_action(StartMode.INCREMENTAL).alias("incremental_action"),
        row_action(StartMode.INITIAL).alias("init_action"),
        row_action(StartMode.INITIAL, DeleteMode.APPLY).alias("mirror_action"),
    )


def cast_to_target_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the after-image values of catalog columns to their target types."""
    inputs = InputTables(spark, data_dir)
    cells = explode_image_cells(
        row_events(inputs.messages(), images=["after"]), "msg_id", *TABLE
    )
    converted = convert_cells(
        with_target_type(cells, map_column_types(inputs.columns()))
    )
    return converted.select(
        "msg_id", "column_name", "target_type", *VALUE_COLUMNS, "failed"
    )


def drop_redelivered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated stream and return each event's delivery count."""
    work_dir = new_work_folder(spark, "distinct-log")
    log = DistinctLog(spark, f"{work_dir}/log")
    log.follow(InputTables(spark, data_dir).message_stream(), catch_up_run(work_dir))
    deliveries = log.deliveries()
    return deliveries.select(
        "msg_id", *TABLE, "op", *POSITION_COLUMNS, "deliveries", "first_received"
    )


def store_parsed_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream once into a columnar store and count events and values per table and day."""
    work_dir = new_work_folder(spark, "events")
    store = ParsedEventStore(spark, f"{work_dir}/store")
    store.follow(InputTables(spark, data_dir).message_stream(), catch_up_run(work_dir))
    written_values = expr(
        "coalesce(sum(array_size(map_keys(after))), 0) as written_values"
    )
    return (
        store.read()
        .fillna({"tbl": ""})
        .groupBy(*TABLE, expr("date(received_at) as received_day"))
        .agg(*_counts_by_kind(), written_values)
    )


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a compacted version of the change log and return each message's retention reason."""
    inputs = InputTables(spark, data_dir)
    log = VersionedTable(spark, new_work_folder(spark, "compacted-log"))
    log.adopt(inputs.path("change_log"), MESSAGE_SCHEMA)
    log_outputs.compact_log(log, inputs.columns())
    return log.read().select("msg_id", "kept_as")


def _counts_by_kind() -> list[Column]:
    kind = col("kind")
    return [
        count_if(kind == ROW).alias("row_events"),
        count_if(kind == SCHEMA).alias("schema_events"),
    ]
