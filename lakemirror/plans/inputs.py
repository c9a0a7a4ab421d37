"""Input table readers for the plans, and predefined target schemas that need no catalog lookup."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakemirror.model import UPDATE_TIME_COLUMN, KeyMode, TableName, TargetSchema
from lakemirror.operators.catalog import existing_columns
from lakemirror.operators.routing import Tables
from lakemirror.sinks.target import TargetOptions
from lakemirror.sources.catalog import (
    catalog_columns,
    catalog_tables,
    listed_tables,
    collect_listed_tables,
)
from lakemirror.sources.change_log import read_messages, stream_messages
from lakemirror.streaming.runner import StreamRunner

# Plans use a fixed update timestamp so that results are reproducible.
DEFAULT_UPDATE_TIME = datetime(2024, 1, 15, 12)
# Options for plans that return a target table with one row per typed key.
TYPED_KEYS = TargetOptions(keys=KeyMode.VALUE)

# Read schema for each input table, limited to the columns that the plans use.
_SCHEMAS = {
    "catalog_tables": "table_schema string, table_name string",
    "catalog_columns": (
        "table_schema string, table_name string, column_name string, ordinal_position int,"
        " data_type string, column_type string, column_key string, column_comment string"
    ),
    "sync_list": "db_name string, table_name string",
    "member_dump": (
        "member_id bigint, nick string, email string, address string, points bigint, score float,"
        " vip boolean, birth_time timestamp_ntz, signup_time int, seen_time bigint"
    ),
    "txn_source": (
        "txn_id bigint, member_id bigint, shop_id bigint, status string, quantity bigint,"
        " amount decimal(12,2), create_time timestamp_ntz, pay_time timestamp_ntz, note string"
    ),
    "txn_replica": (
        "txn_id bigint, member_id bigint, shop_id bigint, status string, quantity int,"
        f" amount double, create_time string, pay_time string, note string, {UPDATE_TIME_COLUMN} string"
    ),
    "trip_writes": (
        "write_id bigint, batch_no int, write_kind string, trip_key string, partition_path string,"
        " ts bigint, rider string, driver string, begin_lat double, begin_lon double,"
        " end_lat double, end_lon double, fare double"
    ),
    "vouchers": (
        "voucher_id bigint, start_text string, end_text string, hour_text string,"
        " minute_text string, epoch_text string, issued_at timestamp_ntz,"
        " expires_at timestamp_ntz, used_ms bigint"
    ),
}


def schema_from_ddl(table: str, key_ddl: str, value_ddl: str) -> TargetSchema:
    """Build a target schema from a ``db.tbl`` name and DDL for its key and non-key columns."""
    key_types, value_types = (
        dict(map(str.split, ddl.split(","))) for ddl in (key_ddl, value_ddl)
    )
    return TargetSchema.declare(
        TableName.parse(table), [*key_types], key_types | value_types
    )


TXN = schema_from_ddl(
    "pay.txn",
    "txn_id bigint",
    "member_id bigint, shop_id bigint, status string, quantity int, amount double,"
    " create_time string, pay_time string, note string",
)
WALLET = schema_from_ddl(
    "pay.wallet",
    "wallet_id bigint",
    "member_id bigint, balance_cents bigint, held_cents bigint, grade string, update_time string",
)
MEMBERS = schema_from_ddl(
    "crm.members",
    "member_id bigint",
    "nick string, email string, address string, points int, score float, vip boolean,"
    " birth_time string, signup_time int, seen_time bigint",
)
STOCK_ITEM = schema_from_ddl(
    "shop.stock_item",
    "shop_id bigint, sku string",
    "title string, on_hand int, price double, shelf string, check_time string",
)
PARCELS = [
    schema_from_ddl(
        f"ship.parcel_{shard:02d}",
        "trackcode string",
        "stage string, grams int, gate int, seal bigint, scantime string, dueday string",
    )
    for shard in range(3)
]


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per input table."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("change_log"))

    def message_stream(self) -> DataFrame:
        return stream_messages(self.spark, self.path("change_log"))

    def listed(self) -> Tables:
        return listed_tables(self.table("sync_list"))

    def to_sync(self) -> list[TableName]:
        return collect_listed_tables(self.table("sync_list"))

    def tables(self) -> DataFrame:
        return catalog_tables(self.table("catalog_tables"))

    def columns(self) -> DataFrame:
        return catalog_columns(self.table("catalog_columns"))

    def existing_columns(self) -> DataFrame:
        return existing_columns(self.tables(), self.columns())


def catch_up_run(work_dir: str) -> StreamRunner:
    """Create a runner that processes the backlog and stops, checkpointing under ``work_dir``."""
    return StreamRunner(f"{work_dir}/checkpoint", restart_delay=timedelta(seconds=1))
