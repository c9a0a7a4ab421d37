"""Plans that derive target schemas from the catalog and evolve them using logged DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.functions.ddl import classify_ddl_sql
from lakemirror.jobs.log_reports import LogReports
from lakemirror.operators import catalog, schema_changes
from lakemirror.operators.events import TABLE
from lakemirror.plans.inputs import InputTables


def map_catalog_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog column with its target type, primary key flag and comment."""
    return catalog.map_column_types(InputTables(spark, data_dir).existing_columns())


def map_ddl_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's target type under the ADD COLUMN and CREATE TABLE mappings."""
    return catalog.compare_type_mappings(InputTables(spark, data_dir).columns())


def primary_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's primary key and whether the table can be synced."""
    inputs = InputTables(spark, data_dir)
    return catalog.primary_key_status(inputs.tables(), inputs.columns())


def create_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate target DROP and CREATE statements for each source table with a primary key."""
    return catalog.build_create_statements(
        InputTables(spark, data_dir).existing_columns()
    )


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source tables that map to the same target table name."""
    inputs = InputTables(spark, data_dir)
    return catalog.find_name_collisions(inputs.tables(), inputs.listed())


def classify_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify the DDL statement in each schema event."""
    events = schema_changes.schema_events(InputTables(spark, data_dir).messages())
    statements = schema_changes.parse_history_record(events)
    return statements.selectExpr(
        "msg_id", *TABLE, "ddl", f"{classify_ddl_sql('ddl')} as ddl_class"
    )


def extract_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and comment of each column added by logged DDL."""
    added_columns = schema_changes.logged_additions(
        InputTables(spark, data_dir).messages()
    )
    return added_columns.select(
        "msg_id", "item_no", *catalog.COLUMN_KEY, "type_text", "column_comment"
    )


def evolve_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target columns of each table with a primary key after applying the full log."""
    inputs = InputTables(spark, data_dir)
    added_columns = schema_changes.logged_additions(inputs.messages())
    return schema_changes.evolved_columns(inputs.existing_columns(), added_columns)


def alter_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ALTER TABLE statements to add logged columns that are missing from the targets."""
    return catalog.build_alter_statements(evolve_target_schemas(spark, data_dir))


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's logged schema versions in order, with row event counts per version."""
    return schema_changes.schema_history(InputTables(spark, data_dir).messages())


def unapplied_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source column drops, renames and type changes, which are not propagated to targets."""
    return LogReports(InputTables(spark, data_dir)).unapplied_changes()
