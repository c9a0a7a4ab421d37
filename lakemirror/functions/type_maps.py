"""Map MySQL types to target types.

A column's type is resolved in one of two ways: from the catalog's base type name at table
creation, or from the full type definition when DDL adds it later. The mappings differ for some
types (``float``, ``bit``, ``decimal(10,2)``), and existing targets depend on both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import DataType

from lakemirror.functions.sql_text import lookup_sql

# Target type at table creation -> catalog type names that map to it.
CREATE_TABLE_TYPES = {
    "int": "tinyint smallint mediumint int integer",
    "bigint": "bigint numeric real",
    "float": "float",
    "double": "decimal double",
    "boolean": "bit boolean",
    "string": (
        "char varchar longvarchar nchar nvarchar longnvarchar "
        "date time datetime timestamp year "
        "tinytext text mediumtext longtext clob tinyblob mediumblob longblob enum set"
    ),
}

# Logical type of an added column -> normalized type definitions that map to it.
LOGICAL_TYPES = {
    "INT": "TINYINT SMALLINT MEDIUMINT INT INTEGER",
    "LONG": "BIGINT",
    "DOUBLE": "DECIMAL FLOAT DOUBLE",
    "STRING": "CHAR VARCHAR TEXT TIMESTAMP YEAR",
}

# Target type of an added column -> logical types that map to it.
ADD_COLUMN_TYPES = {"int": "BYTE INT", "bigint": "LONG", "double": "DOUBLE"}

# Spark type name -> target type, for columns read from a database.
_SNAPSHOT_TYPES = {
    "byte": "int",
    "short": "int",
    "integer": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "decimal": "double",
    "boolean": "boolean",
}


def create_table_type_sql(data_type: str) -> str:
    """Build SQL that maps a catalog type name to its target type, defaulting to string."""
    return f"coalesce({_map_type_sql(f'lower({data_type})', CREATE_TABLE_TYPES)}, 'string')"


def is_unmapped_sql(data_type: str) -> str:
    """Build a SQL predicate for catalog types that have no mapping and fall back to string."""
    return f"{_map_type_sql(f'lower({data_type})', CREATE_TABLE_TYPES)} is null"


def logical_type_sql(column_type: str) -> str:
    """Build SQL that strips UNSIGNED and the length, then maps to a logical type if one exists."""
    without_unsigned = f"regexp_replace({column_type}, '(?i)unsigned', '')"
    normalized = f"upper(trim(regexp_replace({without_unsigned}, '[(][0-9]+[)]', '')))"
    return f"coalesce({_map_type_sql(normalized, LOGICAL_TYPES)}, {normalized})"


def add_column_type_sql(column_type: str) -> str:
    """Build SQL that maps the full type definition in an ADD COLUMN to its target type."""
    return f"coalesce({_map_type_sql(logical_type_sql(column_type), ADD_COLUMN_TYPES)}, 'string')"


def snapshot_type(data_type: DataType) -> str:
    """Return the target type for a column read over JDBC as ``data_type``."""
    return _SNAPSHOT_TYPES.get(data_type.typeName(), "string")


def _map_type_sql(type_expr: str, type_groups: Mapping[str, str]) -> str:
    type_map = {
        name: mapped for mapped, names in type_groups.items() for name in names.split()
    }
    return lookup_sql(type_expr, type_map)
