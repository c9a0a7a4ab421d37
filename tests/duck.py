"""Compare Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns and rows as ``query``, ignoring row order."""
    with connect(data_dir) as connection:
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"create table expected as {query}")
        assert actual_df.columns == connection.table("expected").columns
        extra = connection.sql("from actual except all from expected").fetchall()
        missing = connection.sql("from expected except all from actual").fetchall()
    assert (extra, missing) == ([], []), f"surplus: {extra[:5]}, lacking: {missing[:5]}"
