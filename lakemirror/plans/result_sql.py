"""DuckDB reference queries that define each plan's expected result independently of Spark.

``sql/<plan>.sql`` queries the input tables. Its first line may declare dependencies on CTEs in
``sql/shared`` as ``-- uses: a, b``. Shared CTEs may declare dependencies of their own.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_result_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return the resolved statement for each ``.sql`` file in ``sql_dir``, keyed by file stem."""
    paths = sorted(sql_dir.glob("*.sql"))
    return {
        path.stem: resolve_statement(path.read_text(encoding="utf-8")) for path in paths
    }


def resolve_statement(query: str) -> str:
    """Return ``query`` with the shared CTEs it depends on prepended."""
    ctes: dict[str, str] = {}
    _collect_dependencies(query, ctes)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    """Recursively add the dependencies of ``query`` to ``ctes`` in topological order."""
    uses_match = re.match(r"-- uses: (.*)", query)
    for name in uses_match[1].split(", ") if uses_match else ():
        if name not in ctes:
            cte_sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
            _collect_dependencies(cte_sql, ctes)
            ctes[name] = cte_sql
