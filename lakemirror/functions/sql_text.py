"""Quoting helpers for building SQL expression strings.

Every Column API operation is a JVM call, and a sync rebuilds its plans for each table and batch.
Expressions on the sync path are therefore SQL strings, which Spark parses in a single call.
Functions whose names end in ``_sql`` take and return these strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a string literal. Escaping ``$`` prevents Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in_sql(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate for ``value``, or ``false`` if ``choices`` is empty."""
    literals = ", ".join(map(literal, choices))
    return f"{value} in ({literals})" if literals else "false"


def lookup_sql(key_expr: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key_expr`` in ``mapping``; null if the key is missing."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {key_expr})"
