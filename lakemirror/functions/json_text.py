"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` accepts trailing content, returns partial results for truncated input
and normalizes numbers (``1.10`` becomes ``1.1``). None of these is acceptable for a sync.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame

from lakemirror.frames import evaluate_once
from lakemirror.functions.sql_text import literal

_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unread')"""
# Key of the wrapper and its trailing sentinel. Randomized so input cannot close the wrapper early.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NON_INTEGER = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)"
# Captures everything before the next non-integer numeric field value, then the number itself.
_NEXT_NON_INTEGER = (
    rf'\G((?:{_STRING}|[^":]++|:(?!\s*+{_NON_INTEGER}))*+:\s*+)({_NON_INTEGER})'
)
# Cheap pre-check that skips the rewrite for most input: 12.5 or 3.0 round-trip through a double.
_MAY_BE_REWRITTEN = r"""(?x) [-.eE] [+]?+ (?=\d++\s*+[,}]) (?:
      (?<=[eE+]|[eE]-)              # an exponent
    | (?<=-) 0                      # a negative zero
    | (?<=\d{8}\.)                  # a large fraction
    | (?<=\.) (?:000|\d{9}|\d+0\b)  # a tiny fraction, a long one, or one that ends in a zero
)"""


def preserve_number_literals_sql(text: str) -> str:
    """Quote numeric field values that the JSON parser would otherwise reformat."""
    quoted = (
        f"regexp_replace({text}, {literal(_NEXT_NON_INTEGER)}, {literal('$1"$2"')})"
    )
    return f"if({text} rlike {literal(_MAY_BE_REWRITTEN)}, {quoted}, {text})"


def with_json_object(
    df: DataFrame, column_name: str, text: str, fields: str
) -> DataFrame:
    """Parse ``text`` into a struct column; null unless it is one object matching ``fields``."""
    parsed_df = evaluate_once(df, _wrapped=_parse_wrapped_sql(text, fields))
    return parsed_df.selectExpr(
        "* except (_wrapped)", f"{_unwrap_sql('_wrapped')} as {column_name}"
    )


def is_json_object_sql(text: str) -> str:
    """Check whether ``text`` is exactly one complete JSON object, regardless of its fields."""
    wrapped = _parse_wrapped_sql(text, "unused string")
    return f"exists(array({wrapped}), parsed -> {_unwrap_sql('parsed')} is not null)"


def _parse_wrapped_sql(text: str, fields: str) -> str:
    # The sentinel is the second element only if the object is complete with no trailing content.
    schema = literal(
        f"{_SENTINEL_FIELD} array<struct<{fields}, {_SENTINEL_FIELD} boolean>>, unread string"
    )
    prefix = literal(f'{{"{_SENTINEL_FIELD}":[')
    suffix = literal(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    return f"from_json({prefix} || {text} || {suffix}, {schema}, {_STRICT_OPTIONS})"


def _unwrap_sql(parsed: str) -> str:
    items = f"{parsed}.{_SENTINEL_FIELD}"
    return f"if({parsed}.unread is null and get({items}, 1).{_SENTINEL_FIELD}, get({items}, 0), null)"
