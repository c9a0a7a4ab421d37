"""Convert change log strings to their target column types. Invalid values become null.

Arguments named ``text``, ``type_column`` and ``name_column`` are SQL expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from lakemirror.functions.sql_text import is_in_sql, literal
from lakemirror.model import DEFAULT_ZONE, TargetColumn

# String columns whose name contains this keyword hold 13-digit epoch milliseconds.
TIME_COLUMN_KEYWORD = "time"
MILLIS_PATTERN = r"\A[0-9]{13}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Integer type for values that overflow bigint, such as MySQL's BIGINT UNSIGNED.
WIDE_INTEGER = "decimal(20,0)"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    WIDE_INTEGER: INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": r"\A(?:true|false)\z",
}

# When multiple tables share a DataFrame, each value is stored in the column for its target type.
VALUE_COLUMNS = {
    "text_value": ("string",),
    "long_value": ("int", "bigint"),
    "double_value": ("float", "double"),
    "bool_value": ("boolean",),
}


def convert_column_sql(
    text: str, column_name: str, target_type: str, time_zone: str = DEFAULT_ZONE
) -> str:
    """Convert a column whose name and type are known when the plan is built."""
    if target_type != "string":
        return f"cast({_try_cast_sql(text, target_type)} as {target_type})"
    return (
        millis_to_datetime_sql(text, time_zone)
        if TIME_COLUMN_KEYWORD in column_name
        else text
    )


def convert_values_sql(text: str, name_column: str, type_column: str) -> list[str]:
    """Build the four typed value columns for cells whose column name and type vary by row."""
    conversions = {
        target_type: _try_cast_sql(text, target_type) for target_type in _TYPE_PATTERNS
    }
    conversions["string"] = (
        f"if(contains({name_column}, '{TIME_COLUMN_KEYWORD}'), {millis_to_datetime_sql(text)}, {text})"
    )
    expressions = []
    for value_column, types in VALUE_COLUMNS.items():
        branches = " ".join(
            f"when '{type_name}' then {conversions[type_name]}" for type_name in types
        )
        expressions.append(f"case {type_column} {branches} end as {value_column}")
    return expressions


def column_type_sql(name_column: str, columns: Iterable[TargetColumn]) -> str:
    """Look up a column's type by name in a target's ``columns``; null if it is not found."""
    names_by_type = defaultdict(list)
    for column in columns:
        names_by_type[column.type].append(column.name)
    branches = (
        f"when {is_in_sql(name_column, names_by_type[type_name])} then '{type_name}'"
        for type_name in names_by_type
    )
    return f"case {' '.join(branches)} end"


def is_unconvertible_sql(text: str, type_column: str) -> str:
    """Check whether a value is non-null and fails conversion. Never returns null."""
    conditions = {
        type_name: f"{_try_cast_sql(text, type_name)} is null"
        for type_name in _TYPE_PATTERNS
    }
    return _check_by_type_sql(text, type_column, conditions)


def is_malformed_sql(text: str, type_column: str) -> str:
    """Check whether a value has invalid syntax for its type, ignoring range. Never returns null."""
    conditions = {
        type_name: f"{text} not rlike {literal(pattern)}"
        for type_name, pattern in _TYPE_PATTERNS.items()
    }
    return _check_by_type_sql(text, type_column, conditions)


def millis_to_datetime_sql(text: str, time_zone: str = DEFAULT_ZONE) -> str:
    """Format 13-digit epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``.

    Other strings are returned unchanged.
    """
    seconds = f"(try_cast({text} as bigint) div 1000)"
    timestamp = f"{_EPOCH} + {seconds} * interval '1' second"
    if time_zone != DEFAULT_ZONE:
        timestamp = (
            f"convert_timezone('{DEFAULT_ZONE}', {literal(time_zone)}, {timestamp})"
        )
    return f"if({text} rlike {literal(MILLIS_PATTERN)}, cast({timestamp} as string), {text})"


def datetime_to_millis_sql(text: str) -> str:
    """Convert UTC ``yyyy-MM-dd HH:mm:ss`` to epoch milliseconds; other strings are unchanged."""
    timestamp = f"try_cast({text} as timestamp_ntz)"
    millis = f"({timestamp} - {_EPOCH}) div interval '0.001' second"
    return f"if(string({timestamp}) = {text}, string({millis}), {text})"


def shortest_digits_sql(value: str) -> str:
    """Format a float as its shortest round-trip string. Java sometimes emits an extra digit."""
    formatted = f"format_string('%.' || __digits || 'e', double({value}))"
    candidates = f"transform(sequence(0, 8), __digits -> {formatted})"
    shortest = f"get(filter({candidates}, __text -> float(__text) = {value}), 0)"
    return f"if(string({value}) rlike 'E|.{{8}}', {shortest}, string({value}))"


def _try_cast_sql(text: str, target_type: str) -> str:
    # Spark's casts trim whitespace and accept additional formats, so validate the syntax first.
    is_well_formed = f"{text} rlike {literal(_TYPE_PATTERNS[target_type])}"
    if target_type in VALUE_COLUMNS["double_value"]:
        is_finite = f"abs(try_cast({text} as {target_type})) < double('infinity')"
        return f"if({is_well_formed} and {is_finite}, try_cast({text} as double), null)"
    return f"if({is_well_formed}, try_cast({text} as {target_type}), null)"


def _check_by_type_sql(text: str, type_column: str, conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"when '{type_name}' then {condition}"
        for type_name, condition in conditions.items()
    )
    return f"({text} is not null and case {type_column} {branches} else false end)"
