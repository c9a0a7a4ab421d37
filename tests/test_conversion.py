"""Tests for type mappings and casting strings to target types."""

import numpy as np
import pytest

from lakemirror.functions.conversion import (
    convert_column_sql,
    is_unconvertible_sql,
    shortest_digits_sql,
)
from lakemirror.functions.names import folder_name, folder_name_sql
from lakemirror.functions.sql_text import identifier, literal
from lakemirror.functions.type_maps import (
    add_column_type_sql,
    create_table_type_sql,
    is_unmapped_sql,
)
from tests.builders import evaluate_expression

_CONVERSION_CASES = {
    "int": {
        "7": 7,
        "+007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7\n": None,
        "7.0": None,
        "７": None,
        "": None,
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1L": None,
    },
    "float": {"0.5": 0.5, "1e39": None},
    "double": {
        "-1.10": -1.1,
        ".5": 0.5,
        "1e39": 1e39,
        "1e999": None,
        "NaN": None,
        "1d": None,
    },
    "boolean": {"true": True, "false": False, "TRUE": None, "1": None},
    "string": {"": "", "null": "null", " a ": " a ", "1704067200000": "1704067200000"},
}


@pytest.mark.parametrize("target_type", _CONVERSION_CASES)
def test_unconvertible_value_becomes_null_and_is_flagged(spark, target_type):
    expected = _CONVERSION_CASES[target_type] | {None: None}
    expected_flags = {
        text: text is not None and value is None for text, value in expected.items()
    }
    assert (
        evaluate_expression(
            spark, expected, convert_column_sql("value", "amount", target_type)
        )
        == expected
    )
    assert (
        evaluate_expression(
            spark, expected, is_unconvertible_sql("value", f"'{target_type}'")
        )
        == expected_flags
    )


def test_time_column_formats_only_13_digit_epoch_millis(spark):
    unchanged = [
        "1704067200",
        "170406720000",
        "-170406720000",
        "thirteen long",
        "1704067200000\n",
    ]
    expected = {"1710037800999": "2024-03-10 02:30:00"} | {
        text: text for text in unchanged
    }
    assert (
        evaluate_expression(
            spark, expected, convert_column_sql("value", "paytime", "string")
        )
        == expected
    )


def test_numeric_time_column_preserves_epoch_millis(spark):
    cast_sql = convert_column_sql("value", "seen_time", "bigint")
    assert evaluate_expression(spark, ["1704067200000"], cast_sql) == {
        "1704067200000": 1704067200000
    }


def test_create_table_type_mapping(spark):
    type_map = {
        "TINYINT": "int",
        "real": "bigint",
        "float": "float",
        "decimal": "double",
    }
    type_map |= {"bit": "boolean", "datetime": "string", "json": "string"}
    assert (
        evaluate_expression(spark, type_map, create_table_type_sql("value")) == type_map
    )
    is_unmapped = evaluate_expression(spark, type_map, is_unmapped_sql("value"))
    assert [source_type for source_type in type_map if is_unmapped[source_type]] == [
        "json"
    ]


def test_add_column_type_mapping(spark):
    type_map = {
        "int(10) UNSIGNED": "int",
        "bigint(20)": "bigint",
        "float": "double",
        "bit": "string",
    }
    type_map |= {
        "decimal(10)": "double",
        "decimal(10,2)": "string",
        "int zerofill": "string",
    }
    assert (
        evaluate_expression(spark, type_map, add_column_type_sql("value")) == type_map
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${spark.app.name}", "a`b.c", "\0\n日"]
)
def test_quoting_round_trips(spark, text):
    row = (
        spark.range(1)
        .selectExpr(f"{literal(text)} as {identifier(text.strip('$'))}")
        .first()
    )
    assert row.asDict() == {text.strip("$"): text}


def test_folder_names_are_unique_and_match_spark_sql(spark):
    texts = ["2024/01/03", "2024.01.03", "a", "A", "..", "a b", "a-b", "_a", "a\n"]
    texts += ["日😀", "x" * 300]
    names = {text: folder_name(text) for text in texts}
    assert evaluate_expression(spark, texts, folder_name_sql("value")) == names
    assert len({name.lower() for name in names.values()}) == len(texts)


def test_floats_use_shortest_round_trip_representation(spark):
    texts = [
        "1.64",
        "16777217",
        "2147483648",
        "1234567890123",
        "0.002",
        "1e-45",
        "3.4028235e38",
    ]
    actual = evaluate_expression(
        spark, [*texts, None], f"double({shortest_digits_sql('float(value)')})"
    )
    assert actual == {None: None} | {
        text: float(str(np.float32(text))) for text in texts
    }
