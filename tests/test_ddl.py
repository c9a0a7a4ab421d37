"""Tests for classifying DDL statements and extracting added columns."""

from lakemirror.functions.ddl import (
    added_columns_sql,
    classify_ddl_sql,
    only_adds_columns_sql,
)
from tests.builders import evaluate_expression

_ADD_COLUMN_CASES = {
    "ALTER TABLE t ADD c INT": [("c", "int", None)],
    "alter\ttable  `db`.`t`\n add  column\t`Nick Name`  VARCHAR(255) NULL": [
        ("nick name", "varchar(255)", None)
    ],
    "ALTER TABLE t ADD (a DECIMAL(10, 2)  UNSIGNED ZEROFILL, b TEXT COMMENT 'B');": [
        ("a", "decimal(10, 2) unsigned zerofill", None),
        ("b", "text", "B"),
    ],
    "ALTER TABLE t DROP x, ADD INDEX i (a, b), ADD y INT AFTER z, MODIFY w INT": [
        ("y", "int", None)
    ],
    "ALTER TABLE t ADD e ENUM('a,b', ')') DEFAULT 'comment' COMMENT \"say \"\"hi\"\"\"": [
        ("e", "enum('a,b', ')')", 'say "hi"')
    ],
    r"ALTER TABLE t ADD c INT COMMENT 'It''s \'a\'\n\\ /* b */'": [
        ("c", "int", "It's 'a'\n\\ /* b */")
    ],
    "/* it's ADD x INT */ ALTER TABLE t ADD /* , ADD y INT */ z INT -- , ADD w INT": [
        ("z", "int", None)
    ],
    "ALTER TABLE `add` ADD `index` INT, ADD `a``b` INT, ADD column_x INT COMMENT ''": [
        ("index", "int", None),
        ("a`b", "int", None),
        ("column_x", "int", ""),
    ],
    "ALTER TABLE t ADD comment TEXT, ADD keyword INT, ADD Größe INT": [
        ("comment", "text", None),
        ("keyword", "int", None),
        ("größe", "int", None),
    ],
    "ALTER TABLE t ADD PRIMARY KEY (a), ADD UNIQUE u (b), ADD CONSTRAINT c CHECK (a > 0)": [],
    "ALTER TABLE t CHANGE a b INT COMMENT 'x, ADD y INT'": [],
    "CREATE TABLE t (a INT COMMENT 'alter table t add b int')": [],
}


def test_extracts_added_columns(spark):
    assert (
        evaluate_expression(spark, _ADD_COLUMN_CASES, added_columns_sql("value"))
        == _ADD_COLUMN_CASES
    )


def test_long_statement_is_fully_parsed(spark):
    comment = "it''s, (long) " * 200
    ddl = "ALTER TABLE t " + ", ".join(
        f"ADD c{n} INT COMMENT '{comment}'" for n in range(100)
    )
    (added_columns,) = evaluate_expression(
        spark, [ddl], added_columns_sql("value")
    ).values()
    assert added_columns == [
        (f"c{n}", "int", comment.replace("''", "'")) for n in range(100)
    ]


def test_classifies_ddl_by_substring_match(spark):
    expected = {
        "ALTER TABLE t ADD c INT": "add_column",
        "ALTER TABLE t DROP address": "add_column",
        "alter table t drop c": "table_other",
        "CREATE TABLE t LIKE s": "not_table",
        None: "unreadable",
    }
    assert evaluate_expression(spark, expected, classify_ddl_sql("value")) == expected


def test_detects_statements_that_only_add_columns(spark):
    expected = {
        "ALTER TABLE t ADD a INT, ADD (b INT, c INT)": True,
        "ALTER TABLE t ADD a INT, DROP b": False,
        "ALTER TABLE t ADD INDEX i (a)": False,
        "TRUNCATE TABLE t": False,
    }
    assert (
        evaluate_expression(spark, expected, only_adds_columns_sql("value")) == expected
    )
