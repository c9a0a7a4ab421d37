"""Derive route, target table and folder names from source tables and values."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from lakemirror.functions.sql_text import literal
from lakemirror.model import TARGET_DATABASE, TableName

_SAFE_FOLDER_PATTERN = "[a-z0-9][a-z0-9_/-]{0,99}"
_UNSAFE_CHAR_PATTERN = "[^a-z0-9_-]"
_READABLE_LENGTH = 60
_DIGEST_LENGTH = 16


def route() -> Column:
    """Build the ``db_tbl`` routing key from the ``db`` and ``tbl`` columns."""
    return expr("concat(db, '_', tbl)")


def target_name(database: str = TARGET_DATABASE) -> Column:
    """Build the qualified target table name from the ``db`` and ``tbl`` columns."""
    return concat(lit(f"{database}."), route())


def table_folder(table: TableName) -> str:
    """Return the path ``db/db_tbl``. Nesting by database avoids collisions between target names."""
    return f"{folder_name(table.db)}/{folder_name(table.route)}"


def folder_name(text: str) -> str:
    """Return a filesystem-safe folder name. Sanitized names get a digest to avoid collisions."""
    if re.fullmatch(_SAFE_FOLDER_PATTERN, text):
        return text.replace("/", ".")
    digest = hashlib.sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]
    return f"x{re.sub(_UNSAFE_CHAR_PATTERN, '-', text)[:_READABLE_LENGTH]}+{digest}"


def folder_name_sql(text: str) -> str:
    """Build the SQL equivalent of :func:`folder_name` for the expression ``text``."""
    safe_pattern = literal(rf"\A{_SAFE_FOLDER_PATTERN}\z")
    readable_prefix = f"left(regexp_replace({text}, '{_UNSAFE_CHAR_PATTERN}', '-'), {_READABLE_LENGTH})"
    digest = f"left(sha2({text}, 256), {_DIGEST_LENGTH})"
    sanitized = f"concat('x', {readable_prefix}, '+', {digest})"
    return f"if({text} rlike {safe_pattern}, replace({text}, '/', '.'), {sanitized})"
