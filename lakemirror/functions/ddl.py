"""Parse the subset of MySQL DDL that the sync needs.

Regular expressions extract added columns, truncated tables, and dropped or renamed tables and
columns. Everything else is ignored.
"""

from __future__ import annotations

from lakemirror.functions.sql_text import is_in_sql, literal, lookup_sql

ADD_COLUMN = "add_column"
TABLE_OTHER = "table_other"
NOT_TABLE = "not_table"
UNPARSABLE = "unreadable"
# DDL actions that affect stored rows. A move is a rename, or a drop if there is no new name.
TRUNCATE = "truncate"
MOVE_TABLE = "move_table"
MOVE_COLUMN = "move_column"

_QUOTE_CHARS = ("'", '"', "`")
_WORD_CHAR = r"[0-9A-Za-z_$\x{80}-\x{10FFFF}]"
_WORD_END = rf"(?!{_WORD_CHAR})\s*+"
_STRING = r"""(?:'(?:[^'\\]++|\\.|'')*+'|"(?:[^"\\]++|\\.|"")*+")"""
_QUOTED = rf"(?:{_STRING}|`(?:[^`]++|``)*+`)"
_IDENTIFIER = rf"(?:{_QUOTED}|{_WORD_CHAR}++)"
_SQL_COMMENT = r"(?:/\*.*?\*/|(?:--(?=\s)|#)[^\n]*+)"
# Reserved words that introduce an index or constraint rather than a column.
_NON_COLUMN_KEYWORDS = (
    "check|constraint|foreign|fulltext|index|key|partition|primary|spatial|unique"
)

_NEXT_SQL_COMMENT = literal(
    rf"(?s)\G((?:{_QUOTED}|(?!{_SQL_COMMENT}).)*+){_SQL_COMMENT}"
)
_ALTER_TABLE = literal(
    rf"(?is)\A\s*+alter\s++(?:(?:online|ignore)\s++)*table{_WORD_END}{_IDENTIFIER}(?:\s*\.\s*{_IDENTIFIER})?(.*)"
)
_ADD = literal(
    rf"(?is)\A\s*+add{_WORD_END}(?:column{_WORD_END})?(?:if\s++not\s++exists{_WORD_END})?(.*)"
)
_PARENTHESIZED = literal(r"(?s)\A\((.*)\)[\s;]*\z")
_LIST_TOKEN = literal(rf"(?s)[(),]|(?:{_QUOTED}|[^(),])++")
# Capture groups: column name, type name, type parameters, sign modifiers and remaining attributes.
_COLUMN_DEFINITION = literal(
    rf"(?is)\A\s*+(?!(?:{_NON_COLUMN_KEYWORDS}){_WORD_END})({_IDENTIFIER})\s*+({_WORD_CHAR}++)\s*+"
    rf"(\((?:{_STRING}|[^)])*+\))?\s*+((?:(?:unsigned|zerofill){_WORD_END})*+)(.*)"
)
_COLUMN_COMMENT = literal(
    rf"(?is)\A(?:(?!comment\s*+['\"])(?:{_IDENTIFIER}|.))*+comment\s*+({_STRING})"
)
# Capture groups: database (optional) and table.
_TABLE = rf"(?:({_IDENTIFIER})\s*+\.\s*+)?+({_IDENTIFIER})\s*+"
_IF_EXISTS = rf"(?:if\s++exists{_WORD_END})?+"
_ALTERED_TABLE = literal(
    rf"(?is)\A\s*+alter\s++(?:(?:online|ignore)\s++)*table{_WORD_END}{_TABLE}"
)
_TRUNCATE = literal(rf"(?is)\A\s*+truncate{_WORD_END}(?:table{_WORD_END})?+{_TABLE}")
_DROP_TABLES = literal(rf"(?is)\A\s*+drop\s++tables?{_WORD_END}{_IF_EXISTS}(.*)")
_RENAME_TABLES = literal(rf"(?is)\A\s*+rename\s++tables?{_WORD_END}(.*)")
_LISTED_TABLE = literal(rf"(?is)\A\s*+{_TABLE}(?:to{_WORD_END}{_TABLE})?")
_RENAME_TO = literal(
    rf"(?is)\A\s*+rename{_WORD_END}(?!(?:column|index|key){_WORD_END})(?:(?:to|as){_WORD_END})?+{_TABLE}"
)
# The next two patterns capture the old column name and the new one (empty for a drop).
_DROP_COLUMN = literal(
    rf"(?is)\A\s*+drop{_WORD_END}(?!(?:{_NON_COLUMN_KEYWORDS}){_WORD_END})(?:column{_WORD_END})?+{_IF_EXISTS}({_IDENTIFIER})()"
)
_RENAME_COLUMN = literal(
    rf"(?is)\A\s*+(?:change{_WORD_END}(?:column{_WORD_END})?+|rename\s++column{_WORD_END})"
    rf"{_IF_EXISTS}({_IDENTIFIER})\s*+(?:to{_WORD_END})?+({_IDENTIFIER})"
)
_ACTION_TYPE = (
    "struct<kind:string,step:int,table:struct<db:string,tbl:string>,"
    "new_table:struct<db:string,tbl:string>,column:string,new_column:string>"
)
_ESCAPE_OR_PLAIN = literal(r"(?s)\\.|[^\\]++")

# MySQL backslash escapes that decode to something other than the escaped character.
_ESCAPES = {
    r"\0": "\0",
    r"\b": "\b",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\Z": "\x1a",
    r"\%": r"\%",
    r"\_": r"\_",
}


def classify_ddl_sql(ddl: str) -> str:
    """Classify a statement by substring matching. A null statement is ``UNPARSABLE``.

    This is a coarse label for logs and alerts: ``DROP address`` contains ``add``. Target schema
    changes rely on :func:`added_columns_sql` instead.
    """
    lowercase_ddl = f"lower({ddl})"
    return f"""case
        when {ddl} is null then '{UNPARSABLE}'
        when not (contains({lowercase_ddl}, 'alter') and contains({lowercase_ddl}, 'table')) then '{NOT_TABLE}'
        when contains({lowercase_ddl}, 'add') then '{ADD_COLUMN}'
        else '{TABLE_OTHER}' end"""


def added_columns_sql(ddl: str) -> str:
    """Extract an array of the added columns, in statement order.

    Each element is a struct of ``column_name``, ``type_text`` and ``column_comment``.
    """
    definitions = f"filter({_added_definitions_sql(ddl)}, text -> text rlike {_COLUMN_DEFINITION})"
    return f"transform({definitions}, definition -> {_parse_column_definition_sql('definition')})"


def only_adds_columns_sql(ddl: str) -> str:
    """Check whether a statement only adds columns."""
    return f"forall({_added_definitions_sql(ddl)}, text -> text rlike {_COLUMN_DEFINITION})"


def strip_comments_sql(ddl: str) -> str:
    """Remove SQL comments from a statement."""
    return f"regexp_replace({ddl}, {_NEXT_SQL_COMMENT}, '$1 ')"


def parse_actions_sql(stripped_ddl: str, default_db: str) -> str:
    """Parse a comment-free statement into an array of truncate, drop and rename actions.

    Each action has a ``kind``, the affected ``table`` and ``column``, and their new names.
    Table renames apply in ``step`` order, while a statement's column renames apply simultaneously.
    """

    def extract_identifier(text: str, pattern: str, group: int) -> str:
        extracted = f"regexp_extract({text}, {pattern}, {group})"
        return f"nullif(lower({_unquote_identifier_sql(extracted)}), '')"

    def extract_table(text: str, pattern: str, group: int = 1) -> str:
        db = extract_identifier(text, pattern, group)
        tbl = extract_identifier(text, pattern, group + 1)
        return f"if({tbl} is null, null, struct(coalesce({db}, {default_db}), {tbl}))"

    def build_actions(
        clauses: str, pattern: str, kind: str, step: str, *names: str
    ) -> str:
        fields = ", ".join([f"'{kind}'", step, *names, *["null"] * (4 - len(names))])
        action = f"cast(struct({fields}) as {_ACTION_TYPE})"
        return f"transform(filter({clauses}, item -> item rlike {pattern}), (item, i) -> {action})"

    def extract_clauses(pattern: str) -> str:
        return _split_list_sql(f"regexp_extract({stripped_ddl}, {pattern})")

    alter_clauses = extract_clauses(_ALTER_TABLE)
    altered_table = extract_table(stripped_ddl, _ALTERED_TABLE)
    actions = [
        build_actions(
            f"array({stripped_ddl})",
            _TRUNCATE,
            TRUNCATE,
            "0",
            extract_table("item", _TRUNCATE),
        ),
        build_actions(
            alter_clauses,
            _RENAME_TO,
            MOVE_TABLE,
            "1",
            altered_table,
            extract_table("item", _RENAME_TO),
        ),
    ]
    for statement_pattern in (_DROP_TABLES, _RENAME_TABLES):
        old_name, new_name = (
            extract_table("item", _LISTED_TABLE, group) for group in (1, 3)
        )
        actions.append(
            build_actions(
                extract_clauses(statement_pattern),
                _LISTED_TABLE,
                MOVE_TABLE,
                "i",
                old_name,
                new_name,
            )
        )
    for clause_pattern in (_DROP_COLUMN, _RENAME_COLUMN):
        old_name, new_name = (
            extract_identifier("item", clause_pattern, group) for group in (1, 2)
        )
        actions.append(
            build_actions(
                alter_clauses,
                clause_pattern,
                MOVE_COLUMN,
                "0",
                altered_table,
                "null",
                old_name,
                new_name,
            )
        )
    return f"concat({', '.join(actions)})"


def _added_definitions_sql(ddl: str) -> str:
    """Extract ALTER TABLE ADD definitions. Other clauses and statements yield an empty string."""
    clauses = _split_list_sql(
        f"regexp_extract({strip_comments_sql(ddl)}, {_ALTER_TABLE})"
    )
    definitions = (
        f"regexp_replace(regexp_extract(item, {_ADD}), {_PARENTHESIZED}, '$1')"
    )
    return f"flatten(transform({clauses}, item -> {_split_list_sql(definitions)}))"


def _split_list_sql(text: str) -> str:
    """Split on top-level commas, ignoring those inside quotes or parentheses."""
    is_separator = "piece = ',' and so_far.depth = 0"
    return f"""aggregate(
        regexp_extract_all({text}, {_LIST_TOKEN}, 0),
        struct(0 as depth, cast(array() as array<string>) as done, '' as entry),
        (so_far, piece) -> struct(
            so_far.depth + case piece when '(' then 1 when ')' then -1 else 0 end as depth,
            if({is_separator}, array_append(so_far.done, so_far.entry), so_far.done) as done,
            if({is_separator}, '', so_far.entry || piece) as entry),
        so_far -> array_append(so_far.done, so_far.entry))"""


def _parse_column_definition_sql(definition: str) -> str:
    name, type_name, type_params, sign_modifiers, attributes = (
        f"regexp_extract({definition}, {_COLUMN_DEFINITION}, {group})"
        for group in range(1, 6)
    )
    type_text = rf"{type_name} || {type_params} || ' ' || regexp_replace({sign_modifiers}, '\\s+', ' ')"
    comment = f"regexp_extract({attributes}, {_COLUMN_COMMENT})"
    return f"""struct(
        lower({_unquote_identifier_sql(name)}) as column_name,
        lower(rtrim({type_text})) as type_text,
        {_unquote_string_sql(comment)} as column_comment)"""


def _unquote_identifier_sql(name: str) -> str:
    quote = f"left({name}, 1)"
    unquoted = f"replace({_strip_quotes_sql(name)}, repeat({quote}, 2), {quote})"
    return f"if({is_in_sql(quote, _QUOTE_CHARS)}, {unquoted}, {name})"


def _unquote_string_sql(quoted: str) -> str:
    """Unquote and unescape a string literal; null if there is no literal."""
    quote = f"left({quoted}, 1)"
    unescaped = rf"""if(
        startswith(piece, '\\'),
        coalesce({lookup_sql("piece", _ESCAPES)}, substr(piece, 2)),
        replace(piece, repeat({quote}, 2), {quote}))"""
    tokens = f"regexp_extract_all({_strip_quotes_sql(quoted)}, {_ESCAPE_OR_PLAIN}, 0)"
    return f"if({quoted} = '', null, array_join(transform({tokens}, piece -> {unescaped}), ''))"


def _strip_quotes_sql(quoted: str) -> str:
    return f"substr({quoted}, 2, length({quoted}) - 2)"
