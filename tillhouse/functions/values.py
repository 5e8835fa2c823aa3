"""SQL expressions for strictly casting strings to their declared types.

Spark's built-in casts accept padding, exponents and partial dates. Ingestion must reject these, so strings are
validated against a regex before casting.
"""

from tillhouse.sources.schemas import BIGINT, DATE, MONEY, TEXT, TIME, Field

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Expected format of each type in source files.
TYPE_PATTERNS = {
    BIGINT: "[+-]?[0-9]+",
    MONEY: "[+-]?[0-9]+([.][0-9]+)?",
    DATE: _DATE_PATTERN,
    TIME: f"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
}


def text_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value: object, sql_type: str) -> str:
    """Render a Python value, or its string representation, as a SQL literal of the given type."""
    return (
        f"cast({'null' if value is None else text_literal(str(value))} as {sql_type})"
    )


def try_cast_sql(text: str, field: Field) -> str:
    """Return SQL that casts the expression `text` to the field's type, yielding null if malformed or too large."""
    if field.type == TEXT:
        return f"if({too_long(text, field)}, null, {text})"
    pattern = text_literal(rf"\A{TYPE_PATTERNS[field.type]}\z")
    return f"if({text} rlike {pattern}, try_cast({text} as {field.type}), null)"


def too_long(text: str, field: Field) -> str:
    """Return a SQL predicate testing whether the expression `text` exceeds the field's max length in code points."""
    return "false" if field.width is None else f"length({text}) > {field.width}"
