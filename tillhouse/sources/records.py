"""Parse CSV lines into typed records, with a rejection reason for each invalid record.

Spark's CSV reader is unsuitable for a load that must account for every line: which records it flags as malformed
depends on column pruning, it supports only one null token, and it treats the first non-blank line as the header.
Files are therefore read as text and validated here, using only built-in expressions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, contains, lit, regexp_extract_all, split, when

from tillhouse.functions.values import text_literal, try_cast_sql
from tillhouse.sources.schemas import TEXT, TableSpec

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"
REASON_TOO_LONG = "too_long"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a landing zone. If `line_end` is unset, lines end at LF, CR or CRLF."""

    # The defaults match the format used by all feeds: a header line, optional quoting and three null tokens.
    delimiter: str = ","
    quote: str = '"'
    null_tokens: tuple[str, ...] = ("NULL", "null", "")
    has_header: bool = True
    line_end: str | None = None

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise ValueError(
                "the delimiter and the quote must be two different characters"
            )


class FileValidationResult(NamedTuple):
    """The validated `files` with their valid (`good`) and invalid (`bad`) records.

    `counts` holds rows_parsed and errors_seen for each file that has lines.
    """

    files: DataFrame
    good: DataFrame
    bad: DataFrame
    counts: DataFrame


def parse_lines(
    lines_df: DataFrame, spec: TableSpec, csv_format: CsvFormat
) -> DataFrame:
    """Parse `line_text` into the typed columns of `spec`, matching fields by position.

    `reason` is null for valid records. Otherwise it identifies the error, and `column_name` the first invalid field.
    `line_text` is retained only for invalid and blank lines. The other columns of `lines_df` pass through.
    """
    field_count = len(spec.fields)
    text_cols = [f"_text{position}" for position in range(field_count)]
    split_df = lines_df.withColumn("_fields", _split_raw_fields(csv_format))
    unquoted_df = split_df.selectExpr(
        "*",
        *(
            f"{_build_unquote_expr(f'get(_fields, {position})', csv_format)} as _raw{position}"
            for position in range(field_count)
        ),
    )
    normalized_df = unquoted_df.selectExpr(
        "*",
        *(
            f"{_build_null_if_expr(f'_raw{position}', csv_format)} as {text_col}"
            for position, text_col in enumerate(text_cols)
        ),
    )
    typed_df = normalized_df.selectExpr(
        "*",
        *(
            f"{try_cast_sql(text_col, field)} as `{field.name}`"
            for text_col, field in zip(text_cols, spec.fields)
        ),
    )
    field_checks = " ".join(
        f"when {text_col} is not null and `{field.name}` is null "
        f"then array('{REASON_TOO_LONG if field.type == TEXT else REASON_BAD_VALUE}', {text_literal(field.name)})"
        for text_col, field in zip(text_cols, spec.fields)
    )
    validated_df = typed_df.selectExpr(
        "*",
        f"case when size(_fields) != {field_count} then array('{REASON_FIELD_COUNT}', null) {field_checks} end as _fault",
    )
    return validated_df.selectExpr(
        *(
            f"`{column}`"
            for column in (*lines_df.columns, *spec.columns)
            if column != "line_text"
        ),
        "_fault[0] as reason",
        "_fault[1] as column_name",
        "if(_fault is not null or trim(line_text) = '', line_text, null) as line_text",
    )


def is_blank() -> Column:
    """Return a predicate matching empty or space-only lines, which do not count as records."""
    return F.expr("trim(line_text) <=> ''")


def _split_raw_fields(csv_format: CsvFormat) -> Column:
    """Split a line into fields, preserving quotes. A quote that doesn't enclose a whole field is a literal."""
    delimiter, quote = (
        rf"\x{{{ord(character):x}}}"
        for character in (csv_format.delimiter, csv_format.quote)
    )
    quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
    field_pattern = lit(f"({quoted_pattern}|[^{delimiter}]*+){delimiter}")
    regex_fields = regexp_extract_all(
        concat("line_text", lit(csv_format.delimiter)), field_pattern, 1
    )
    # Fast path: most lines have no quotes, and splitting on a single escaped character bypasses the regex engine.
    split_pattern = (
        csv_format.delimiter
        if csv_format.delimiter.isalnum()
        else "\\" + csv_format.delimiter
    )
    has_quote = contains("line_text", lit(csv_format.quote))
    return when(has_quote, regex_fields).otherwise(split("line_text", split_pattern))


def _build_unquote_expr(expr: str, csv_format: CsvFormat) -> str:
    quote = text_literal(csv_format.quote)
    escaped_quote = text_literal(csv_format.quote * 2)
    is_quoted_expr = f"startswith({expr}, {quote}) and endswith({expr}, {quote}) and {expr} != {quote}"
    return f"if({is_quoted_expr}, replace(substring({expr}, 2, length({expr}) - 2), {escaped_quote}, {quote}), {expr})"


def _build_null_if_expr(expr: str, csv_format: CsvFormat) -> str:
    null_literals = ", ".join(map(text_literal, csv_format.null_tokens))
    return f"if({expr} in ({null_literals}), null, {expr})" if null_literals else expr
