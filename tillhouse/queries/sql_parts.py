"""Shared DuckDB SQL fragments for the reference queries that define the expected results."""

from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    FEED_SCHEMAS,
    MONEY,
    SALES,
    TEXT,
    TIME,
)

REVENUE_EXPR = "sum(total_amount)::DECIMAL(20,2)"
UNITS_EXPR = "sum(quantity)::BIGINT"
AVG_AMOUNT_EXPR = "sum(total_amount)::DOUBLE / nullif(count(total_amount), 0)"
MONTH_EXPR = "date_trunc('month', sale_date)::DATE"
SALE_COLUMNS = ", ".join(SALES.columns)

FILES_SUBQUERY = """(
    SELECT *, row_number() OVER (PARTITION BY feed, file_name ORDER BY arrived_at, file_id) > 1 AS is_repeat
    FROM landing_files)"""

_TYPE_PATTERNS = {
    BIGINT: r"[+-]?\d+",
    MONEY: r"[+-]?\d+(\.\d+)?",
    DATE: r"\d{4}-\d\d-\d\d",
    TIME: r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def merged(
    target: str = "retail_sales",
    staged: str = "sales_staging",
    newest_first: str = "loaded_at DESC, staging_id DESC",
) -> str:
    """Build a subquery of the sales after upserting the staged rows, with each row's loaded_at and merge_action."""
    return f"""(
    WITH earlier AS (SELECT {SALE_COLUMNS} FROM {target}),
    latest AS (
        SELECT {SALE_COLUMNS}, loaded_at FROM {staged} WHERE sale_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {newest_first}) = 1)
    SELECT latest.*, 'updated' AS merge_action FROM latest JOIN earlier USING (sale_id)
    UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN earlier USING (sale_id)
    UNION ALL SELECT *, NULL, 'kept' FROM earlier ANTI JOIN latest USING (sale_id))"""


def build_records_subquery(feed: str) -> str:
    """Build a subquery of a feed's parsed records: file metadata, line_no, line_text, typed fields and any error."""
    fields = FEED_SCHEMAS[feed].fields
    select_exprs, error_cases = [], []
    for position, field in enumerate(fields, start=1):
        raw_expr = f"texts[{position}]"
        if field.type == TEXT:
            value_expr = (
                f"CASE WHEN length({raw_expr}) <= {field.width} THEN {raw_expr} END"
            )
            reason = "too_long"
        else:
            format_check = f"regexp_full_match({raw_expr}, '{_TYPE_PATTERNS[field.type]}') AND {raw_expr} NOT LIKE '0000-%'"
            value_expr = f"CASE WHEN {format_check} THEN TRY_CAST({raw_expr} AS {field.type.removesuffix('_ntz')}) END"
            reason = "bad_value"
        select_exprs.append(f"{value_expr} AS {field.name}")
        error_cases.append(
            f"WHEN {raw_expr} IS NOT NULL AND {field.name} IS NULL THEN ['{reason}', '{field.name}']"
        )
    return f"""(
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raws
        FROM landing_lines JOIN {FILES_SUBQUERY} USING (file_id) WHERE feed = '{feed}'
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id) AND trim(line_text, ' ') <> ''),
    unquoted AS (
        SELECT *, [if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) FOR raw IN raws] AS plains FROM split),
    nulled AS (SELECT *, [if(plain IN ('', 'NULL', 'null'), NULL, plain) FOR plain IN plains] AS texts FROM unquoted),
    typed AS (SELECT *, {", ".join(select_exprs)} FROM nulled)
    SELECT *, CASE WHEN len(texts) <> {len(fields)} THEN ['field_count', NULL] {" ".join(error_cases)} END AS fault
    FROM typed)"""


def loaded(feed: str, force: bool = False, whole_files: bool = False) -> str:
    """Build a subquery of the rows loaded from a feed, with their file_id, line_no and arrival time."""
    error_count_expr = (
        "count(fault) OVER (PARTITION BY file_id)"
        if whole_files
        else "(fault IS NOT NULL)::INTEGER"
    )
    return f"""(
    SELECT {", ".join(FEED_SCHEMAS[feed].columns)}, file_id, line_no, arrived_at AS loaded_at
    FROM (SELECT *, {error_count_expr} AS faults FROM {build_records_subquery(feed)})
    WHERE faults = 0 {"" if force else "AND NOT is_repeat"})"""
