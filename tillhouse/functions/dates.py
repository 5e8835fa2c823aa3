"""Date and time expressions that are independent of the session time zone and locale."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_literal(value: datetime | date) -> Column:
    """Return a `timestamp_ntz` literal.

    Timestamps are stored in UTC, so timezone-aware values are converted to UTC. Dates are treated as midnight.
    """
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return expr(f"timestamp_ntz '{value.isoformat()}'")


def sales_month() -> Column:
    """Truncate `sale_date` to the first day of the month."""
    return expr("trunc(sale_date, 'month') as sales_month")


def calendar_attributes(date_column: str) -> list[Column]:
    """Derive the date dimension attributes from a date column."""
    day_names = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return [
        expr(f"bigint(day({date_column})) as day_of_month"),
        expr(f"elt(weekday({date_column}) + 1, {day_names}) as day_name"),
        expr(f"bigint(weekofyear({date_column})) as week_no"),
        expr(
            f"date_format(make_date(2000, month({date_column}), 15), 'MMMM') as month_name"
        ),
        expr(f"concat('Q', quarter({date_column})) as quarter_name"),
        expr(f"bigint(year({date_column})) as year_number"),
        expr(f"if(weekday({date_column}) >= 5, 'Yes', 'No') as is_weekend"),
    ]
