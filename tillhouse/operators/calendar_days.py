"""Generate the rows of the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from tillhouse.functions.dates import calendar_attributes
from tillhouse.operators.ordering import number_rows


def generate_date_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return one calendar_date row per day from the minimum to the maximum of `date_col`, inclusive."""
    bounds = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    epoch_days = bounds.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) as day_number"
    )
    return epoch_days.selectExpr("date_from_unix_date(day_number) as calendar_date")


def build_calendar(dates: DataFrame) -> DataFrame:
    """Build the date dimension from distinct calendar_date values, assigning date_id from 1 in date order."""
    numbered = number_rows(dates, year("calendar_date"), ["calendar_date"], "date_id")
    return numbered.select(
        "date_id", "calendar_date", *calendar_attributes("calendar_date")
    )


def build_missing_calendar_rows(calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Build rows for the dates missing from `calendar`, with ids continuing from its maximum date_id."""
    new_rows = build_calendar(
        dates.join(
            calendar.select("calendar_date").distinct(), "calendar_date", "left_anti"
        )
    )
    max_id = calendar.agg(expr("coalesce(max(date_id), 0)")).scalar()
    return new_rows.withColumn("date_id", col("date_id") + max_id)
