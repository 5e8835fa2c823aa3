"""Report measures. Each takes an output column alias and aggregates the subtotals of a fact table."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TOTAL_TYPE = "decimal(20,2)"


def subtotals(id_column: str) -> list[Column]:
    """Return the additive fact aggregates from which all other measures are derived."""
    return [
        expr("sum(total_amount) as total_amount"),
        expr("sum(quantity) as quantity"),
        expr(f"count(`{id_column}`) as id_count"),
        expr("count(total_amount) as amount_count"),
        expr("count(*) as row_count"),
    ]


def scale_subtotals(factor_column: str) -> dict[str, Column]:
    """Multiply each subtotal by `factor_column`, as if the fact rows were repeated that many times."""
    count_columns = ("quantity", "id_count", "amount_count", "row_count")
    scaled_amount = expr(f"cast(total_amount * {factor_column} as {MONEY_TOTAL_TYPE})")
    return {
        "total_amount": scaled_amount,
        **{name: expr(f"{name} * {factor_column}") for name in count_columns},
    }


def revenue(alias: str) -> Column:
    """Return the exact sum of `total_amount`, or null if there are no non-null amounts."""
    return expr(f"cast(sum(total_amount) as {MONEY_TOTAL_TYPE}) as `{alias}`")


def net_units_sold(alias: str) -> Column:
    """Sum the units sold, net of returns."""
    return expr(f"sum(quantity) as `{alias}`")


def transaction_count(alias: str) -> Column:
    """Count the fact rows with a non-null id."""
    return expr(f"sum(id_count) as `{alias}`")


def average_amount(alias: str) -> Column:
    """Return the unrounded average revenue per fact row with a non-null amount."""
    return expr(
        f"try_divide(cast(sum(total_amount) as double), sum(amount_count)) as `{alias}`"
    )


def distinct(column: str, alias: str) -> Column:
    """Return the exact count of distinct non-null values."""
    return expr(f"count(distinct `{column}`) as `{alias}`")
