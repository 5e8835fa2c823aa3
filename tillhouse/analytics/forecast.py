"""Forecast each branch's daily revenue using a linear trend with a separate intercept per weekday.

All branches share the same training dates, so the least-squares fit has a closed-form solution based on a few exact
sums per branch and weekday. Days without sales contribute nothing to those sums, so zero-filling is unnecessary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

HORIZON_DAYS = 28


def fit(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fit a revenue model for each branch with sales on a date in `calendar`.

    Returns one row per branch and weekday (Monday is 0) with last_day (the last training date), slope and level (the
    intercept). Predicted revenue is the weekday's level plus slope times the number of days since last_day.
    Slope and level are null unless the calendar covers every weekday, and at least one of them twice.
    """
    last_day = calendar.agg(F.max("calendar_date")).scalar()
    training_days = (
        calendar.selectExpr("calendar_date as sale_date")
        .distinct()
        .withColumn("last_day", last_day)
        .selectExpr(
            "*",
            "weekday(sale_date) as weekday",
            "cast(datediff(sale_date, last_day) as decimal(8,0)) as t",
        )
    )
    weekday_stats = training_days.groupBy("weekday").agg(
        expr("count(*) as n"), expr("sum(t) as sum_t"), expr("sum(t * t) as sum_tt")
    )
    daily_revenue = (
        sales.where("branch_id is not null")
        .groupBy("branch_id", "sale_date")
        .agg(expr("sum(total_amount) as y"))
    )
    # Expand each branch to all seven weekdays, including those with no sales.
    moments = (
        daily_revenue.join(
            training_days.withColumnRenamed("weekday", "sold_on"), "sale_date"
        )
        .groupBy("branch_id", "sold_on")
        .agg(expr("sum(y) as y"), expr("sum(t * y) as ty"))
        .withColumn("weekday", expr("explode(sequence(0, 6))"))
        .groupBy("branch_id", "weekday")
        .agg(
            expr("coalesce(sum(y) filter (where sold_on = weekday), 0) as sum_y"),
            expr("coalesce(sum(ty) filter (where sold_on = weekday), 0) as sum_ty"),
        )
    )
    branch_window = "over (partition by branch_id)"
    cross_product_sum = f"sum(double(n * sum_ty - sum_t * sum_y) / n) {branch_window}"
    sum_of_squares = f"sum(double(n * sum_tt - sum_t * sum_t) / n) {branch_window}"
    return (
        moments.join(weekday_stats, "weekday", "left")
        .withColumn(
            "slope",
            expr(
                f"if(count(n) {branch_window} = 7, try_divide({cross_product_sum}, {sum_of_squares}), null)"
            ),
        )
        .withColumn("last_day", last_day)
        .selectExpr(
            "branch_id",
            "weekday",
            "last_day",
            "slope",
            "(sum_y - slope * sum_t) / n as level",
        )
    )


def forecast_revenue(models: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each branch's daily revenue after the training period. Values are not rounded or clipped."""
    return (
        models.withColumn("days_ahead", expr(f"explode(sequence(1, {horizon_days}))"))
        .withColumn("forecast_date", expr("date_add(last_day, days_ahead)"))
        .where("weekday(forecast_date) = weekday")
        .selectExpr(
            "branch_id",
            "forecast_date",
            "level + slope * days_ahead as forecast_revenue",
        )
    )
