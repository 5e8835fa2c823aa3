"""Backfill sales from a staging feed by replaying the daily merge for each load day, and log each run.

The run log also serves as the checkpoint: a day is pending while the feed has more rows for it than the log records.
The job is therefore idempotent: rerunning it after a failure, or after new rows arrive, creates no duplicate versions.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.history import SnapshotSubset, VersionedTable
from tillhouse.operators.merge import SIGN
from tillhouse.plans.incremental import STAGING_ORDER
from tillhouse.sources.schemas import DATE, TEXT, Field, TableSpec
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import create_literal_df

_COUNT_COLUMNS = (
    "staged_rows",
    "rejected_rows",
    "inserted_rows",
    "updated_rows",
    "table_rows",
)
RUN_LOG = TableSpec(
    "merge_run_log",
    (
        Field("load_day", DATE),
        Field("status", TEXT),
        Field("table_version"),
        *map(Field, _COUNT_COLUMNS),
    ),
)


def merge_by_day(sales: VersionedTable, staged_df: DataFrame) -> None:
    """Merge each pending load day into `sales` as a separate version, without writing to the run log.

    If several days are pending, their changes and the target rows they may match are materialized first, to avoid a
    full scan of the feed and the table for each day.
    """
    pending_counts = {
        day: row_count
        for day, (row_count, _) in _count_rows_by_load_day(staged_df).items()
        if not sales.has_merged(_delivery_id(day, row_count))
    }
    load_day, target_subset = col("_load_day"), None
    dated_df = staged_df.withColumn("_load_day", expr("string(date(loaded_at))"))
    with Scratch(sales.warehouse.spark) as scratch:
        if len(pending_counts) > 1:
            dated_df = scratch.keep(
                dated_df.where(load_day.isin(*map(str, pending_counts))),
                partition_by="_load_day",
            )
            target_subset = sales.excerpt(dated_df, scratch)
        for day, row_count in pending_counts.items():
            _merge_day(
                sales,
                dated_df.where(load_day == str(day)),
                day,
                row_count,
                target_subset,
            )


def run(sales: VersionedTable, staged_df: DataFrame) -> DataFrame:
    """Merge pending days in order, append a row to `merge_run_log` for each run, and return the log.

    Days without changes are logged as skipped and create no version. Days with late-arriving rows are merged again.
    Only runs since the sales table was last reset are considered.
    """
    spark = sales.warehouse.spark
    run_log = sales.warehouse.table(RUN_LOG.name, RUN_LOG.ddl)
    is_current = col("table_version") >= sales.first_version
    processed_counts = Counter()
    rejected_counts = Counter()
    for entry in run_log.read().where(is_current).collect():
        processed_counts[entry.load_day] += entry.staged_rows
        rejected_counts[entry.load_day] += entry.rejected_rows

    staged_counts, skipped_days, version = (
        _count_rows_by_load_day(staged_df),
        [],
        sales.version,
    )
    table_rows = sales.read().count()
    for day in _date_range(list(staged_counts)):
        row_count, null_id_count = staged_counts.get(day, (0, 0))
        if row_count > processed_counts[day]:
            previous_version, version = version, _merge_day(
                sales, staged_df, day, row_count
            )
            changes_df = sales.changes(since=version - 1, through=version)
            inserted, updated = changes_df.selectExpr(
                f"coalesce(sum({SIGN}), 0)", f"count_if({SIGN} < 0)"
            ).first()
            # If an earlier run failed between merging and logging, the merge returns its existing version, so recount.
            table_rows = (
                table_rows + inserted
                if version == previous_version + 1
                else sales.read(version).count()
            )
            skipped_entries = [
                (skipped_day, "skipped", version - 1, 0, 0, 0, 0, table_rows - inserted)
                for skipped_day in skipped_days
            ]
            metrics = (
                row_count - processed_counts[day],
                null_id_count - rejected_counts[day],
                inserted,
                updated,
                table_rows,
            )
            run_log.append(
                create_literal_df(
                    spark,
                    RUN_LOG,
                    [*skipped_entries, (day, "merged", version, *metrics)],
                ).coalesce(1)
            )
            skipped_days = []
        elif day not in processed_counts:
            skipped_days.append(day)
    return run_log.read().where(is_current)


def _count_rows_by_load_day(staged_df: DataFrame) -> dict[date, tuple[int, int]]:
    """Return the total row count and the null `sale_id` count for each load day, in date order."""
    daily_counts = staged_df.groupBy(expr("date(loaded_at)")).agg(
        count("*"), count_if(isnull("sale_id"))
    )
    return {
        day: (row_count, null_id_count)
        for day, row_count, null_id_count in sorted(daily_counts.collect())
    }


def _date_range(days: list[date]) -> list[date]:
    return (
        [days[0] + timedelta(offset) for offset in range((days[-1] - days[0]).days + 1)]
        if days
        else []
    )


def _delivery_id(day: date, row_count: int) -> str:
    return f"{day:%Y%m%d}_{row_count}_rows"


def _merge_day(
    sales: VersionedTable,
    staged_df: DataFrame,
    day: date,
    row_count: int,
    target_subset: SnapshotSubset | None = None,
) -> int:
    # Filter on a timestamp range rather than a derived date, so predicate pushdown can skip other days' files.
    day_filter = (col("loaded_at") >= timestamp_literal(day)) & (
        col("loaded_at") < timestamp_literal(day + timedelta(days=1))
    )
    return sales.merge(
        staged_df.where(day_filter),
        *STAGING_ORDER,
        delivery=_delivery_id(day, row_count),
        excerpt=target_subset,
    )
