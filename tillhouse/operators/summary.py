"""Materialized revenue summaries, refreshed incrementally from source changes without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.measures import MONEY_TOTAL_TYPE
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.merge import SIGN
from tillhouse.sources.tables import NO_BATCH, Table


class RevenueSummary:
    """Materialized `row_count` and `total_revenue` per group. The stored batch number tracks the source version."""

    def __init__(self, table: Table, group_by: Sequence[Column | str]):
        self.table = table
        self.group_by = group_by

    @property
    def version(self) -> int:
        return self.table.last_batch()

    @property
    def is_built(self) -> bool:
        return self.version != NO_BATCH

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self.table.read().drop("amount_count")

    def summarize(self, df: DataFrame) -> DataFrame:
        """Compute the summary of `df` without storing it."""
        return _finalize_groups(self._net(df.withColumn(SIGN, lit(1))))

    def build(self, snapshot_df: DataFrame, version: int) -> None:
        """Compute and store the summary from a full snapshot of the source at `version`."""
        self.table.replace(self.summarize(snapshot_df), version)

    def refresh(self, changes_df: DataFrame, version: int) -> None:
        """Apply the signed changes between the summary's current version and `version`. Replays are no-ops."""
        if version <= self.version:
            return
        net_df = self._net(changes_df)
        if self.is_built:
            group_keys = net_df.columns[: len(self.group_by)]
            sum_exprs = (
                F.sum(column).alias(column)
                for column in net_df.columns[len(group_keys) :]
            )
            net_df = (
                net_df.unionByName(self.table.read())
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        self.table.replace(_finalize_groups(net_df), version)

    def follow(self, source: VersionedTable) -> None:
        """Update the summary to the latest source version, building it if it does not exist yet."""
        if not self.is_built:
            self.build(source.read(), source.version)
        elif self.version < source.version:
            self.refresh(source.changes(since=self.version), source.version)

    def _net(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self.group_by).agg(
            expr(f"sum({SIGN}) as row_count"),
            expr(f"sum(if(total_amount is null, 0, {SIGN})) as amount_count"),
            expr(f"sum(if({SIGN} > 0, total_amount, -total_amount)) as total_revenue"),
        )


def _finalize_groups(totals_df: DataFrame) -> DataFrame:
    """Drop empty groups and set revenue to null, rather than zero, for groups with no non-null amounts."""
    revenue = expr(
        f"if(amount_count > 0, cast(total_revenue as {MONEY_TOTAL_TYPE}), null)"
    )
    return totals_df.where("row_count > 0").withColumn("total_revenue", revenue)
