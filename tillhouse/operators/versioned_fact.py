"""A versioned fact table that computes subtotals from a full snapshot plus the signed changes stored since.

This avoids a join to reconstruct the current rows. When a query reads several versions of the table, Spark also scans
and aggregates their shared snapshot only once.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from tillhouse.functions.measures import MONEY_TOTAL_TYPE
from tillhouse.operators.fact import Fact
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.merge import SIGN


@dataclass(frozen=True, kw_only=True)
class VersionedFact(Fact):
    """A fact table whose rows are the `full_copy` snapshot with the signed `changes` applied."""

    full_copy: DataFrame
    changes: DataFrame

    @classmethod
    def of(cls, table: VersionedTable) -> Self:
        """Create a fact from the current version of `table`."""
        start = table.full_copy_version
        return cls(
            table.read(),
            table.spec.key,
            full_copy=table.read(start),
            changes=table.changes(since=start),
        )

    def subtotals(self, *keys: str) -> DataFrame:
        """Return current subtotals by `keys`. Groups with no rows left are dropped; sums with no values are null."""
        snapshot = Fact(
            self.full_copy.withColumn("has_quantity", isnotnull("quantity")),
            self.id_column,
        )
        snapshot_totals_df = snapshot.subtotals(*keys, "has_quantity").selectExpr(
            "* except (has_quantity)",
            "if(has_quantity, row_count, 0) as quantity_count",
        )
        deltas_df = self.changes.selectExpr(
            *(f"`{key}`" for key in keys),
            f"if({SIGN} > 0, total_amount, -total_amount) as total_amount",
            f"{SIGN} * quantity as quantity",
            f"if(`{self.id_column}` is null, 0, {SIGN}) as id_count",
            f"if(total_amount is null, 0, {SIGN}) as amount_count",
            f"{SIGN} as row_count",
            f"if(quantity is null, 0, {SIGN}) as quantity_count",
        )
        sum_exprs = (
            F.sum(column).alias(column)
            for column in snapshot_totals_df.columns[len(keys) :]
        )
        return (
            snapshot_totals_df.unionByName(deltas_df)
            .groupBy(*keys)
            .agg(*sum_exprs)
            .where("row_count > 0")
            .withColumn(
                "total_amount",
                expr(
                    f"if(amount_count > 0, cast(total_amount as {MONEY_TOTAL_TYPE}), null)"
                ),
            )
            .withColumn("quantity", expr("if(quantity_count > 0, quantity, null)"))
            .drop("quantity_count")
        )
