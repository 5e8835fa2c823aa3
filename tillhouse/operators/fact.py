"""Pre-aggregate a fact table before joining it to its dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import measures
from tillhouse.operators.skew import salted_join


@dataclass(frozen=True)
class Fact:
    """A fact table with an id, foreign keys, `quantity` and `total_amount`."""

    rows: DataFrame
    id_column: str = "sale_id"

    def subtotals(self, *keys: str) -> DataFrame:
        """Aggregate the additive measures by key. Map-side aggregation reduces a hot key to one row per task."""
        return self.rows.groupBy(*keys).agg(*measures.subtotals(self.id_column))

    def per(self, dimension: DataFrame, key: str) -> DataFrame:
        """Join each dimension row to the subtotals for its key.

        Summing the result is equivalent to aggregating the inner join of fact and dimension, even if the dimension
        has duplicate keys, but avoids the row-level join.
        """
        return salted_join(dimension, self.subtotals(key), key)

    def distinct_ids(
        self, dimension: DataFrame, key: str, group_col: str, output_col: str
    ) -> DataFrame:
        """Count the distinct fact ids per `group_col`, an id column of the dimension.

        Distinct counts are not additive, so this reads the fact rows, but shuffles only two numeric columns.
        """
        joined = salted_join(
            self.rows.select(key, self.id_column),
            dimension.select(key, group_col).distinct(),
            key,
        )
        return joined.groupBy(group_col).agg(
            measures.distinct(self.id_column, output_col)
        )


def weighted_join(
    subtotals: DataFrame, dimension: DataFrame, key: str, probe: DataFrame | None = None
) -> DataFrame:
    """Join subtotals with multiple rows per key to a dimension, which should contain only the required columns.

    Duplicate dimension rows scale the subtotals instead of repeating them, which avoids many-to-many fan-out.
    If the subtotals may be skewed on the join key, pass a `probe` DataFrame for hot key detection.
    """
    weights = dimension.groupBy(*dimension.columns).agg(expr("count(*) as _copies"))
    joined = (
        subtotals.join(weights, key)
        if probe is None
        else salted_join(subtotals, weights, key, probe=probe)
    )
    return joined.withColumns(measures.scale_subtotals("_copies")).drop("_copies")
