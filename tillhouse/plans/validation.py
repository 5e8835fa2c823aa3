"""Data quality checks that validate a sales fact table against its dimensions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from tillhouse.functions.measures import MONEY_TOTAL_TYPE
from tillhouse.operators import quality
from tillhouse.plans.dimensions import DIMENSIONS, FACT, PARTS, Dimension, labelled
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import TableSpec

# Maps each foreign key of the fact table to the dimension name used in output column names.
DIMENSION_NAMES_BY_KEY = {
    "customer_id": "customers",
    "product_id": "products",
    "branch_id": "branches",
    "date_id": "dates",
}


def unmatched_counts(model: Model, dimensions: Sequence[TableSpec]) -> DataFrame:
    """Return a single row counting, for each dimension, the fact rows with a null or unmatched foreign key."""
    foreign_keys = {
        f"unmatched_{DIMENSION_NAMES_BY_KEY[spec.key]}": (spec.key, model.tables[spec])
        for spec in dimensions
    }
    return quality.unmatched_counts(model.fact.rows, foreign_keys)


def fact_profile(sales: DataFrame) -> DataFrame:
    """Return a single row with the sales row count and the exact distinct count of each foreign key."""
    keys_by_alias = {
        f"distinct_{dimension_name}": key
        for key, dimension_name in DIMENSION_NAMES_BY_KEY.items()
    }
    return quality.profile_keys(sales, "total_sales_records", keys_by_alias)


def normalized_audit(model: Model) -> DataFrame:
    """Report violations of every primary, unique and foreign key constraint in the normalized model."""
    return quality.audit(
        {**{spec: model.tables[spec] for spec in PARTS}, FACT: model.fact.rows}
    )


def reconciliation(star: Model) -> DataFrame:
    """Compare fact row counts and revenue before and after joining each dimension in the star and normalized models.

    The star join drops sales with unmatched keys and fans out on duplicate dimension keys. The normalized model also
    drops sales whose dimension rows have a null hierarchy level.
    """
    return reduce(
        DataFrame.unionByName,
        (_reconcile_dimension(star, dimension) for dimension in DIMENSIONS),
    )


def _reconcile_dimension(star: Model, dimension: Dimension) -> DataFrame:
    join_key = dimension.source.key
    by_key = labelled(star.tables[dimension.source]).groupBy(join_key)
    key_counts = by_key.agg(
        expr("count(*) as all_copies"), count_if(dimension.keeps()).alias("kept_copies")
    )
    weights = {
        "fact": "1",
        "star": "all_copies",
        "normalized": "nullif(kept_copies, 0)",
    }
    measures = [
        expr(measure)
        for model_name, weight in weights.items()
        for measure in (
            f"coalesce(sum(row_count * {weight}), 0) as {model_name}_rows",
            f"cast(sum(total_amount * {weight}) as {MONEY_TOTAL_TYPE}) as {model_name}_revenue",
        )
    ]
    totals = (
        star.fact.subtotals(join_key).join(key_counts, join_key, "left").agg(*measures)
    )
    return totals.selectExpr(f"'{dimension.noun}' as dimension_name", "*")
