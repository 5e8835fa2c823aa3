"""Publish a star schema that satisfies all declared key constraints, and quarantine violating rows with a reason.

Reports on the raw tables drop sales with orphan foreign keys and fan out on duplicate keys. In the published tables,
`published/<name>`, every sale matches exactly one row of each dimension. Violating rows are written unchanged to
`quarantine/<name>`, with the first `outcome` that applies:

    null_key          the primary key is null
    conflicting_key   rows sharing the primary key differ, so none of them can be trusted
    duplicate         the row is an extra copy of an identical row
    unknown_<member>  a foreign key matches no published dimension row

Invalid keys are found by aggregation first. They are usually few enough to broadcast, which avoids shuffling full rows.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.functions.measures import MONEY_TOTAL_TYPE, revenue
from tillhouse.operators.quality import find_duplicate_keys
from tillhouse.operators.skew import salted_join
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Tables
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Table, Warehouse, rebalance_partitions

PUBLISHED = "published"


def run(fact: TableSpec, sources: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the published and quarantine tables for a fact table and its dimensions.

    Returns table_name, outcome, row_count and total_revenue, computed from the written tables.
    """
    run_concurrently(
        warehouse.spark,
        [
            partial(_enforce_key_constraints, spec, sources[spec], warehouse)
            for spec in fact.parents
        ],
    )
    _enforce_key_constraints(fact, sources[fact], warehouse)
    return reduce(
        DataFrame.union,
        (_summarize_outcomes(spec, warehouse) for spec in (fact, *fact.parents)),
    )


def published(spec: TableSpec, warehouse: Warehouse) -> Table:
    return warehouse.table(f"published/{spec.name}", spec.ddl)


def get_quarantine_table(spec: TableSpec, warehouse: Warehouse) -> Table:
    return warehouse.table(f"quarantine/{spec.name}", f"{spec.ddl}, outcome string")


def _enforce_key_constraints(
    spec: TableSpec, rows: DataFrame, warehouse: Warehouse
) -> None:
    with Scratch(warehouse.spark) as scratch:
        orphan_checks = [
            partial(_find_orphan_keys, rows, parent, warehouse, scratch)
            for parent in spec.parents
        ]
        flagged_df, *orphan_key_dfs = run_concurrently(
            warehouse.spark,
            [
                partial(_flag_primary_key_violations, spec, rows, scratch),
                *orphan_checks,
            ],
        )
        for parent, orphan_keys_df in zip(spec.parents, orphan_key_dfs):
            violation = when(
                col("_unknown") | isnull(parent.key),
                f"unknown_{parent.key.removesuffix('_id')}",
            )
            joined_df = salted_join(
                flagged_df,
                orphan_keys_df.withColumn("_unknown", lit(True)),
                parent.key,
                "left",
                probe=rows,
            )
            flagged_df = joined_df.select(
                *spec.columns, coalesce("outcome", violation).alias("outcome")
            )
        writes = [
            partial(
                published(spec, warehouse).replace,
                flagged_df.where("outcome is null").drop("outcome"),
            ),
            partial(
                get_quarantine_table(spec, warehouse).replace,
                rebalance_partitions(flagged_df.where("outcome is not null")),
            ),
        ]
        run_concurrently(warehouse.spark, writes)


def _flag_primary_key_violations(
    spec: TableSpec, rows: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add an `outcome` column with each row's primary key violation, or null if there is none."""
    key = spec.key
    row_struct = struct(*spec.columns)
    duplicate_keys_df = scratch.keep(find_duplicate_keys(rows, key).select(key))
    unique_df = salted_join(rows, duplicate_keys_df, key, "left_anti")
    # Materialized row ids let us keep one of many identical rows without shuffling them all to a single task.
    duplicates_df = salted_join(rows, duplicate_keys_df, key, "left_semi")
    duplicates_df = scratch.keep(
        duplicates_df.withColumn("_copy", monotonically_increasing_id())
    )
    key_stats_df = duplicates_df.groupBy(key).agg(
        (F.min(row_struct) != F.max(row_struct)).alias("_differ"),
        F.min("_copy").alias("_first"),
    )
    violation = "case when _differ then 'conflicting_key' when _copy > _first then 'duplicate' end as outcome"
    flagged_duplicates_df = salted_join(duplicates_df, key_stats_df, key).selectExpr(
        *spec.columns, violation
    )
    return flagged_duplicates_df.union(
        unique_df.select(*spec.columns, when(isnull(key), "null_key"))
    )


def _find_orphan_keys(
    rows: DataFrame, parent: TableSpec, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    parent_df = published(parent, warehouse).read()
    return scratch.keep(
        rows.select(parent.key).distinct().join(parent_df, parent.key, "left_anti")
    )


def _summarize_outcomes(spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    published_df = (
        published(spec, warehouse).read().withColumn("outcome", lit(PUBLISHED))
    )
    null_revenue = lit(None).cast(MONEY_TOTAL_TYPE).alias("total_revenue")
    total_revenue = (
        revenue("total_revenue") if "total_amount" in spec.columns else null_revenue
    )
    by_outcome = published_df.union(
        get_quarantine_table(spec, warehouse).read()
    ).groupBy("outcome")
    return by_outcome.agg(expr("count(*) as row_count"), total_revenue).select(
        lit(spec.name).alias("table_name"), "*"
    )
