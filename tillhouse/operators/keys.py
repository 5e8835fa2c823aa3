"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, expr, lit, pmod, struct, xxhash64

from tillhouse.operators.ordering import number_rows
from tillhouse.sources.tables import Table

# IDs depend on this value: changing it assigns different IDs to the same members.
HASH_BUCKETS = 4096


def assign_keys(members_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate `members_df` and assign consecutive IDs starting at 1.

    IDs depend only on the set of members, not on row order, duplicates or the cluster. They imply no ordering.
    """
    natural_key = members_df.columns
    return number_rows(
        members_df.distinct(), _hash_bucket(natural_key), natural_key, id_column
    ).select(id_column, *natural_key)


def assign_new_keys(
    members_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the distinct members that have no ID yet, with new IDs above the existing maximum.

    `existing_df` contains the ID and the natural key columns. Natural keys are compared with null-safe equality.
    """
    max_id = existing_df.agg(expr(f"coalesce(max(`{id_column}`), 0)")).scalar()
    new_members_df = assign_keys(
        _join_known_ids(members_df, existing_df, id_column, "left_anti"), id_column
    )
    return new_members_df.withColumn(id_column, col(id_column) + max_id)


def get_or_assign_keys(
    members_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Return all distinct members, reusing existing IDs and assigning new ones where needed."""
    return assign_new_keys(members_df, existing_df, id_column).unionByName(
        _join_known_ids(members_df, existing_df, id_column, "inner")
    )


def add_members(
    key_table: Table, members_df: DataFrame, id_column: str, load: int | None = None
) -> None:
    """Append new members to a key table, with IDs above the existing maximum. Existing IDs never change.

    The table contains the ID, the columns of `members_df` and `first_load`, the number of the load that added the
    member. If `load` is omitted, that number counts only the loads that added at least one member.
    """
    existing_df = key_table.read()
    load_number = (
        existing_df.agg(expr("coalesce(max(first_load), 0) + 1")).scalar()
        if load is None
        else lit(load)
    )
    key_table.append(
        assign_new_keys(
            members_df, existing_df.drop("first_load"), id_column
        ).withColumn("first_load", load_number)
    )


def with_group_id(
    dimension_df: DataFrame, label_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Add a numeric ID unique to each combination of labels, to replace long strings in a large shuffle."""
    bucket = _hash_bucket(label_columns)
    rank = dense_rank().over(Window.partitionBy(bucket).orderBy(*label_columns))
    return dimension_df.withColumn(
        id_column, rank.cast("bigint") * HASH_BUCKETS + bucket
    )


def _join_known_ids(
    members_df: DataFrame, existing_df: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Join the distinct members to their existing IDs, using a struct join key for null-safe equality."""
    natural_key = struct(*existing_df.drop(id_column).columns)
    ids_df = existing_df.select(id_column, natural_key.alias("_member"))
    return (
        members_df.distinct()
        .withColumn("_member", natural_key)
        .join(ids_df, "_member", how)
        .drop("_member")
    )


def _hash_bucket(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(HASH_BUCKETS))
