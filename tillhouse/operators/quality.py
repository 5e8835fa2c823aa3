"""Checks for key constraints and referential integrity, which storage doesn't enforce. Keys are counted before joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from tillhouse.functions.measures import distinct
from tillhouse.operators.skew import is_broadcastable, salted_join
from tillhouse.sources.extracts import Tables
from tillhouse.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their count_occurrences. Null keys are grouped together."""
    return (
        df.groupBy(*keys)
        .agg(expr("count(*) as count_occurrences"))
        .where("count_occurrences > 1")
    )


def orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose foreign key is null or missing from the parent table.

    If neither side can be broadcast, the unmatched keys are computed first. They are usually few enough to
    broadcast, which avoids shuffling the full rows.
    """
    parent_keys_df = parent_df.select(key).distinct()
    if is_broadcastable(parent_keys_df) or is_broadcastable(df):
        return df.join(parent_keys_df, key, "left_anti").select(*df.columns)
    unmatched_keys_df = materialize(
        df.select(key).distinct().join(parent_keys_df, key, "left_anti")
    )
    flagged_df = salted_join(
        df, unmatched_keys_df.withColumn("_unknown", lit(True)), key, "left"
    )
    return flagged_df.where(f"_unknown or `{key}` is null").select(*df.columns)


def count_above_high_water_mark(
    df: DataFrame, key: str, high_water_mark: Column | int | None
) -> DataFrame:
    """Count rows with a key above the mark. Return one row with high_water and total_newly_inserted_records."""
    threshold = lit(high_water_mark).cast("bigint")
    count_df = df.where(col(key) > threshold).agg(
        expr("count(*) as total_newly_inserted_records")
    )
    return count_df.select(threshold.alias("high_water"), "*")


def profile_keys(
    df: DataFrame, total_column: str, keys: Mapping[str, str]
) -> DataFrame:
    """Return one row with the row count and exact distinct counts. `keys` maps output names to key columns."""
    return df.agg(
        count("*").alias(total_column),
        *(distinct(key, alias) for alias, key in keys.items()),
    )


def unmatched_counts(
    df: DataFrame, parents: Mapping[str, tuple[str, DataFrame]], one_pass: bool = False
) -> DataFrame:
    """Return one row of orphan counts. `parents` maps each output name to a foreign key and its parent table.

    By default, each key is checked in a separate single-column scan. Use `one_pass` when the input is expensive to
    compute, such as a join result. This requires all keys to have the same type.
    """
    indexed_parents = enumerate(parents.values())
    if one_pass:
        child_keys_df = df.select(
            posexplode(array(*(key for key, _ in parents.values()))).alias(
                "place", "key"
            )
        )
        parent_key_dfs = (
            parent_df.selectExpr(f"{index} as place", f"`{key}` as key")
            for index, (key, parent_df) in indexed_parents
        )
        checks = [
            _check_foreign_key(
                child_keys_df,
                reduce(DataFrame.unionByName, parent_key_dfs),
                "key",
                per=["place"],
            )
        ]
    else:
        checks = [
            _check_foreign_key(df, parent_df, key).withColumn("place", lit(index))
            for index, (key, parent_df) in indexed_parents
        ]
    count_exprs = (
        expr(
            f"coalesce(sum(violations) filter (where place = {index}), 0) as `{alias}`"
        )
        for index, alias in enumerate(parents)
    )
    return reduce(DataFrame.unionByName, checks).agg(*count_exprs)


def audit(tables: Tables) -> DataFrame:
    """Return one row per constraint: table_name, column_name, constraint_type, rows_checked and violations.

    Every row with a null or duplicate primary key is a violation, as is every row with a null or unmatched foreign key.
    Unique columns allow any number of nulls.
    """
    results = []
    for spec, df in tables.items():
        checks = [
            (
                spec.key,
                "primary_key",
                _check_key(df, spec.key, f"copies > 1 or `{spec.key}` is null"),
            )
        ]
        for column in spec.unique:
            checks.append(
                (
                    column,
                    "unique",
                    _check_key(df, column, f"copies > 1 and `{column}` is not null"),
                )
            )
        for parent in spec.parents:
            checks.append(
                (
                    parent.key,
                    "foreign_key",
                    _check_foreign_key(df, tables[parent], parent.key),
                )
            )
        results += [
            check_df.selectExpr(
                f"'{spec.name}' as table_name",
                f"'{column}' as column_name",
                f"'{constraint_type}' as constraint_type",
                "*",
            )
            for column, constraint_type, check_df in checks
        ]
    return reduce(DataFrame.unionByName, results)


def find_parent_conflicts(
    df: DataFrame, member_column: str, parent_column: str
) -> DataFrame:
    """Return members with multiple parents as member_name, parent_count and source_rows. Nulls are ignored."""
    return (
        df.dropna(subset=[member_column, parent_column])
        .groupBy(col(member_column).alias("member_name"))
        .agg(distinct(parent_column, "parent_count"), expr("count(*) as source_rows"))
        .where("parent_count > 1")
    )


def _copies(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(expr("count(*) as copies"))


def _check_key(df: DataFrame, key: str, violation_condition: str) -> DataFrame:
    return _count_violations(_copies(df, key), violation_condition)


def _check_foreign_key(
    df: DataFrame, parent_df: DataFrame, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Count foreign key violations with a union and per-key aggregation, avoiding a join and hot key skew."""
    child_keys_df = df.selectExpr(*per, f"`{key}`", "1 as copies", "false as known")
    parent_keys_df = parent_df.selectExpr(
        *per, f"`{key}`", "0 as copies", f"`{key}` is not null as known"
    )
    grouped = child_keys_df.unionByName(parent_keys_df).groupBy(*per, key)
    return _count_violations(
        grouped.agg(expr("sum(copies) as copies"), expr("bool_or(known) as known")),
        "not known",
        per,
    )


def _count_violations(
    key_counts_df: DataFrame, violation_condition: str, per: Sequence[str] = ()
) -> DataFrame:
    return key_counts_df.groupBy(*per).agg(
        expr("coalesce(sum(copies), 0) as rows_checked"),
        expr(
            f"coalesce(sum(copies) filter (where {violation_condition}), 0) as violations"
        ),
    )
