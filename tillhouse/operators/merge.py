"""Merge changes into a table that may have duplicate or null keys.

A merge is a single join on the key. Each side's columns are prefixed with the side's name, and a marker column with
that name is null when the side has no matching row:

    stored     the target row
    incoming   the latest change for the key
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.skew import is_broadcastable, salted_join

# Changelog column: -1 for a row removed from the table and 1 for a row added to it.
SIGN = "sign"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return first_per_key(df, keys, [desc(column) for column in order_by])


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the merged target, with a `merge_action` of 'updated', 'inserted' or 'kept' for each row.

    The latest change per non-null key overwrites all matching target rows, even with null values, or is inserted once.
    No rows are deleted. If the changed keys can be broadcast, only the matching target rows are shuffled.
    """
    keys_df = changes_df.select(key)
    incoming_df = _prepare_incoming(changes_df, key, order_by)
    if is_broadcastable(target_df) or not is_broadcastable(keys_df):
        return _resolve_merge_rows(
            salted_join(
                _prefix_columns("stored", target_df, key), incoming_df, key, "full"
            ),
            target_df.columns,
            key,
        )
    matched_df = _prefix_columns(
        "stored", target_df.join(keys_df, key, "left_semi"), key
    )
    joined_df = salted_join(matched_df, incoming_df, key, "right", probe=target_df)
    unmatched_df = target_df.join(keys_df, key, "left_anti").select(
        *target_df.columns, lit("kept").alias("merge_action")
    )
    return unmatched_df.unionByName(
        _resolve_merge_rows(joined_df, target_df.columns, key)
    )


def compute_signed_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the changelog for an `upsert`, with SIGN -1 for removed rows and 1 for added rows.

    The target is read once. If the changed keys can be broadcast, only the matching target rows are shuffled.
    """
    keys_df = changes_df.select(key)
    candidates_df = (
        target_df.join(keys_df, key, "left_semi")
        if is_broadcastable(keys_df)
        else target_df
    )
    joined_df = salted_join(
        _prefix_columns("stored", candidates_df, key),
        _prepare_incoming(changes_df, key, order_by),
        key,
        "right",
        target_df,
    )
    changelog_df = joined_df.withColumn(
        SIGN, expr("explode(if(stored, array(-1, 1), array(1)))")
    )
    return changelog_df.selectExpr(
        *_build_merge_expressions(f"{SIGN} > 0", target_df.columns, key), SIGN
    )


def _prepare_incoming(
    changes_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    return _prefix_columns(
        "incoming",
        get_latest_records(changes_df.where(f"`{key}` is not null"), [key], order_by),
        key,
    )


def _resolve_merge_rows(
    joined_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Resolve each joined target row and incoming change into a merged row with its `merge_action`."""
    return joined_df.selectExpr(
        *_build_merge_expressions("incoming", columns, key),
        "case when stored is null then 'inserted' when incoming then 'updated' else 'kept' end as merge_action",
    )


def _build_merge_expressions(
    condition: str, columns: Sequence[str], key: str
) -> list[str]:
    """Build expressions for the unprefixed columns: incoming values where `condition` holds, else stored values."""

    def build_column_expr(column: str) -> str:
        return f"if({condition}, `incoming_{column}`, `stored_{column}`) as `{column}`"

    return [
        f"`{key}`" if column == key else build_column_expr(column) for column in columns
    ]


def _prefix_columns(prefix: str, df: DataFrame, key: str) -> DataFrame:
    alias_exprs = (
        f"`{column}` as `{prefix}_{column}`" for column in df.columns if column != key
    )
    return df.selectExpr(f"`{key}`", f"true as {prefix}", *alias_exprs)
