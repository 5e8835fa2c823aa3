"""Merge-on-read table state: a snapshot plus a signed changelog of the rows added and removed since.

The snapshot is bucketed by BUCKET_KEY, which is the only join key used against it, so only the changes are shuffled.
Rows with a unique merge key are bucketed by its hash. Rows with a null or duplicate key use a hash of their row ID.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.merge import SIGN, get_latest_records
from tillhouse.operators.quality import find_duplicate_keys
from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import Scratch

BUCKET_KEY = "_home"

# Metadata stored alongside each row's data columns.
METADATA_COLUMNS = {
    SIGN: "int",  # 1 for an added row, -1 for a removed row, 0 for a raw incoming change
    "row_version": "bigint",  # version that recorded the change
    "_visible_at": "timestamp_ntz",  # time from which the change is visible to time travel reads
    "changed_at": "timestamp_ntz",  # event time of the merged change that supplied the values, if any
    "_sequence": "bigint",  # tie-breaker for changes with the same event time
    "_origin": "bigint",  # version that inserted the row; -1 if inserted by a merge, since the key then identifies it
    "_ordinal": "bigint",  # distinguishes duplicate rows inserted in the same version
}
CHANGE_ORDER_COLUMNS = ("changed_at", "_sequence")
ORIGIN_COLUMNS = ("_origin", "_ordinal")


@dataclass(frozen=True)
class TableState:
    """A snapshot (`full_copy`), the changelog since (`signed`) and tombstones from before and after it (`removed`)."""

    key: str
    full_copy: DataFrame
    signed: DataFrame
    removed: DataFrame

    def rows(self) -> DataFrame:
        """Return the live rows by applying the changelog to the snapshot."""
        return self._untouched().drop(BUCKET_KEY).unionByName(self._entered())

    def within_reach(self, changes_df: DataFrame) -> DataFrame:
        """Return the snapshot rows the changes may match: those with a changed key and all with a duplicate key."""
        bucket_key = col(BUCKET_KEY)
        key_hash = _hash_merge_key(self.key)
        return self.full_copy.where(
            isnotnull(self.key)
            & ((bucket_key != key_hash) | bucket_key.isin(changes_df.select(key_hash)))
        )

    def merge_effects(self, changes_df: DataFrame) -> DataFrame:
        """Return the changelog from merging the latest change per key. `changes_df` must have the storage schema.

        A change updates matching rows that are older than it. An unmatched change is inserted, unless a tombstone
        for its key records the same change or a newer one.
        """
        key, columns = self.key, self.signed.columns
        candidates_df = (
            replace(self, full_copy=self.within_reach(changes_df))
            .rows()
            .dropna(subset=key)
        )
        stored_df = candidates_df.select(key, struct(*columns).alias("stored"))

        tombstones_df = (
            self.removed.dropna(subset=CHANGE_ORDER_COLUMNS[0])
            .groupBy(key)
            .agg(F.max(struct(*CHANGE_ORDER_COLUMNS)).alias("grave"))
        )
        incoming_df = get_latest_records(
            changes_df, [key], CHANGE_ORDER_COLUMNS
        ).select(key, struct(*columns).alias("incoming"))
        joined_df = salted_join(
            stored_df,
            incoming_df.join(tombstones_df, key, "left"),
            key,
            "right",
            probe=self._hot_key_probe(),
        )

        old, new = col("stored"), col("incoming")
        is_insert = old.isNull() & (
            isnull("grave") | (_change_order(new) > col("grave"))
        )
        is_update = (_change_order(new) > _change_order(old)) & (
            new.row_version > old.row_version
        )
        signs = when(is_insert, array(lit(1))).when(is_update, array(lit(-1), lit(1)))

        def resolve_column(column: str) -> Column:
            if column in (key, SIGN):
                return col(column)
            if column in ORIGIN_COLUMNS:
                return coalesce(old[column], new[column])
            if column in ("row_version", "_visible_at"):
                return new[column]
            return when(col(SIGN) > 0, new[column]).otherwise(old[column])

        return joined_df.withColumn(SIGN, explode(signs)).select(
            *(resolve_column(column).alias(column) for column in columns)
        )

    def _untouched(self) -> DataFrame:
        """Return the snapshot rows not updated or deleted. Removals are matched on both possible bucket keys."""
        bucket_keys = explode(
            array_compact(
                array(_hash_merge_key(self.key), xxhash64(identity(self.key)))
            )
        )
        removed_ids_df = self.signed.where(f"{SIGN} < 0").select(
            identity(self.key).alias("_gone"), bucket_keys.alias("_gone_from")
        )
        # Use `between` because an equality would make the row ID a join key, and Spark would not use the buckets.
        is_same_row = identity(self.key).between(col("_gone"), col("_gone"))
        return self.full_copy.join(
            removed_ids_df,
            (col(BUCKET_KEY) == col("_gone_from")) & is_same_row,
            "left_anti",
        )

    def _entered(self) -> DataFrame:
        return get_latest_records(
            self.signed, [self.key, *ORIGIN_COLUMNS], ["row_version", SIGN]
        ).where(f"{SIGN} > 0")

    def _hot_key_probe(self) -> DataFrame:
        """Return the rows to probe for hot keys. All their keys are still live, as a salted right join requires."""
        if self.removed.isEmpty():
            # Updates preserve the key, so there is no need to resolve the current version of each row.
            snapshot_df = self.full_copy
            added_df = self.signed.where(f"{SIGN} > 0")
        else:
            snapshot_df = self._untouched()
            added_df = self._entered()
        return (
            snapshot_df.where(col(BUCKET_KEY) != _hash_merge_key(self.key))
            .drop(BUCKET_KEY)
            .unionByName(added_df)
            .dropna(subset=self.key)
        )


def with_bucket_key(df: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Prepend BUCKET_KEY to stored rows so that they can be written as a snapshot."""
    duplicate_keys_df = scratch.keep(find_duplicate_keys(df.select(key), key))
    unique_key_hash = when(isnull("count_occurrences"), _hash_merge_key(key))
    flagged_df = salted_join(df, duplicate_keys_df, key, "left")
    return flagged_df.select(
        coalesce(unique_key_hash, xxhash64(identity(key))).alias(BUCKET_KEY),
        *df.columns,
    )


def identity(key: str) -> Column:
    """Return a unique row ID that is stable across updates. It is a struct, so comparisons are null-safe."""
    return struct(key, *ORIGIN_COLUMNS)


def _hash_merge_key(key: str) -> Column:
    return when(isnotnull(key), xxhash64(key))


def _change_order(row: Column) -> Column:
    return struct(*(row[column].alias(column) for column in CHANGE_ORDER_COLUMNS))
