"""Versioned table that implements merge, delete, time travel, restore and clone as queries over a changelog.

Each write creates one version that stores the added and removed rows. These are computed once and reused for reads,
summaries, restores and undos. `compact` writes the current rows as a snapshot without creating a version.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.merge import SIGN, get_latest_records
from tillhouse.operators.ordering import with_next_value
from tillhouse.operators.signed_rows import (
    CHANGE_ORDER_COLUMNS,
    METADATA_COLUMNS,
    BUCKET_KEY,
    ORIGIN_COLUMNS,
    TableState,
    identity,
    with_bucket_key,
)
from tillhouse.operators.skew import salted_join
from tillhouse.sources.buckets import read_buckets, write_buckets
from tillhouse.sources.schemas import TEXT, Field, TableSpec
from tillhouse.sources.scratch import Scratch, materialize
from tillhouse.sources.tables import (
    APPEND,
    NO_BATCH,
    REPLACE,
    Batch,
    Table,
    Warehouse,
    conform_to_schema,
    create_empty_df,
    get_batches_from_last,
    rebalance_partitions,
    create_literal_df,
)

MERGE = "merge"
DELETE = "delete"
UNDO = "undo"
COMPACT = "compact"
CLONE = "clone"

_CHANGE_OPERATIONS = (APPEND, MERGE, DELETE, UNDO)
_CLONE_ORIGIN_SPEC = TableSpec(
    "clone_origin", (Field("table_name", TEXT), Field("version"))
)


class SnapshotSubset(NamedTuple):
    """Location of the snapshot rows that a set of changes may match, bucketed the same way as the snapshot."""

    full_copy: Batch
    path: str


class VersionedTable:
    """A table that allows duplicate rows and duplicate or null merge keys. Each write returns its new version."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        self._ddl = ", ".join(
            [
                spec.ddl,
                *(
                    f"{column} {sql_type}"
                    for column, sql_type in METADATA_COLUMNS.items()
                ),
            ]
        )
        self._table = warehouse.table(spec.name, self._ddl)

    @classmethod
    def find(cls, warehouse: Warehouse, name: str) -> Self | None:
        """Load a table by name using its stored schema. Return None if it is missing or not versioned."""
        table = warehouse.table(name)
        batches = _list_lineage_batches(warehouse, name, table.last_batch())
        column_types = (
            dict(table.scan(batches[-1:]).drop(BUCKET_KEY).dtypes) if batches else {}
        )
        if not column_types.keys() >= set(ORIGIN_COLUMNS):
            return None
        fields = (
            Field(column, sql_type)
            for column, sql_type in column_types.items()
            if column not in METADATA_COLUMNS
        )
        return cls(warehouse, TableSpec(name, tuple(fields)))

    @property
    def exists(self) -> bool:
        return self.version != NO_BATCH

    @property
    def version(self) -> int:
        """The current version. Versions increase from 0 and are never reused."""
        return self._table.last_batch()

    @property
    def first_version(self) -> int:
        """The version at which the table was last started afresh or cloned."""
        return max(
            (
                batch.number
                for batch in self._table.batches()
                if batch.kind in (REPLACE, CLONE)
            ),
            default=0,
        )

    @property
    def full_copy_version(self) -> int:
        """The version of the latest snapshot, or 0 if there is none."""
        return max(
            (
                batch.number
                for batch in self._batches()
                if batch.kind in (REPLACE, COMPACT)
            ),
            default=0,
        )

    def versions(self) -> dict[int, str]:
        """Map each version to the operation that created it, oldest first."""
        return {
            batch.number: batch.kind
            for batch in self._batches()
            if batch.kind != COMPACT
        }

    def has_merged(self, delivery: str) -> bool:
        """Whether a delivery has made a version since the table was last started afresh."""
        return self._labelled(MERGE, delivery) is not None

    def replace(self, df: DataFrame, at: datetime | None = None) -> int:
        """Create or replace the table from `df`. Columns outside the table schema are dropped."""
        version = self.version + 1
        snapshot_df = self._stamped(
            self._identified(df.select(*self.spec.columns)), 1, at
        )
        return self._write_full_copy(
            self._table,
            snapshot_df,
            REPLACE,
            version,
            _format_sortable_timestamp(at) if version else "",
        )

    def insert(self, df: DataFrame, at: datetime | None = None) -> int:
        """Append rows, matching columns by name, even if their keys already exist."""
        return self._table.write(self._stamped(self._identified(df), 1, at), APPEND)

    def merge(
        self,
        changes_df: DataFrame,
        timestamp_column: str,
        sequence_column: str,
        *tie_breakers: str,
        delivery: str = "",
        excerpt: SnapshotSubset | None = None,
    ) -> int:
        """Upsert changes, updating every row with a matching key. Changes with a null key are dropped.

        Changes take effect at `timestamp_column`, and the highest `sequence_column` breaks ties. This ordering also
        applies across versions and deletes, so late or duplicate changes are safe. A `delivery` ID (letters, digits
        and underscores) makes the merge idempotent: repeating it returns the version it originally created.

        `excerpt` is a snapshot subset that must cover every key in `changes_df`. It is read instead of the full
        snapshot unless a newer snapshot has since been written.
        """
        if (existing_version := self._labelled(MERGE, delivery)) is not None:
            return existing_version
        valid_df = changes_df.where(f"`{self.spec.key}` is not null")
        incoming_df = get_latest_records(
            valid_df,
            [self.spec.key, timestamp_column],
            [sequence_column, *tie_breakers],
        ).selectExpr(
            *(f"`{column}`" for column in self.spec.columns),
            *(
                f"`{timestamp_column}` as {column}"
                for column in ("changed_at", "_visible_at")
            ),
            *(f"-1 as {column}" for column in ORIGIN_COLUMNS),
            f"`{sequence_column}` as _sequence",
            f"{self.version + 1} as row_version",
            f"0 as {SIGN}",
        )
        incoming_df = conform_to_schema(incoming_df, self._ddl)
        changelog_df = self._state(excerpt=excerpt).merge_effects(incoming_df)
        return self._table.write(changelog_df.union(incoming_df), MERGE, label=delivery)

    def excerpt(self, changes_df: DataFrame, scratch: Scratch) -> SnapshotSubset | None:
        """Stage the snapshot rows the changes may match, so merges share one scan. Return None without a snapshot."""
        if (snapshot := _find_latest_snapshot(self._batches())) is None:
            return None
        keys_df = conform_to_schema(
            changes_df.select(self.spec.key), self.spec.select(self.spec.key).ddl
        ).distinct()
        # Materialize before bucketing, so that no task has to sort both a snapshot bucket and its matching rows.
        candidates_df = scratch.keep(self._state().within_reach(keys_df))
        path = f"{scratch.path}/{uuid4().hex}"
        write_buckets(candidates_df, path, snapshot.buckets)
        return SnapshotSubset(snapshot, path)

    def delete(self, condition: Column | str, at: datetime | None = None) -> int:
        """Delete the rows that match the condition. They remain readable in earlier versions."""
        return self._table.write(
            self._stamped(
                rebalance_partitions(self._state().rows().where(condition)), -1, at
            ),
            DELETE,
        )

    def restore(
        self, condition: Column | str, before: int, at: datetime | None = None
    ) -> int:
        """Restore currently deleted rows that existed and matched the condition just before version `before`."""
        later_batches = self._batches_from(before)
        event = struct("row_version", SIGN, struct("*").alias("row"))
        row_history = self._signed(later_batches).groupBy(identity(self.spec.key))
        row_history = row_history.agg(
            F.min(event).alias("first"), F.max("row_version").alias("last")
        )
        delete_versions = [
            batch.number for batch in later_batches if batch.kind == DELETE
        ]
        deleted_df = row_history.where(
            (col(f"first.{SIGN}") < 0) & col("last").isin(delete_versions)
        ).select("first.row.*")
        return self._table.write(
            self._stamped(deleted_df.where(condition), 1, at), APPEND
        )

    def undo(self, version: int, at: datetime | None = None) -> int:
        """Revert a version by writing a new one, skipping rows that have been modified since.

        Updated and deleted rows are restored to their previous values, and inserted rows are removed. This is
        idempotent: repeating an undo returns the version it originally created.
        """
        if (existing_version := self._labelled(UNDO, str(version))) is not None:
            return existing_version
        batches = self._batches_from(version)
        if not batches or batches[0].number != version:
            raise ValueError(f"table {self.spec.name} has no version {version}")
        row_id = identity(self.spec.key).alias("_row")
        modified_ids_df = self._signed(batches[1:]).select(row_id)
        revertible_df = (
            self._signed(batches[:1])
            .select("*", row_id)
            .join(modified_ids_df, "_row", "left_anti")
        )
        return self._table.write(
            self._stamped(revertible_df.drop("_row"), -col(SIGN), at),
            UNDO,
            label=str(version),
        )

    def compact(self) -> None:
        """Write a snapshot so that the current rows can be read without a join. No-op if already compacted."""
        if self.versions_since_compaction():
            snapshot_table = _full_copies(self.warehouse, self.spec.name)
            self._write_full_copy(
                snapshot_table, self._state().rows(), COMPACT, self.version
            )

    def versions_since_compaction(self) -> int:
        """Return the number of versions a read must apply on top of the latest snapshot."""
        return len(get_batches_from_last(self._batches(), REPLACE, COMPACT)[1:])

    def clone(self, name: str) -> Self:
        """Create a zero-copy clone with the same rows and history. Later writes to either table are independent.

        An existing clone with this name is replaced. Raises ValueError if the name belongs to any other table.
        """
        clone = type(self)(self.warehouse, self.spec.named(name))
        if any(first_batch.kind != CLONE for first_batch in clone._table.batches()[:1]):
            raise ValueError(f"table {name} exists and is not a clone")
        origin_df = create_literal_df(
            self.warehouse.spark, _CLONE_ORIGIN_SPEC, [(self.spec.name, self.version)]
        )
        clone._table.write(origin_df, CLONE, max(self.version, clone.version) + 1)
        return clone

    def read(
        self, version: int | None = None, lineage: Sequence[str] = ()
    ) -> DataFrame:
        """Read a version, defaulting to the current one. `lineage` may add `row_version` and `changed_at`."""
        return self._state(version).rows().select(*self.spec.columns, *lineage)

    def read_at(self, timestamp: datetime, lineage: Sequence[str] = ()) -> DataFrame:
        """The rows as they stood at a moment, that instant included, also if the table has been started afresh since.

        A merge may hold changes from both sides of the moment, so those up to it are merged again, into the last
        full copy that holds nothing later.
        """
        batches = self._batches()
        label = _format_sortable_timestamp(timestamp)
        end_version = min(
            (
                batch.number
                for batch in batches
                if batch.kind == REPLACE and batch.label > label
            ),
            default=None,
        )
        active_batches = get_batches_from_last(
            [
                batch
                for batch in batches
                if end_version is None or batch.number < end_version
            ],
            REPLACE,
        )
        is_visible = col("_visible_at") <= timestamp_literal(timestamp)
        if any(batch.kind == COMPACT for batch in active_batches):
            (cutoff_version,) = (
                self._scan(active_batches, *_CHANGE_OPERATIONS)
                .where(~is_visible)
                .agg(F.min("row_version"))
                .first()
            )
            active_batches = [
                batch
                for batch in active_batches
                if batch.kind != COMPACT
                or cutoff_version is None
                or batch.number < cutoff_version
            ]

        state = self._assemble(
            [batch for batch in active_batches if batch.kind != MERGE]
        )
        state = replace(
            state,
            signed=state.signed.where(is_visible),
            removed=state.removed.where(is_visible),
        )
        incoming_df = (
            self._scan(get_batches_from_last(active_batches, COMPACT), MERGE)
            .where(f"{SIGN} = 0")
            .where(is_visible)
        )
        merged_state = replace(
            state,
            signed=state.signed.union(materialize(state.merge_effects(incoming_df))),
        )
        return merged_state.rows().select(*self.spec.columns, *lineage)

    def changes(self, since: int, through: int | None = None) -> DataFrame:
        """Return the changelog after version `since`, with SIGN -1 for removed rows and 1 for added rows.

        Only the stored changes are scanned, unless the table was replaced within the version range.
        """
        later_batches = [
            batch for batch in self._batches(through) if batch.number > since
        ]
        if not any(batch.kind == REPLACE for batch in later_batches):
            return self._signed(later_batches).select(*self.spec.columns, SIGN)
        before_df = (
            self._assemble(self._batches(since)).rows().select(*self.spec.columns)
        )
        return before_df.withColumn(SIGN, lit(-1)).union(
            self.read(through).withColumn(SIGN, lit(1))
        )

    def audit_trail(self) -> DataFrame:
        """Return the SCD Type 2 history of initial and merged rows, valid from `valid_from` to `valid_to` (exclusive).

        Only merged rows are sorted. Initial rows, which are far more numerous, expire at the earliest change to
        their key. Inserts, deletes and undos are excluded; use `changes` for those.
        """
        key = self.spec.key
        batches = get_batches_from_last(self._batches(), REPLACE)
        changes_df = self._scan(batches, MERGE).where(f"{SIGN} = 0")
        if sum(batch.kind == MERGE for batch in batches) > 1:
            # Deduplicate so that a load split across merges, or delivered twice, yields one row version.
            changes_df = materialize(
                get_latest_records(
                    changes_df, [key, "changed_at"], CHANGE_ORDER_COLUMNS
                )
            )
        merged_df = changes_df.select(
            *self.spec.columns, col("changed_at").alias("valid_from")
        )
        earliest_changes_df = merged_df.groupBy(key).agg(
            F.min("valid_from").alias("valid_to")
        )
        initial_df = self._scan(batches, REPLACE).select(*self.spec.columns)
        return (
            with_next_value(merged_df, key, "valid_from", "valid_to")
            .unionByName(
                salted_join(initial_df, earliest_changes_df, key, "left"),
                allowMissingColumns=True,
            )
            .withColumn("is_current", col("valid_to").isNull())
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        origin_exprs = (
            f"{self.version + 1} as _origin",
            "monotonically_increasing_id() as _ordinal",
        )
        return conform_to_schema(df, self.spec.ddl).selectExpr("*", *origin_exprs)

    def _stamped(
        self, df: DataFrame, sign: Column | int, at: datetime | None
    ) -> DataFrame:
        """Add the next version's metadata columns and conform the rows to the storage schema."""
        metadata = {
            SIGN: sign,
            "row_version": self.version + 1,
            "_visible_at": timestamp_literal(at or datetime.now(UTC)),
        }
        return conform_to_schema(
            df.withColumns({column: lit(value) for column, value in metadata.items()}),
            self._ddl,
        )

    def _write_full_copy(
        self, table: Table, df: DataFrame, kind: str, version: int, label: str = ""
    ) -> int:
        with Scratch(self.warehouse.spark) as scratch:
            return table.write(
                with_bucket_key(df, self.spec.key, scratch),
                kind,
                version,
                label,
                bucketed=True,
            )

    def _labelled(self, kind: str, label: str) -> int | None:
        """The version of this kind and label since the table was last started afresh, if there is one."""
        active_batches = (
            get_batches_from_last(self._batches(), REPLACE) if label else []
        )
        return next(
            (
                batch.number
                for batch in active_batches
                if (batch.kind, batch.label) == (kind, label)
            ),
            None,
        )

    def _batches(self, through: int | None = None) -> list[Batch]:
        batches = _list_lineage_batches(self.warehouse, self.spec.name, self.version)
        return [
            batch for batch in batches if through is None or batch.number <= through
        ]

    def _batches_from(self, version: int) -> list[Batch]:
        self._expect(version - 1)
        later_batches = [
            batch
            for batch in self._batches()
            if batch.number >= version and batch.kind != COMPACT
        ]
        if any(batch.kind == REPLACE for batch in later_batches):
            raise ValueError(
                f"table {self.spec.name} was started afresh at or after version {version}"
            )
        return later_batches

    def _expect(self, version: int | None) -> None:
        if version is not None and not 0 <= version <= self.version:
            raise ValueError(f"table {self.spec.name} has no version {version}")

    def _scan(self, batches: Sequence[Batch], *kinds: str) -> DataFrame:
        return self._table.scan([batch for batch in batches if batch.kind in kinds])

    def _signed(self, batches: Sequence[Batch]) -> DataFrame:
        return self._scan(batches, *_CHANGE_OPERATIONS).where(f"{SIGN} != 0")

    def _state(
        self, version: int | None = None, excerpt: SnapshotSubset | None = None
    ) -> TableState:
        self._expect(version)
        return self._assemble(self._batches(version), excerpt)

    def _assemble(
        self, batches: Sequence[Batch], excerpt: SnapshotSubset | None = None
    ) -> TableState:
        spark = self.warehouse.spark
        ddl = f"{BUCKET_KEY} bigint, {self._ddl}"
        recent_batches = get_batches_from_last(batches, REPLACE, COMPACT)
        snapshot = _find_latest_snapshot(batches)
        if excerpt and excerpt.full_copy == snapshot:
            snapshot = snapshot._replace(path=excerpt.path)
        snapshot_df = (
            read_buckets(spark, snapshot.path, ddl, snapshot.buckets)
            if snapshot
            else create_empty_df(spark, ddl)
        )
        removed_df = self._scan(
            get_batches_from_last(batches, REPLACE), DELETE, UNDO
        ).where(f"{SIGN} < 0")
        return TableState(
            self.spec.key, snapshot_df, self._signed(recent_batches), removed_df
        )


def _full_copies(warehouse: Warehouse, name: str) -> Table:
    """Return the table of compacted snapshots, each numbered with the version it captures."""
    return warehouse.table(f"{name}/_full_copies")


def _find_latest_snapshot(batches: Sequence[Batch]) -> Batch | None:
    """Return the snapshot batch that a read starts from, or None if it is missing or empty (has no buckets)."""
    return next(
        (
            batch
            for batch in get_batches_from_last(batches, REPLACE, COMPACT)
            if batch.buckets
        ),
        None,
    )


def _list_lineage_batches(warehouse: Warehouse, name: str, version: int) -> list[Batch]:
    """List batches up to a version, each followed by any compaction. A clone's source batches come first."""
    table = warehouse.table(name, _CLONE_ORIGIN_SPEC.ddl)
    all_batches = sorted(
        [*table.batches(), *_full_copies(warehouse, name).batches()],
        key=lambda batch: batch.number,
    )
    own_batches = get_batches_from_last(
        [batch for batch in all_batches if batch.number <= version], CLONE
    )
    if not own_batches or own_batches[0].kind != CLONE:
        return own_batches
    origin = table.scan(own_batches[:1]).first()
    return [
        *_list_lineage_batches(warehouse, origin.table_name, origin.version),
        *own_batches[1:],
    ]


def _format_sortable_timestamp(timestamp: datetime | None) -> str:
    """Format a timestamp (default: now) in UTC as a digit string that sorts chronologically."""
    timestamp = timestamp or datetime.now(UTC)
    utc = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return f"{utc.year:04d}{utc:%m%d%H%M%S%f}"
