"""Load a feed's CSV files into a typed table, quarantining invalid records and tracking files in a ledger."""

from enum import Enum
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, lit

from tillhouse.functions.values import text_literal, too_long
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.skew import salted_join
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.records import REASON_TOO_LONG, FileValidationResult
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import (
    APPEND,
    REPLACE,
    Warehouse,
    conform_to_schema,
    rebalance_partitions,
)

REJECTS_SCHEMA = "file_id bigint, line_no bigint, feed string, reason string, column_name string, line_text string"
LEDGER_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp_ntz, status string, rows_parsed bigint, errors_seen bigint"


class OnError(Enum):
    """How to handle an invalid record: skip the record or reject the entire file."""

    SKIP_RECORD = "skip_record"
    REFUSE_FILE = "refuse_file"


class FileLoadResult(NamedTuple):
    """The result of loading a single file: 'loaded', 'refused' (with its first `error`) or 'skipped'."""

    file_id: int
    status: str
    rows_added: int = 0
    error: str | None = None


class FileLoader:
    """Loads valid records into `<name>`, invalid ones into `<name>_rejects` and file statuses into `<name>_ledger`.

    Files are deduplicated by name, so re-uploads are ignored. With `repeats`, every upload is loaded.

    Each load uses the same batch number in all three tables and commits the ledger last. An interrupted load is
    therefore retried under the same number, superseding its partial output, so no file is lost or duplicated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        feed: str,
        spec: TableSpec,
        on_error: OnError = OnError.SKIP_RECORD,
        repeats: bool = False,
    ):
        self.spark = warehouse.spark
        self.feed = feed
        self.spec = spec
        self.on_error = on_error
        self.repeats = repeats
        self.table = warehouse.table(
            name, f"{spec.ddl}, file_id bigint, line_no bigint"
        )
        self.rejects = warehouse.table(f"{name}_rejects", REJECTS_SCHEMA)
        self.ledger = warehouse.table(f"{name}_ledger", LEDGER_SCHEMA)

    def load(
        self, landing_zone: LandingZone, force: bool = False, replace: bool = False
    ) -> None:
        """Load new files incrementally, or reload every file if `force` is set.

        With `replace`, overwrite the target, rejects and ledger tables.
        """
        files_df = landing_zone.inventory(self.feed)
        if not force:
            files_df = self._counting(files_df) if replace else self.unloaded(files_df)
        with Scratch(self.spark) as scratch:
            files_df = scratch.keep(files_df)
            if replace or not files_df.isEmpty():
                self.store(landing_zone.check(files_df, self.spec, scratch), replace)

    def load_file(
        self, landing_zone: LandingZone, file_name: str, force: bool = False
    ) -> FileLoadResult:
        """Load the feed's first file named `file_name` without reading any other file.

        An already loaded file is skipped unless `force` is set. A previously rejected file is retried.
        """
        file_df = (
            landing_zone.inventory(self.feed)
            .where(col("file_name") == file_name)
            .where("not is_repeat")
        )
        if (file_row := file_df.drop("arrived_at").first()) is None:
            raise FileNotFoundError(f"feed {self.feed} has no file named {file_name}")
        matches_file_id = col("file_id") == file_row.file_id
        if not (
            force
            or self.ledger.read()
            .where(matches_file_id)
            .where("status = 'loaded'")
            .isEmpty()
        ):
            return FileLoadResult(file_row.file_id, "skipped")

        previous_batch_id = self.ledger.last_batch()
        with Scratch(self.spark) as scratch:
            self.store(landing_zone.check(scratch.keep(file_df), self.spec, scratch))
        status, parsed_count, error_count = (
            self.ledger.read(after=previous_batch_id)
            .select("status", "rows_parsed", "errors_seen")
            .first()
        )
        if status == "loaded":
            return FileLoadResult(file_row.file_id, status, parsed_count - error_count)
        first_error = (
            self.rejects.read(after=previous_batch_id).orderBy("line_no").first()
        )
        column_suffix = (
            f" in {first_error.column_name}" if first_error.column_name else ""
        )
        return FileLoadResult(
            file_row.file_id,
            status,
            error=f"line {first_error.line_no}: {first_error.reason}{column_suffix}",
        )

    def unloaded(self, files_df: DataFrame) -> DataFrame:
        """Return the inventory files that an incremental load would process."""
        return self._counting(files_df).join(
            self.ledger.read(), "file_id" if self.repeats else "file_name", "left_anti"
        )

    def store(self, validation: FileValidationResult, replace: bool = False) -> None:
        """Write the valid records, rejects and ledger entries as a single batch."""
        valid_df = validation.good
        if self.on_error is OnError.REFUSE_FILE:
            invalid_files_df = validation.counts.where("errors_seen > 0").select(
                "file_id"
            )
            valid_df = salted_join(valid_df, invalid_files_df, "file_id", "left_anti")
        valid_df = valid_df.select(*self.spec.columns, "file_id", "line_no")
        rejects_df = validation.bad.selectExpr(
            "file_id",
            "line_no",
            f"{text_literal(self.feed)} as feed",
            "reason",
            "column_name",
            "line_text",
        )
        kind = REPLACE if replace else APPEND
        batch_id = self.ledger.last_batch() + 1
        writes = [
            partial(self.table.write, valid_df, kind, batch_id),
            partial(
                self.rejects.write, rebalance_partitions(rejects_df), kind, batch_id
            ),
        ]
        run_concurrently(self.spark, writes)
        self.ledger.write(self._outcomes(validation), kind, batch_id)

    def rows(self) -> DataFrame:
        """Return the rows of all committed loads, without the `file_id` and `line_no` metadata columns."""
        return self.table.read(through=self.ledger.last_batch()).drop(
            "file_id", "line_no"
        )

    def _counting(self, files_df: DataFrame) -> DataFrame:
        return files_df if self.repeats else files_df.where("not is_repeat")

    def _outcomes(self, validation: FileValidationResult) -> DataFrame:
        is_rejected_expr = (
            "errors_seen > 0" if self.on_error is OnError.REFUSE_FILE else "false"
        )
        return validation.files.join(validation.counts, "file_id", "left").selectExpr(
            "file_id",
            "file_name",
            "arrived_at",
            f"if({is_rejected_expr}, 'refused', 'loaded') as status",
            "coalesce(rows_parsed, 0) as rows_parsed",
            "coalesce(errors_seen, 0) as errors_seen",
        )


def refused_files(*loaders: FileLoader) -> DataFrame:
    """Return each file rejected by any of the loaders, with its first invalid record."""
    ledger_df = reduce(
        DataFrame.unionByName, (loader.ledger.read() for loader in loaders)
    )
    rejects_df = reduce(
        DataFrame.unionByName, (loader.rejects.read() for loader in loaders)
    )
    rejected_files_df = ledger_df.where("status = 'refused'").select(
        "file_id", "file_name", "errors_seen"
    )
    return rejected_files_df.join(
        first_per_key(rejects_df, ["file_id"], [asc("line_no")]), "file_id"
    ).distinct()


def validate_and_replace_table(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Overwrite the table defined by `spec` with the valid rows of `df` and return the stored rows.

    Strings are never truncated: a row with a value exceeding its declared width goes to `<name>_rejects` instead.
    """
    length_checks = " ".join(
        f"when {too_long(f'`{field.name}`', field)} then {text_literal(field.name)}"
        for field in spec.fields
    )
    validated_df = conform_to_schema(df.select(*spec.columns), spec.ddl).selectExpr(
        "*", f"case {length_checks} end as column_name"
    )
    rejects_df = validated_df.where("column_name is not null").withColumn(
        "reason", lit(REASON_TOO_LONG)
    )
    warehouse.replace(f"{spec.name}_rejects", rejects_df)
    return warehouse.replace(
        spec.name, validated_df.where("column_name is null").drop("column_name")
    )
