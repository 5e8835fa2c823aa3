"""Recovery drills that verify, on the live table, that a deleted sale can be restored and that a clone is isolated."""

from tillhouse.operators.history import VersionedTable
from tillhouse.sources.schemas import SALES
from tillhouse.sources.tables import create_literal_df

# The sale that the recovery drill deletes and restores, and the test sale inserted into the clone.
DRILL_SALE_ID = 10
TEST_SALE = (99, 1, 101, 1, 1, "2026-07-15", 60000)


class RecoveryDrillError(RuntimeError):
    """Raised when a table doesn't contain the expected rows after a drill step."""


def run_restore_drill(sales: VersionedTable, sale_id: int = DRILL_SALE_ID) -> None:
    """Delete a sale and restore it from the version before the delete, verifying both steps."""
    condition = f"sale_id = {sale_id}"
    initial_count = _count_matching_rows(sales, condition)
    delete_version = sales.delete(condition)
    assert_row_count(sales, condition, 0)
    sales.restore(condition, before=delete_version)
    assert_row_count(sales, condition, initial_count)


def clone_for_testing(sales: VersionedTable) -> VersionedTable:
    """Clone the sales table as `sales_test`, insert the test sale and verify that only the clone receives it."""
    condition = f"sale_id = {TEST_SALE[0]}"
    initial_count = _count_matching_rows(sales, condition)
    clone = sales.clone("sales_test")
    clone.insert(create_literal_df(sales.warehouse.spark, SALES, [TEST_SALE]))
    assert_row_count(clone, condition, initial_count + 1)
    assert_row_count(sales, condition, initial_count)
    return clone


def assert_row_count(table: VersionedTable, condition: str, expected: int) -> None:
    """Raise `RecoveryDrillError` unless exactly `expected` of the table's current rows match the condition."""
    if (actual := _count_matching_rows(table, condition)) != expected:
        raise RecoveryDrillError(
            f"{table.spec.name} has {actual} rows with {condition}, expected {expected}"
        )


def _count_matching_rows(table: VersionedTable, condition: str) -> int:
    return table.read().where(condition).count()
