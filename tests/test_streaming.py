"""Tests for the streaming tasks under restarts, failures and duplicate deliveries. The order files are synthetic."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    to_multiset,
    write_landing_file,
    fail_once,
    list_parquet_files,
    create_dataframe,
    make_sale,
)
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.summary import RevenueSummary
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import SALES, SALES_STAGING
from tillhouse.sources.tables import Table
from tillhouse.streaming import change_log, merge_task, order_ingest, screening
from tillhouse.streaming.inbox import Inbox


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


def deliver(inbox, changes):
    """Write {staging_id: sale row} changes to the inbox. A higher staging_id gets a later load timestamp."""
    rows = [
        (staging_id, datetime(2026, 8, 1) + timedelta(staging_id), *row)
        for staging_id, row in changes.items()
    ]
    inbox.deliver(create_dataframe(inbox.spark, SALES_STAGING, rows))


def crash_after_writing(monkeypatch, table_name, task):
    fail_once(
        monkeypatch,
        Table,
        "write",
        when=lambda table, *_: table.path.endswith(f"/{table_name}"),
        after=True,
    )
    with pytest.raises(StreamingQueryException, match="Outage"):
        task()


@pytest.mark.parametrize("crash_at", ["sales_rejects", "sales", "summary"])
def test_merge_task_recovers_from_crash_and_handles_late_data(
    spark, warehouse, inbox, monkeypatch, crash_at
):
    sales = VersionedTable(warehouse, SALES)
    sales.replace(
        create_dataframe(
            spark, SALES, [make_sale(1, "1"), make_sale(1, "2"), make_sale(None, "4")]
        )
    )
    summary = RevenueSummary(warehouse.table("summary"), ["branch_id"])
    summary.follow(sales)

    def run_merge_task():
        merge_task.run(inbox, sales, [summary], compact_every=2)

    deliver(
        inbox,
        {
            5: make_sale(1, "10", branch_id=2),
            6: make_sale(None, "99"),
            7: make_sale(2, None),
        },
    )
    crash_after_writing(monkeypatch, crash_at, run_merge_task)
    deliver(inbox, {3: make_sale(1, "500"), 4: make_sale(3, "30")})
    run_merge_task()

    assert to_multiset(sales.read()) == to_multiset(
        [
            *[make_sale(1, "10", branch_id=2)] * 2,
            make_sale(None, "4"),
            make_sale(2, None),
            make_sale(3, "30"),
        ]
    )
    assert to_multiset(summary.read()) == to_multiset([(1, 3, 34), (2, 2, 20)])
    assert to_multiset(
        warehouse.read("sales_rejects").select("staging_id")
    ) == to_multiset([(6,)])
    assert sales.versions_since_compaction() < 2
    assert sales.versions() == {0: "replace", 1: "merge", 2: "merge"}


def test_merge_task_writes_nothing_without_pending_changes(spark, warehouse, inbox):
    sales = VersionedTable(warehouse, SALES)
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    merge_task.run(inbox, sales)
    deliver(inbox, {1: make_sale(2, "2")})
    merge_task.run(inbox, sales)
    files_before = list_parquet_files(warehouse.path)
    merge_task.run(inbox, sales)
    deliver(inbox, {})
    merge_task.run(inbox, sales)

    assert sales.version == 1
    assert list_parquet_files(warehouse.path) == files_before


def test_merge_task_replays_entire_inbox_after_table_is_replaced(
    spark, warehouse, inbox
):
    sales = VersionedTable(warehouse, SALES)
    for _ in range(2):
        deliver(inbox, {1: make_sale(2, "2"), 2: make_sale(None, "3")})
    for amount in ("1", "7"):
        sales.replace(create_dataframe(spark, SALES, [make_sale(1, amount)]))
        merge_task.run(inbox, sales)
        assert to_multiset(sales.read()) == to_multiset(
            [make_sale(1, amount), make_sale(2, "2")]
        )
        assert to_multiset(
            warehouse.read("sales_rejects").select("staging_id")
        ) == to_multiset([(2,)])


def test_each_change_is_logged_exactly_once(warehouse, inbox, monkeypatch):
    first_batch = {1: make_sale(1, "1"), 2: make_sale(1, "1"), 4: make_sale(None, None)}
    deliver(inbox, first_batch)
    crash_after_writing(
        monkeypatch, "change_log", lambda: change_log.run(inbox, warehouse)
    )
    change_log.run(inbox, warehouse)
    for changes in (first_batch, {3: make_sale(2, "2")}, {3: make_sale(2, "2")}):
        deliver(inbox, changes)
    change_log.run(inbox, warehouse)
    change_log.run(inbox, warehouse)

    log_df = change_log.table(warehouse).read().select("staging_id", "batch_no")
    assert to_multiset(log_df) == to_multiset([(1, 0), (2, 0), (4, 0), (3, 1)])


def test_backlog_is_processed_in_bounded_micro_batches(spark, warehouse, inbox):
    for staging_id in (1, 2, 3):
        deliver(inbox, {staging_id: make_sale(staging_id, "1")})
    change_log.run(Inbox(spark, inbox.path, batch_bytes=1), warehouse)

    logged_changes = change_log.table(warehouse).read().collect()
    assert sorted(change.staging_id for change in logged_changes) == [1, 2, 3]
    assert len({change.batch_no for change in logged_changes}) == 3


def test_screening_routes_each_sale_to_exactly_one_table(
    spark, warehouse, inbox, monkeypatch
):
    dimensions = {
        spec: spark.sql("values (1L), (1L), (null)").toDF(spec.key)
        for spec in SALES.parents
    }
    deliver(
        inbox,
        {
            1: make_sale(1, "1"),
            2: make_sale(None, "1"),
            3: make_sale(3, "1", customer_id=None, branch_id=9),
        },
    )
    crash_after_writing(
        monkeypatch,
        "accepted_sales",
        lambda: screening.run(inbox, dimensions, warehouse),
    )
    deliver(
        inbox, {4: make_sale(1, "1"), 1: make_sale(1, "1"), 2: make_sale(None, "1")}
    )
    deliver(inbox, {4: make_sale(1, "1")})
    screening.run(inbox, dimensions, warehouse)

    assert to_multiset(
        screening.accepted(warehouse).read().select("staging_id")
    ) == to_multiset([(1,), (4,)])
    assert to_multiset(
        screening.quarantine(warehouse)
        .read()
        .select("staging_id", *screening.VALIDATION_FLAGS)
    ) == to_multiset([(2, True, False, False, False), (3, False, True, False, True)])


@pytest.mark.parametrize(
    "crash_at", ["landed_orders", "landed_orders_ledger", "order_totals"]
)
def test_order_totals_count_each_file_once(
    spark, warehouse, tmp_path, monkeypatch, crash_at
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    order_prefix = "1,1,1,1,2026-07-01 23:59:59,Delivered,"
    first_file = write_landing_file(
        landing,
        "monday",
        "food_orders",
        "a.csv",
        f"header\n{order_prefix}10\n{order_prefix}ten",
    )
    os.utime(first_file, (0, first_file.stat().st_mtime - 60))
    crash_after_writing(
        monkeypatch, crash_at, lambda: order_ingest.run(landing, warehouse)
    )
    write_landing_file(
        landing, "tuesday", "food_orders", "a.csv", f"header\n{order_prefix}1000"
    )
    os.utime(
        write_landing_file(
            landing,
            "tuesday",
            "food_orders",
            "long ago.csv",
            f"header\n{order_prefix}5\n2,,,,,,",
        ),
        (0, 1000),
    )
    order_ingest.run(landing, warehouse)

    expected = [(date(2026, 7, 1), "Delivered", 2, 15), (None, None, 1, None)]
    assert to_multiset(order_ingest.read_order_totals(warehouse)) == to_multiset(
        expected
    )
    assert order_ingest.orders(warehouse).rejects.read().count() == 1


def test_file_arriving_mid_run_is_deferred_to_next_run(
    spark, warehouse, tmp_path, monkeypatch
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    write_landing_file(landing, "monday", "food_orders", "a.csv", "header\n1,,,,,,10")
    list_files = landing.inventory

    def add_file_then_list(feed):
        write_landing_file(
            landing, "monday", "food_orders", "b.csv", "header\n2,,,,,,5"
        )
        monkeypatch.undo()
        return list_files(feed)

    monkeypatch.setattr(landing, "inventory", add_file_then_list)
    for expected in ((None, None, 1, 10), (None, None, 2, 15)):
        order_ingest.run(landing, warehouse)
        assert to_multiset(order_ingest.read_order_totals(warehouse)) == to_multiset(
            [expected]
        )
