"""Tests for the sales validation and recovery jobs: backfill, rehearsal and key constraint enforcement."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tests.helpers import (
    Outage,
    to_multiset,
    fail_once,
    list_parquet_files,
    create_dataframe,
    make_sale,
)
from tillhouse.jobs import backfill, enforcement, rehearsal
from tillhouse.jobs.recovery import RecoveryDrillError
from tillhouse.operators.cursor import ChangeCursor
from tillhouse.operators.history import VersionedTable
from tillhouse.sources.schemas import (
    BRANCHES,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_STAGING,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Table


@pytest.fixture
def sales(spark, warehouse):
    table = VersionedTable(warehouse, SALES)
    table.replace(
        create_dataframe(spark, SALES, [make_sale(1, "1"), make_sale(1, "2")])
    )
    return table


def make_staging_df(spark, *changes):
    """Build a staging DataFrame from (day of August 2026, sale row) pairs."""
    rows = [
        (staging_id, datetime(2026, 8, day), *row)
        for staging_id, (day, row) in enumerate(changes)
    ]
    return create_dataframe(spark, SALES_STAGING, rows)


def make_dimension_df(spark, spec, *rows):
    return create_dataframe(
        spark, spec, [(*row, *[None] * (len(spec.fields) - len(row))) for row in rows]
    )


def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, sales, warehouse, monkeypatch
):
    changes = (1, make_sale(1, "5")), (1, make_sale(None, "6")), (3, make_sale(2, "7"))
    fail_once(
        monkeypatch,
        Table,
        "write",
        when=lambda table, *_: table.path.endswith("_log") and sales.version == 2,
    )
    with pytest.raises(Outage):
        backfill.run(sales, make_staging_df(spark, *changes))
    expected = [
        (date(2026, 8, 1), "merged", 1, 2, 1, 0, 2, 2),
        (date(2026, 8, 2), "skipped", 1, 0, 0, 0, 0, 2),
        (date(2026, 8, 3), "merged", 2, 1, 0, 1, 0, 3),
    ]
    assert to_multiset(warehouse.read("merge_run_log")) == to_multiset(expected[:1])
    assert to_multiset(
        backfill.run(sales, make_staging_df(spark, *changes))
    ) == to_multiset(expected)

    files_before = list_parquet_files(warehouse.path)
    assert to_multiset(
        backfill.run(sales, make_staging_df(spark, *changes))
    ) == to_multiset(expected)
    assert list_parquet_files(warehouse.path) == files_before and sales.version == 2
    updated_log_df = backfill.run(
        sales, make_staging_df(spark, *changes, (3, make_sale(3, "8")))
    )
    assert to_multiset(updated_log_df) == to_multiset(
        [*expected, (date(2026, 8, 3), "merged", 3, 1, 0, 1, 0, 4)]
    )


@pytest.mark.parametrize("size", ["small", "large"])
def test_daily_merges_preserve_null_and_duplicate_ids_in_every_version(
    request, spark, sales, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    unchanged_rows = [
        make_sale(None, "1"),
        make_sale(None, "1"),
        make_sale(3, "3"),
        make_sale(3, "3"),
        make_sale(4, None),
    ]
    base_version = sales.replace(
        create_dataframe(
            spark,
            SALES,
            [*unchanged_rows, *[make_sale(1, "1")] * 30, make_sale(2, "2")],
        )
    )
    changes = (
        (1, make_sale(1, None)),
        (1, make_sale(5, "5")),
        (2, make_sale(None, "6")),
        (4, make_sale(2, "7")),
        (4, make_sale(5, "8")),
    )
    backfill.merge_by_day(
        sales,
        make_staging_df(spark, *changes, *changes).withColumn(
            "sale_id", expr("int(sale_id)")
        ),
    )

    common_rows = [*unchanged_rows, *[make_sale(1, None)] * 30]
    assert sales.version == base_version + 3
    assert (
        to_multiset(sales.read(base_version + 1))
        == to_multiset(sales.read(base_version + 2))
        == to_multiset([*common_rows, make_sale(2, "2"), make_sale(5, "5")])
    )
    assert to_multiset(sales.read()) == to_multiset(
        [*common_rows, make_sale(2, "7"), make_sale(5, "8")]
    )


@pytest.mark.parametrize("rows", [[], [make_sale(9, "9")]])
def test_daily_merges_insert_unmatched_keys_and_skip_materialization_on_rerun(
    spark, sales, monkeypatch, rows
):
    base_version = sales.replace(create_dataframe(spark, SALES, rows))
    feed_df = make_staging_df(spark, (1, make_sale(1, "1")), (2, make_sale(1, "2")))
    backfill.merge_by_day(sales, feed_df)
    fail_once(monkeypatch, Scratch, "keep")
    for noop_feed_df in (feed_df, make_staging_df(spark)):
        backfill.merge_by_day(sales, noop_feed_df)

    assert sales.version == base_version + 2 and to_multiset(
        sales.read()
    ) == to_multiset([*rows, make_sale(1, "2")])


def test_unapproved_rehearsal_does_not_publish_or_advance_cursor(
    spark, sales, warehouse
):
    staging_cursor = ChangeCursor(
        warehouse.table("staging", SALES_STAGING.ddl), warehouse.table("position")
    )
    staging_cursor.source.append(
        make_staging_df(
            spark, (1, make_sale(2, "10", customer_id=9)), (1, make_sale(None, "6"))
        )
    )
    dimensions = {
        spec: make_dimension_df(spark, spec, (1,)) for spec in (CUSTOMERS, PRODUCTS)
    }
    with pytest.raises(RecoveryDrillError, match="not approved"):
        rehearsal.run(
            sales,
            staging_cursor,
            dimensions,
            lambda clone, source: clone.orphan_customers <= source.orphan_customers,
        )
    assert sales.version == 0

    assert to_multiset(rehearsal.run(sales, staging_cursor, dimensions)) == to_multiset(
        [
            ("clone", 2, 4, 60013, 1, 1, 1),
            ("source", 2, 2, 3, 1, 0, 0),
            ("published", 0, 3, 13, 1, 1, 0),
        ]
    )


@pytest.mark.parametrize(
    ("references", "customers", "products", "expected"),
    [
        ([], [], [], (0, None, 0, 0, 0)),
        ([], [1], [None], (0, None, 0, 0, 0)),
        ([(1, 1)], [], [1], (1, None, 0, 1, 0)),
        (
            [(1, 2), (2, 1), (2, 1), (None, 2), (None, None)],
            [1, 1, None],
            [2, 2, None],
            (5, None, 1, 4, 3),
        ),
    ],
)
def test_health_metrics_check_customer_and_product_ids_independently(
    spark, sales, references, customers, products, expected
):
    rows = [
        make_sale(None, None, customer_id=customer_id, product_id=product_id)
        for customer_id, product_id in references
    ]
    sales.replace(create_dataframe(spark, SALES, rows))
    staging_cursor = ChangeCursor(
        sales.warehouse.table("staging", SALES_STAGING.ddl),
        sales.warehouse.table("position"),
    )
    dimensions = {
        spec: make_dimension_df(spark, spec, *zip(ids))
        for spec, ids in ((CUSTOMERS, customers), (PRODUCTS, products))
    }

    assert to_multiset(
        rehearsal.compute_health_metrics("source", sales, staging_cursor, dimensions)
    ) == to_multiset([("source", 0, *expected)])


def test_enforcement_publishes_valid_rows_and_quarantines_the_rest(
    spark, as_if_large, warehouse
):
    rejects_by_reason = {
        "null_key": [make_sale(None, "1", customer_id=9)] * 2,
        "conflicting_key": [make_sale(2, "1"), make_sale(2, "1"), make_sale(2, None)],
        "duplicate": [make_sale(1, "5")] * 40 + [make_sale(3, "1", customer_id=2)],
        "unknown_customer": [make_sale(3, "1", customer_id=2)],
        "unknown_product": [make_sale(4, "1", product_id=None, branch_id=9)],
    }
    sources = {
        SALES: create_dataframe(
            spark,
            SALES,
            [
                make_sale(1, "5"),
                *(row for rows in rejects_by_reason.values() for row in rows),
            ],
        ),
        CUSTOMERS: make_dimension_df(
            spark, CUSTOMERS, (1, "Ada"), (1, "Ada"), (2, "Bo"), (2, "bo")
        ),
        PRODUCTS: make_dimension_df(spark, PRODUCTS, (1,)),
        BRANCHES: make_dimension_df(spark, BRANCHES, (1,)),
    }
    summary = to_multiset(enforcement.run(SALES, sources, warehouse))
    assert (
        to_multiset(enforcement.run(SALES, sources, warehouse)) == summary
        and ("sales", "duplicate", 41, 201) in summary
    )

    assert to_multiset(enforcement.published(SALES, warehouse).read()) == to_multiset(
        [make_sale(1, "5")]
    )
    assert to_multiset(
        enforcement.published(CUSTOMERS, warehouse).read().select("customer_name")
    ) == to_multiset([("Ada",)])
    quarantined_df = enforcement.get_quarantine_table(SALES, warehouse).read()
    assert to_multiset(quarantined_df) == to_multiset(
        (*row, reason) for reason, rows in rejects_by_reason.items() for row in rows
    )
