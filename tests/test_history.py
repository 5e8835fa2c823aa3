"""Test versioned tables and their summaries against an in-memory reference model that applies the same changes."""

import random
from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from itertools import count
from shutil import copytree

import pytest

from tests.helpers import to_multiset, list_parquet_files, create_dataframe, make_sale
from tillhouse.catalog import register_tables
from tillhouse.operators.fact import Fact
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.summary import RevenueSummary
from tillhouse.operators.versioned_fact import VersionedFact
from tillhouse.plans.incremental import STAGING_ORDER
from tillhouse.sources.schemas import SALES, SALES_STAGING
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Warehouse

START = datetime(2026, 8, 1)


@pytest.fixture
def sales(warehouse):
    return VersionedTable(warehouse, SALES)


def merge(sales, *changes):
    """Merge changes into the table. Each change is a (staging_id, hours after START, sale) tuple."""
    rows = [
        (staging_id, START + timedelta(hours=hours), *row)
        for staging_id, hours, row in changes
    ]
    return sales.merge(
        create_dataframe(sales.warehouse.spark, SALES_STAGING, rows), *STAGING_ORDER
    )


def expected_branch_totals(rows):
    amounts = defaultdict(list)
    for row in rows:
        amounts[row[3]].append(row[-1])
    non_null_amounts = {
        branch: [amount for amount in values if amount is not None]
        for branch, values in amounts.items()
    }
    return to_multiset(
        (branch, len(amounts[branch]), sum(values) if values else None)
        for branch, values in non_null_amounts.items()
    )


@dataclass(frozen=True)
class RowState:
    identity: object
    values: tuple
    age: tuple = (-1, -1)


def simulate_merge(current_rows, deleted_rows, changes):
    for staging_id, hours, values in changes:
        sequence, key = (hours, staging_id), values[0]
        if key is not None and all(row.values[0] != key for row in current_rows):
            if all(row.age < sequence for row in deleted_rows if row.values[0] == key):
                current_rows = [
                    *current_rows,
                    RowState(("merged", key), values, sequence),
                ]
        elif key is not None:
            current_rows = [
                (
                    replace(row, values=values, age=sequence)
                    if row.values[0] == key and row.age <= sequence
                    else row
                )
                for row in current_rows
            ]
    return current_rows


@pytest.mark.parametrize(
    ("steps", "size"),
    [
        ("merge merge delete merge restore insert compact merge", "small"),
        ("delete insert merge delete compact restore restore merge", "small"),
        ("merge merge delete merge replace merge", "large"),
        ("insert merge delete merge restore compact merge", "large"),
    ],
)
def test_versions_and_summaries_match_reference_model(
    request, spark, sales, steps, size
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    rng, id_counter = random.Random(steps), count()

    def make_random_sales(num_rows):
        ids = [None, *[1] * 8, *range(12)]
        amounts = [None, "5", "-5", "7.25"]
        return [
            make_sale(
                rng.choice(ids),
                rng.choice(amounts),
                rng.choice([None, 1, 2, 3]),
                rng.choice([None, -1, 0, 1, 2]),
            )
            for _ in range(num_rows)
        ]

    per_step_summary, deferred_summary = (
        RevenueSummary(sales.warehouse.table(name), ["branch_id"])
        for name in ("each", "end")
    )
    snapshots, current_rows, deleted_rows, delete_version = [], [], [], None
    for step in ["replace", *steps.split()]:
        if step in ("replace", "insert"):
            rows = make_random_sales(40 if step == "replace" else 4)
            getattr(sales, step)(create_dataframe(spark, SALES, rows))
            current_rows = [
                *(current_rows if step == "insert" else []),
                *(RowState(next(id_counter), row) for row in rows),
            ]
        elif step == "merge":
            changes = [
                (next(id_counter), rng.randrange(3), row)
                for row in [*make_random_sales(6), make_sale(50, "1", quantity=-1)]
            ]
            merge(sales, *changes)
            current_rows = simulate_merge(current_rows, deleted_rows, changes)
        elif step == "delete":
            delete_version = sales.delete("quantity <= 0")
            deleted_rows += [row for row in current_rows if row.values[4] in (-1, 0)]
            current_rows = [
                row
                for row in current_rows
                if row.values[4] is None or row.values[4] > 0
            ]
        elif step == "restore":
            sales.restore("quantity < 0", before=delete_version)
            current_row_ids = {row.identity for row in current_rows}
            current_rows = current_rows + [
                row
                for row in snapshots[delete_version - 1]
                if row.values[4] == -1 and row.identity not in current_row_ids
            ]
        else:
            sales.compact()
        snapshots += [] if step == "compact" else [current_rows]
        assert list(sales.versions()) == list(range(len(snapshots)))
        for summary in (
            [per_step_summary]
            if len(snapshots) > 1
            else [per_step_summary, deferred_summary]
        ):
            summary.follow(sales)
        assert to_multiset(per_step_summary.read()) == expected_branch_totals(
            row.values for row in current_rows
        ), step

    deferred_summary.follow(sales)
    assert to_multiset(deferred_summary.read()) == to_multiset(per_step_summary.read())
    reopened_table = VersionedTable(sales.warehouse, SALES)
    for version, snapshot in enumerate(snapshots):
        assert to_multiset(reopened_table.read(version)) == to_multiset(
            row.values for row in snapshot
        ), version


def test_time_travel_by_timestamp(spark, sales):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    sales.replace(
        create_dataframe(spark, SALES, [make_sale(1, "10"), make_sale(1, "11")])
    )
    merge(
        sales,
        (1, 1, make_sale(1, "20")),
        (2, 2, make_sale(1, None)),
        (3, 2, make_sale(2, "5")),
    )
    sales.compact()
    sales.delete("sale_id = 2", at=START + timedelta(hours=3))

    def read_as_of(**elapsed):
        return to_multiset(sales.read_at(START + timedelta(**elapsed)))

    assert read_as_of(hours=1, microseconds=-1) == to_multiset(
        [make_sale(1, "10"), make_sale(1, "11")]
    )
    assert read_as_of(hours=1) == to_multiset([make_sale(1, "20")] * 2)
    assert read_as_of(hours=2) == to_multiset(
        [make_sale(1, None), make_sale(1, None), make_sale(2, "5")]
    )
    assert read_as_of(hours=3) == to_multiset([make_sale(1, None)] * 2)
    assert to_multiset(
        sales.read_at(START.replace(tzinfo=timezone(timedelta(hours=-1))))
    ) == read_as_of(hours=1)


def test_restore_recovers_each_duplicate_once_and_preserves_updates(spark, sales):
    returned_sales = [make_sale(None, "-5", quantity=-1)] * 2 + [
        make_sale(1, "-5", quantity=-1)
    ]
    sales.replace(
        create_dataframe(
            spark, SALES, [*returned_sales, make_sale(1, "5"), make_sale(2, "8")]
        )
    )
    delete_version = sales.delete("quantity < 0")
    merge(sales, (1, 0, make_sale(2, "9")))
    for _ in range(2):
        sales.restore("true", before=delete_version)

    assert to_multiset(sales.read()) == to_multiset(
        [*returned_sales, make_sale(1, "5"), make_sale(2, "9")]
    )


def test_restore_raises_after_table_is_replaced(spark, sales):
    sales_df = create_dataframe(spark, SALES, [make_sale(1, "1")])
    sales.replace(sales_df)
    delete_version = sales.delete("true")
    sales.replace(sales_df)
    with pytest.raises(ValueError, match="started afresh"):
        sales.restore("true", before=delete_version)


def test_clones_are_zero_copy_and_isolated(spark, sales):
    sales.replace(
        create_dataframe(spark, SALES, [make_sale(1, "1"), make_sale(2, "2")])
    )
    clone = sales.clone("trial")
    assert sales.warehouse.read("trial").columns == ["table_name", "version"]

    sales.delete("sale_id = 1")
    merge(clone, (1, 0, make_sale(2, "20")))
    nested_clone = clone.clone("second_trial")
    clone.insert(create_dataframe(spark, SALES, [make_sale(3, "3")]))
    nested_clone.delete("sale_id = 1")

    assert to_multiset(sales.read()) == to_multiset([make_sale(2, "2")])
    assert to_multiset(
        VersionedTable(sales.warehouse, clone.spec).read()
    ) == to_multiset([make_sale(1, "1"), make_sale(2, "20"), make_sale(3, "3")])
    assert to_multiset(nested_clone.read()) == to_multiset([make_sale(2, "20")])
    assert to_multiset(sales.clone("trial").read()) == to_multiset([make_sale(2, "2")])
    assert to_multiset(nested_clone.read()) == to_multiset([make_sale(2, "20")])


def test_clone_cannot_overwrite_non_clone_table(spark, sales, warehouse):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    warehouse.replace("customers", spark.range(1))
    for name in ("customers", "sales"):
        with pytest.raises(ValueError, match="not a clone"):
            sales.clone(name)


def test_clone_in_copied_warehouse_reads_only_copied_files(spark, sales, tmp_path):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    sales.clone("trial")
    backup = Warehouse(spark, str(copytree(sales.warehouse.path, tmp_path / "backup")))

    clone_df = VersionedTable.find(backup, "trial").read()
    assert to_multiset(clone_df) == to_multiset([make_sale(1, "1")])
    assert all("/backup/" in path for path in clone_df.inputFiles())


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_replayed_changes_do_not_reinsert_deleted_rows(spark, sales, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    first_change = (1, 0, make_sale(1, "5"))
    second_change = (2, 1, make_sale(1, "9"))
    sales.replace(create_dataframe(spark, SALES, []))
    merge(sales, first_change)
    merge(sales, second_change)
    assert sales.delete("sale_id = 1") == 3
    sales.compact()
    assert merge(sales, first_change, second_change) == 4
    assert sales.read().isEmpty() and sales.changes(since=3).isEmpty()

    sales.restore("true", before=3)
    assert (
        to_multiset(sales.read())
        == to_multiset(sales.read(2))
        == to_multiset([make_sale(1, "9")])
    )


def test_merge_reinserts_deleted_hot_key_once(spark, as_if_large, sales):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")] * 40))
    sales.insert(create_dataframe(spark, SALES, [make_sale(2, "2")] * 40))
    sales.delete("true")
    merge(sales, (1, 0, make_sale(1, "3")), (2, 0, make_sale(2, "4")))
    assert to_multiset(sales.read()) == to_multiset(
        [make_sale(1, "3"), make_sale(2, "4")]
    )


def test_merge_ignores_excerpt_from_stale_snapshot(spark, sales):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    changes_df = create_dataframe(
        spark, SALES_STAGING, [(1, START, *make_sale(1, "3"))]
    )
    with Scratch(spark) as scratch:
        excerpt = sales.excerpt(changes_df, scratch)
        sales.insert(create_dataframe(spark, SALES, [make_sale(1, "2")]))
        sales.compact()
        sales.merge(changes_df, *STAGING_ORDER, excerpt=excerpt)
    assert to_multiset(sales.read()) == to_multiset([make_sale(1, "3")] * 2)


def test_time_travel_before_replace_returns_previous_rows(spark, sales):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    merge(sales, (1, 1, make_sale(2, "2")))
    sales.compact()
    sales.replace(
        create_dataframe(spark, SALES, [make_sale(3, "3")]),
        at=START + timedelta(hours=5),
    )

    assert to_multiset(sales.read_at(START + timedelta(hours=4))) == to_multiset(
        [make_sale(1, "1"), make_sale(2, "2")]
    )
    assert to_multiset(sales.read_at(START + timedelta(hours=5))) == to_multiset(
        [make_sale(3, "3")]
    )
    assert not any(
        "-replace" in path
        for path in sales.read_at(START + timedelta(hours=4)).inputFiles()
    )


def test_undo_merge_reverts_each_duplicate_and_preserves_later_writes(spark, sales):
    sales.replace(
        create_dataframe(
            spark,
            SALES,
            [
                make_sale(1, "1"),
                make_sale(1, "2"),
                make_sale(2, "3"),
                make_sale(None, "4"),
            ],
        )
    )
    bad_version = merge(
        sales,
        (1, 0, make_sale(1, "66")),
        (2, 0, make_sale(2, "66")),
        (3, 0, make_sale(3, "66")),
        (4, 0, make_sale(4, "66")),
    )
    sales.compact()
    merge(sales, (5, 1, make_sale(2, "7")), (6, 1, make_sale(4, "8")))
    rows_before_undo = to_multiset(sales.read())
    assert (
        sales.undo(bad_version, at=START + timedelta(hours=2))
        == sales.undo(bad_version)
        == 3
    )

    expected = to_multiset(
        [
            make_sale(1, "1"),
            make_sale(1, "2"),
            make_sale(2, "7"),
            make_sale(4, "8"),
            make_sale(None, "4"),
        ]
    )
    assert (
        to_multiset(sales.read())
        == to_multiset(sales.read_at(START + timedelta(hours=2)))
        == expected
    )
    assert (
        to_multiset(sales.read(2))
        == to_multiset(sales.read_at(START + timedelta(hours=1)))
        == rows_before_undo
    )
    with pytest.raises(ValueError, match="no version 4"):
        sales.undo(4)


def test_view_reflects_later_writes_but_existing_dataframe_does_not(
    spark, sales, warehouse
):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    register_tables(warehouse)
    pre_merge_df = spark.table("sales")
    merge(VersionedTable(warehouse, SALES), (1, 0, make_sale(1, "2")))

    assert to_multiset(spark.sql("select * from sales")) == to_multiset(
        [make_sale(1, "2")]
    )
    assert to_multiset(pre_merge_df) == to_multiset([make_sale(1, "1")])


def test_subtotals_from_signed_rows_match_current_snapshot(spark, sales):
    def assert_subtotals_match(table):
        actual_df, expected_df = (
            fact.subtotals("branch_id")
            for fact in (VersionedFact.of(table), Fact(table.read()))
        )
        assert actual_df.dtypes == expected_df.dtypes and to_multiset(
            actual_df
        ) == to_multiset(expected_df)

    sales.replace(create_dataframe(spark, SALES, []))
    assert_subtotals_match(sales)
    reassigned_rows = [make_sale(1, "5"), make_sale(1, "6")]
    null_key_rows = [make_sale(None, "2", branch_id=None, quantity=0)] * 2
    sales.replace(
        create_dataframe(
            spark,
            SALES,
            [
                *reassigned_rows,
                *null_key_rows,
                make_sale(2, "-10", 2, quantity=-2),
                make_sale(3, "4", 3),
            ],
        )
    )
    # After the merge, branch 1 has no rows, branch 2 sums to zero, and branch 3 has only null measures.
    merge_version = merge(
        sales,
        (1, 0, make_sale(1, "5", 2)),
        (2, 0, make_sale(3, None, 3, quantity=None)),
        (3, 0, make_sale(4, "1", 4)),
    )
    assert_subtotals_match(sales)
    delete_version = sales.delete("quantity <= 0")
    assert_subtotals_match(sales)
    sales.compact()
    clone = sales.clone("trial")
    clone.restore("quantity = 0", before=delete_version)
    clone.undo(merge_version)
    assert_subtotals_match(clone)


def test_versioned_table_supports_special_characters_in_path(spark, tmp_path):
    sales = VersionedTable(
        Warehouse(spark, str(tmp_path / "q[1] {a,b} 100% it's")), SALES
    )
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    assert to_multiset(sales.read()) == to_multiset([make_sale(1, "1")])
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_find_returns_none_for_unversioned_or_missing_table(spark, warehouse):
    warehouse.replace("plain", create_dataframe(spark, SALES, [make_sale(1, "1")]))
    assert VersionedTable.find(warehouse, "plain") is None
    assert VersionedTable.find(warehouse, "missing") is None


def test_audit_trail_records_split_or_replayed_load_as_one_version(spark, sales):
    sales.replace(
        create_dataframe(
            spark,
            SALES,
            [
                make_sale(1, "10"),
                make_sale(1, "11"),
                make_sale(None, "12"),
                make_sale(3, "13"),
            ],
        )
    )
    merge(sales, (1, 1, make_sale(1, "20")), (4, 2, make_sale(1, "40")))
    for _ in range(2):
        merge(sales, (2, 1, make_sale(1, "30")), (3, 1, make_sale(2, "5")))
    first_load_ts, second_load_ts = (START + timedelta(hours=hours) for hours in (1, 2))

    assert to_multiset(sales.audit_trail()) == to_multiset(
        [
            (*make_sale(1, "10"), None, first_load_ts, False),
            (*make_sale(1, "11"), None, first_load_ts, False),
            (*make_sale(1, "30"), first_load_ts, second_load_ts, False),
            (*make_sale(1, "40"), second_load_ts, None, True),
            (*make_sale(2, "5"), first_load_ts, None, True),
            (*make_sale(3, "13"), None, None, True),
            (*make_sale(None, "12"), None, None, True),
        ]
    )


def test_compaction_is_idempotent_and_adds_no_version(spark, sales):
    sales.replace(create_dataframe(spark, SALES, [make_sale(1, "1")]))
    sales.compact()
    merge(sales, (1, 0, make_sale(1, "2")))
    sales.compact()
    files_before = list_parquet_files(sales.warehouse.path)
    sales.compact()

    assert list_parquet_files(sales.warehouse.path) == files_before
    assert (
        sales.versions() == {0: "replace", 1: "merge"}
        and sales.versions_since_compaction() == 0
    )
    assert sales.warehouse.table_names() == ["sales"]


def test_read_raises_for_unknown_version(spark, sales):
    sales.replace(create_dataframe(spark, SALES, []))
    with pytest.raises(ValueError, match="no version 1"):
        sales.read(1)


def test_summary_drops_empty_groups_but_keeps_zero_and_null_totals(spark, sales):
    rows = [
        make_sale(1, "5", branch_id=1),
        make_sale(2, "-5", branch_id=2),
        make_sale(3, "4", branch_id=3),
    ]
    sales.replace(create_dataframe(spark, SALES, rows))
    summary = RevenueSummary(sales.warehouse.table("summary"), ["branch_id"])
    summary.follow(sales)
    version = merge(
        sales,
        (1, 0, make_sale(1, "5", branch_id=2)),
        (2, 0, make_sale(3, None, branch_id=3)),
    )
    for _ in range(2):
        summary.refresh(sales.changes(since=0), version)

    assert to_multiset(summary.read()) == to_multiset([(2, 2, 0), (3, 1, None)])
