"""Tests for the physical plan properties that determine whether reports scale to large data."""

import re
from datetime import datetime

import pytest

from tests.helpers import (
    to_multiset,
    create_dataframe,
    max_partition_fraction,
    get_physical_plan,
    make_sale,
)
from tillhouse.jobs import backfill, rehearsal
from tillhouse.operators.cursor import ChangeCursor
from tillhouse.operators.history import VersionedTable
from tillhouse.operators.quality import orphans
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.plans import food, incremental, mart, normalized, retail, star
from tillhouse.queries.changes import revenue_view_readings
from tillhouse.queries.food import open_food
from tillhouse.queries.incremental import open_merged, restatement
from tillhouse.queries.normalized import open_normalized
from tillhouse.queries.retail import open_retail
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_STAGING
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.tables import Table, conform_to_schema


def get_scanned_columns(df):
    """Return the set of column names read by each Parquet scan."""
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    ("reports", "open_model"),
    [
        (food.REPORTS, open_food),
        (
            (*retail.REPORTS, retail.sales_report, *mart.REPORTS, *star.REPORTS),
            open_retail,
        ),
        (incremental.REPORTS, open_merged),
        (normalized.REPORTS, open_normalized),
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_unchecked_broadcasts(
    spark, sample_dir, reports, open_model
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = open_model(spark, sample_dir)
    for report in reports:
        plan = get_physical_plan(report(model))
        assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan), report
        assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {
            "_range"
        }, report


def test_fact_table_is_aggregated_before_shuffle_or_join(spark, sample_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    report_df = star.top_customers(open_retail(spark, sample_dir))
    pre_shuffle_plan = get_physical_plan(report_df).split("Exchange")[-1]

    assert re.search(
        r"HashAggregate\(keys=\[customer_id#\d+L\], functions=\[partial_sum",
        pre_shuffle_plan,
    )
    assert {"customer_id", "total_amount"} in get_scanned_columns(report_df)


def test_report_prunes_unused_columns_before_merge(spark, sample_dir):
    required_columns = {"sale_id", "sale_date", "total_amount"}
    scans = get_scanned_columns(
        incremental.monthly_revenue(open_merged(spark, sample_dir))
    )
    assert scans == [
        required_columns,
        required_columns | set(incremental.STAGING_ORDER),
    ]


def test_small_merge_does_not_shuffle_unchanged_sales(spark, sample_dir):
    single_join_result = to_multiset(open_merged(spark, sample_dir).fact.rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    merged_df = open_merged(spark, sample_dir).fact.rows

    assert re.search("BroadcastHashJoin .* LeftAnti", get_physical_plan(merged_df))
    assert to_multiset(merged_df) == single_join_result


@pytest.mark.parametrize("threshold", ["10000", "-1"])
def test_restatement_scans_sales_twice_regardless_of_broadcast_threshold(
    spark, sample_dir, threshold
):
    expected = to_multiset(restatement(spark, sample_dir))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    report_df = restatement(spark, sample_dir)

    assert (
        sum(
            "total_amount" in scan and "staging_id" not in scan
            for scan in get_scanned_columns(report_df)
        )
        == 2
    )
    assert (
        "FullOuter" not in get_physical_plan(report_df)
        and to_multiset(report_df) == expected
    )


@pytest.fixture
def many_sales(spark, warehouse):
    """Create a versioned table that exceeds the broadcast threshold, while small change sets stay below it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    sales = VersionedTable(warehouse, SALES)
    sales.replace(
        conform_to_schema(
            spark.range(50_000).selectExpr("id as sale_id", "id as customer_id"),
            SALES.ddl,
        )
    )
    return sales


def get_operators_above_snapshot_scans(df):
    """Return the operator names on the path from the plan root to each snapshot scan."""
    paths, stack = [], []
    for line in get_physical_plan(df).splitlines():
        if node := re.search(r"\w+", line):
            stack = [
                *((indent, name) for indent, name in stack if indent < node.start()),
                (node.start(), node[0]),
            ]
            paths += (
                [[name for _, name in stack]]
                if re.search(r"FileScan .*\[_home#", line)
                else []
            )
    return paths


def test_versioned_read_scans_snapshot_once_without_shuffling_it(spark, many_sales):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for index in range(3):
        staging_df = create_dataframe(
            spark,
            SALES_STAGING,
            [(index, datetime(2026, 8, 1 + index), *make_sale(index, "1"))],
        )
        many_sales.merge(staging_df, *incremental.STAGING_ORDER)
        many_sales.delete(f"sale_id = {100 + index}")

    spark.conf.set("spark.sql.shuffle.partitions", "30")
    for df in (many_sales.read(), many_sales.read_at(datetime(2026, 8, 2))):
        (operators,) = get_operators_above_snapshot_scans(df)
        assert "SortMergeJoin" in operators and "Exchange" not in operators


@pytest.fixture
def written(many_sales, monkeypatch):
    """Capture the DataFrames written to any table after `many_sales` is set up."""
    written_dfs, original_write = [], Table.write

    def record_write(table, df, *args, **kwargs):
        written_dfs.append(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", record_write)
    return written_dfs


def test_merge_finds_matching_rows_in_one_bucketed_scan(spark, many_sales, written):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    staging_df = create_dataframe(
        spark, SALES_STAGING, [(1, datetime(2026, 8, 1), *make_sale(1, "1"))]
    )
    many_sales.merge(staging_df, *incremental.STAGING_ORDER)

    (operators,) = get_operators_above_snapshot_scans(written[0])
    assert [name for name in operators if name in ("SortMergeJoin", "Exchange")][
        -1
    ] == "SortMergeJoin"


def test_daily_merges_avoid_full_table_scans_and_prune_partitions(
    spark, many_sales, written, warehouse
):
    changes = [(day, datetime(2026, 8, day), *make_sale(day, "1")) for day in (1, 2, 3)]
    feed_df = warehouse.replace("feed", create_dataframe(spark, SALES_STAGING, changes))
    original_files = {*many_sales.read().inputFiles(), *feed_df.inputFiles()}
    backfill.merge_by_day(many_sales, feed_df)

    for day, merge_df in zip((1, 2, 3), written[1:], strict=True):
        assert original_files.isdisjoint(merge_df.inputFiles())
        assert re.search(
            rf"PartitionFilters: \[[^\]]*= 2026-08-0{day}", get_physical_plan(merge_df)
        )
    assert many_sales.read().selectExpr("count(*)", "sum(total_amount)").first() == (
        50_000,
        3,
    )


def test_null_and_duplicate_ids_are_distributed_across_buckets(
    spark, as_if_large, warehouse
):
    sales = VersionedTable(warehouse, SALES)
    ids_df = spark.range(9000).selectExpr(
        "case id % 3 when 0 then id when 1 then 7 end as sale_id"
    )
    sales.replace(conform_to_schema(ids_df, SALES.ddl))
    assert max_partition_fraction(sales.read()) < 0.2

    sales.merge(
        create_dataframe(
            spark, SALES_STAGING, [(1, datetime(2026, 8, 1), *make_sale(7, "1"))]
        ),
        *incremental.STAGING_ORDER,
    )
    assert max_partition_fraction(sales.read()) < 0.2
    assert sales.read().selectExpr("count(*)", "sum(total_amount)").first() == (
        9000,
        3000,
    )


def test_large_delete_creates_one_version_and_needs_no_join_after_compaction(
    many_sales,
):
    delete_version = many_sales.delete("sale_id % 2 = 0")
    assert many_sales.versions() == {0: "replace", 1: "delete"}
    assert [
        many_sales.read(version).count()
        for version in (delete_version - 1, delete_version, None)
    ] == [50_000, 25_000, 25_000]

    many_sales.compact()
    assert (
        "Join" not in get_physical_plan(many_sales.read())
        and many_sales.read().count() == 25_000
    )


def test_change_feed_for_summary_refresh_does_not_scan_snapshot(spark, many_sales):
    staging_df = create_dataframe(
        spark, SALES_STAGING, [(1, datetime(2026, 8, 1), *make_sale(1, "1"))]
    )
    many_sales.merge(staging_df, *incremental.STAGING_ORDER)
    many_sales.delete("sale_id = 2")
    changes_df = many_sales.changes(since=0)

    assert to_multiset(changes_df.select("sale_id", "sign")) == to_multiset(
        [(1, -1), (1, 1), (2, -1)]
    )
    assert "Join" not in get_physical_plan(changes_df) and not any(
        "-replace" in path for path in changes_df.inputFiles()
    )


def test_salted_lookup_is_never_broadcast_and_column_pruned_lookup_is_not_salted(
    spark, as_if_large, sample_dir
):
    spark.conf.set("spark.sql.shuffle.partitions", "8000")
    model = open_retail(spark, sample_dir)
    for dimension in (CUSTOMERS, PRODUCTS):
        spark.conf.set(
            "spark.sql.autoBroadcastJoinThreshold",
            estimate_size_bytes(model.tables[dimension]) - 1,
        )
        plan = get_physical_plan(retail.sales_report(model))
        assert not re.search("BroadcastHashJoin .*_salt", plan)
        assert f"BroadcastHashJoin [{dimension.key}#" in plan


def test_orphan_check_avoids_shuffle_when_orphans_are_few(spark, many_sales):
    orphans_df = orphans(
        many_sales.read(), spark.range(2, 50_000).toDF("customer_id"), "customer_id"
    )

    assert "Exchange hashpartitioning" not in get_physical_plan(orphans_df)
    assert sorted(row.sale_id for row in orphans_df.collect()) == [0, 1]


def test_health_metrics_count_customer_and_product_orphans_in_one_scan(
    spark, many_sales, warehouse
):
    staging_cursor = ChangeCursor(
        warehouse.table("staging", SALES_STAGING.ddl), warehouse.table("position")
    )
    dimensions = {
        spec: create_dataframe(spark, spec, []) for spec in (CUSTOMERS, PRODUCTS)
    }
    metrics_df = rehearsal.compute_health_metrics(
        "source", many_sales, staging_cursor, dimensions
    )

    scans = re.findall(r"FileScan parquet \S*?\[(.*?)\]", get_physical_plan(metrics_df))
    assert len(scans) == 2 and any(
        "customer_id" in scan and "product_id" in scan for scan in scans
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_revenue_view_readings_share_one_snapshot_scan(spark, sample_dir, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(revenue_view_readings(spark, sample_dir))

    assert plan.count("FileScan parquet spark_catalog") == 1
    assert not re.search("LeftAnti|Window", plan)


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(status,Delivered)" in get_physical_plan(
        food.delivered_orders(open_food(spark, sample_dir))
    )


def test_reports_on_materialized_subtotals_do_not_rescan_fact_table(spark, sample_dir):
    model = open_retail(spark, sample_dir)
    materialized_model = model.keeping_subtotals([CUSTOMERS], Scratch(spark))

    assert not re.search(
        "retail_sales|Join",
        get_physical_plan(star.membership_trend(materialized_model)),
    )
    assert to_multiset(star.membership_trend(materialized_model)) == to_multiset(
        star.membership_trend(model)
    )
