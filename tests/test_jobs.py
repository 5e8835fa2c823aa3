"""End-to-end tests that run the jobs through the CLI on synthetic CSV files."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.helpers import to_multiset, write_landing_file, create_dataframe, make_sale
from tillhouse import cli
from tillhouse.jobs import normalized
from tillhouse.jobs.loading import summarize_loads
from tillhouse.operators.history import VersionedTable
from tillhouse.plans.dimensions import LEVELS
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import SALES, SALES_STAGING
from tillhouse.streaming.inbox import Inbox

FULL_FEEDS = {
    "customers": ["1,Ada,Ford,Upland,Gold", '2,"Bo, Jr.",Cove,Island,NULL'],
    "products": ["1,Phone,Devices,Acme,100", "2,Anvil,Tools,Acme,7.5"],
    "branches": ["1,Mill,Ford,Upland,West,Kim", "2,Quay,Ford,Lowland,,Lee"],
    "calendar": [
        "1,2026-03-31,31,Tuesday,14,March,Q1,2026,No",
        "2,2026-04-01,1,Wednesday,14,April,Q2,2026,No",
    ],
    "fact_sales": ["1,1,1,1,1,1,100", "2,2,2,2,2,2,15", "3,9,2,1,2,4,30"],
}
COMPACT_FEEDS = {
    "customers": ["1,Ada,Ford,Gold", "2,Bo,Cove,Silver"],
    "products": ["1,Phone,Devices,100", "2,Anvil,Tools,7.5"],
    "branches": ["1,Mill,Upland", "2,Quay,Lowland"],
    "sales_history": [
        "1,1,1,1,1,2026-03-31,100",
        "2,2,2,2,2,2026-04-01,15",
        "3,2,2,1,4,someday,30",
    ],
    "new_sales": [
        "2,2,2,1,2,2026-04-01,20",
        "10,9,1,2,1,2026-04-02,1",
        "10,9,1,2,1,2026-04-02,90",
        ",1,1,1,1,,5",
    ],
}
FOOD_FEEDS = {
    "food_customers": ["1,Ada,Oak,,,", "2,Bo,,,,"],
    "food_items": ["1,Soup,4.5,Starters,In stock"],
    "food_orders": [
        "1,1,1,2,2026-07-12 23:59:59,Delivered,9",
        "2,2,1,1,2026-07-13 00:00:00,Cancelled,4",
    ],
}


@pytest.fixture
def run_job(spark, warehouse, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))

    def run(command, feeds, *options, delivery="today"):
        for feed, records in feeds.items():
            write_landing_file(
                landing,
                delivery,
                feed,
                f"{feed}.csv",
                "\r\n".join(["header", *records]),
            )
        cli.main([command, landing.path, warehouse.path, *options])

    return run


@pytest.fixture
def printed(capsys):
    """Return a function that runs a CLI command and parses the printed table rows, excluding the header."""

    def run(*argv):
        capsys.readouterr()
        cli.main(argv)
        lines = [
            line.strip("|")
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.split("|")] for line in lines[1:]]

    return run


def count_reports(warehouse):
    return len(list(Path(warehouse.path, "reports").iterdir()))


def test_food_job_and_order_ingest(spark, warehouse, run_job, capsys):
    run_job("food", FOOD_FEEDS)
    assert count_reports(warehouse) == 9
    assert to_multiset(spark.sql("select * from customer_sales_report")) == to_multiset(
        [(1, "Ada Oak", 9), (2, None, 4)]
    )
    assert to_multiset(
        warehouse.read("reports/orders_after_date").select("order_id")
    ) == to_multiset([(2,)])

    run_job("ingest-orders", {})
    assert "|2026-07-13|Cancelled|         1|   4.00|" in capsys.readouterr().out


def test_retail_job_is_idempotent(spark, warehouse, run_job):
    for _ in range(2):
        run_job("retail", COMPACT_FEEDS, "--compact")
        running_totals_df = warehouse.read("reports/cumulative_sales").select(
            "sale_id", "cumulative_sales"
        )
        assert to_multiset(running_totals_df) == to_multiset([(1, 100), (2, 115)])
        assert to_multiset(
            warehouse.read("sales_rejects").select("line_no", "column_name")
        ) == to_multiset([(4, "sale_date")])
    assert count_reports(warehouse) == 15
    assert to_multiset(spark.table("customer_totals")) == to_multiset(
        [(1, "Ada", 100), (2, "Bo", 15)]
    )
    assert spark.table("sales_report").count() == 2


def test_incremental_job_and_downstream_daily_tasks(
    spark, warehouse, run_job, tmp_path
):
    run_job("incremental", COMPACT_FEEDS, "--compact")
    assert count_reports(warehouse) == 10
    assert to_multiset(spark.table("customer_revenue")) == to_multiset(
        [(1, "Ada", 100), (2, "Bo", 20)]
    )
    assert to_multiset(warehouse.read("checks/new_row_count")) == to_multiset([(2, 1)])
    assert to_multiset(
        warehouse.read("checks/orphan_customers").select("sale_id", "total_amount")
    ) == to_multiset([(10, 90)])
    assert warehouse.read("unmergeable_sales").count() == 1

    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.deliver(
        create_dataframe(
            spark, SALES_STAGING, [(1, datetime(2999, 1, 1), *make_sale(10, "1"))]
        )
    )
    for task in ("merge", "screen", "log-changes"):
        cli.main([task, inbox.path, warehouse.path])

    assert to_multiset(
        warehouse.read("branch_revenue").select("branch_id", "total_revenue")
    ) == to_multiset([(1, 121)])
    assert to_multiset(spark.table("customer_revenue")) == to_multiset(
        [(1, "Ada", 101), (2, "Bo", 20)]
    )
    clone_df = VersionedTable(warehouse, SALES.named("sales_test")).read()
    assert to_multiset(clone_df.select("sale_id", "total_amount")) == to_multiset(
        [(1, 100), (2, 20), (10, 90), (99, 60000)]
    )
    assert (
        warehouse.read("accepted_sales").count()
        == warehouse.read("change_log").count()
        == 1
    )

    run_job("incremental", COMPACT_FEEDS, "--compact")
    assert to_multiset(
        warehouse.read("branch_revenue").select("branch_id", "total_revenue")
    ) == to_multiset([(1, 120), (2, 90)])


def test_mart_job(warehouse, run_job):
    calendar = ["1,2026-03-31,March,Q1,2026", "2,2026-04-01,April,Q2,2026"]
    run_job(
        "mart",
        {**FULL_FEEDS, "branches": ["1,Mill,Ford,Upland"], "calendar": calendar},
        "--compact",
    )
    assert count_reports(warehouse) == 11
    assert to_multiset(warehouse.read("reports/daily_trend")) == to_multiset(
        [(date(2026, 3, 31), "March", 1, 1, 100), (date(2026, 4, 1), "April", 2, 6, 45)]
    )


def test_star_job_reports_rejected_files(warehouse, run_job):
    run_job(
        "star",
        {**FULL_FEEDS, "products": [*FULL_FEEDS["products"], "3,Lamp,Home,Acme,cheap"]},
    )
    assert count_reports(warehouse) == 15
    assert warehouse.read("dim_product").isEmpty()
    rejected_files_df = warehouse.read("refused_files").select(
        "file_name", "line_no", "reason", "column_name"
    )
    assert to_multiset(rejected_files_df) == to_multiset(
        [("products.csv", 4, "bad_value", "price")]
    )
    assert to_multiset(warehouse.read("reports/regional_sales")) == to_multiset(
        [("West", 1, 5, 130), (None, 1, 2, 15)]
    )


def test_normalized_job_and_audit(warehouse, run_job, capsys):
    run_job("normalized", FULL_FEEDS)
    assert count_reports(warehouse) == 18
    assert to_multiset(warehouse.read("checks/unmatched_counts")) == to_multiset(
        [(1, 0, 0, 0)]
    )
    assert to_multiset(warehouse.read("checks/fact_profile")) == to_multiset(
        [(3, 3, 2, 2, 2)]
    )
    assert to_multiset(warehouse.read("reports/product_hierarchy")) == to_multiset(
        [("Devices", "Acme", "Phone", 1, 100), ("Tools", "Acme", "Anvil", 6, 45)]
    )

    cli.main(["audit", warehouse.path])
    assert "fact_sales|customer_id|foreign_key|3|1|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_refresh_reads_only_new_files_and_preserves_surrogate_keys(
    warehouse, run_job, tmp_path
):
    run_job("normalized", FULL_FEEDS)
    initial_members = {
        level: to_multiset(warehouse.read(level.spec.name)) for level in LEVELS
    }
    (tmp_path / "landing/today/feed=fact_sales/fact_sales.csv").write_text(
        "header\nspoilt since it was loaded"
    )
    new_customers = [
        f"{customer_id},New,Town {customer_id},State {customer_id},Gold"
        for customer_id in range(9, 20)
    ]
    run_job(
        "normalized",
        {"customers": new_customers, "fact_sales": ["4,9,1,1,1,1,5"]},
        "--refresh",
        delivery="tomorrow",
    )

    assert all(
        members <= to_multiset(warehouse.read(level.spec.name))
        for level, members in initial_members.items()
    )
    assert sorted(
        city.city_id for city in warehouse.read("dim_city").collect()
    ) == list(range(1, 15))
    assert to_multiset(warehouse.read("checks/unmatched_counts")) == to_multiset(
        [(0, 0, 0, 0)]
    )
    assert to_multiset(
        warehouse.read("reports/top_customers").select("city_name", "total_spent")
    ) == to_multiset([("Ford", 100), ("Town 9", 35), ("Cove", 15)])
    assert ("staged_fact_sales", 2, 0, 4, 0) in to_multiset(
        summarize_loads(normalized.LOADS, warehouse)
    )


def test_cli_deletes_queries_restores_and_refreshes_sales(
    spark, warehouse, run_job, printed, capsys, tmp_path
):
    run_job("incremental", COMPACT_FEEDS, "--compact")
    cli.main(["clone", warehouse.path, "trial"])
    cli.main(["delete", warehouse.path, "sale_id = 2", "--table", "trial"])
    cli.main(["delete", warehouse.path, "sale_id in (1, 10)"])
    cli.main(["versions", warehouse.path])
    assert capsys.readouterr().out.endswith("3 append\n4 delete\n")
    cli.main(["restore", warehouse.path, "sale_id = 1", "--before", "4"])
    assert to_multiset(
        warehouse.read("branch_revenue").select("branch_id", "total_revenue")
    ) == to_multiset([(1, 120)])

    late_feeds = {"new_sales": ["11,1,1,1,1,2026-04-03,7"]}
    write_landing_file(
        LandingZone(spark, str(tmp_path / "landing")),
        "tomorrow",
        "sales_history",
        "older.csv",
        "header\n5",
    )
    run_job("incremental", late_feeds, "--compact", "--refresh", delivery="tomorrow")
    assert to_multiset(
        warehouse.read("checks/skipped_history").select("file_name")
    ) == to_multiset([("older.csv",)])
    assert to_multiset(warehouse.read("checks/new_row_count")) == to_multiset([(2, 1)])
    totals_sql = """select (select sum(total_amount) from sales), (select sum(total_amount) from trial),
                       (select max(total_revenue) from customer_revenue), (select count(*) from reports_top_branch)"""
    assert printed("sql", warehouse.path, totals_sql, "--views", "incremental") == [
        ["127.00", "190.00", "107.00", "1"]
    ]
    assert printed(
        "sql",
        warehouse.path,
        "select sum(total_amount) from sales",
        "--at",
        "2000-01-01",
    ) == [["115.00"]]


def test_cli_stages_file_lists_pending_rows_and_undoes_clone_insert(
    spark, warehouse, printed, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    write_landing_file(
        landing,
        "today",
        "new_sales",
        "late.csv",
        "header\n7,1,1,1,1,2026-04-03,7\nbroken",
    )
    load_args = ["load", landing.path, warehouse.path, "new_sales", "late.csv"]
    with pytest.raises(SystemExit, match="refused at line 3: field_count"):
        cli.main([*load_args, "--on-error", "refuse_file"])
    for options in ([], [], ["--force"]):
        cli.main([*load_args, *options])
    for _ in range(2):
        assert [row[0] for row in printed("pending", warehouse.path)] == ["7", "7"]

    sales = VersionedTable(warehouse, SALES)
    sales.replace(create_dataframe(spark, SALES, []))
    clone = sales.clone("trial")
    cli.main(
        [
            "insert",
            warehouse.path,
            "99",
            "1",
            "1",
            "1",
            "1",
            "NULL",
            "5",
            "--table",
            "trial",
        ]
    )
    assert (
        to_multiset(clone.read()) == to_multiset([make_sale(99, "5")])
        and sales.read().isEmpty()
    )
    cli.main(["undo", warehouse.path, str(clone.version), "--table", "trial"])
    assert clone.read().isEmpty()


def test_cli_lists_landing_files(spark, tmp_path, printed):
    write_landing_file(
        LandingZone(spark, str(tmp_path)), "today", "products", "spring.csv", "header"
    )
    ((_, name, feed, _, size, is_repeat),) = printed("files", str(tmp_path))
    assert (name, feed, size, is_repeat) == ("spring.csv", "products", "6", "false")


def test_cli_runs_predefined_query_by_name(spark, sample_dir, tmp_path):
    cli.main(
        ["query", "star.top_customers", sample_dir, "--output", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit, match="choose from .*analytics.branch_forecast"):
        cli.main(["query", "loads.land", sample_dir])


def test_cli_exits_on_invalid_path_before_writing(warehouse, tmp_path):
    with pytest.raises(SystemExit, match="no landing folder"):
        cli.main(["star", str(tmp_path / "nowhere"), warehouse.path])
    with pytest.raises(SystemExit, match="no table with history"):
        cli.main(["merge", str(tmp_path / "inbox"), warehouse.path])
    with pytest.raises(SystemExit, match="no table dim_branch"):
        cli.main(["audit", warehouse.path])
    assert warehouse.table_names() == []
