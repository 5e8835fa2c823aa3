"""Test estimates and fitted models against brute-force results. All contact details are synthetic test data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.awkward import generate_edge_case_rows
from tests.helpers import (
    to_multiset,
    create_dataframe,
    run_sql,
    make_sale,
    write_extracts,
)
from tillhouse.analytics import forecast, linking, segments, sketches
from tillhouse.queries import analytics
from tillhouse.sources.schemas import FOOD_CUSTOMERS, FOOD_ORDERS, SALES

MONDAY = date(2026, 1, 5)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_extracts(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_data_dir = write_extracts(tmp_path, {})
    assert to_multiset(
        analytics.estimated_fact_profile(spark, empty_data_dir)
    ) == to_multiset([(0,) * 6])
    for name in (
        "customer_reach",
        "amount_quantiles",
        "linked_accounts",
        "branch_forecast",
        "customer_segments",
    ):
        assert getattr(analytics, name)(spark, empty_data_dir).collect() == []


def test_distinct_counts_are_estimated_within_five_percent(spark):
    sales = spark.range(300_000).selectExpr(
        "id as sale_id",
        "id % 40000 as customer_id",
        "id % 900 as product_id",
        "1L as branch_id",
        "bigint(null) as date_id",
    )
    profile = sketches.approximate_profile(sales).first()
    assert tuple(profile) == pytest.approx((300_000, 300_000, 40_000, 900, 1, 0), 0.05)


def test_customer_reach_counts_distinct_buyers_at_each_grain(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        """SELECT branch_id, date_trunc('month', sale_date)::DATE AS month, count(*), count(DISTINCT customer_id)
           FROM retail_sales WHERE customer_id + branch_id IS NOT NULL AND sale_date IS NOT NULL
           GROUP BY CUBE (branch_id, month)""",
    )
    reach = {
        (row.branch_id, row.sales_month): row
        for row in analytics.customer_reach(spark, data_dir).collect()
    }

    assert len(reach) == len(exact_counts)
    for branch_id, month, sale_rows, buyer_count in exact_counts:
        keys = {"branch": branch_id, "month": month}
        grain = (
            "_".join(name for name, value in keys.items() if value is not None) or "all"
        )
        estimate = pytest.approx(buyer_count, rel=0.05, abs=2)
        assert tuple(reach[branch_id, month]) == (
            grain,
            branch_id,
            month,
            sale_rows,
            estimate,
        )


def assert_within_rank_error(quantiles, amounts_by_category):
    assert len(quantiles) == len(amounts_by_category)
    for row in quantiles:
        amounts = sorted(amounts_by_category[row.category])
        assert row.sale_rows == len(amounts)
        for name, level in sketches.PERCENTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (level + 0.002) * len(amounts) and upper_rank >= (
                level - 0.002
            ) * len(amounts)


def test_quantiles_are_within_rank_error(spark, data_dir):
    amounts_sql = """SELECT category, list(total_amount) FROM retail_sales JOIN retail_products USING (product_id)
               WHERE total_amount IS NOT NULL GROUP BY ALL"""
    assert_within_rank_error(
        analytics.amount_quantiles(spark, data_dir).collect(),
        dict(fetch_sql_rows(data_dir, amounts_sql)),
    )


def test_quantiles_weight_sales_by_matching_product_row_count(spark):
    sales = spark.range(60_000).selectExpr(
        "id div 20000 as product_id", "cast(id as decimal(10,2)) as total_amount"
    )
    products = spark.sql(
        "select explode(array(0L, 1L, 1L, 2L, 2L, 2L, 2L, 2L)) as product_id, 'all' as category"
    )
    amounts = [
        amount for amount in range(60_000) for _ in range((1, 2, 5)[amount // 20_000])
    ]
    assert_within_rank_error(
        sketches.amount_quantiles(sales, products).collect(), {"all": amounts}
    )


def link_accounts_brute_force(customers, orders):
    components = []
    for customer_id, _, _, email, phone, _ in (
        row for row in customers if row[0] is not None
    ):
        contacts = {
            ("email", (email or "").strip(" ").encode().lower()),
            ("phone", (phone or "").strip(" ")),
        }
        nodes = {customer_id, *(contact for contact in contacts if contact[1])}
        merged = nodes.union(
            *(component for component in components if component & nodes)
        )
        components = [
            *(component for component in components if not component & nodes),
            merged,
        ]
    for component in components:
        ids = {member for member in component if isinstance(member, int)}
        amounts = [
            order[-1] for order in orders if order[1] in ids and order[-1] is not None
        ]
        yield from (
            (member, min(ids), len(ids), sum(amounts) if amounts else None)
            for member in ids
        )


def test_linked_accounts_match_transitive_closure(spark, data_dir):
    expected = link_accounts_brute_force(
        fetch_sql_rows(data_dir, "FROM food_customers"),
        fetch_sql_rows(data_dir, "FROM food_orders"),
    )
    assert to_multiset(analytics.linked_accounts(spark, data_dir)) == to_multiset(
        expected
    )


def test_links_long_chain_and_hot_phone_key_with_linear_edge_count(spark, as_if_large):
    ids = random.Random(5).sample(range(-(10**12), 10**12), 404)
    contacts = [
        (f" Link{step // 2}@mail.example", f"{(step + 1) // 2} ") for step in range(200)
    ]
    contacts += [(None, "front desk")] * 200 + [
        ("É@mail.example", " "),
        ("é@mail.example", ""),
        ("front desk", None),
    ]
    contacts.append(("link0@MAIL.example", None))
    customers = [
        (customer_id, None, None, *contact, None)
        for customer_id, contact in zip(ids, contacts, strict=True)
    ]
    orders = [
        (1, customer_id, 1, 1, None, None, Decimal(3)) for customer_id in ids[150:250]
    ]
    accounts = create_dataframe(spark, FOOD_CUSTOMERS, customers)

    linked = linking.linked_accounts(
        accounts, create_dataframe(spark, FOOD_ORDERS, orders)
    )
    assert to_multiset(linked) == to_multiset(
        link_accounts_brute_force(customers, orders)
    )
    assert {row.account_count for row in linked.collect()} == {1, 200, 201}
    assert linking.build_account_edges(accounts).count() <= 2 * len(customers)


def test_forecast_matches_least_squares_fit(spark, data_dir):
    days = [
        day
        for (day,) in fetch_sql_rows(
            data_dir, "SELECT DISTINCT calendar_date FROM retail_calendar ORDER BY 1"
        )
    ]
    revenue = defaultdict(lambda: dict.fromkeys(days, 0))
    for branch_id, day, amount in fetch_sql_rows(
        data_dir, "SELECT branch_id, sale_date, total_amount FROM retail_sales"
    ):
        if branch_id is not None and day in days:
            revenue[branch_id][day] += amount or 0

    def build_design_matrix(dates):
        return np.array(
            [
                [
                    (day - days[-1]).days,
                    *(day.weekday() == weekday for weekday in range(7)),
                ]
                for day in dates
            ]
        )

    forecast_days = [days[-1] + timedelta(step) for step in range(1, 29)]
    observed = np.array([list(daily.values()) for daily in revenue.values()], float)
    predicted = (
        build_design_matrix(forecast_days)
        @ np.linalg.lstsq(build_design_matrix(days), observed.T)[0]
    ).T
    expected = {
        (branch, day): value
        for branch, values in zip(revenue, predicted)
        for day, value in zip(forecast_days, values)
    }
    actual = analytics.branch_forecast(spark, data_dir).collect()

    assert len(actual) == len(expected) > 0
    assert {row[:2]: row.forecast_revenue for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=1e-6
    )


@pytest.mark.parametrize("offsets", [range(7), [0, 1, 2, 3, 4, 5, 7, 8]])
def test_forecast_is_null_with_insufficient_training_days(spark, offsets):
    sales = create_dataframe(
        spark,
        SALES,
        [make_sale(1, "5", sale_date=MONDAY + timedelta(offset)) for offset in offsets],
    )
    rows = forecast.forecast_revenue(
        forecast.fit(sales, sales.selectExpr("sale_date as calendar_date"))
    ).collect()
    assert [row.forecast_revenue for row in rows] == [None] * 28


def test_segments_are_fitted_on_all_distinct_points_without_sampling(
    spark, warehouse, monkeypatch
):
    point_counts = []
    monkeypatch.setattr(
        segments,
        "_learn_centres",
        lambda points, k: point_counts.append(points.count()) or [(0, 0, 0)],
    )
    sales = spark.range(20_000).selectExpr(
        "id as customer_id",
        "date '2026-01-01' + int(id % 300) as sale_date",
        "decimal(id) as total_amount",
    )
    segments.segment_customers(sales, warehouse)
    assert point_counts == [20_000]


def test_segments_are_compact_and_independent_of_partitioning(spark, data_dir):
    rows = analytics.customer_segments(spark, data_dir).collect()
    features_sql = """
        SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(*), coalesce(sum(total_amount), 0)
        FROM retail_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1"""
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        fetch_sql_rows(data_dir, features_sql)
    )

    points = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == segment].mean(0)) ** 2).sum(1)
            for segment in range(5)
        ],
        axis=1,
    )
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= (points**2).sum() / 2

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    assert to_multiset(analytics.customer_segments(spark, data_dir)) == to_multiset(
        rows
    )


@pytest.mark.parametrize(
    "amounts",
    [
        [],
        ["2", "3"],
        ["2", "3", "4", "99999999"],
        ["1.01", "1.02", "1.03", "1.04", "9999999"],
    ],
)
def test_segment_count_is_capped_by_distinct_point_count(spark, warehouse, amounts):
    rows = [
        make_sale(1, amount, customer_id=customer_id, sale_date=MONDAY)
        for customer_id, amount in enumerate(["1"] * 50 + amounts)
    ]
    assignments = segments.segment_customers(
        create_dataframe(spark, SALES, rows), warehouse
    ).collect()

    expected_segment_count = min(5, len(amounts) + 1)
    assert {row.segment for row in assignments} == set(range(expected_segment_count))
    assert (
        len({(row.total_spent, row.segment) for row in assignments}) == len(amounts) + 1
    )
    assert warehouse.read("segment_centres").count() == expected_segment_count
    assert warehouse.read("segment_scaling").first().purchases_deviation == 0
