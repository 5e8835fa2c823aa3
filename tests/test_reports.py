"""Check dashboards, top-k reports and the above-average filter against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import to_multiset, create_dataframe, make_sale
from tillhouse.operators.fact import Fact
from tillhouse.plans import normalized, retail, star
from tillhouse.plans.dimensions import NormalizedTables
from tillhouse.plans.model import Model
from tillhouse.sources.schemas import (
    BRANCHES,
    CALENDAR,
    CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
)

DIMENSIONS = {
    CUSTOMERS: [
        (1, "Ada", "Ford", "Upland", "Gold"),
        (2, "Ada", "Cove", "Island", "Gold"),
        (3, "Bo", "Ford", "Upland", None),
        (3, "Bo", "Ford", "Upland", None),
        (4, "Cy", None, None, "Tin"),
    ],
    PRODUCTS: [
        (1, "Phone", "Devices", "Acme", Decimal(9)),
        (2, "Phone", "Devices", "Acme", Decimal(9)),
        (3, "Anvil", "Tools", "Acme", None),
    ],
    BRANCHES: [
        (1, "Mill", "Ford", "Upland", "West", "Kim"),
        (2, "Quay", "Cove", "Island", None, None),
    ],
    CALENDAR: [
        (year, date(year, 1, 5), 5, "Day", 1, "January", "Q1", year, "No")
        for year in (2025, 2026)
    ],
}

# sale_id, customer_id, product_id, branch_id, date_id, quantity, total_amount
FACTS = [
    (1, 1, 1, 1, 2025, 1, Decimal(10)),
    (1, 1, 1, 1, 2025, 1, Decimal(10)),
    (2, 2, 2, 1, 2026, 2, Decimal(25)),
    (None, 2, 3, 2, 2026, 4, None),
    (3, 3, 3, 2, 2026, 8, Decimal(20)),
    (4, 4, None, 1, 2026, None, Decimal(7)),
    (5, 9, 9, 9, 9, 16, Decimal(1000)),
]


@pytest.fixture
def flat(spark):
    tables = {
        spec: create_dataframe(spark, spec, rows) for spec, rows in DIMENSIONS.items()
    }
    return Model(Fact(create_dataframe(spark, FACT_SALES, FACTS)), tables)


def collect_tuples(df):
    return list(map(tuple, df.collect()))


def make_customer_sales(spark, customer_amounts):
    """Build a model with one customer and one sale for each (name, amount) pair."""
    sales = [
        make_sale(index, amount, customer_id=index)
        for index, (_, amount) in enumerate(customer_amounts)
    ]
    customers = [
        (index, name, None, None, None)
        for index, (name, _) in enumerate(customer_amounts)
    ]
    return Model(
        Fact(create_dataframe(spark, SALES, sales)),
        {CUSTOMERS: create_dataframe(spark, CUSTOMERS, customers)},
    )


def test_star_dashboards(flat):
    assert collect_tuples(star.branch_dashboard(flat)) == [
        ("West", "Upland", "Ford", "Mill", "Kim", 3, 4, 52),
        (None, "Island", "Cove", "Quay", None, 1, 12, 20),
    ]
    assert collect_tuples(star.product_dashboard(flat)) == [
        ("Devices", "Acme", "Phone", 9, 4, 45),
        ("Tools", "Acme", "Anvil", None, 12, 20),
    ]
    assert collect_tuples(star.membership_trend(flat)) == [
        ("Gold", 2, 3, 8, 15.0, 45),
        (None, 1, 2, 16, 20.0, 40),
        ("Tin", 1, 1, None, 7.0, 7),
    ]


def test_normalized_dashboards_exclude_customers_with_null_location(flat, warehouse):
    model = Model(flat.fact, NormalizedTables(flat.tables, warehouse))
    assert collect_tuples(normalized.purchase_trend(model)) == [
        ("Gold", "January", 2, 3, 8, 15.0, 45),
        (None, "January", 1, 2, 16, 20.0, 40),
    ]
    assert collect_tuples(normalized.product_dashboard(model)) == [
        ("Devices", "Acme", "Phone", 9, 3, 4, 45),
        ("Tools", "Acme", "Anvil", None, 1, 12, 20),
    ]
    assert collect_tuples(normalized.regional_dashboard(model)) == [
        ("Other", "Island", "Cove", "Quay", None, 2, 2, 20, 40),
        ("West", "Upland", "Ford", "Mill", "Kim", 2, 3, 4, 45),
    ]


def test_top_customers_combines_same_name_customers_only_when_grouped_by_name(flat):
    assert collect_tuples(retail.top_customers(flat)) == [
        (1, "Ada", 45),
        (2, "Bo", 40),
        (3, "Cy", 7),
    ]
    assert collect_tuples(star.top_customers(flat, k=2)) == [
        (3, "Bo", "Ford", None, 40),
        (2, "Ada", "Cove", "Gold", 25),
    ]


def test_top_customers_breaks_ties_by_code_point_with_nulls_last(spark):
    model = make_customer_sales(
        spark, [(None, "5"), ("al", "5"), ("Zed", "5"), ("Bo", "9"), ("Ada", None)]
    )
    assert collect_tuples(retail.top_customers(model)) == [
        (1, "Bo", 9),
        (2, "Zed", 5),
        (3, "al", 5),
    ]


def test_above_average_filter_is_strict_unrounded_and_ignores_null_totals(spark):
    at_mean_model = make_customer_sales(
        spark, [("Ada", "1"), ("Bo", "2"), ("Cy", "3"), ("Di", None)]
    )
    assert to_multiset(retail.above_average_customers(at_mean_model)) == to_multiset(
        [("Cy", 3)]
    )
    just_above_mean_model = make_customer_sales(
        spark, [("Ada", "1.00"), ("Bo", "1.01"), ("Bo", "1.01")]
    )
    assert to_multiset(
        retail.above_average_customers(just_above_mean_model)
    ) == to_multiset([("Bo", Decimal("1.01"))] * 2)
