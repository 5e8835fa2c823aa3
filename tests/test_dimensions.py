from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import to_multiset, create_dataframe, make_sale
from tillhouse.operators.calendar_days import (
    build_calendar,
    generate_date_range,
    build_missing_calendar_rows,
)
from tillhouse.operators.fact import Fact
from tillhouse.operators.hierarchy import join_ancestors
from tillhouse.operators.keys import (
    add_members,
    assign_keys,
    get_or_assign_keys,
    with_group_id,
)
from tillhouse.operators.quality import audit
from tillhouse.plans import dimensions as dim
from tillhouse.plans import normalized
from tillhouse.plans.model import Model
from tillhouse.queries import dimensions as dimension_queries
from tillhouse.sources.schemas import BRANCHES, CALENDAR, CUSTOMERS, PRODUCTS, SALES


def names(spark, start, end):
    return spark.range(start, end).selectExpr(
        "nullif(id % 3, 0) as parent", "concat('name ', id) as name"
    )


def test_surrogate_keys_are_contiguous_and_independent_of_order_duplicates_and_plan(
    request, spark
):
    single_task_rows = to_multiset(assign_keys(names(spark, 0, 9000), "id"))
    request.getfixturevalue("as_if_large")
    shuffled_df = names(spark, 0, 9000).union(names(spark, 0, 500)).repartition(5)

    assert sorted(row[0] for row in single_task_rows.elements()) == list(range(1, 9001))
    assert to_multiset(assign_keys(shuffled_df, "id")) == single_task_rows


def test_incremental_loads_assign_keys_above_existing_max(spark, warehouse):
    key_table = warehouse.table(
        "keys", "id bigint, parent bigint, name string, first_load bigint"
    )
    add_members(key_table, names(spark, 5, 10), "id")
    initial_rows = to_multiset(key_table.read())
    add_members(key_table, names(spark, 5, 10), "id")
    assert to_multiset(key_table.read()) == initial_rows
    for _ in range(2):
        add_members(key_table, names(spark, 0, 8), "id")

    assert to_multiset(key_table.read().where("id <= 5")) == initial_rows
    assert to_multiset(
        key_table.read().where("id > 5").select("id", "first_load")
    ) == to_multiset((key, 2) for key in range(6, 11))


def test_existing_member_keeps_key_with_null_name_or_changed_parent(spark):
    existing_df = spark.sql("values (4L, 'Upland'), (7L, null)").toDF("id", "state")
    members_df = spark.sql(
        "values ('East', 'Upland'), ('Other', null), ('Other', null), ('West', 'Island')"
    )
    keyed_df = get_or_assign_keys(members_df.toDF("region", "state"), existing_df, "id")
    assert to_multiset(keyed_df) == to_multiset(
        [(4, "East", "Upland"), (7, "Other", None), (8, "West", "Island")]
    )


def test_city_keys_are_stable_across_loads(spark, sample_dir):
    keys = (
        dimension_queries.stable_city_keys(spark, sample_dir)
        .orderBy("city_id")
        .collect()
    )
    assert [key.city_id for key in keys] == list(range(1, len(keys) + 1))
    assert [key.first_load for key in keys] == sorted(key.first_load for key in keys)
    assert all(
        key.previous_id == (key.city_id if key.first_load == 1 else None)
        for key in keys
    )


def test_group_ids_map_one_to_one_to_label_combinations(spark):
    labels_df = spark.sql(
        "values ('a', null), (null, 'a'), (null, 'a'), (null, null), ('a', 'a')"
    ).toDF("one", "other")
    groups = set(to_multiset(with_group_id(labels_df, ["one", "other"], "group_id")))
    assert len(groups) == len({group[-1] for group in groups}) == 4


@pytest.fixture
def tables(spark, warehouse):
    sources = {
        BRANCHES: [
            (1, "Mill", "Ford", "Upland", "West", None),
            (2, "Quay", "Ford", "Lowland", None, None),
            (3, "Hill", None, "Upland", "East", None),
            (4, "Cart", "Nowhere", None, "North", None),
        ],
        CUSTOMERS: [
            (1, "Ada", "Ford", "Upland", None),
            (2, "Bo", "Cove", "Island", None),
        ],
        PRODUCTS: [
            (1, "Phone", "Devices", "Acme", None),
            (2, "Anvil", "Tools", "Acme", None),
        ],
        CALENDAR: [
            (year, date(year, 1, 1), 1, "Day", 1, "January", "Q1", year, "No")
            for year in (2025, 2026)
        ],
    }
    return dim.NormalizedTables(
        {spec: create_dataframe(spark, spec, rows) for spec, rows in sources.items()},
        warehouse,
    )


def test_stored_model_satisfies_key_constraints_and_distinguishes_same_name_members(
    tables,
):
    findings = audit(tables.build(*dim.DIMENSIONS)).collect()
    assert {finding.constraint_type for finding in findings} == {
        "primary_key",
        "unique",
        "foreign_key",
    }
    assert not [
        finding
        for finding in findings
        if finding.violations or not finding.rows_checked
    ]

    cities_df = join_ancestors(tables[dim.CITY.spec], dim.CITY.spec, tables).select(
        "city_name", "state_name", "region_name"
    )
    assert to_multiset(cities_df) == to_multiset(
        [
            ("Ford", "Upland", "East"),
            (None, "Upland", "East"),
            ("Ford", "Lowland", "Other"),
            ("Cove", "Island", "Other"),
        ]
    )
    assert {row.region_name for row in tables[dim.REGION.spec].collect()} == {
        "East",
        "West",
        "North",
        "Other",
    }
    assert tables[dim.MONTH.spec].count() == 2


def test_brand_in_two_categories_does_not_double_count_revenue(spark, tables):
    sales_df = create_dataframe(
        spark,
        SALES,
        [make_sale(1, "10", product_id=1), make_sale(2, "5", product_id=2)],
    )
    report = normalized.brand_revenue(Model(Fact(sales_df), tables)).collect()

    assert [(row.category_name, row.total_revenue) for row in report] == [
        ("Devices", 10),
        ("Tools", Decimal(5)),
    ]
    assert {row.brand_id for row in report} == {1, 2}
    assert {spec.name for spec in tables} == {
        "dim_category",
        "dim_brand",
        "dim_product",
    }


def test_unique_constraint_allows_multiple_nulls_but_flags_duplicates(spark):
    regions_df = create_dataframe(
        spark, dim.REGION.spec, [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, None)]
    )
    findings_df = audit({dim.REGION.spec: regions_df}).select(
        "constraint_type", "rows_checked", "violations"
    )
    assert to_multiset(findings_df) == to_multiset(
        [("primary_key", 5, 3), ("unique", 5, 3)]
    )


def test_calendar_extends_across_year_boundary(spark):
    def make_date_range(*dates):
        return generate_date_range(
            create_dataframe(
                spark, SALES, [make_sale(1, "1", sale_date=day) for day in dates]
            ),
            "sale_date",
        )

    existing_df = build_calendar(make_date_range(date(2027, 1, 1), date(2027, 1, 2)))
    assert to_multiset(
        build_missing_calendar_rows(
            existing_df, make_date_range(date(2027, 1, 4), None, date(2026, 12, 31))
        )
    ) == to_multiset(
        [
            (3, date(2026, 12, 31), 31, "Thursday", 53, "December", "Q4", 2026, "No"),
            (4, date(2027, 1, 3), 3, "Sunday", 53, "January", "Q1", 2027, "Yes"),
            (5, date(2027, 1, 4), 4, "Monday", 1, "January", "Q1", 2027, "No"),
        ]
    )
