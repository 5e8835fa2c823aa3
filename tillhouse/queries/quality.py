"""Data quality checks for the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import enforcement
from tillhouse.operators import quality
from tillhouse.plans import dimensions, validation
from tillhouse.queries.dimensions import (
    VALID_BRANCHES,
    VALID_CUSTOMERS,
    VALID_PRODUCTS,
    NORMALIZED_TABLES,
)
from tillhouse.queries.normalized import open_normalized
from tillhouse.queries.retail import open_retail
from tillhouse.queries.sql_parts import REVENUE_EXPR, merged
from tillhouse.sources.extracts import SourceTables
from tillhouse.sources.schemas import (
    CUSTOMERS,
    FOOD_ORDERS,
    PRODUCTS,
    RETAIL_SALES,
    SALES_STAGING,
    TableSpec,
)
from tillhouse.sources.tables import Warehouse

AUDITED_TABLES = (
    RETAIL_SALES,
    *RETAIL_SALES.parents,
    FOOD_ORDERS,
    *FOOD_ORDERS.parents,
)

DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, count(*) AS count_occurrences FROM retail_sales GROUP BY ALL HAVING count_occurrences >= 2"""


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale IDs that occur more than once.

    The primary key is not enforced, so duplicates inflate revenue. Null IDs are treated as a single group.
    """
    return quality.find_duplicate_keys(
        SourceTables(spark, data_dir)[RETAIL_SALES], "sale_id"
    )


ORPHAN_CUSTOMERS_SQL = (
    "SELECT * FROM retail_sales ANTI JOIN retail_customers USING (customer_id)"
)


def orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with no matching customer.

    These sales are excluded from all customer reports. A null `customer_id` counts as unmatched.
    """
    tables = SourceTables(spark, data_dir)
    return quality.orphans(tables[RETAIL_SALES], tables[CUSTOMERS], "customer_id")


ORPHAN_PRODUCTS_SQL = (
    "SELECT * FROM retail_sales ANTI JOIN retail_products USING (product_id)"
)


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with no matching product.

    These sales are excluded from all product reports. A null `product_id` counts as unmatched.
    """
    tables = SourceTables(spark, data_dir)
    return quality.orphans(tables[RETAIL_SALES], tables[PRODUCTS], "product_id")


NEW_ROW_COUNT_SQL = f"""
SELECT high_water, (SELECT count(*) FROM {merged()} WHERE sale_id > high_water) AS total_newly_inserted_records
FROM (SELECT max(sale_id) AS high_water FROM retail_sales)"""


def new_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merged sales with an ID above the pre-merge high-water mark.

    These IDs are new to the table, so the merge inserts each exactly once and counting distinct staged IDs is enough.
    """
    tables = SourceTables(spark, data_dir)
    max_sale_id = tables[RETAIL_SALES].agg(F.max("sale_id")).scalar()
    return quality.count_above_high_water_mark(
        tables[SALES_STAGING].select("sale_id").distinct(), "sale_id", max_sale_id
    )


UNMATCHED_COUNTS_SQL = """
SELECT (SELECT count(*) FROM retail_sales ANTI JOIN retail_customers USING (customer_id)) AS unmatched_customers,
       (SELECT count(*) FROM retail_sales ANTI JOIN retail_products USING (product_id)) AS unmatched_products,
       (SELECT count(*) FROM retail_sales ANTI JOIN retail_branches USING (branch_id)) AS unmatched_branches,
       (SELECT count(*) FROM retail_sales ANTI JOIN retail_calendar USING (date_id)) AS unmatched_dates"""


def unmatched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched sales for each of the four dimensions.

    This is a quick post-load check for missing dimension files. A sale can be included in more than one count.
    """
    return validation.unmatched_counts(
        open_retail(spark, data_dir), RETAIL_SALES.parents
    )


FACT_PROFILE_SQL = (
    "SELECT count(*) AS total_sales_records, {} FROM retail_sales".format(
        ", ".join(
            f"count(DISTINCT {key}) AS distinct_{dim_name}"
            for key, dim_name in validation.DIMENSION_NAMES_BY_KEY.items()
        )
    )
)


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales row count and the exact distinct count of each foreign key.

    A sudden change between loads suggests a missing or duplicated file. Unmatched IDs are included in the counts.
    """
    return validation.fact_profile(SourceTables(spark, data_dir)[RETAIL_SALES])


_PRIMARY_KEY_CHECK_TEMPLATE = """
SELECT '{0.name}' AS table_name, '{0.key}' AS column_name, 'primary_key' AS constraint_type, count(*) AS rows_checked,
       count(*) FILTER ({0.key} IS NULL OR copies > 1) AS violations
FROM (SELECT {0.key}, count(*) OVER (PARTITION BY {0.key}) AS copies FROM {0.name})"""
_FOREIGN_KEY_CHECK_TEMPLATE = """
SELECT '{0.name}', '{1.key}', 'foreign_key', (SELECT count(*) FROM {0.name}), count(*)
FROM {0.name} ANTI JOIN {1.name} USING ({1.key})"""
CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    [_PRIMARY_KEY_CHECK_TEMPLATE.format(spec) for spec in AUDITED_TABLES]
    + [
        _FOREIGN_KEY_CHECK_TEMPLATE.format(spec, parent)
        for spec in AUDITED_TABLES
        for parent in spec.parents
    ]
)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared primary and foreign key in the retail and food models.

    The storage layer does not enforce these constraints. A row violates a primary key if its key is null or duplicated,
    and a foreign key if its value is null or unmatched. Constraints without violations are reported with a count of 0.
    """
    tables = SourceTables(spark, data_dir)
    return quality.audit({spec: tables[spec] for spec in AUDITED_TABLES})


def _build_outcomes_sql(spec: TableSpec) -> str:
    foreign_key_cases = " ".join(
        f"WHEN NOT EXISTS (FROM judged_{parent.name} WHERE {parent.key} = own.{parent.key} AND outcome = 'published') "
        f"THEN 'unknown_{parent.key.removesuffix('_id')}'"
        for parent in spec.parents
    )
    return f"""judged_{spec.name} AS (
    SELECT *, CASE WHEN {spec.key} IS NULL THEN 'null_key'
        WHEN (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.name}) WHERE {spec.key} = own.{spec.key}) > 1
        THEN 'conflicting_key' WHEN copy > 1 THEN 'duplicate' {foreign_key_cases} ELSE 'published' END AS outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(spec.columns)}) AS copy FROM {spec.name}) AS own)"""


_DIMENSION_OUTCOMES_TEMPLATE = "UNION ALL SELECT '{0.name}', outcome, count(*), NULL FROM judged_{0.name} GROUP BY outcome"
ENFORCED_KEYS_SQL = f"""
WITH {", ".join(map(_build_outcomes_sql, (*RETAIL_SALES.parents, RETAIL_SALES)))}
SELECT 'retail_sales' AS table_name, outcome, count(*) AS row_count, {REVENUE_EXPR} AS total_revenue
FROM judged_retail_sales GROUP BY outcome {" ".join(map(_DIMENSION_OUTCOMES_TEMPLATE.format, RETAIL_SALES.parents))}"""


def enforced_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the retail star schema with all keys enforced, and return row counts and revenue by table and outcome.

    Each table's outcomes sum to its input, showing how much data the key constraints reject and why.
    """
    return enforcement.run(
        RETAIL_SALES, SourceTables(spark, data_dir), Warehouse.temporary(spark)
    )


def _build_normalized_audit_sql() -> str:
    """Build the normalized model's audit SQL. Only source keys can have violations; generated keys are always valid."""
    table_ctes = ", ".join(
        f"{spec.name} AS {subquery}" for spec, subquery in NORMALIZED_TABLES.items()
    )
    checks = [
        _PRIMARY_KEY_CHECK_TEMPLATE.format(spec)
        for spec in (dimensions.FACT, *dimensions.FACT.parents)
    ]
    checks += [
        _FOREIGN_KEY_CHECK_TEMPLATE.format(dimensions.FACT, parent)
        for parent in dimensions.FACT.parents
    ]
    for spec in NORMALIZED_TABLES:
        generated_keys = (
            {} if spec in dimensions.FACT.parents else {spec.key: "primary_key"}
        )
        generated_keys |= dict.fromkeys(spec.unique, "unique") | {
            parent.key: "foreign_key" for parent in spec.parents
        }
        checks += [
            f"SELECT '{spec.name}', '{column}', '{constraint_type}', count(*), 0 FROM {spec.name}"
            for column, constraint_type in generated_keys.items()
        ]
    return f"WITH fact_sales AS (FROM retail_sales), {table_ctes} {' UNION ALL '.join(checks)}"


NORMALIZED_AUDIT_SQL = _build_normalized_audit_sql()


def normalized_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized model, and count the violations of each of its primary, unique and foreign keys."""
    return validation.normalized_audit(
        open_normalized(spark, data_dir, *dimensions.DIMENSIONS)
    )


HIERARCHY_CONFLICTS_SQL = """
SELECT level_name, member_name, count(DISTINCT parent) AS parent_count, count(*) AS source_rows
FROM (SELECT 'state' AS level_name, state AS member_name, coalesce(region, 'Other') AS parent FROM retail_branches
      UNION ALL SELECT 'city', city, state FROM retail_branches
      UNION ALL SELECT 'city', city, state FROM retail_customers
      UNION ALL SELECT 'brand', brand, category FROM retail_products)
WHERE member_name IS NOT NULL AND parent IS NOT NULL GROUP BY ALL HAVING parent_count >= 2"""


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, city and brand names that have more than one parent.

    Joining on these names alone would fan out rows and inflate revenue, so review them before any such join.
    """
    return dimensions.hierarchy_conflicts(SourceTables(spark, data_dir))


RECONCILIATION_SQL = " UNION ALL ".join(
    f"""
SELECT '{dim_name}' AS dimension_name, *
FROM (SELECT count(*) AS fact_rows, {REVENUE_EXPR} AS fact_revenue FROM retail_sales)
POSITIONAL JOIN (
    SELECT count(*) AS star_rows, {REVENUE_EXPR} AS star_revenue FROM retail_sales JOIN {star_table} USING ({dim_name}_id))
POSITIONAL JOIN (
    SELECT count(*) AS normalized_rows, {REVENUE_EXPR} AS normalized_revenue
    FROM retail_sales JOIN {normalized_relation} USING ({dim_name}_id))"""
    for dim_name, star_table, normalized_relation in (
        ("customer", "retail_customers", VALID_CUSTOMERS),
        ("product", "retail_products", VALID_PRODUCTS),
        ("branch", "retail_branches", VALID_BRANCHES),
        ("date", "retail_calendar", "retail_calendar"),
    )
)


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and revenue before and after each dimension join, in the star and normalized models.

    Explains why report totals differ from the fact table: unmatched keys drop sales, duplicate keys cause join fan-out,
    and the normalized model also excludes dimension members with no location or brand.
    """
    return validation.reconciliation(open_retail(spark, data_dir))
