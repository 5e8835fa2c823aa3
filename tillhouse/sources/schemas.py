"""Explicit schemas for the source tables and CSV feeds. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

BIGINT = "bigint"
MONEY = "decimal(10,2)"
DATE = "date"
TIME = "timestamp_ntz"
TEXT = "string"


@dataclass(frozen=True)
class Field:
    """A typed column. `width` is the maximum string length in code points."""

    name: str
    type: str = BIGINT
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Key constraints are declared for audits and are not enforced on write.

    The first column is the primary key. Each table in `parents` is referenced by a foreign key with the same name as
    that parent's primary key.
    """

    name: str
    fields: tuple[Field, ...]
    parents: tuple["TableSpec", ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def lineage(self) -> list["TableSpec"]:
        """This table and every table it references, directly or transitively."""
        return [self, *(spec for parent in self.parents for spec in parent.lineage)]

    def select(self, *columns: str) -> Self:
        """Return a copy with only the given columns, in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        parents = tuple(parent for parent in self.parents if parent.key in columns)
        unique_cols = tuple(column for column in self.unique if column in columns)
        return replace(
            self,
            fields=tuple(fields_by_name[column] for column in columns),
            parents=parents,
            unique=unique_cols,
        )

    def with_widths(self, **widths: int) -> Self:
        """Return a copy with the widths of the given columns overridden."""
        fields = tuple(
            replace(field, width=widths.get(field.name, field.width))
            for field in self.fields
        )
        return replace(self, fields=fields)

    def named(self, name: str) -> Self:
        return replace(self, name=name)


CUSTOMERS = TableSpec(
    "retail_customers",
    (
        Field("customer_id"),
        Field("customer_name", TEXT, 100),
        Field("city", TEXT, 50),
        Field("state", TEXT, 50),
        Field("membership", TEXT, 20),
    ),
)
PRODUCTS = TableSpec(
    "retail_products",
    (
        Field("product_id"),
        Field("product_name", TEXT, 100),
        Field("category", TEXT, 50),
        Field("brand", TEXT, 50),
        Field("price", MONEY),
    ),
)
BRANCHES = TableSpec(
    "retail_branches",
    (
        Field("branch_id"),
        Field("branch_name", TEXT, 100),
        Field("city", TEXT, 50),
        Field("state", TEXT, 50),
        Field("region", TEXT, 50),
        Field("manager_name", TEXT, 100),
    ),
)
CALENDAR = TableSpec(
    "retail_calendar",
    (
        Field("date_id"),
        Field("calendar_date", DATE),
        Field("day_of_month"),
        Field("day_name", TEXT, 20),
        Field("week_no"),
        Field("month_name", TEXT, 20),
        Field("quarter_name", TEXT, 10),
        Field("year_number"),
        Field("is_weekend", TEXT, 10),
    ),
)
SALES = TableSpec(
    "sales",
    (
        Field("sale_id"),
        Field("customer_id"),
        Field("product_id"),
        Field("branch_id"),
        Field("quantity"),
        Field("sale_date", DATE),
        Field("total_amount", MONEY),
    ),
    parents=(CUSTOMERS, PRODUCTS, BRANCHES),
)
RETAIL_SALES = TableSpec(
    "retail_sales",
    (*SALES.fields, Field("date_id")),
    parents=(*SALES.parents, CALENDAR),
)
SALES_STAGING = TableSpec(
    "sales_staging", (Field("staging_id"), Field("loaded_at", TIME), *SALES.fields)
)
FACT_SALES = RETAIL_SALES.named("fact_sales").select(
    "sale_id",
    "customer_id",
    "product_id",
    "branch_id",
    "date_id",
    "quantity",
    "total_amount",
)

FOOD_CUSTOMERS = TableSpec(
    "food_customers",
    (
        Field("customer_id"),
        Field("first_name", TEXT, 50),
        Field("last_name", TEXT, 50),
        Field("email", TEXT, 100),
        Field("phone", TEXT, 20),
        Field("address", TEXT, 100),
    ),
)
FOOD_ITEMS = TableSpec(
    "food_items",
    (
        Field("food_id"),
        Field("food_name", TEXT, 100),
        Field("price", MONEY),
        Field("category", TEXT, 50),
        Field("availability", TEXT, 20),
    ),
)
FOOD_ORDERS = TableSpec(
    "food_orders",
    (
        Field("order_id"),
        Field("customer_id"),
        Field("food_id"),
        Field("quantity"),
        Field("order_date", TIME),
        Field("status", TEXT, 30),
        Field("total_amount", MONEY),
    ),
    parents=(FOOD_CUSTOMERS, FOOD_ITEMS),
)

LANDING_FILES = TableSpec(
    "landing_files",
    (
        Field("file_id"),
        Field("file_name", TEXT),
        Field("feed", TEXT),
        Field("arrived_at", TIME),
    ),
)
LANDING_LINES = TableSpec(
    "landing_lines", (Field("file_id"), Field("line_no"), Field("line_text", TEXT))
)

# Reduced schemas for producers that don't supply state or brand columns.
COMPACT_CUSTOMERS = CUSTOMERS.select(
    "customer_id", "customer_name", "city", "membership"
).with_widths(customer_name=50)
COMPACT_PRODUCTS = PRODUCTS.select("product_id", "product_name", "category", "price")

FeedSchemas = Mapping[str, TableSpec]

# The schema of each CSV feed, with fields in file order.
FEED_SCHEMAS: FeedSchemas = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "branches": BRANCHES,
    "calendar": CALENDAR,
    "sales_history": SALES,
    "new_sales": SALES,
    "fact_sales": FACT_SALES,
    "food_customers": FOOD_CUSTOMERS,
    "food_items": FOOD_ITEMS,
    "food_orders": FOOD_ORDERS,
}
