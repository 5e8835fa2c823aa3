"""The normalized (snowflake) schema: three hierarchies, and four dimensions that reference their leaf levels.

customer, branch -> city -> state -> region
product -> brand -> category
date -> month -> quarter -> year
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.hierarchy import (
    Level,
    replace_names_with_key,
    build_level_members,
)
from tillhouse.operators.quality import find_parent_conflicts
from tillhouse.operators.skew import is_broadcastable
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Tables
from tillhouse.sources.schemas import (
    BRANCHES,
    CALENDAR,
    CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    TEXT,
    Field,
    TableSpec,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Warehouse

# Fallback for branches with a null region, and for states with customers but no branches.
DEFAULT_REGION = "Other"

REGION = Level("region", Field("region_name", TEXT, 50))
STATE = Level("state", Field("state_name", TEXT, 50), REGION, unique_names=True)
CITY = Level("city", Field("city_name", TEXT, 50), STATE)
CATEGORY = Level("category", Field("category_name", TEXT, 50))
BRAND = Level("brand", Field("brand_name", TEXT, 50), CATEGORY)
YEAR = Level("year", Field("year_number"))
QUARTER = Level("quarter", Field("quarter_name", TEXT, 10), YEAR)
MONTH = Level("month", Field("month_name", TEXT, 20), QUARTER)
LEVELS = (REGION, STATE, CITY, CATEGORY, BRAND, YEAR, QUARTER, MONTH)


@dataclass(frozen=True)
class Dimension:
    """A flat source table with its hierarchy columns replaced by a foreign key to the leaf level."""

    noun: str
    source: TableSpec
    level: Level
    columns: tuple[str, ...]

    @property
    def spec(self) -> TableSpec:
        """The table spec for this dimension."""
        fields = (*self.source.fields, Field(self.level.key))
        return TableSpec(f"dim_{self.noun}", fields, (self.level.spec,)).select(
            *self.columns
        )

    def keeps(self) -> Column:
        """Return a predicate matching `labelled` source rows whose hierarchy columns are all non-null."""
        return expr(" and ".join(f"{column} is not null" for column in self.level.path))


CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    CITY,
    ("customer_id", "customer_name", "city_id", "membership"),
)
PRODUCT = Dimension(
    "product", PRODUCTS, BRAND, ("product_id", "product_name", "brand_id", "price")
)
BRANCH = Dimension(
    "branch", BRANCHES, CITY, ("branch_id", "branch_name", "city_id", "manager_name")
)
DATE = Dimension(
    "date",
    CALENDAR,
    MONTH,
    (
        "date_id",
        "calendar_date",
        "month_id",
        "day_of_month",
        "day_name",
        "week_no",
        "is_weekend",
    ),
)
DIMENSIONS = (CUSTOMER, PRODUCT, BRANCH, DATE)

PARTS = {entity.spec: entity for entity in (*LEVELS, *DIMENSIONS)}
FACT = replace(FACT_SALES, parents=tuple(dimension.spec for dimension in DIMENSIONS))


class NormalizedTables(dict[TableSpec, DataFrame]):
    """Level and dimension tables, each built from the flat sources and written on first access.

    If the tables of an `earlier` build are given, existing members keep their surrogate keys and new members get
    higher ones.
    """

    def __init__(
        self, sources: Tables, warehouse: Warehouse, earlier: Tables | None = None
    ):
        super().__init__()
        self.sources = sources
        self.warehouse = warehouse
        self.earlier = earlier
        self._members: dict[Level, DataFrame] = {}

    def build(self, *entities: Level | Dimension) -> Self:
        """Build and write any missing tables for the given entities and their ancestor levels.

        Surrogate keys depend only on the members, so tables are written concurrently without waiting for their parents.
        """
        missing_specs = {
            spec for entity in entities for spec in entity.spec.lineage
        } - self.keys()
        missing_entities = [
            entity for spec, entity in PARTS.items() if spec in missing_specs
        ]
        levels = [entity for entity in missing_entities if isinstance(entity, Level)]
        spark = self.warehouse.spark
        member_dfs = run_concurrently(
            spark, [partial(self._key, level, self._names(level)) for level in levels]
        )
        self._members.update(zip(levels, member_dfs))
        stored_dfs = run_concurrently(
            spark, [partial(self._store, entity) for entity in missing_entities]
        )
        self.update(zip((entity.spec for entity in missing_entities), stored_dfs))
        return self

    def __missing__(self, spec: TableSpec) -> DataFrame:
        return self.build(PARTS[spec])[spec]

    def _key(self, level: Level, names_df: DataFrame) -> DataFrame:
        members_df = build_level_members(level, names_df, self.earlier)
        # Joining to existing keys makes Spark overestimate the level's size; materializing restores the estimate.
        return members_df if self.earlier is None else materialize(members_df)

    def _store(self, entity: Level | Dimension) -> DataFrame:
        if isinstance(entity, Level):
            df, parent = self._members[entity], entity.parent
        else:
            df = labelled(self.sources[entity.source])
            parent = entity.level
        if parent:
            df = replace_names_with_key(df, parent, self._members[parent])
        return self.warehouse.replace(entity.spec.name, df.select(*entity.spec.columns))

    def _names(self, level: Level) -> DataFrame:
        if level in (CATEGORY, BRAND):
            return self._brands
        if level in (YEAR, QUARTER, MONTH):
            return self.sources[CALENDAR]
        if level == CITY:
            return self._places
        # If a state's branches list several regions, take the minimum region name to avoid join fan-out.
        states_df = self._places.groupBy("state_name").agg(
            F.min("region_name").alias("region_name")
        )
        if level == REGION:
            states_df = states_df.unionByName(
                labelled(self.sources[BRANCHES]).select(*states_df.columns)
            )
        return states_df.fillna({"region_name": DEFAULT_REGION})

    @cached_property
    def _places(self) -> DataFrame:
        return _materialize_distinct_names(get_locations(self.sources))

    @cached_property
    def _brands(self) -> DataFrame:
        return _materialize_distinct_names(
            labelled(self.sources[PRODUCTS]).select(*BRAND.path)
        )


def _materialize_distinct_names(names_df: DataFrame) -> DataFrame:
    """Deduplicate and materialize a large input for reuse by several tables. Return a small input unchanged."""
    return names_df if is_broadcastable(names_df) else materialize(names_df.distinct())


def labelled(source_df: DataFrame) -> DataFrame:
    """Rename a flat table's hierarchy columns to match the level tables, e.g. `city` to `city_name`."""
    return source_df.withColumnsRenamed(
        {level.noun: level.label.name for level in LEVELS}
    )


def get_locations(sources: Tables) -> DataFrame:
    """Return the location of every branch and customer row. The region is null for customers."""
    branches_df = labelled(sources[BRANCHES]).select(
        "region_name", "state_name", "city_name"
    )
    customers_df = labelled(sources[CUSTOMERS]).select("state_name", "city_name")
    return branches_df.unionByName(customers_df, allowMissingColumns=True)


def hierarchy_conflicts(sources: Tables) -> DataFrame:
    """Return states, cities and brands with multiple parents, where joining on name alone would inflate revenue."""
    sources_by_level = {
        STATE: labelled(sources[BRANCHES]).fillna({"region_name": DEFAULT_REGION}),
        CITY: get_locations(sources),
        BRAND: labelled(sources[PRODUCTS]),
    }
    conflict_dfs = []
    for level, df in sources_by_level.items():
        level_conflicts_df = find_parent_conflicts(
            df, level.label.name, level.parent.label.name
        )
        conflict_dfs.append(
            level_conflicts_df.selectExpr(f"'{level.noun}' as level_name", "*")
        )
    return reduce(DataFrame.unionByName, conflict_dfs)
