"""Normalize a flat dimension into hierarchy level tables that reference their parents by surrogate key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.keys import assign_keys, get_or_assign_keys
from tillhouse.operators.skew import salted_join
from tillhouse.sources.extracts import Tables
from tillhouse.sources.schemas import Field, TableSpec


@dataclass(frozen=True)
class Level:
    """A level of a hierarchy, such as city within state.

    A member is identified by its name and parent, so the same city name in two states yields two members. At the top
    level, or with `unique_names`, the name alone is the natural key. A null name is also a member, but no rows
    reference it.
    """

    noun: str
    label: Field
    parent: "Level | None" = None
    unique_names: bool = False

    @property
    def key(self) -> str:
        return f"{self.noun}_id"

    @property
    def qualifier(self) -> "Level | None":
        """The parent level, if it is needed to disambiguate members with the same name."""
        return None if self.unique_names else self.parent

    @property
    def path(self) -> list[str]:
        """The name columns that form a member's natural key, highest level first."""
        return [*(self.qualifier.path if self.qualifier else []), self.label.name]

    @property
    def spec(self) -> TableSpec:
        """The definition of the level's table: id, parent id and name."""
        parents = (self.parent.spec,) if self.parent else ()
        fields = (
            Field(self.key),
            *(Field(parent.key) for parent in parents),
            self.label,
        )
        return TableSpec(
            f"dim_{self.noun}",
            fields,
            parents,
            unique=() if self.qualifier else (self.label.name,),
        )


def build_level_members(
    level: Level, df: DataFrame, previous_tables: Tables | None = None
) -> DataFrame:
    """Return a level's distinct members in `df`, with their surrogate key, name and parent's natural key.

    Members that exist in `previous_tables`, the output of an earlier build, keep their surrogate keys.
    """
    parent_cols = level.parent.path if level.parent else []
    members = (df.dropna(subset=parent_cols) if parent_cols else df).select(
        *parent_cols, level.label.name
    )
    if previous_tables is None:
        return assign_keys(members, level.key)
    existing_members = join_ancestors(
        previous_tables[level.spec], level.spec, previous_tables
    )
    return get_or_assign_keys(
        members, existing_members.select(level.key, *level.path), level.key
    )


def replace_names_with_key(
    df: DataFrame, level: Level, members: DataFrame
) -> DataFrame:
    """Replace a level's natural key with its surrogate key. Rows with a null name are dropped; none are duplicated."""
    *parent_cols, name_col = level.path
    return salted_join(
        df, members.select(level.key, *level.path), name_col, also_on=parent_cols
    ).drop(*level.path)


def join_ancestors(df: DataFrame, spec: TableSpec, tables: Tables) -> DataFrame:
    """Recursively join `df` to its parent tables up to the top of the hierarchy, adding each level's columns."""
    for parent in spec.parents:
        df = join_ancestors(salted_join(df, tables[parent], parent.key), parent, tables)
    return df
