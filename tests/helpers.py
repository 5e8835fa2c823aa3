"""Helpers for building small test inputs and inspecting results and query plans."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tillhouse.sources import schemas

EXTRACTS = (
    schemas.RETAIL_SALES,
    *schemas.RETAIL_SALES.parents,
    schemas.SALES_STAGING,
    schemas.FOOD_ORDERS,
    *schemas.FOOD_ORDERS.parents,
    schemas.LANDING_FILES,
    schemas.LANDING_LINES,
)
ARROW_TYPES = {
    schemas.BIGINT: pa.int64(),
    schemas.MONEY: pa.decimal128(10, 2),
    schemas.DATE: pa.date32(),
    schemas.TIME: pa.timestamp("us"),
    schemas.TEXT: pa.string(),
}


class Outage(Exception):
    """Simulated failure that aborts a run partway through."""


def arrow_table(spec, rows):
    schema = pa.schema([(field.name, ARROW_TYPES[field.type]) for field in spec.fields])
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, spec, rows):
    return spark.createDataFrame(arrow_table(spec, rows), spec.ddl)


def make_sale(
    sale_id,
    amount,
    branch_id=1,
    quantity=1,
    sale_date=None,
    customer_id=1,
    product_id=1,
):
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        sale_id,
        customer_id,
        product_id,
        branch_id,
        quantity,
        sale_date,
        decimal_amount,
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def write_extracts(directory, rows_by_spec):
    for spec in EXTRACTS:
        table = arrow_table(spec, rows_by_spec.get(spec, []))
        pq.write_table(table, directory / f"{spec.name}.parquet", row_group_size=100)
    return str(directory)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for spec in EXTRACTS:
            connection.execute(
                f"CREATE VIEW {spec.name} AS SELECT * FROM '{data_dir}/{spec.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def write_landing_file(landing, delivery, feed, name, text):
    """Write a plain text file to the landing directory."""
    path = Path(landing.path, delivery, f"feed={feed}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def list_parquet_files(directory):
    return {path for path in Path(directory).rglob("*.parquet")}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row.partition
        for row in df.withColumn("partition", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def fail_once(monkeypatch, target, method_name, when=lambda *args: True, after=False):
    """Patch a method to raise Outage on the first matching call, before or after running the original."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args, **kwargs)
        raise Outage(method_name)

    monkeypatch.setattr(target, method_name, inject_failure)
