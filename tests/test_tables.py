from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import to_multiset, list_parquet_files, create_dataframe
from tillhouse.operators.cursor import ChangeCursor
from tillhouse.sources.loader import validate_and_replace_table
from tillhouse.sources.schemas import COMPACT_CUSTOMERS, CUSTOMERS, SALES
from tillhouse.sources.scratch import Scratch, get_checkpoint_dir
from tillhouse.sources.tables import Warehouse, create_literal_df


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_overwrites_rows_and_schema_without_deleting_files(spark, warehouse):
    warehouse.replace("items", spark.range(3).selectExpr("id", "'old' as note"))
    files_before = list_parquet_files(warehouse.path)
    warehouse.replace("items", warehouse.read("items").selectExpr("id + 10 as id"))

    assert warehouse.read("items").columns == ["id"]
    assert ids(warehouse.read("items")) == [10, 11, 12]
    assert files_before < list_parquet_files(warehouse.path)


def test_append_resolves_columns_by_name_and_casts_types(spark, warehouse):
    warehouse.create(SALES)
    warehouse.table("sales").append(
        spark.sql("select 7 as total_amount, '2026-07-15' as sale_date, 1 as SALE_ID")
    )

    assert to_multiset(warehouse.read("sales")) == to_multiset(
        [(1, None, None, None, None, date(2026, 7, 15), Decimal(7))]
    )
    with pytest.raises(ValueError, match="no column discount"):
        warehouse.table("sales").append(spark.sql("select 1 as discount"))


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("items", "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)

    assert ids(table.read()) == [0, 1]
    assert ids(table.read(after=0)) == [1]
    assert ids(table.read(through=0)) == [0]


def test_follow_copies_each_batch_once_and_resets_when_source_is_replaced(
    spark, warehouse
):
    source = warehouse.table("source", "id bigint, note string")
    target = warehouse.table("copy", "id bigint")
    for start in (0, 1):
        source.append(spark.range(start, start + 1))
        target.follow(source)
        target.follow(source)
    assert ids(target.read()) == [0, 1]

    source.replace(spark.range(5, 6).selectExpr("id", "'fresh' as note"))
    source.append(spark.range(6, 7))
    target.follow(source)
    assert to_multiset(warehouse.read("copy")) == to_multiset([(5,), (6,)])


def test_table_names_lists_only_committed_tables(spark, warehouse):
    for name in ("items", "reports/totals"):
        warehouse.replace(name, spark.range(1))
    Path(warehouse.path, "unfinished", "000000-1-replace").mkdir(parents=True)
    assert warehouse.table_names() == ["items", "reports/totals"]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("items")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 8, numPartitions=4).selectExpr(
                "if(id = 7, raise_error('lost'), id) as id"
            )
        )
    assert ids(table.read()) == [0, 1]

    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.table("items", "id bigint").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("items")


def test_warehouse_path_may_contain_glob_characters(spark, tmp_path):
    assert ids(
        Warehouse(spark, str(tmp_path / "q[1] {a,b}")).replace("items", spark.range(2))
    ) == [0, 1]


def test_create_literal_df_preserves_special_characters(spark):
    row = (1, "O'Hara \\n", None, "", "\U0001f600")
    assert to_multiset(create_literal_df(spark, CUSTOMERS, [row])) == to_multiset([row])


def test_string_exceeding_max_length_is_rejected_not_truncated(spark, warehouse):
    rows = [
        (1, "\U0001f600" * 50, None, None, None),
        (2, "x" * 51, None, None, "y" * 21),
    ]
    valid_df = validate_and_replace_table(
        warehouse,
        COMPACT_CUSTOMERS.named("customers"),
        create_dataframe(spark, CUSTOMERS, rows),
    )

    assert to_multiset(valid_df) == to_multiset([(1, "\U0001f600" * 50, None, None)])
    assert to_multiset(warehouse.read("customers_rejects")) == to_multiset(
        [(2, "x" * 51, None, "y" * 21, "customer_name", "too_long")]
    )


def test_cursor_advances_only_after_successful_consume(spark, warehouse):
    source = warehouse.table("items", "id bigint")
    cursor = ChangeCursor(source, warehouse.table("position"))
    source.append(spark.range(2))
    assert ids(cursor.pending()) == ids(cursor.pending()) == [0, 1]

    with pytest.raises(ZeroDivisionError):
        cursor.consume(lambda pending_df: 1 / 0)
    consumed_ids = []
    assert cursor.consume(lambda pending_df: consumed_ids.extend(ids(pending_df)))
    assert not cursor.consume(pytest.fail)
    source.append(spark.range(2, 3))

    assert consumed_ids == [0, 1]
    assert ids(ChangeCursor(source, warehouse.table("position")).pending()) == [2]


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    other_scratch_df = Scratch(spark).keep(spark.range(1))
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_dir(spark))
        assert ids(scratch.keep(spark.range(2))) == [0, 1]

    assert not Path(scratch.path.removeprefix("file:")).exists()
    assert ids(other_scratch_df) == [0]


def test_checkpoint_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )

    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
