"""Tests for file ingestion. All input files, including the malformed records, are synthetic."""

import gzip
import os
import random
from datetime import datetime
from pathlib import Path
from shutil import copytree

import pytest

from tests.helpers import (
    Outage,
    to_multiset,
    write_landing_file,
    fail_once,
    list_parquet_files,
    create_dataframe,
    get_physical_plan,
)
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.loader import FileLoader, OnError, refused_files
from tillhouse.sources.records import CsvFormat
from tillhouse.sources.schemas import (
    LANDING_FILES,
    LANDING_LINES,
    TEXT,
    Field,
    TableSpec,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.uploads import UPLOAD_FORMAT, Uploads

ITEMS = TableSpec("items", (Field("item_id"), Field("label", TEXT, 5)))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"))


def make_loader(warehouse, on_error=OnError.SKIP_RECORD):
    return FileLoader(warehouse, "items", "items", ITEMS, on_error)


def get_loaded_item_ids(warehouse):
    return sorted(row.item_id for row in make_loader(warehouse).rows().collect())


def test_inventory_lists_file_size_arrival_time_and_duplicate_flag(spark, landing):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    for delivery, feed, hour in (
        ("tuesday", "items", 2),
        ("monday", "items", 1),
        ("monday", "notes", 3),
    ):
        os.utime(
            write_landing_file(landing, delivery, feed, "a [1] 100%.csv", "é" * hour),
            (0, hour * 3600),
        )

    assert to_multiset(
        landing.inventory().select(
            "feed", "file_name", "arrived_at", "size_bytes", "is_repeat"
        )
    ) == to_multiset(
        [
            ("items", "a [1] 100%.csv", datetime(1970, 1, 1, 1), 2, False),
            ("items", "a [1] 100%.csv", datetime(1970, 1, 1, 2), 4, True),
            ("notes", "a [1] 100%.csv", datetime(1970, 1, 1, 3), 6, False),
        ]
    )


def test_each_line_is_classified_as_header_blank_loaded_or_rejected(landing, warehouse):
    write_landing_file(
        landing,
        "monday",
        "items",
        "blank header [1].csv",
        "\r\n1,a\r\n  \r\n\t\r\nitem_id,label\r\n2,b",
    )
    write_landing_file(
        landing, "monday", "items", "valid header.csv", "99,z\n3,c\n4,too long\n"
    )
    write_landing_file(landing, "monday", "items", "only header.csv", "item_id,label")
    write_landing_file(landing, "monday", "items", "packed.csv.gz", "").write_bytes(
        gzip.compress(b"item_id,label\n5,e")
    )
    loader = make_loader(warehouse)
    loader.load(landing)

    assert get_loaded_item_ids(warehouse) == [1, 2, 3, 5]
    assert to_multiset(loader.rejects.read().drop("file_id", "feed")) == to_multiset(
        [
            (4, "field_count", None, "\t"),
            (5, "bad_value", "item_id", "item_id,label"),
            (3, "too_long", "label", "4,too long"),
        ]
    )
    assert to_multiset(
        loader.ledger.read().select("rows_parsed", "errors_seen")
    ) == to_multiset([(4, 2), (2, 1), (0, 0), (1, 0)])


def test_refuse_file_mode_rejects_only_files_with_malformed_records(landing, warehouse):
    write_landing_file(landing, "monday", "items", "faulty.csv", "header\n1,a\nx,b\n3")
    write_landing_file(landing, "monday", "items", "sound.csv", "header\n4,d")
    loader = make_loader(warehouse, OnError.REFUSE_FILE)
    loader.load(landing)

    assert get_loaded_item_ids(warehouse) == [4]
    assert to_multiset(
        refused_files(loader).select("file_name", "errors_seen", "line_no", "line_text")
    ) == to_multiset([("faulty.csv", 2, 3, "x,b")])


def test_load_deduplicates_by_file_name_unless_forced_or_table_is_replaced(
    landing, warehouse
):
    os.utime(
        write_landing_file(landing, "monday", "items", "a.csv", "header\n1,a"), (0, 0)
    )
    make_loader(warehouse).load(landing)
    write_landing_file(landing, "tuesday", "items", "a.csv", "header\n2,b")
    write_landing_file(landing, "tuesday", "items", "A.csv", "header\n3,c")
    make_loader(warehouse).load(landing)
    files_before = list_parquet_files(warehouse.path)
    make_loader(warehouse).load(landing)
    assert get_loaded_item_ids(warehouse) == [1, 3]
    assert list_parquet_files(warehouse.path) == files_before

    make_loader(warehouse).load(landing, force=True)
    assert get_loaded_item_ids(warehouse) == [1, 1, 2, 3, 3]
    make_loader(warehouse).load(landing, replace=True)
    assert get_loaded_item_ids(warehouse) == [1, 3]


def test_repeats_option_loads_each_upload_once_and_allows_resending_rejected_file(
    landing, warehouse
):
    loader = FileLoader(
        warehouse, "items", "items", ITEMS, OnError.REFUSE_FILE, repeats=True
    )
    for delivery, text in (
        ("monday", "header\n1,a\nx,b"),
        ("tuesday", "header\n1,a\n2,b"),
    ):
        write_landing_file(landing, delivery, "items", "a.csv", text)
        loader.load(landing)
        loader.load(landing)

    assert get_loaded_item_ids(warehouse) == [1, 2]
    assert to_multiset(
        loader.ledger.read().select("status", "rows_parsed")
    ) == to_multiset([("refused", 2), ("loaded", 2)])


def test_copied_landing_zone_is_not_reloaded(spark, landing, warehouse, tmp_path):
    write_landing_file(landing, "monday", "items", "a.csv", "header\n1,a")
    loader = FileLoader(warehouse, "items", "items", ITEMS, repeats=True)
    loader.load(landing)
    loader.load(LandingZone(spark, str(copytree(landing.path, tmp_path / "elsewhere"))))
    assert get_loaded_item_ids(warehouse) == [1]


def test_empty_file_is_listed_and_counts_for_file_name_deduplication(
    landing, warehouse
):
    os.utime(write_landing_file(landing, "monday", "items", "a.csv", ""), (0, 0))
    write_landing_file(landing, "tuesday", "items", "a.csv", "header\n1,a")
    write_landing_file(landing, "tuesday", "items", "_unfinished.csv", "header\n2,b")
    write_landing_file(landing, "tuesday", "items", "nested/é.csv", "header\n3,c")
    make_loader(warehouse).load(landing)

    inventory_df = landing.inventory().select("file_name", "size_bytes", "is_repeat")
    assert to_multiset(inventory_df) == to_multiset(
        [("a.csv", 0, False), ("a.csv", 10, True), ("nested/é.csv", 10, False)]
    )
    assert get_loaded_item_ids(warehouse) == [3]


def test_load_file_loads_rejects_skips_or_reloads_only_named_file(landing, warehouse):
    write_landing_file(landing, "monday", "items", "faulty.csv", "header\n1,a\nx,b")
    write_landing_file(
        landing, "monday", "items", "other.csv.gz", "not gzip, so opening it would fail"
    )
    strict_loader = make_loader(warehouse, OnError.REFUSE_FILE)
    lenient_loader = make_loader(warehouse)

    assert strict_loader.load_file(landing, "faulty.csv")[1:] == (
        "refused",
        0,
        "line 3: bad_value in item_id",
    )
    assert lenient_loader.load_file(landing, "faulty.csv")[1:] == ("loaded", 1, None)
    assert lenient_loader.load_file(landing, "faulty.csv")[1:] == ("skipped", 0, None)
    assert lenient_loader.load_file(landing, "faulty.csv", force=True)[1:] == (
        "loaded",
        1,
        None,
    )
    assert get_loaded_item_ids(warehouse) == [1, 1]
    with pytest.raises(FileNotFoundError, match="no file named"):
        lenient_loader.load_file(landing, "missing.csv")


def test_scan_reads_landing_files_directly_without_shuffle(landing):
    for item_id in range(12):
        write_landing_file(
            landing, "monday", "items", f"{item_id}.csv", f"99,z\n{item_id},a\nx,b"
        )
    records_df = landing.scan("items", ITEMS)

    assert sorted(row.item_id for row in records_df.collect()) == list(range(12))
    assert "Exchange" not in get_physical_plan(records_df) and all(
        path.endswith(".csv") for path in records_df.inputFiles()
    )


def test_headerless_csv_parses_first_line_as_record(spark, landing, warehouse):
    write_landing_file(landing, "monday", "items", "a.csv", "x;a\n2;b")
    loader = make_loader(warehouse)
    loader.load(
        LandingZone(spark, landing.path, CsvFormat(delimiter=";", has_header=False))
    )

    assert get_loaded_item_ids(warehouse) == [2]
    assert to_multiset(loader.rejects.read().select("line_no")) == to_multiset([(1,)])
    assert to_multiset(
        loader.ledger.read().select("rows_parsed", "errors_seen")
    ) == to_multiset([(2, 1)])


@pytest.mark.parametrize("failing_table", ["items", "items_rejects", "items_ledger"])
def test_retry_after_write_failure_loads_each_file_exactly_once(
    landing, warehouse, monkeypatch, failing_table
):
    write_landing_file(landing, "monday", "items", "a.csv", "header\n1,a\nx,b")
    fail_once(
        monkeypatch,
        Table,
        "write",
        when=lambda table, *_: table.path.endswith(failing_table),
    )
    with pytest.raises(Outage):
        make_loader(warehouse).load(landing)
    assert get_loaded_item_ids(warehouse) == []
    write_landing_file(landing, "tuesday", "items", "b.csv", "header\n2,b")
    make_loader(warehouse).load(landing)

    assert get_loaded_item_ids(warehouse) == [1, 2]
    assert make_loader(warehouse).rejects.read().count() == 1


def test_large_upload_preserves_line_order_across_parallel_writes_and_reads(
    spark, as_if_large, landing, warehouse
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "501")
    csv_lines = [
        f"{line_no},{'much too long' if line_no % 97 == 0 else 'a'}"
        for line_no in range(1, 2001)
    ]
    line_rows = [(8, position * 1000, text) for position, text in enumerate(csv_lines)]
    random.Random(1).shuffle(line_rows)
    files_df = create_dataframe(
        spark, LANDING_FILES, [(8, "large.csv", "items", datetime(2026, 8, 1))]
    )
    upload_zone = Uploads(
        files_df, create_dataframe(spark, LANDING_LINES, line_rows)
    ).deliver(landing.path)

    part_files = sorted(Path(landing.path).glob("*/feed=items/file_id=8/part-*"))
    assert len(part_files) > 4
    assert b"".join(part.read_bytes() for part in part_files).decode().split(
        "\r\n"
    ) == [*csv_lines, ""]
    assert upload_zone.inventory().first().size_bytes == len("\r\n".join(csv_lines))

    loader = make_loader(warehouse)
    loader.load(upload_zone)
    assert to_multiset(loader.table.read().select("item_id", "line_no")) == to_multiset(
        (n, n) for n in range(2, 2001) if n % 97
    )
    assert to_multiset(loader.rejects.read().select("line_no")) == to_multiset(
        (n,) for n in range(97, 2001, 97)
    )
    assert to_multiset(
        loader.ledger.read().select("rows_parsed", "errors_seen")
    ) == to_multiset([(1999, 20)])


def test_uploads_are_delivered_in_daily_batches_preserving_line_order(
    spark, as_if_large, landing
):
    day_by_file_id = {7: 9, 8: 10, 9: 11}
    file_rows = [
        (file_id, f"{file_id}.csv", "items", datetime(2026, 8, day))
        for file_id, day in day_by_file_id.items()
    ]
    line_rows = [
        (file_id, line_no, str(line_no)) for file_id in (7, 9) for line_no in range(500)
    ]
    random.Random(1).shuffle(line_rows)
    uploads = Uploads(
        create_dataframe(spark, LANDING_FILES, file_rows),
        create_dataframe(spark, LANDING_LINES, line_rows),
    )

    daily_file_ids = [
        sorted(file.file_id for file in upload_zone.inventory().collect())
        for upload_zone in uploads.deliver_by_day(
            LandingZone(spark, landing.path, UPLOAD_FORMAT)
        )
    ]
    assert daily_file_ids == [[7], [7, 8], [7, 8, 9]]
    part_files = sorted(Path(landing.path).glob("*/feed=items/file_id=9/part-*"))
    assert [
        int(line) for part in part_files for line in part.read_text().split()
    ] == list(range(500))


def test_upload_preserves_embedded_cr_and_lf_across_input_splits(
    spark, as_if_large, landing
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "101")
    rng = random.Random(2)
    labels = [
        "".join(rng.choices(["a", "\r", "a\n", "é"], k=rng.randrange(1, 3)))
        for _ in range(1000)
    ]
    files_df = create_dataframe(
        spark, LANDING_FILES, [(8, "odd.csv", "items", datetime(2026, 8, 1))]
    )
    lines_df = create_dataframe(
        spark,
        LANDING_LINES,
        [(8, index, f"{index},{label}") for index, label in enumerate(labels)],
    )

    records_df = Uploads(files_df, lines_df).deliver(landing.path).scan("items", ITEMS)
    assert to_multiset(records_df) == to_multiset(
        (8, index, label) for index, label in enumerate(labels) if index
    )
