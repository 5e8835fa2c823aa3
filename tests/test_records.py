"""Tests for CSV record parsing. The malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import create_dataframe
from tillhouse.sources.records import CsvFormat, parse_lines
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    LANDING_LINES,
    MONEY,
    TEXT,
    TIME,
    Field,
    TableSpec,
)

BAD_VALUE = "bad_value"
PARSE_CASES = {
    BIGINT: {
        "7": 7,
        "+007": 7,
        '"-0"': 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["", '""', "NULL", '"null"'], None),
        **dict.fromkeys(
            [
                "9223372036854775808",
                " 7",
                "7 ",
                "7\n",
                "7.0",
                "1e3",
                "-",
                "٧",
                "Null",
                "7L",
            ],
            BAD_VALUE,
        ),
    },
    MONEY: {
        "12": Decimal("12.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "1.5": Decimal("1.50"),
        "+99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 60, ".5", "5.", "1e2", "NaN", '"1,5"', " 1", "1.5 "],
            BAD_VALUE,
        ),
    },
    DATE: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2026-02-29",
                "2026-7-1",
                "2026-07",
                "0000-01-01",
                "2026-07-01 00:00:00",
                "today",
            ],
            BAD_VALUE,
        ),
    },
    TIME: {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                "2026-03-08",
                "2026-03-08T02:30:00",
                "2026-03-08 24:00:00",
                "2026-03-08 02:30:60",
            ],
            BAD_VALUE,
        ),
    },
}


def parse_texts(spark, lines, *fields, csv_format=CsvFormat()):
    lines_df = create_dataframe(
        spark, LANDING_LINES, [(1, line_no, text) for line_no, text in enumerate(lines)]
    )
    return parse_lines(lines_df, TableSpec("feed", fields), csv_format).orderBy(
        "line_no"
    )


@pytest.mark.parametrize("sql_type", PARSE_CASES)
def test_values_are_parsed_strictly_by_type(spark, sql_type):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    records = parse_texts(
        spark, PARSE_CASES[sql_type], Field("value", sql_type)
    ).collect()
    assert (
        dict(
            zip(
                PARSE_CASES[sql_type],
                (record.reason or record.value for record in records),
            )
        )
        == PARSE_CASES[sql_type]
    )


def test_leftmost_error_is_reported_regardless_of_selected_columns(spark):
    expected_errors = {
        '1,"a""b",2': (None, None),
        "1,\U0001f600\U0001f600\U0001f600,2": (None, None),
        "1,abcd,x": ("too_long", "name"),
        "x,abcd,2": ("bad_value", "id"),
        "x,abcd": ("field_count", None),
        "1,a,2,": ("field_count", None),
    }
    records_df = parse_texts(
        spark, expected_errors, Field("id"), Field("name", TEXT, 3), Field("count")
    )

    assert [
        tuple(error) for error in records_df.select("reason", "column_name").collect()
    ] == list(expected_errors.values())
    assert [
        record.line_text for record in records_df.where("reason is not null").collect()
    ] == list(expected_errors)[2:]
    assert records_df.where("reason is null").count() == 2


@pytest.mark.parametrize(
    ("delimiter", "quote"), [(",", '"'), ("|", "'"), ("\t", '"'), ("^", "\\")]
)
def test_text_round_trips_through_csv_writer(spark, delimiter, quote):
    rng = random.Random(3)
    alphabet = "a ,|\t^\"'\\#é\ufeff\uffff\x00\x85\u2028\U0001f600"
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(1500)
    ]
    rows.append((quote * 20_000, delimiter * 20_000, "x" * 200_000))
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=delimiter, quotechar=quote, lineterminator="\n"
    ).writerows(rows)

    fields = (Field(name, TEXT) for name in "abc")
    csv_format = CsvFormat(delimiter, quote, null_tokens=())
    records_df = parse_texts(
        spark, buffer.getvalue().split("\n")[:-1], *fields, csv_format=csv_format
    )
    assert [(record.a, record.b, record.c) for record in records_df.collect()] == rows


def test_quotes_are_literal_unless_they_enclose_entire_field(spark):
    records = parse_texts(
        spark, ['5" nail,a""b', ' "a,b"', '"open,c'], Field("a", TEXT), Field("b", TEXT)
    ).collect()
    assert [(record.a, record.b) for record in records] == [
        ('5" nail', 'a""b'),
        (' "a', 'b"'),
        ('"open', "c"),
    ]


def test_csv_format_rejects_identical_delimiter_and_quote():
    with pytest.raises(ValueError):
        CsvFormat(delimiter='"')
