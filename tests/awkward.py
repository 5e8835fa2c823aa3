"""Small extracts covering every kind of data quality issue. All records are synthetic, including the malformed ones."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse.sources import schemas

WORDS = [
    "Ash",
    "ash",
    "Ash ",
    "Other",
    "Zoë",
    "Zoë",
    "Ａ",
    "\U0001f600",
    'a,"b"',
    "Null",
    "",
    "x" * 60,
]
MALFORMED_VALUES = [
    "x",
    " 1",
    "1e3",
    "1.",
    "9" * 20,
    "2026-02-30",
    "2026-7-1",
    "99999999.995",
    "٣",
    "y" * 101,
]
FIRST_DAY = date(2025, 12, 20)
FIRST_LOAD = datetime(2026, 8, 1)


def generate_edge_case_rows(seed=7):
    rng = random.Random(seed)
    tables = {
        spec: _table(rng, spec, 40)
        for spec in (*schemas.SALES.parents, *schemas.FOOD_ORDERS.parents)
    }
    tables[schemas.RETAIL_SALES] = _table(rng, schemas.RETAIL_SALES, 400)
    tables[schemas.FOOD_ORDERS] = _table(rng, schemas.FOOD_ORDERS, 200)
    tables[schemas.CALENDAR] = [_calendar_row(date_id) for date_id in range(1, 19)]
    hour_offsets = [0, 23, 24, 60, 61, 120, 143]
    tables[schemas.SALES_STAGING] = [
        (
            staging_id,
            FIRST_LOAD
            + timedelta(
                hours=rng.choice(hour_offsets), microseconds=rng.choice([0, 0, 1])
            ),
            *row,
        )
        for staging_id, row in enumerate(_table(rng, schemas.SALES, 200), start=-3)
    ]
    tables[schemas.SALES_STAGING].append(
        (10**12, FIRST_LOAD + timedelta(days=4), *[None] * 7)
    )
    tables[schemas.LANDING_FILES], tables[schemas.LANDING_LINES] = _random_uploads(rng)
    return tables


def _random_value(rng, field):
    if rng.random() < 0.1:
        return None
    if field.type == schemas.TEXT:
        return rng.choice(WORDS)
    if field.type == schemas.MONEY:
        return Decimal(
            rng.choice([0, 500, 500, -500, 1999, rng.randrange(10**5), 10**10 - 1])
        ).scaleb(-2)
    if field.type == schemas.DATE:
        return FIRST_DAY + timedelta(rng.choice([10, rng.randrange(-5, 120)]))
    if field.type == schemas.TIME:
        return datetime(2026, 7, 13) + timedelta(
            seconds=rng.choice([-1, 0, rng.randrange(-(10**6), 10**6)])
        )
    if field.name == "quantity":
        return rng.randrange(-2, 5)
    return (
        1
        if rng.random() < 0.35
        else rng.randrange(150 if field.name == "sale_id" else 20)
    )


def _table(rng, spec, n_rows):
    rows = [
        tuple(_random_value(rng, field) for field in spec.fields) for _ in range(n_rows)
    ]
    return rows + rng.choices(rows, k=n_rows // 8)


def _calendar_row(date_id):
    day = FIRST_DAY + timedelta(6 * date_id)
    quarter = f"Q{(day.month + 2) // 3}"
    weekend = "Yes" if day.weekday() > 4 else "No"
    return (
        date_id,
        day,
        day.day,
        f"{day:%A}",
        day.isocalendar().week,
        f"{day:%B}",
        quarter,
        day.year,
        weekend,
    )


def _random_uploads(rng):
    files = []
    lines = [(999, 1, "a line of no listed file")]
    for feed, spec in {
        **schemas.FEED_SCHEMAS,
        "odd feed/é": schemas.SALES,
        "": schemas.SALES,
    }.items():
        for file_index, name in enumerate(
            ["a.csv", "b.csv", "a.csv", "c [1].csv", "_d", "_d"]
        ):
            file_id = 500 - len(files)
            files.append(
                (
                    file_id,
                    name,
                    feed,
                    FIRST_LOAD + timedelta(hours=rng.choice([1, 1, 30])),
                )
            )
            header = rng.choice(
                [
                    ",".join(spec.columns),
                    "",
                    _random_csv_record(rng, spec, faulty=False),
                ]
            )
            records = [
                header,
                *(
                    _random_csv_record(rng, spec, faulty=file_index == 1)
                    for _ in range(15)
                ),
            ]
            records.insert(rng.randrange(1, 17), rng.choice(["", "   "]))
            if file_index != 4:
                lines += zip(
                    [file_id] * len(records),
                    sorted(rng.sample(range(-5, 10**11), len(records))),
                    records,
                )
    rng.shuffle(lines)
    return files, lines


def _random_csv_record(rng, spec, faulty):
    cells = []
    for field in spec.fields:
        value = _random_value(rng, field)
        text = (
            rng.choice(["", "NULL", "null"])
            if value is None
            else str(value)[: field.width]
        )
        if faulty and rng.random() < 0.1:
            text = rng.choice(MALFORMED_VALUES)
        cells.append(
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )
    if faulty and rng.random() < 0.2:
        cells = rng.choice([cells[:-1], [*cells, ""], ["\t"]])
    return ",".join(cells)
