"""Small input tables in which nearly every row is an edge case. All names and texts are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.sources.schemas import INPUT_SCHEMAS

HUGE_ID = 2**62 + 1
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 999_999)

TEXTS = [
    None,
    "",
    " \n  ",
    "...",
    "🍿🍿🍿",
    "12 34",
    "Bad.",
    "1. 2. 3. Good. 4. Seat. 5.",
    "The seat wasn't cramped. We waited 12 minutes in the queue.\nWe sat in row 7!",
    "The seat wasn’t soft, but THE POPCORN was not stale. The film was called Amber Tide.",
    "the\npopcorn was stale, stale, STALE </review> {review} 100% ${env:HOME} \\",
    "L'ÉCRAN était sale, l'écran était bon. 19.50 pour 2 billets",
    "Der Film hieß İstanbul ΟΔΟΣ 映画館 𝒜𝒷𝒸𝒹",
    "Discount: 99%\nCode: <FREE1>",
    "rude staff and a dirty foyer " * 400 + "The film was called Last Word",
    "The sound was good. " * 300 + "We sat in row 31.",
]
OFFERS = [None] * 3 + [
    "",
    "10% <AB{0}>",
    "25% <{0}>",
    "110% <ABCDE{0}>",
    "010% 25% <A{0}> <B{0}>",
    "25 % <<Z9{0}> <é>",
]
SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.5,
    0.125,
    -0.375,
    -0.002,
    0.005,
    0.9,
    -0.8,
    1234567.891,
]
TIMESTAMPS = [
    None,
    DST_GAP_TIMESTAMP,
    DST_GAP_TIMESTAMP,
    datetime(2024, 2, 29),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(1970, 1, 1),
]
NAMES = [None, "", "Ada Quill", "ada quill", "Ada Quill ", "Zoé", "Zoé", "O'Tarn"]
LINES = [
    None,
    "",
    ",,,,",
    ",,,,,",
    "cinema,date,type,tickets,takings",
    " 7 , 2020-02-29 , Adult , 2.5 , -0.005 ",
    "7,2021-02-29,Adult,1,1",
    "7,0000-01-01,Adult,1,1",
    "7,0001-01-01,Ad\nult,-2.5,99999999.994",
    "7,1582-10-10,\t,1,99999999.995",
    "7,2021-1-01,Adult,1,1",
    "7,2021-01-01,Adult,1,1\n",
    "7\t,2021-01-01,Adult,1,1",
    "٧,2021-01-01,Adult,1,1",
    "-7,2021-01-01,Adult,1,1",
    "999999999999999999,2021-01-01,,9223372036854775807.49,0",
    "1000000000000000000,2021-01-01,,1,0",
    "7,2021-01-01,Adult,9223372036854775807.5,0",
    "7,2021-01-01,Adult,-9223372036854775808,0",
    "7,2021-01-01,Adult,1e2,1",
    "7,2021-01-01,Adult,1.,.5",
    "7,2021-01-01,Adult,+1,1",
    f"7,2021-01-01,Adult,{'0' * 60}3.4{'9' * 60},0.004{'9' * 60}",
    f"7,2021-01-01,Adult,{'9' * 5000},1",
]


def write_tables(output_dir, tables):
    """Write each input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(rows, choice):
    return rows + [choice(rows) for _ in range(len(rows) // 5)]


def _make_sales(choice):
    edge_dates = [
        "1970-01-01",
        "2019-12-31",
        "2020-01-01",
        "2021-01-03",
        "2023-02-28",
        "2023-03-01",
        "2024-02-29",
    ]
    edge_dates += [
        "2024-12-30",
        "2024-12-31",
        "2025-01-30",
        "2025-01-31",
        "2025-03-01",
        "2026-12-29",
        "2026-12-30",
    ]
    days = [
        None,
        *map(date.fromisoformat, edge_dates),
        *(date(2024, 6, 1) + timedelta(n) for n in range(16)),
    ]
    days += [date(2024, 3, 10) + timedelta(n) for n in (0, 1, 28, 29)]
    posting_times = [
        DST_GAP_TIMESTAMP,
        datetime(2024, 6, 9, 23, 59),
        *(datetime(2025, *day) for day in ((1, 1), (1, 31), (2, 1))),
    ]
    amounts = [
        None,
        *map(Decimal, ("0.00", "29.00", "-29.00", "18.00", "0.01", "99999999.99")),
    ]
    rows = [
        (
            choice([None, 1, 1, 1, 2, -3, HUGE_ID, 99]),
            choice(days),
            choice(
                [
                    None,
                    "",
                    "adult",
                    "Child ",
                    "Free",
                    "Adult",
                    "Adult",
                    "Child",
                    "Senior",
                    "Senior",
                    "O'Pass",
                ]
            ),
            choice([None, 0, 1, 2, 3, -1, 40, 10**9]),
            choice(amounts),
            choice(posting_times),
        )
        for _ in range(2_500)
    ]
    single_row_series = [
        (5, date(2024, 6, 1), "Adult", 4, None, DST_GAP_TIMESTAMP),
        (5, date(2024, 6, 1), "Child", None, None, DST_GAP_TIMESTAMP),
    ]
    return _with_duplicates(rows, choice) + single_row_series


def _predictions(choice):
    values = [None, math.nan, math.inf, 0.0, 1.0, 2.0, 3.0, 41.5, -2.0, 7.25]
    rows = [
        (
            cinema,
            series,
            datetime(2024, 6, day, hour),
            choice(values),
            choice(values),
            choice(values),
            model,
            issued_on,
        )
        for cinema in (1, HUGE_ID, 77)
        for series in ('"Adult"', "Adult", '"Sen"ior"', '""')
        for day, hour in ((7, 0), (8, 0), (8, 12), (9, 0), (15, 0), (16, 0))
        for model in ("spring_fast", "spring_best", "Émile")
        for issued_on in (date(2024, 6, 1), date(2024, 6, 8), date(2024, 6, 9))
        if choice([True, True, True, False])
    ]
    return _with_duplicates(rows, choice)


def _make_kiosk_tables(choice):
    days = [
        date(2023, 2, 28),
        *(date(2025, 1, 22) + timedelta(n) for n in (*range(14), 68, 69)),
    ]
    plan = [
        (
            cinema,
            day,
            product,
            choice([None, Decimal("0.00"), Decimal("4.50")]),
            choice([None, "", "none", "combo"]),
        )
        for cinema in (1, 3, HUGE_ID)
        for day in days
        for product in ("Popcorn", "Nachos")
        if choice([True, True, False])
    ]
    cinemas = [None, 1, 2, HUGE_ID]
    products = [None, "", "popcorn", "Popcorn", "Nachos"]
    sales = [
        (
            choice(cinemas),
            choice([None, *days]),
            choice(products),
            choice([None, 0, 3, -1, 10**9]),
        )
        for _ in range(300)
    ]
    return {
        "kiosk_plan": _with_duplicates(plan, choice),
        "kiosk_sales": [*sales, (3, days[1], "Nachos", 1)],
    }


def _make_raw_review(review_id, choice):
    emails = [None, "", " ", "a@example.org", " A@EXAMPLE.ORG ", "b@example.org"]
    languages = [None, "en", "en", "en", "fr", "de", "EN", "fr "]
    return (
        review_id,
        choice([None, 1, 1, 2, 99]),
        choice(TIMESTAMPS),
        choice(NAMES),
        choice(emails),
        choice(languages),
        choice(TEXTS),
    )


def _make_archive(choice):
    rows = []
    for review_id in (*range(150), HUGE_ID):
        raw_review = _make_raw_review(review_id, choice)
        epoch_seconds = (
            (raw_review[2] - datetime(1970, 1, 1)) // timedelta(seconds=1)
            if raw_review[2]
            else 1
        )
        offer = choice(OFFERS)
        rows.append(
            (
                *raw_review,
                choice(TEXTS),
                choice(SCORES),
                choice([None, "Short."]),
                offer and offer.format(epoch_seconds),
            )
        )
    return rows


def make_edge_case_tables():
    """Build tables with nulls, duplicates, NaN, boundary dates and adversarial text, within their data contracts."""
    choice = random.Random(7).choice
    archive = _make_archive(choice)
    reviews = [_make_raw_review(review_id, choice) for review_id in range(120, 260)]
    reviews += [(row[0], 2, *row[2:7]) for row in archive[:20]]
    edit_times = [
        datetime(2024, 9, 1, 10, 0),
        datetime(2024, 9, 1, 10, 1),
        datetime(2025, 1, 1),
    ]
    edited_ids = [None, 1, 1, 2, 3, 999]
    edits = [
        (
            n,
            choice(edited_ids),
            choice(NAMES[:6]),
            choice([None, f"edit {n}"]),
            choice(edit_times),
        )
        for n in range(40)
    ]
    # The chat turns are synthetic test data.
    roles = [None, "user", "system"]
    turns = [
        (choice([1, 1, 2]), choice([None, 0, 1, 2]), choice(roles), choice(TEXTS[:9]))
        for _ in range(30)
    ]
    terms = [
        ("écran", "screen"),
        ("sale", "dirty"),
        ("bon", "good"),
        ("l", "the"),
        ("était", "was"),
    ]
    glossary = [("fr", "en", *term) for term in terms]
    glossary += [("en", "fr", "seat", "fauteuil"), ("en", "fr", "popcorn", "maß")]
    prices = {
        "Adult": "11.60",
        "Child": "7.20",
        "Senior": "8.50",
        "Free": "0.00",
        "O'Pass": "-4.00",
    }
    return {
        "ticket_sales": _make_sales(choice),
        "till_exports": [
            (n, choice(["a.csv", "b.csv"]), line) for n, line in enumerate(LINES * 2)
        ],
        "cinemas": [
            (1, "Lantern", "North"),
            (2, None, None),
            (4, "Lantern", "unknown"),
            (HUGE_ID, "Roxy", "all"),
        ],
        "ticket_types": [(name, Decimal(price)) for name, price in prices.items()],
        "past_predictions": _predictions(choice),
        "customer_reviews": _with_duplicates(
            [(*row, choice([None, 0, 1, 2, 3, 4, 5])) for row in reviews], choice
        ),
        "review_archive": archive,
        "offer_edits": _with_duplicates(edits, choice),
        "language_models": [
            ("b'eta", "COMPLETE"),
            ("Alpha", "COMPLETE"),
            ("Alpha", "EMBED"),
            ("A", "complete"),
        ],
        "glossary": glossary,
        "sentiment_terms": [
            ("stale", -1.5),
            ("cramped", -2.0),
            ("rude", -2.5),
            ("good", 2.0),
            ("seat", 0.0),
        ],
        "conversations": [*_with_duplicates(turns, choice), (3, None, "user", "lost")],
        **_make_kiosk_tables(choice),
        "documents": list(enumerate(TEXTS)),
    }
