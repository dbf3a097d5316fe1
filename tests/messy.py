"""Generate a small random warehouse with every data quality issue the jobs must handle.

All names and malformed records are synthetic test data.
"""

import datetime
import random
from decimal import Decimal

from tests.support import make_calendar, to_date_key

COUNTRIES = ["Spain", "Spain", "Spain", "spain", "Spain ", "Perú", "Perú", "", None]
GENRES = ["Rock", "Rock", "Jazz", "Pop", "rock", " Jazz", "Ópera", "～", "🎷", "", None]
ARTISTS = [
    *(
        "Alfa Band",
        "alfa band  ",
        " Alfa Band",
        "Alfa Bend",
        "Alfa Bands",
        "lfa Band",
        "Beta",
    ),
    *(
        "Bet",
        "Gamma🎸",
        "Gamma🎹",
        "Gamma",
        "Ñandú Trío",
        "Nandú Trío",
        "aaaaa",
        "aaaaaa",
    ),
    *("feat. " * 300 + "Delta", "feat. " * 300 + "Delte", "～ Wave", "", None),
]
FIRST_NAMES = ["Ana", "Ana", "ana", "Luis", "Ким", " Sam", "", None]
LAST_NAMES = [
    "Pérez",
    "Pérez",
    'O"Neil, Jr.',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "",
    None,
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        "   ",
        "\t",
        "1,2,3",
        "1,2,3,4,5,6,7,",
        "1;2;3;4;5;6;7",
        "1,2,3,4,5,6,7\n",
    ),
    *(
        "invoice,customer,track,date,location,quantity,total",
        "1,2,3,4,5,6,7.",
        "1,2,3,4,5,6,.5",
    ),
    *(
        "1,2,3,4,5,6,1.23456",
        "1,2,3,4,5,1234567890,1",
        "1234567890123456789,2,3,4,5,6,7",
    ),
    *(
        "+1,2,3,4,5,6,7",
        "-,2,3,4,5,6,7",
        "١,2,3,4,5,6,7",
        "1 1,2,3,4,5,6,7",
        "1,2,3,4,5,6,1e3",
    ),
    *("1,2,3,4,5,6,123456789012345", (" " * 2000 + ",") * 6 + "x", '"1",2,3,4,5,6,7'),
]
EDGE_CASE_BODIES = [
    ",,,,,,",
    " 1 , -2 ,007, , ,-0, -0.5 ",
    "999999999999999999,,,,,999999999,1.0001",
]


def _generate_calendar(rng: random.Random) -> list[tuple]:
    """Generate date dimension rows with missing days and a year that starts in December."""
    return [
        (date_key, day, year + (day.month == 12))
        for date_key, day, year in make_calendar("2008-06-01", "2012-10-31")
        if rng.random() > 0.03
    ]


def _generate_invoice_header(rng: random.Random) -> tuple:
    # Concentrate half of the sales in one quarter so that daily baselines are above zero.
    start_date, n_days = rng.choice([("2008-05-20", 1600), ("2010-11-01", 90)])
    day = datetime.date.fromisoformat(start_date) + datetime.timedelta(
        rng.randrange(n_days)
    )
    invalid_date_key = rng.choice(
        [None, 0, -1, 20100230, 20091301, 20071231, 19000101, 99991231]
    )
    customer = rng.choice([1, rng.randrange(2, 48), rng.randrange(2, 48)])
    location = rng.choice([customer // 2, customer // 2, rng.randrange(30)])
    return (
        customer,
        invalid_date_key if rng.random() < 0.05 else to_date_key(day),
        location,
    )


def _generate_line(rng: random.Random, header: tuple) -> tuple:
    customer, date_key, location = (
        _generate_invoice_header(rng) if rng.random() < 0.03 else header
    )
    quantity = rng.choices([1, 2, 3, 0, -1], [75, 8, 5, 2, 10])[0]
    price = rng.choices(["0.9900", "1.0050", "2.0250", "99", "0.01"], [9, 9, 9, 1, 1])[
        0
    ]
    total = Decimal(price) * quantity + rng.choice([0, 0, Decimal("0.0001")])
    track = rng.choice([1, rng.randrange(70), rng.randrange(70)])
    values = (
        customer,
        track,
        date_key,
        location,
        quantity,
        None if track == 13 else total,
    )
    return tuple(None if rng.random() < 0.02 else value for value in values)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 15 + 1)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_profile(rng: random.Random) -> tuple:
    return tuple(rng.choice(values) for values in (FIRST_NAMES, LAST_NAMES, COUNTRIES))


def _generate_timestamp(rng: random.Random) -> datetime.datetime:
    offset = datetime.timedelta(
        days=40 * rng.randrange(40), microseconds=rng.randrange(2)
    )
    return datetime.datetime(2008, 6, 1, rng.choice([0, 0, 2])) + offset


def _generate_fact_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for invoice in range(900):
        header = _generate_invoice_header(rng)
        invoice_id = None if rng.random() < 0.03 else 2**40 + invoice
        n_lines = 300 if invoice == 7 else rng.randint(1, 5)
        rows += [(invoice_id, *_generate_line(rng, header)) for _ in range(n_lines)]
    return rows


def _generate_customers(rng: random.Random) -> list[tuple]:
    rows = [(key, 2**35 + key, *_generate_profile(rng)) for key in range(1, 38)]
    return [
        *rows,
        (38, *rows[0][1:]),
        (39, rows[4][1], *_generate_profile(rng)),
        (40, None, None, None, None),
        (41, None, None, None, None),
        (6, rows[5][1], *_generate_profile(rng)),
        (7, 2**36, *_generate_profile(rng)),
        (500, 2**35 + 500, "Never", "Bought", "Spain"),
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    lines = (
        (invoice, *_generate_line(rng, _generate_invoice_header(rng)))
        for invoice in range(60)
    )
    valid_bodies = [
        ",".join("" if value is None else str(value) for value in row) for row in lines
    ]
    bodies = [*valid_bodies, *valid_bodies[:5], *EDGE_CASE_BODIES, *MALFORMED_BODIES]
    return [
        (key, f"shop{key % 3}.csv", _generate_timestamp(rng), body)
        for key, body in enumerate(bodies)
    ]


def _generate_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for invoice in rng.sample(range(1000), 90):
        for revision in rng.sample(range(1, 6), rng.randint(1, 3)):
            header = _generate_invoice_header(rng)
            voided = rng.random() < 0.2
            for line_no in range(1 if voided else rng.randint(1, 4)):
                values = (None,) * 6 if voided else _generate_line(rng, header)
                rows.append(
                    (
                        2**40 + invoice,
                        revision,
                        line_no,
                        _generate_timestamp(rng),
                        voided,
                        *values,
                    )
                )
    return rows


def _generate_updates(rng: random.Random) -> list[tuple]:
    profiles = [_generate_profile(rng) for _ in range(3)] + [(None, None, None)]
    customer_ids = [None, *[2**35 + 1] * 20, *range(2**35, 2**35 + 45)]
    return [
        (key, rng.choice(customer_ids), *rng.choice(profiles), _generate_timestamp(rng))
        for key in range(240)
    ]


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    track_keys = [*range(64), 3, 4, 5, 200, 201]
    tables = {
        "fact_sales": _generate_fact_rows(rng),
        "dim_customer": _generate_customers(rng),
        "dim_track": [
            (key, rng.choice(GENRES), ARTISTS[index % len(ARTISTS)])
            for index, key in enumerate(track_keys)
        ],
        "dim_billing_location": [
            (key, rng.choice(COUNTRIES)) for key in [*range(27), 2, 3]
        ],
        "sales_feed": _generate_feed(rng),
        "invoice_revisions": _generate_revisions(rng),
        "customer_updates": _generate_updates(rng),
    }
    with_duplicates = {
        name: _add_duplicates(rng, rows) for name, rows in tables.items()
    }
    return {**with_duplicates, "dim_date": _generate_calendar(rng)}
