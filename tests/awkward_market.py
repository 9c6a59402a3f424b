"""Synthetic marketplace data covering edge cases: nulls, NaN, duplicates, malformed text and skewed keys."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone

from dishlane.sources import schemas
from tests.support import write_parquet

# The last three towns are near the antimeridian or the North Pole.
TOWNS = [
    (10.0, 20.0),
    (10.3, 20.1),
    (-35.0, 140.0),
    (52.0, -3.0),
    (-17.0, 179.99),
    (-17.0, -179.99),
    (89.95, 0.0),
]
TAGS = [
    "Rice",
    "Fried Rice",
    "rice",
    " Grills",
    "grills\t",
    "\u00a0Café",
    "",
    '14" Pizza',
    "St. Kitts",
    "a`b",
    "麺類",
]
HOT_CUSTOMER, HOT_VENDOR = "0119E80", 7
FIRST_ORDER_TIME = datetime(2024, 6, 1, tzinfo=timezone.utc)


def write(output_dir, empty=False):
    """Write all tables as Parquet and return the output directory path."""
    for name, rows in _generate_tables(random.Random(5)).items():
        write_parquet(
            output_dir / f"{name}.parquet", [] if empty else rows, schemas.TABLES[name]
        )
    return str(output_dir)


def _generate_tables(rng):
    train_ids = [HOT_CUSTOMER, *(f"{n:07d}" for n in range(150))]
    test_ids = [HOT_CUSTOMER, *train_ids[1:6], *(f"T{n:06d}" for n in range(40))]
    home_towns = {
        customer_id: rng.randrange(len(TOWNS)) for customer_id in train_ids + test_ids
    }
    orders = _orders(rng, train_ids[:130] + ["no-account"], home_towns)
    tables = {
        "train_customers": _generate_customers(rng, train_ids),
        "test_customers": _generate_customers(rng, test_ids),
        "train_locations": _generate_locations(rng, train_ids[:-10], home_towns),
        "test_locations": _generate_locations(rng, test_ids[:-4], home_towns),
        "train_orders": orders,
        "vendor_catalog": _generate_vendors(rng),
    }
    feeds = {
        "order_updates": _generate_order_updates(rng, orders),
        "export_lines": _generate_delivery_lines(tables),
    }
    return {
        **tables,
        **feeds,
        "test_orders": [
            row[:-1] for row in _orders(rng, test_ids[:-8] + ["no-account"], home_towns)
        ],
    }


def _inject_missing_values(rng, row, keep=()):
    """Randomly null out fields whose index is not in ``keep``; floats become NaN as often as null."""

    def missing_value_for(value):
        return rng.choice([None, math.nan]) if isinstance(value, float) else None

    return tuple(
        missing_value_for(value) if i not in keep and rng.random() < 0.04 else value
        for i, value in enumerate(row)
    )


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_point_near(rng, town_index):
    latitude, longitude = TOWNS[town_index]
    longitude = (longitude + rng.uniform(-0.08, 0.08) + 180) % 360 - 180
    return round(min(latitude + rng.uniform(-0.08, 0.08), 90.0), 5), round(longitude, 5)


def _generate_customers(rng, customer_ids):
    genders = ["Male", "male", "Female", "female", "Female ", "?????", ""]
    timestamps = [
        "2021-03-07 09:16:05",
        "3/7/2021 9:16",
        "2024-10-14 23:59:59",
        "2024-10-15 00:00:01",
    ]
    timestamps += [
        "2001-01-01 00:00:00",
        "2023-02-30 10:00:00",
        "14/31/2022 9:05",
        "2022-05-05",
        "soon",
    ]
    rows = [
        (
            customer_id,
            rng.choice(genders),
            float(rng.choice([0, 2560, *range(1955, 2012, 3)])),
            rng.choice([0, 1, 1, 2]),
            rng.choice([0, 1]),
            rng.choice(["EN", "EN", "en", "EN ", "日本語", *"ABCDEFGH"]),
            rng.choice(timestamps),
        )
        for customer_id in customer_ids + [HOT_CUSTOMER] * (len(customer_ids) // 2)
    ]
    return _add_duplicates(rng, [_inject_missing_values(rng, row) for row in rows]) + [
        (None,) * 7
    ]


def _generate_locations(rng, customer_ids, home_towns):
    location_types = ["Home", "Work", "Other", "Unknown", "home", None]
    rows = [
        (
            customer_id,
            location_number,
            rng.choice(location_types),
            *_random_point_near(rng, home_towns[customer_id]),
        )
        for customer_id in customer_ids
        for location_number in range(rng.randint(1, 3))
    ]
    rows += [(HOT_CUSTOMER, 0, "Home", *TOWNS[0])] * (len(rows) // 2)
    rows += [
        (customer_ids[1], 9, "Other", 500.0, -700.0),
        ("stranger", 0, "Home", 0.0, 0.0),
    ]
    return _add_duplicates(rng, [_inject_missing_values(rng, row) for row in rows]) + [
        (None,) * 5
    ]


def _generate_vendors(rng):
    rows = [
        (
            vendor_id,
            *(
                TOWNS[0]
                if vendor_id % 21 == 0
                else _random_point_near(rng, vendor_id % len(TOWNS))
            ),
            rng.choice(["Restaurants", "restaurants", "Bakeries"]),
            rng.choice([0.0, 0.7]),
            rng.choice([0, 1, 1, 1]),
            1,
            rng.choice([3.5, 4.0, 4.4]),
            ",".join(rng.choices(TAGS, k=rng.randint(1, 4))),
            rng.choice([0.0, 3.0, 10.0, 15.0, 60.0]),
        )
        for vendor_id in range(70)
    ]
    return [_inject_missing_values(rng, row, keep=[0]) for row in rows] + [
        (999, *[None] * 9)
    ]


def _orders(rng, customer_ids, home_towns):
    rows = []
    for i in range(1500):
        customer_id = HOT_CUSTOMER if i % 3 == 0 else rng.choice(customer_ids)
        local_vendor_id = home_towns.get(customer_id, 0) + len(TOWNS) * min(
            rng.randrange(11), rng.randrange(11)
        )
        vendor_id = (
            rng.randrange(77) if customer_id == HOT_CUSTOMER else local_vendor_id
        )
        ordered_at = FIRST_ORDER_TIME + timedelta(hours=rng.randrange(135 * 24))
        row = (
            5_000_000_000 + i // 2 * 2 if i % 50 == 1 else 5_000_000_000 + i,
            customer_id,
            HOT_VENDOR if rng.random() < 0.3 else vendor_id,
            rng.choice([0.0, -4.5, *[round(rng.uniform(3, 60), 2)] * 10]),
            float(rng.randint(1, 5)),
            round(rng.uniform(0, 12), 1),
            float(rng.randint(10, 50)),
            rng.choice([None, None, 0.0, 3.0, 5.0]),
            float(rng.randint(0, 5)),
            rng.choice(["Yes", "No", "No", "yes", None]),
            rng.choice(["Yes", "No", "Yes "]),
            rng.randrange(3),
            ordered_at,
            ordered_at + timedelta(hours=rng.choice([0, 0, 24, 25, 400])),
        )
        rows.append(_inject_missing_values(rng, row, keep=[13]))
    redelivered = [
        (*row[:13], row[13] + timedelta(days=30)) for row in rng.sample(rows, 40)
    ]
    return (
        _add_duplicates(rng, rows)
        + redelivered
        + [(None, "only-nulls", *[None] * 11, FIRST_ORDER_TIME)]
    )


def _generate_order_updates(rng, orders):
    order_ids = [row[0] for row in rng.sample(orders, 60) if row[0] is not None] + list(
        range(10)
    )
    rows = [
        (
            update_id,
            FIRST_ORDER_TIME + timedelta(days=140 + rng.randrange(3)),
            rng.choice(order_ids),
            *rng.choice(orders)[1:13],
        )
        for update_id in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_delivery_lines(tables):
    """Split each table into two CSV files and return their lines, along with some malformed input.

    The second file has a byte order mark, an uppercase header, quoted fields and reversed columns.
    """
    lines = []
    for name, rows in tables.items():
        header = schemas.INPUT_FILES[name].names
        rows = [row[: len(header)] for row in rows]
        plain_csv = io.StringIO()
        quoted_csv = io.StringIO()
        csv.writer(plain_csv, lineterminator="\n").writerows([header, *rows[::2]])
        quoted_csv.write("\ufeff")
        uppercase_header = [column.upper() for column in header]
        csv.writer(quoted_csv, quoting=csv.QUOTE_ALL).writerows(
            row[::-1] for row in [uppercase_header, *rows[1::2]]
        )
        # Append synthetic malformed lines.
        plain_csv.write('\n1,"never closed\n7.0\n' + "," * 30 + "\n")
        files = {
            "a.csv": plain_csv.getvalue(),
            "b b+%.csv": quoted_csv.getvalue(),
            "short.csv": "customer_id\nX\n",
        }
        for file_name, text in files.items():
            lines += [
                (f"{name}/{file_name}", n, line)
                for n, line in enumerate(text.split("\n")[:-1], 1)
            ]
    return lines + [("notes/readme.txt", 1, "hello"), ("notes/readme.txt", 2, "world")]
