"""Edge-case retail tables. All values, including email addresses and malformed strings, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

from patronage.sources import retail
from tests.support import at, write_parquet

SCHEMAS = {
    **retail.SCHEMAS,
    "loyalty_members": "customer_id bigint, card_no string, email string, opt_in boolean, merged_into bigint",
    "assortment": "sku string, category string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_extendedprice double",
    "part": "p_partkey bigint, p_brand string",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
}

WALK_IN_CUSTOMER_ID = 7
ONE_MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "DE",
    "de",
    " DE",
    "NA",
    "null",
    'a,"b"',
    "two\r\nlines",
    "back\\slash",
    "日本",
    "😀",
    "￮",
]
BOUNDARY_TIMESTAMPS = [
    *(
        datetime(2024, month, 1) - timedelta(days)
        for month in range(1, 13)
        for days in (0, 365)
    ),
    *map(
        at,
        (
            "2023-01-01",
            "2023-12-31",
            "2024-06-30",
            "2024-12-31",
            "2025-01-01",
            "2025-03-31",
            "2024-10-02",
        ),
    ),
]
TIMESTAMP_STRINGS = [
    None,
    "",
    " \t",
    "31/12/2024 10:15",
    "2024-02-30",
    "2024-03-01 25:00:00",
    "2024-03-01 10:15",
    "2024",
]
NUMBER_STRINGS = [
    None,
    "",
    "\n",
    "12,50",
    "€12.50",
    "NaN",
    "Infinity",
    "1e39",
    "2 pcs",
    "1f",
    ".5",
    "+3.",
    "1.25E+1",
]


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet with timezone-naive timestamps. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            schema.replace("timestamp", "timestamp_ntz"),
            tables.get(name, []),
        )
    return str(output_dir)


def build(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    return {
        "purchases": _generate_purchases(rng),
        "till_export": _generate_till_entries(rng),
        "purchase_amendments": _generate_amendments(rng),
        "loyalty_members": _generate_members(rng),
        "assortment": [
            (sku, rng.choice(EDGE_CASE_STRINGS[:5])) for sku in EDGE_CASE_STRINGS[1:-2]
        ],
        "label_rules": _generate_rules(rng),
        "run_requests": _generate_requests(),
        **_generate_warehouse_tables(rng),
    }


def _random_customer_id(rng: Random) -> int | None:
    return rng.choices([WALK_IN_CUSTOMER_ID, None, rng.randrange(-3, 110)], [6, 1, 11])[
        0
    ]


def _random_timestamp(rng: Random) -> datetime | None:
    boundary_ts = rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(
        [
            -ONE_MICROSECOND,
            0 * ONE_MICROSECOND,
            0 * ONE_MICROSECOND,
            ONE_MICROSECOND,
            timedelta(hours=9),
        ]
    )
    uniform_ts = at("2022-12-01") + timedelta(seconds=rng.randrange(850 * 86400))
    return rng.choices(
        [uniform_ts, boundary_ts, None, at("1969-12-31 23:30:00")], [60, 35, 4, 1]
    )[0]


def _random_amount(rng: Random) -> Decimal | None:
    typical_amount = Decimal(rng.randrange(-2000, 20000)) / 100
    return rng.choices(
        [typical_amount, Decimal("9.99"), Decimal(0), None, Decimal("289874.01")],
        [70, 20, 4, 5, 1],
    )[0]


def _generate_purchases(rng: Random) -> list[tuple]:
    start = at("2023-02-03 04:05:06")
    quarter = timedelta(90)
    year = timedelta(365)
    sales = [
        (_random_customer_id(rng), _random_timestamp(rng), _random_amount(rng))
        for _ in range(700)
    ]
    sales += [
        (200, start + offset, Decimal(1))
        for offset in (
            0 * ONE_MICROSECOND,
            quarter,
            2 * quarter + ONE_MICROSECOND,
            year,
            year + ONE_MICROSECOND,
        )
    ]
    sales += [
        (201, at("2024-05-05 12:00:00"), None),
        (202, at("2024-12-31 10:00:00"), Decimal(5)),
        (203, None, None),
    ]
    rows = []
    for line_id, (customer_id, timestamp, amount) in enumerate(sales):
        load_delay = rng.choice(
            [
                timedelta(hours=1),
                timedelta(hours=168),
                timedelta(hours=168) + ONE_MICROSECOND,
                timedelta(120),
            ]
        )
        receipt_id = rng.choice([None, line_id // 3, line_id // 3])
        quantity = rng.choice([None, -1, 1, 2, 7])
        dimensions = rng.choices(EDGE_CASE_STRINGS, k=4)
        loaded_at = (timestamp or start) + load_delay
        rows += [
            (
                line_id,
                receipt_id,
                customer_id,
                timestamp,
                amount,
                quantity,
                *dimensions,
                loaded_at,
                None,
            )
        ] * _random_copy_count(rng)
        if rng.random() < 0.1:
            reloaded_at = loaded_at + timedelta(rng.choice([1, 400]))
            rows.append(
                (
                    line_id,
                    receipt_id,
                    _random_customer_id(rng),
                    _random_timestamp(rng),
                    _random_amount(rng),
                    1,
                    *dimensions,
                    reloaded_at,
                    "new",
                )
            )
    rng.shuffle(rows)
    return rows + _generate_boundary_purchases()


def _generate_boundary_purchases() -> list[tuple]:
    """Generate purchases with extreme IDs, amounts and quantities, and dates affected by Julian/Gregorian rebasing."""
    sales = product(
        (2**63 - 1, -(2**63)), map(at, ("0001-01-01", "1582-10-10", "2024-08-08"))
    )
    return [
        (
            -index,
            customer_id,
            customer_id,
            timestamp,
            Decimal("9999999999.99"),
            2**31 - 1,
            *[None] * 4,
            at("2025-02-02"),
            None,
        )
        for index, (customer_id, timestamp) in enumerate(sales, start=1)
    ]


def _random_copy_count(rng: Random) -> int:
    return rng.choices([1, 2, 12], [90, 9, 1])[0]


def _random_card_number(rng: Random) -> str | None:
    number = rng.randrange(40)
    return rng.choice(
        [
            "GUEST",
            f"K{number}",
            f" k{number}\n",
            f"é{number}",
            f"É{number}",
            rng.choice(EDGE_CASE_STRINGS),
        ]
    )


def _generate_till_entries(rng: Random) -> list[tuple]:
    rows = []
    for entry_no in range(400):
        timestamp_format = rng.choice(
            ["%F", "%F %T", " %FT%TZ\n", "%F %T.%f789", "%FT%T+02:00", "%F %T.5-23:30"]
        )
        timestamp = _random_timestamp(rng)
        sold_at = (
            timestamp.strftime(timestamp_format)
            if timestamp and rng.random() < 0.9
            else rng.choice(TIMESTAMP_STRINGS)
        )
        paid = (
            str(_random_amount(rng))
            if rng.random() < 0.8
            else rng.choice(NUMBER_STRINGS)
        )
        units = " 2 " if rng.random() < 0.8 else rng.choice(NUMBER_STRINGS)
        rows += [
            (
                entry_no,
                _random_card_number(rng),
                sold_at,
                paid,
                units,
                *rng.choices(EDGE_CASE_STRINGS, k=5),
            )
        ] * _random_copy_count(rng)
    rng.shuffle(rows)
    return rows


def _generate_amendments(rng: Random) -> list[tuple]:
    rows = []
    for amendment_id in range(150):
        operation = rng.choice(["upsert", "upsert", "void", "VOID", "review", None])
        values = (
            (_random_customer_id(rng), _random_timestamp(rng), _random_amount(rng), 1)
            if operation != "void"
            else (None,) * 4
        )
        metadata = (
            amendment_id,
            rng.randrange(660, 740),
            operation,
            at("2025-04-01") + timedelta(rng.randrange(2)),
        )
        rows += [(*metadata, *values)] * _random_copy_count(rng)
    return rows


def _generate_members(rng: Random) -> list[tuple]:
    merge_chain = {account_id: account_id + 1 for account_id in range(20, 33)}
    merged_into = {
        **merge_chain,
        40: 41,
        41: 42,
        42: 40,
        3: 41,
        50: 50,
        60: -2,
        61: -2,
        62: 999,
        70: WALK_IN_CUSTOMER_ID,
        71: 70,
    }
    rows = []
    for account_id in [*range(120), 202, 203]:
        unique_email = f"Member{account_id}@example.invalid"
        invalid_email = rng.choice(["a@", "a@b@c", None])
        email = rng.choice(
            [
                unique_email,
                unique_email,
                unique_email,
                f" {unique_email}\t",
                "shared@example.invalid",
                invalid_email,
            ]
        )
        rows.append(
            (
                account_id,
                _random_card_number(rng),
                email,
                rng.choice([True] * 5 + [False, None]),
                merged_into.get(account_id),
            )
        )
    return rows


def _generate_rules(rng: Random) -> list[tuple]:
    digit_patterns = [
        "1",
        "3",
        "5",
        "[1-5]",
        "[1-5]",
        "[1-5]",
        "[2-4]",
        "[3-3]",
        "[5-3]",
    ]
    malformed_patterns = [
        None,
        "",
        "55",
        "5555",
        "5[1-5",
        " 444",
        "444\n",
        "...",
        "(((",
        "[0-9]11",
    ]
    return [
        (
            rule_id,
            (
                rng.choice(["plain", "plain", "Plain", "", None])
                if rule_id
                else "unusable"
            ),
            rng.choice([None, -1, 1, 2]),
            (
                "".join(rng.choices(digit_patterns, k=3))
                if rule_id % 4
                else rng.choice(malformed_patterns)
            ),
            rng.choice([f"Tier {rule_id}", "Top 111 club", "", None]),
        )
        for rule_id in range(60)
    ]


def _generate_requests() -> list[tuple]:
    column_mapping = json.dumps(
        {
            "customer_id": "track_id",
            "tranx_date": "tranx_date",
            "gross_amount": "amount",
        }
    )
    return [
        (1, "dev", "purchases", "30", None, None, column_mapping),
        (2, "prod", "purchases", None, None, None, None),
    ]


def _generate_warehouse_tables(rng: Random) -> dict[str, list]:
    def random_double() -> float | None:
        typical_value = rng.randrange(10**6) / 100
        return rng.choice(
            [typical_value] * 16 + [None, float("nan"), float("-inf"), 1e300]
        )

    def random_order_time() -> datetime | None:
        uniform_ts = at("1997-01-01") + timedelta(hours=rng.randrange(40000))
        return rng.choice(
            [uniform_ts] * 16
            + [
                at("1998-01-01"),
                at("2000-12-31"),
                at("2000-12-31") + ONE_MICROSECOND,
                None,
            ]
        )

    def random_event_time() -> datetime | None:
        return rng.choice(
            [
                None,
                *(
                    at("2024-01-01") + timedelta(hours=6 * rng.randrange(99))
                    for _ in range(9)
                ),
            ]
        )

    event_types = ["purchase", "purchase", "Purchase", "view", None]
    return {
        "orders": [
            (key, _random_customer_id(rng), random_double(), random_order_time())
            for key in range(250)
        ],
        "lineitem": [
            (
                rng.choice([1, rng.randrange(270)]),
                rng.choice([None, *range(25)]),
                random_double(),
                random_double(),
            )
            for _ in range(500)
        ],
        "part": [(key, rng.choice(EDGE_CASE_STRINGS)) for key in range(20)],
        "customer": [
            (key, rng.choice([None, 0, 1, 9]), rng.choice(EDGE_CASE_STRINGS))
            for key in range(90)
        ],
        "nation": [(0, "PERU"), (1, None)],
        "events": [
            (
                key // 2,
                random_event_time(),
                _random_customer_id(rng),
                rng.choice(event_types),
                random_double(),
            )
            for key in range(500)
        ],
    }
