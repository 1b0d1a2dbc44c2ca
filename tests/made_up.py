"""Random synthetic test tables. Values have low cardinality so that business rules interact."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

START_TIME = datetime(2024, 12, 30)

# Edge cases for letter case, whitespace, Unicode normalization and length limits.
WINE_NAMES = [
    *["Alba", "alba", " Alba\t", "Álba", "Ñora", "Ñora", "Nube", "Oro", "oro  viejo"],
    *["Oro Viejo", "", " ", None, "🍇", "Ｖ", "🍇" * 100, "w" * 100 + "  ", "w" * 101],
]
CUSTOMER_NAMES = [
    "Ana",
    "Bo",
    "Cy",
    "Di",
    "",
    None,
    "c" * 255 + " ",
    "c" * 255 + "\t",
    "é" * 255,
]
PDOS = [(1, "La Rioja"), (2, "la rioja"), (3, "La Rioja "), (4, None), (5, "p" * 101)]
PRICES = [None, "0.00", "0.25", "0.25", "9.99", "10.00", "10.00", "1234.57"]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_wine_row(rng: random.Random, wine_id: int | None) -> tuple:
    winery_id = rng.choice([1, 1, 1, 2, 3, 4, 9, None])
    vintage = rng.choice([2020, 2020, 2021, None])
    pdo_id = rng.choice([1, 2, 2, 2, 3, 4, 5, 9, None])
    return (
        wine_id,
        rng.choice(WINE_NAMES),
        rng.choice(PRICES),
        winery_id,
        vintage,
        pdo_id,
    )


def random_wines(rng: random.Random, count: int) -> list[tuple]:
    return [_random_wine_row(rng, wine_id) for wine_id in range(-1, count - 1)]


def random_changes(
    rng: random.Random, count: int, ids: int, batch_size: int = 2
) -> list[tuple]:
    """Generate changes to a few ids. Batches interleave, so batch and ``seq`` order differ."""
    id_pool, rows = [*range(-1, ids), None], []
    for seq in range(-3, count - 3):
        op = rng.choices(["INSERT", "UPDATE", "update", "DELETE"], [30, 68, 1, 1])[0]
        old_id = rng.choice(id_pool) if op != "INSERT" or rng.random() < 0.1 else None
        new_id = (
            old_id if op != "INSERT" and rng.random() < 0.6 else rng.choice(id_pool)
        )
        batch_id = (seq + rng.randrange(4)) // batch_size
        issued_at = START_TIME + timedelta(hours=12 * rng.randrange(8))
        rows.append(
            (seq, batch_id, op, old_id, *_random_wine_row(rng, new_id), issued_at)
        )
    return _with_duplicates(rng, rows)


def _random_orders_and_lines(
    rng: random.Random, customer_ids: list
) -> tuple[list, list]:
    order_dates = [
        None,
        date(2024, 11, 30),
        *[START_TIME.date() + timedelta(days=n) for n in range(4)],
    ]
    epsilon = timedelta(microseconds=1)
    delay_bounds = [timedelta(hours=-1), timedelta(hours=24)]
    delays = [timedelta(0)] * 4 + [
        *delay_bounds,
        delay_bounds[0] - epsilon,
        delay_bounds[1] + epsilon,
    ]
    orders, lines = [], []
    for order_id in [*range(2**33, 2**33 + 120), 7, None]:
        recorded_at = START_TIME + timedelta(hours=12 * rng.randrange(60))
        if order_id not in (7, None):
            orders.append(
                (
                    order_id,
                    rng.choice(customer_ids),
                    rng.choice(order_dates),
                    recorded_at,
                )
            )
        for _ in range(rng.choice([0, 1, 2, 3, 7])):
            wine_id = rng.choice([*range(-1, 12), *range(-1, 32), None])
            quantity = rng.choices(
                [1, 3, 0, -2, None, 2**31 - 1], [50, 30, 5, 8, 6, 1]
            )[0]
            discount = rng.choice(
                [None, None, "0", "12.50", "50", "33.33", "-10", "150"]
            )
            lines.append(
                (
                    order_id,
                    wine_id,
                    quantity,
                    discount,
                    recorded_at + rng.choice(delays),
                )
            )
    return _with_duplicates(rng, orders), _with_duplicates(rng, lines)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shop tables and a change feed that satisfy only their key constraints."""
    rng = random.Random(seed)
    customer_ids = [*range(40), -32769, -32768, 32767, 32768, 2**40]
    orders, lines = _random_orders_and_lines(
        rng, [*customer_ids[6:], *[7] * 10, 99, None]
    )
    requests = [
        (
            request_id,
            rng.randrange(45),
            rng.choice([*customer_ids, *[7] * 20, 99, None]),
            START_TIME
            + timedelta(minutes=5 * rng.randrange(50), microseconds=rng.randrange(2)),
        )
        for request_id in range(100)
    ]
    wine_grapes = [
        (rng.choice([*range(25), 99, None]), rng.choice([1, 2, 3, 4, None]))
        for _ in range(45)
    ]
    stale_reports = [
        ("Ana", None, None, 0, None, None),
        ("Bo", "1.00", "0.00", 2, "Alba", "Norte"),
    ]
    return {
        "shop_customer": [
            (customer_id, rng.choice(CUSTOMER_NAMES)) for customer_id in customer_ids
        ],
        "customer_order": orders,
        "order_line": lines,
        "wine": random_wines(rng, 31),
        "winery": [
            (1, "Norte"),
            (2, None),
            (3, "y" * 100 + " "),
            (4, "y" * 101),
            (5, "Sur"),
        ],
        "wine_grape": _with_duplicates(rng, wine_grapes),
        "pdo": PDOS,
        "report_customer": [
            (customer_id, *rng.choice(stale_reports))
            for customer_id in [*customer_ids[::2], 98]
        ],
        "report_request": _with_duplicates(rng, requests),
        "wine_change": random_changes(rng, 150, ids=45),
    }
