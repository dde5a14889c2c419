"""Generate small raw tables of edge cases. All IDs, addresses and corrupt values are synthetic.

The tables include empty strings, malformed values of every kind, duplicate rows, a hot key covering a third of
the rows, and timestamps on the boundaries of window frames, time ranges and daylight saving transitions.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillscope.sources.exports import (
    ACTIONS,
    CITIES,
    EXPORTS,
    ORDER_LINES,
    PAYMENT_UPDATES,
    PAYMENTS,
    Export,
)

INVALID_NUMBERS = ["n/a", "1,50", "NaN", "1e999", "2d"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.0",
    "-12.50",
    " 7.25 ",
    "1.25e1",
    ".5",
    "3.",
    "+4",
    "12.345",
    *INVALID_NUMBERS,
]
EDGE_CASE_INTEGERS = [
    "-1",
    "0",
    "2.7",
    "-0.5",
    "+3",
    "007",
    "1e2",
    " 4",
    "two",
    "9999999999",
    "1.0",
]
EDGE_CASE_TIMESTAMPS = [
    "unknown",
    "2019-11-31 10:00:00",
    "12/11/2019 10:00",
    "1970-01-01 00:00:00 UTC",
    "0000-00-00 00:00:00",
]
BRANDS = [
    "acme",
    "acme",
    "acme",
    "Acme",
    "acme ",
    "bolt",
    "bolt",
    "core",
    "d,une",
    'e"cho',
    "é",
    "é",
    "（华）",
    "😀",
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    1,
    59,
    299,
    300,
    600,
    601,
    1799,
    1800,
    1801,
    3600,
    86_399,
    86_400,
    86_401,
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    _write(output_dir, ACTIONS, rng.with_repeats(_generate_actions(rng)))
    _write(output_dir, PAYMENTS, rng.numbered(_generate_payments(rng, 500, first_id=0)))
    _write(
        output_dir,
        PAYMENT_UPDATES,
        rng.numbered(_generate_payments(rng, 120, first_id=400)),
    )
    _write(output_dir, ORDER_LINES, rng.numbered(_generate_order_lines(rng)))
    _write(output_dir, CITIES, rng.numbered(_generate_cities(rng)))
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for export in EXPORTS:
        _write(output_dir, export, [])
    return str(output_dir)


class _RandomDataGenerator(random.Random):
    def spoiled(self, value, edge_cases=()):
        draw = self.random()
        if draw < 0.06:
            return self.choice([None, ""])
        return self.choice(edge_cases) if edge_cases and draw < 0.2 else value

    def key(self, prefix, cardinality):
        return self.spoiled(
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        )

    def money(self, max_amount):
        return self.spoiled(f"{self.uniform(0, max_amount):.2f}", EDGE_CASE_NUMBERS)

    def integer(self, *values):
        return self.spoiled(str(self.choice(values)), EDGE_CASE_INTEGERS)

    def time(self, start_times):
        ts = self.choice(start_times) + timedelta(
            seconds=self.choice(EVENT_GAPS_SECONDS)
            + self.choice(EVENT_GAPS_SECONDS[:9])
        )
        day = f"{ts:%Y-%m-%d}"
        format_variants = [
            day,
            f"{day} ",
            f"{day} 24:00:00",
            f"{day}x",
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f" {ts}",
        ]
        unpadded = f"{ts.year}-{ts.month}-{ts.day} {ts:%H:%M:%S}+08:00"
        return self.spoiled(
            f"{ts} UTC", [*EDGE_CASE_TIMESTAMPS, *format_variants, unpadded]
        )

    def with_repeats(self, rows):
        return rows + rows[:1] * 3 + self.choices(rows, k=len(rows) // 10)

    def numbered(self, rows):
        numbered_rows = [
            (3 * index + 5, *row) for index, row in enumerate(self.with_repeats(rows))
        ]
        self.shuffle(numbered_rows)
        return numbered_rows


def _generate_actions(rng):
    days = (3, 4, 10, 11, 12, 12, 16, 17, 18, 23, 24, 30)
    start_times = [
        datetime(2019, 11, day, hour, 30) for day in days for hour in (0, 1, 23)
    ]
    event_types = ["view"] * 4 + ["cart"] * 3 + ["purchase"] * 3 + ["remove_from_cart"]
    edge_case_types = [
        "repurchase",
        "purchase ",
        "Purchase",
        "VIEW",
        "auto_remove_from_cart",
        "purchase_remove_from_cart",
    ]
    return [
        (
            rng.time(start_times),
            rng.spoiled(rng.choice(event_types), edge_case_types),
            rng.key("p", 12),
            rng.spoiled(rng.choice(["home.kitchen", "home.garden.tools", "toys"])),
            rng.spoiled(rng.choice(BRANDS)),
            rng.money(60),
            rng.key("u", 80),
            rng.key("s", 150),
            date(2019, 11, rng.choice([1, 15, 16, 24, 25, 30])),
        )
        for _ in range(1200)
    ]


def _generate_payments(rng, n_rows, first_id):
    start_times = [
        datetime(2024, 1, 31, 23, 55),
        datetime(2024, 2, 29, 5, 59),
        datetime(2024, 3, 10, 1, 55),
    ]
    return [
        (
            rng.spoiled(f"t{first_id + rng.randrange(n_rows)}"),
            rng.key("c", 150),
            rng.spoiled(
                rng.money(1500), ["100", "100.01", "500", "500.00", "1000", "1000.005"]
            ),
            rng.time(start_times),
            rng.spoiled(rng.choice(["card", "Card", "bank", "wallet"])),
            rng.spoiled(rng.choice(["toys", "books, music", "décor"])),
            rng.integer(1, 2, 3),
            rng.integer(0, 18, 19, 35, 36, 51, 52, 100, 101),
            rng.integer(*[0] * 12, 1),
            rng.integer(0, 100, 101, 300, 301),
            rng.integer(0, 5, 6, 10, 11, 17, 18, 22, 23, 24),
            rng.spoiled(f"place {rng.randrange(700)}"),
            rng.spoiled(
                f"place {rng.randrange(1500)}",
                [f' {rng.randrange(90)} "Mill" Lane,\nflat \\ 2 '],
            ),
        )
        for _ in range(n_rows)
    ]


def _generate_order_lines(rng):
    start_times = [
        datetime(2023, 12, 31, 23),
        datetime(2024, 1, 5),
        datetime(2024, 3, 17, 23),
        datetime(2024, 5, 1),
    ]
    order_lines = [
        (
            rng.key("o", 200),
            rng.time(start_times),
            rng.key("a", 60),
            rng.spoiled(rng.choice(['显示器 27"', '"Best" kettle, steel', " lamp "])),
            rng.spoiled(rng.choice(BRANDS)),
            rng.integer(1, 1, 2, 3),
            rng.money(90),
            rng.spoiled(rng.money(80), ["10", "20"]),
            rng.key("", 14),
            rng.spoiled(rng.key("", 8), ["01", "1.0"]),
        )
        for _ in range(600)
    ]
    return [*order_lines, ORDER_LINES.columns[1:]]


def _generate_cities(rng):
    provinces = ["山东", "山东", "北京", "上海", "山东 ", "广东"]
    return [
        (
            rng.spoiled(str(rng.randrange(12))),
            rng.spoiled(rng.choice(["济南", "青岛", " 广州"])),
            rng.spoiled(str(i % len(provinces))),
            rng.spoiled(provinces[i % len(provinces)], provinces),
            rng.spoiled(rng.choice("123")),
        )
        for i in range(24)
    ]


def _write(output_dir: Path, export: Export, rows) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(export.columns, row)) for row in rows], to_arrow_schema(export.schema)
    )
    pq.write_table(table, output_dir / f"{export.name}.parquet")
