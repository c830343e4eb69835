"""Generate a full set of small edge-case tables with ties, nulls, duplicates and boundary values.

All names, addresses and corrupt values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from martforge.sources import schemas
from tests.support import money, write_tables

IDS = [-(2**63), -5, 0, 2**40, 2**63 - 1, *range(1, 36)]
TEXTS = [
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    "é",
    "😀",
    "￿",
    "x,y",
    'q"r',
    "b\\",
    "l\nm",
    "r\r\n",
]
NAMES = [
    "Annabel",
    " annabel ",
    "Anabel",
    "Annabelle",
    "ANNAB😀L",
    "Änabel",
    "abcde",
    "bcdea",
]
EMAILS = [
    "a@b.co",
    "A@b.co\n",
    "a@b.co\r\n",
    "a@b.co\n\n",
    "\ta@b.co",
    "É@x.org",
    "a@b.c",
    "ab",
]
PHONES = ["", "123456", "1234567", "(123) 4567"]
STATUSES = ["pending", "shipped", "delivered", "cancelled", "Cancelled", "", "shipped "]
AMOUNTS = [0, -1.5, 0.01, 7, 50, 100, 123.45, 250, 500, 1000, 99999999.99]
DAYS = [
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2023, 6, 30),
    date(2024, 7, 1),
    date(2022, 1, 1),
]
# Includes a nonexistent and an ambiguous local time at New York's DST transitions.
TIMES = [
    datetime(1900, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1, 5),
    datetime(2024, 4, 1, 5, 0, 0, 1),
    datetime(2024, 11, 3, 1, 30, 0, 123456),
    datetime(2025, 1, 1),
    datetime(2025, 1, 4),
    datetime(2025, 1, 4, 0, 0, 0, 1),
]
TABLE_NAMES = [
    "orders",
    "ORDERS",
    "a.b",
    "x`y",
    "../up",
    "é",
    "",
    "t=1",
    "_hidden",
    "a*",
]
COLUMN_NAMES = [
    "id",
    "ID",
    "a.b",
    "x`y",
    "é",
    "",
    "select",
    "a b",
    "a\n",
    "unload_line_id",
    "load",
]
# Unloaded values by legacy type. The first two of each are valid if precision and scale allow.
FIELDS = {
    "integer": ["1", "-0", "007", "2147483647", "2147483648", "+1", " 1", "1.0", "٣"],
    "BIGINT": [
        "1",
        "2",
        "9223372036854775808",
        "-9223372036854775808",
        "1\n",
        "0" * 40 + "1",
    ],
    "Decimal": [
        "1",
        "0.5",
        ".5",
        "1.",
        "-12.50",
        "1.234",
        "99999999.99",
        "100000000",
        "1E3",
    ],
    "FLOAT": ["1", "1.25E+00", "1e3", "1E999", "NaN", "1E"],
    "DATE": [
        "2019-03-07",
        "0001-01-01",
        "2019-02-29",
        "0000-01-01",
        "1582-10-10",
        "2019-3-7",
    ],
    "TIMESTAMP": [
        "2019-03-07 10:15:00",
        "2024-03-10 02:30:00.123456",
        "2019-03-07 24:00:00",
        "2019-03-07 10:15:00.1234567",
    ],
    "timestamp with time zone": [
        "2019-03-07 10:15:00+05:30",
        "2019-03-07 10:15:00.12-14:00",
        "2019-03-07 10:15:00+14:01",
        "2019-03-07 10:15:00",
    ],
    "BOOLEAN": ["true", "false", "TRUE"],
    "BLOB": ["aB", "00" * 3000, "abc", "zz"],
    **dict.fromkeys(["VARCHAR", "BIG", "date ", "ınt", None], TEXTS),
}
ORDER_TYPES = [
    "BIGINT",
    "BIGINT",
    "DATE",
    "VARCHAR",
    "Decimal",
    "TIMESTAMP",
    "TIMESTAMP",
]


class _RecordFactory(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def with_copies(self, rows: list) -> list:
        return self.sample(
            rows + self.choices(rows, k=len(rows) // 4), len(rows) * 5 // 4
        )

    def times(self) -> tuple:
        return self.maybe(TIMES), self.maybe(TIMES)

    def customer(self) -> tuple:
        email = self.maybe(EMAILS + [f"u{self.randrange(90)}@x.org"] * 12)
        phone = self.maybe(PHONES + [f"555{self.randrange(90):05}"] * 9)
        address_fields = [self.maybe(TEXTS) for _ in range(3)]
        postal_fields = (
            self.maybe(["", "01", "1"]),
            self.maybe(TEXTS),
            self.maybe(["NA", "na", "07", ""]),
        )
        name = self.maybe(NAMES + TEXTS)
        return (
            self.choice(IDS),
            name,
            email,
            phone,
            *address_fields,
            *postal_fields,
            *self.times(),
        )

    def order(self, ids=(*IDS, *range(100, 220))) -> tuple:
        order_date = self.maybe(
            DAYS + [date(2022, 11, 1) + timedelta(self.randrange(120))] * 5
        )
        amount = money(self.maybe(AMOUNTS))
        customer_id = self.choice([*IDS, 999, *[1] * 15])
        return (
            self.choice(ids),
            customer_id,
            order_date,
            self.maybe(STATUSES),
            amount,
            *self.times(),
        )

    def damaged(self, order: tuple) -> tuple:
        pairs = zip(order, self.order(), strict=True)
        return tuple(
            value if self.random() < 0.96 else replacement
            for value, replacement in pairs
        )

    def product(self) -> tuple:
        text_fields = self.maybe(TEXTS), self.maybe(TEXTS)
        numeric_fields = money(self.maybe(AMOUNTS)), self.maybe([1, 2, 3, 2**40])
        return self.choice(IDS), *text_fields, *numeric_fields, *self.times()

    def change(self, change_id: int) -> tuple:
        arrived_at = datetime(2025, 3, 8) + timedelta(hours=self.randrange(60))
        return (
            change_id,
            self.choice("IUUD"),
            arrived_at,
            *self.order([*IDS, *[7] * 15]),
        )

    def column(self, column_id: int) -> tuple:
        precision_and_scale = self.maybe([0, 2, 10, 38, 39]), self.maybe([-1, 0, 2, 11])
        type_and_length = self.choice(list(FIELDS)), self.maybe([1, 8])
        return (
            self.choice(COLUMN_NAMES),
            *type_and_length,
            *precision_and_scale,
            column_id,
            self.maybe("YYYNn"),
        )

    def line(self, types) -> str | None:
        fields = [
            self.choice(["", *FIELDS[dtype], *FIELDS[dtype][:2] * 8]) for dtype in types
        ]
        return self.maybe(["|".join(fields)] * 9 + ["|".join([*fields, "surplus"])])


def _generate_retail_tables(factory: _RecordFactory) -> dict[str, list]:
    customers = factory.with_copies([factory.customer() for _ in range(60)])
    orders = factory.with_copies([factory.order() for _ in range(240)])
    extracts = [
        (*factory.choice([factory.customer(), factory.choice(customers)]), extracted_at)
        for extracted_at in TIMES[1:6]
        for _ in range(45)
    ]
    return {
        "src_customers": customers,
        "src_orders": orders,
        "src_products": factory.with_copies([factory.product() for _ in range(80)]),
        "region_mapping": [
            ("NA", "a"),
            ("NA", None),
            ("07", ""),
            ("", "x,y"),
            (None, "b"),
        ],
        "product_category_mapping": [(1, "a", "b")] * 2
        + [(2, None, None), (None, "c", "d")],
        "customer_extracts": factory.with_copies(extracts),
        "lake_orders": [
            factory.damaged(order) for order in orders if factory.random() < 0.9
        ],
        "order_changes": factory.with_copies(
            [factory.change(n * 30_011) for n in range(-20, 180)]
        ),
    }


def _generate_legacy_tables(factory: _RecordFactory) -> dict[str, list]:
    tables, columns, indices, lines = [], [], [], []
    for table in [
        (d, name) for d in ("archive", "Archive", "d b") for name in TABLE_NAMES
    ]:
        column_defs = [
            factory.column(n)
            for n in sorted(factory.sample(range(-3, 50), factory.randrange(6)))
        ]
        if factory.random() < 0.9:
            tables.append((*table, factory.choice("TTTTTTVt")))
        columns += [(*table, *column) for column in column_defs]
        for position in range(factory.choice([0, 1, 1, 1, 2])):
            name = factory.choice([column[0] for column in column_defs] or COLUMN_NAMES)
            indices.append(
                (
                    *table,
                    name,
                    factory.choice("YYYYN"),
                    factory.choice("PPPPS"),
                    position + 1,
                )
            )
        lines += [
            (*table, factory.line(c[1] for c in column_defs))
            for _ in range(factory.randrange(14))
        ]
    # Declare the live orders table with narrower types than its data needs.
    tables.append(("shop", "orders", "T"))
    columns.append(("shop", "orders", "ORDER_ID", "integer", 4, None, None, 1, "N"))
    columns.append(("shop", "orders", "order_total", "Decimal", 8, 5, 1, 2, "N"))
    lines += [("archive", "orders", factory.line(ORDER_TYPES)) for _ in range(150)]
    return {
        "dict_tables": tables,
        "dict_columns": columns,
        "dict_indices": factory.with_copies(indices),
        "unload_lines": [
            (line_id, *line) for line_id, line in enumerate(factory.with_copies(lines))
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    factory = _RecordFactory(seed)
    records = {
        name: [dict(zip(schemas.DECLARED[name], row, strict=True)) for row in rows]
        for name, rows in {
            **_generate_retail_tables(factory),
            **_generate_legacy_tables(factory),
        }.items()
    }
    return write_tables(output_dir, **records)
