"""Generate small input tables that are far dirtier than real data, with skewed keys, ties and boundary values.

All data is synthetic, including the personal details and the deliberately corrupted text.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from smeltery import schemas
from smeltery.functions.labels import ORDER_STATUSES
from tests.rows import customer, order, purchase, user

DAYS = [
    date(2023, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 10),
]
DAYS += [date(2024, 6, 30), date(2024, 7, 1), date(2024, 10, 2), date(2024, 10, 3)]
DAYS += [date(2024, 11, 27) + timedelta(days) for days in range(8)]
TIMES_OF_DAY = [
    timedelta(seconds=seconds)
    for seconds in (0, 600, 600.000001, 9000, 21600, 86399.999999)
]

EDGE_CASE_IDS = [None, "", " ", "c1", " C1", "Ω", "\U0001f600", "\uffff"]
EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-02-30",
    "01/12/2024",
    " 2024-12-01",
    "2024-12-1",
    "0000-01-01",
    "٢٠٢٤-١٢-٠١",
]
EDGE_CASE_DATES += [
    "2024-12-011",
    "0999-01-01",
    "1582-10-10",
    "1970-01-01",
    "2022-12-30",
    "2025-03-01",
    "9999-12-31",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-1",
    "NaN",
    "Infinity",
    "inf",
    "1e999",
    "1e-999",
    "N/A",
    "$5",
    "1,000",
    "1d",
]
EDGE_CASE_AMOUNTS += [
    "0x1p3",
    "1_0",
    ".",
    "1.2.3",
    " 12.50 ",
    "1e2",
    "+7",
    ".5",
    "5.",
    "10.005",
    "0.001",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    " ",
    " pending ",
    "Delivered",
    "cancelled ",
    "SHIPPED\t",
    "retourné",
    "X" * 300,
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "@.",
    "a.b@c",
    "no-at.example",
    " ÉVA@Shop.Example ",
    "a@\nb.example",
    "\tp1@shop.example",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " Ada ",
    "ADA",
    "Ada\t",
    "\u00a0Bo",
    "李",
    'O"Quill, Jr.',
    "back\\slash",
    "n" * 3000,
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2024-12-01",
    "2024-12-01T10:00:00",
    "2024-12-01 25:00:00",
    " 2024-12-01 10:00:00",
    "2024-13-01",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-12-01 10:00",
    "2024-12-01 10:00:00.1234567",
    "2024-12-01\t10:00:00",
    "2024-12-01 10:00:00Z",
]


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: Sequence):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def key(self, cardinality: int) -> int:
        """Return a random key below `cardinality`, skewed so that about a third of the keys are 1."""
        return 1 if self.random() < 1 / 3 else self.randrange(cardinality)

    def moment(self) -> datetime | None:
        return self.mostly(
            datetime.fromordinal(self.choice(DAYS).toordinal())
            + self.choice(TIMES_OF_DAY),
            [None],
        )

    def times(self) -> dict:
        return {"created_at": self.moment(), "updated_at": self.moment()}

    def landing(self) -> dict:
        timestamps = self.times()
        is_on_time = timestamps["created_at"] and self.random() < 0.6
        return {
            **timestamps,
            "dt": timestamps["created_at"].date() if is_on_time else self.choice(DAYS),
        }

    def email(self) -> str | None:
        return self.mostly(f"p{self.randrange(120)}@shop.example", EDGE_CASE_EMAILS)

    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    users = [_generate_user(rng, user_id) for user_id in range(40)]
    return {
        "raw_orders": rng.with_copies([_order(rng) for _ in range(900)]),
        "raw_customers": rng.with_copies([_generate_customer(rng) for _ in range(200)]),
        "db_users": users,
        "db_orders": [
            _generate_purchase(rng, purchase_id) for purchase_id in range(300)
        ],
        "order_csv_lines": _generate_csv_lines(
            rng, [_order(rng) for _ in range(400)], schemas.ORDER_COLUMNS
        ),
        "customer_csv_lines": _generate_csv_lines(
            rng, [_generate_customer(rng) for _ in range(200)], schemas.CUSTOMER_COLUMNS
        ),
        "user_csv_files": [
            _file(rng, file_index, rng.sample(users, file_index))
            for file_index in range(30)
        ],
        "test_rules": _build_quality_rules(),
    }


def _order(rng: _RandomDataGenerator) -> dict:
    return order(
        rng.mostly(f"R{rng.key(500)}", EDGE_CASE_IDS),
        rng.mostly(f"C{rng.key(80)}", EDGE_CASE_IDS),
        order_date=rng.mostly(
            f"{rng.choice(DAYS)}{rng.choice(['', ' 10:00:00', 'T09:00:00'])}",
            EDGE_CASE_DATES,
        ),
        quantity=rng.mostly("1", [None, "", "two"]),
        amount=rng.mostly(
            rng.choice(["12.5", "9.99", "100", "250.75"]), EDGE_CASE_AMOUNTS
        ),
        status=rng.mostly(rng.choice(ORDER_STATUSES), EDGE_CASE_STATUSES),
        **rng.landing(),
    )


def _generate_customer(rng: _RandomDataGenerator) -> dict:
    names = {
        "first_name": rng.mostly("Ada", EDGE_CASE_NAMES),
        "last_name": rng.mostly("Quill", EDGE_CASE_NAMES),
    }
    return customer(
        rng.mostly(f"C{rng.key(90)}", EDGE_CASE_IDS),
        rng.email(),
        **names,
        **rng.landing(),
    )


def _generate_user(rng: _RandomDataGenerator, user_id: int) -> dict:
    name = rng.choice(
        [
            "Ada Quill",
            "Zoë Brück",
            "two\nlines",
            "three\r\nline\rends",
            *EDGE_CASE_NAMES,
        ]
    )
    status = rng.choice(["active", "inactive", " Active ", "", None])
    timestamps = rng.choice([rng.times(), {}, {"created_at": None}])
    return user(user_id, name, rng.email(), status=status, **timestamps)


def _generate_purchase(rng: _RandomDataGenerator, purchase_id: int) -> dict:
    return purchase(
        purchase_id,
        rng.mostly(rng.key(50), [None, -1]),
        rng.mostly(
            f"Pan {rng.key(25)}", [None, "", " pan 1 ", "CRÊPE PAN", "crêpe pan"]
        ),
        quantity=rng.mostly(2, [None, -1]),
        amount=rng.mostly(
            Decimal("19.98"), [None, Decimal(0), Decimal(-5), Decimal("9999999999.99")]
        ),
        **rng.times(),
    )


def _generate_csv_record(
    rng: _RandomDataGenerator, row: dict, header: Sequence[str]
) -> str:
    fields = [
        (
            rng.mostly(row.get(name), EDGE_CASE_TIMESTAMPS)
            if name.endswith("_at")
            else row.get(name)
        )
        for name in header
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_lines(
    rng: _RandomDataGenerator, rows: list[dict], columns: Sequence[str]
) -> list[dict]:
    renamed_columns = [name.replace("created_at", "Created_At") for name in columns]
    headers = [columns] * 5 + [
        columns[::-1],
        columns[:-1],
        [*columns, "note"],
        [*columns, columns[0]],
        renamed_columns,
    ]
    lines = []
    for row in rows:
        file_index = rng.randrange(len(headers))
        text = _generate_csv_record(rng, row, headers[file_index]).replace("\n", " ")
        malformed_lines = [
            "",
            " ",
            text[:15],
            text + ",",
            text + '"',
            'x"y' + text,
            '"x"y' + text,
            text.replace(",", ";"),
        ]
        header = ",".join(headers[file_index])
        lines.append(
            {
                "file_name": f"{file_index}.csv",
                "csv_header": header,
                "csv_line": rng.mostly(text, malformed_lines),
            }
        )
    return [
        {"line_id": line_id, **line}
        for line_id, line in enumerate(rng.with_copies(lines))
    ]


def _file(rng: _RandomDataGenerator, file_index: int, rows: list[dict]) -> dict:
    records = [
        rng.mostly(
            _generate_csv_record(rng, row, schemas.USER_COLUMNS), ["", "too,short"]
        )
        for row in rows
    ]
    text = rng.choice(["\n", "\r\n"]).join(
        [",".join(schemas.USER_COLUMNS), *records, rng.mostly("", ['"open'])]
    )
    encoding = rng.choice(["utf-8", "utf-8-sig", "iso-8859-1", "utf-16"])
    content = text.encode(encoding, "replace") + rng.mostly(b"", [b"\xff"])
    return {
        "file_name": f"{file_index}.csv",
        "file_encoding": encoding.removesuffix("-sig"),
        "file_bytes": content,
    }


def _build_quality_rules() -> list[dict]:
    def build_parent_ref(table: str | None, column: str | None) -> dict:
        return {"parent": {"table_name": table, "column_name": column}}

    rule_specs = [
        ("raw_orders", "order_id", "not_null", {}),
        ("raw_orders", "order_id", "not_null", {}),
        ("db_users", "email", "unique", {}),
        ("db_orders", "quantity", "accepted_values", {"accepted_values": ["2", None]}),
        ("db_users", "status", "accepted_values", {"accepted_values": []}),
        ("db_users", "status", "accepted_values", {}),
        ("db_orders", "user_id", "relationships", build_parent_ref("db_users", "id")),
        ("raw_orders", "quantity", "relationships", build_parent_ref("db_users", "id")),
        ("db_orders", "user_id", "relationships", build_parent_ref("db_users", "ID")),
        ("db_orders", "user_id", "relationships", build_parent_ref(None, None)),
        ("db_orders", "user_id", "relationships", {}),
        ("test_rules", "rule_id", "unique", {}),
        ("raw_orders", "amount", "positive", {}),
        (None, None, None, {}),
    ]
    return [
        {
            "rule_id": rule_id,
            "table_name": table,
            "column_name": column,
            "test_name": test_name,
            **options,
        }
        for rule_id, (table, column, test_name, options) in enumerate(rule_specs)
    ]
