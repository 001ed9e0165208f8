"""Builders for small test exports. All names, contact details and hashes are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from marginkit.seeding.catalog import CATALOG
from marginkit.sources.schema import SPECS

Rows = dict[str, list[dict]]

MICROSECOND = timedelta(microseconds=1)
# The reporting date at which `clean_tables` passes every check.
CLEAN_AS_OF = date(2024, 3, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

at = datetime.fromisoformat


def make_records(table: str, rows) -> list[dict]:
    """Convert rows in the table's column order to dicts keyed by column name."""
    return [dict(zip(SPECS[table].columns, row, strict=True)) for row in rows]


def append_export_file(export_dir, table: str, rows: list[dict]) -> Path:
    """Append one Parquet file to an exported table and return its path."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SPECS[table].columns.items()]
    )
    table_dir = Path(export_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)
    return file_path


def write_export(export_dir, tables: Rows) -> str:
    """Write every table in the schema, leaving those missing from `tables` empty."""
    for table in SPECS:
        append_export_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def clean_tables() -> Rows:
    """Return a valid five-account dataset, small enough to compute expected results by hand."""
    march = at("2024-03-01")
    april = at("2024-04-01")
    document_ts = at("2024-01-15")
    monthly_price = Decimal("13.99")
    tables = CATALOG | {
        "user_account": [
            (
                i,
                f"u{i}",
                f"u{i}@example.com",
                "x",
                None,
                at("2023-12-01"),
                at("2024-03-10"),
            )
            for i in range(1, 6)
        ],
        "user_subscription": [
            (1, 1, 2, march, april, april, "active"),
            (2, 2, 3, at("2024-01-31"), at("2025-01-31"), at("2025-01-31"), "canceled"),
            (3, 3, 1, march, april, april, "active"),
            (4, 4, 1, march, april, april, "active"),
            (5, 5, 2, march, april, april, "past_due"),
        ],
        "payment": [
            (1, 1, monthly_price, "USD", march, "succeeded"),
            (
                2,
                2,
                Decimal("129.99"),
                "USD",
                at("2024-02-01") - MICROSECOND,
                "succeeded",
            ),
            (3, 5, monthly_price, "USD", march, "failed"),
            (4, 5, monthly_price, "USD", april, "pending"),
        ],
        "document_metadata": [
            (1, 1, 1, document_ts, document_ts, 500),
            (2, 2, 7, document_ts, document_ts, None),
        ],
        "ai_request": [
            (1, 1, 1, "feedback", 1005, at("2024-03-02")),
            (2, 1, 1, "rewrite", 12345, at("2024-03-03")),
            (3, 2, 2, "suggestion", 5, at("2024-02-01")),
        ],
        "ad_impression": [
            *[(i, 3, "impression", at("2024-03-05")) for i in (1, 2, 3)],
            (4, 3, "click", at("2024-03-05")),
            (5, 3, "impression", at("2023-12-31 23:59:59")),
            (6, 4, "click", at("2024-03-06")),
            (7, 4, "impression", at("2024-04-02")),
        ],
    }
    return {name: make_records(name, rows) for name, rows in tables.items()}


class _DirtyDataGenerator(random.Random):
    """Random generator biased towards ties, boundary values, nulls and one hot key."""

    # Month and day boundaries, reporting dates, a leap day, and times in New York's DST gap and
    # overlap. No anchor falls in the summer of 2024, which leaves months with no activity.
    _ANCHORS = [
        *map(
            at,
            ["2024-01-31 12:00", "2024-02-29", "2024-03-10 02:30", "2024-11-03 01:30"],
        ),
        *map(
            at,
            [
                "2025-01-01",
                "2025-02-01",
                "2025-03-31 23:45",
                "2025-04-01",
                "2025-05-01",
            ],
        ),
        *map(at, ["2025-05-20", "2025-06-01", "2025-06-20", "2025-07-20"]),
    ]
    _MINUTES = [0, 0, 0, 10, 20, 30, 60, 24 * 60, 7 * 24 * 60]

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def key(self, parent_rows):
        """Return a skewed foreign key: the first parent's about a third of the time.

        Some keys are null or orphaned.
        """
        valid_key = (
            parent_rows[0][0] if self.random() < 0.35 else self.choice(parent_rows)[0]
        )
        return self.mostly(valid_key, None, 987_654, 987_655)

    def ids(self, count: int) -> list[int]:
        """Return unique, non-contiguous ids, including negative values and values beyond 32 bits."""
        return [n * 2**26 for n in self.sample(range(-count // 4, 3 * count), count)]

    def time(self) -> datetime:
        minutes = self.choice([self.choice(self._MINUTES), self.randrange(-90, 90)])
        timestamp = self.choice(self._ANCHORS) + timedelta(minutes=minutes)
        return timestamp + self.choice([0, 0, 0, -1, 1]) * MICROSECOND

    def after(self, start: datetime) -> datetime:
        end = start + timedelta(days=self.choice([1, 29, 30, 31, 61, 92, 366]))
        return self.mostly(
            self.choice([end, end, max(start, self.time())]), start, self.time()
        )

    def redelivered(self, rows: list) -> list:
        """Simulate redelivery: duplicate some rows, repeat one many times, and randomise the order."""
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _edge_case_catalog(rng: _DirtyDataGenerator) -> dict[str, list[tuple]]:
    names = [
        "Free",
        "Pro",
        "FREE",
        " free",
        "Team",
        "Team",
        "Unattributed",
        "(none)",
        "x" * 51,
    ]
    plans = [(i, name, i % 4 != 0) for i, name in enumerate(names, 1)]
    prices = [*CATALOG["plan_price"]] + [
        (
            i,
            rng.mostly(rng.choice(plans)[0], None, 77),
            Decimal(rng.choice(["0.00", "-3.00", "5.00", "60.00", "13.99", "0.07"])),
            rng.choice(["monthly", "monthly", "yearly", "annual"]),
            rng.mostly("USD", "usd", "EURO"),
            rng.choice([at("2024-01-01"), at("2025-04-01"), rng.time()]),
            i > 14 and rng.random() < 0.5,
        )
        for i in range(4, 24)
    ]
    names = [
        "assist_feedback",
        "assist_rewrite",
        "assist_feedback",
        "assist_",
        "export",
        "y" * 51,
    ]
    features = [
        (i, name, rng.choice([None, "", "a\r\nb"])) for i, name in enumerate(names, 1)
    ]
    limits = [None, None, -1, 0, 1, 3]
    plan_features = [
        (
            plan_id,
            feature_id,
            rng.random() < 0.7,
            rng.choice(limits),
            rng.choice(limits),
        )
        for plan_id in [*range(1, 9), 77]
        for feature_id in [*range(1, 7), 64]
        if rng.random() < 0.8
    ]
    edge_case_settings = [
        (20, "unknown", "z" * 51, "formal"),
        (21, "poem", "", "unknown"),
    ]
    return {
        "service_plan": plans,
        "plan_price": prices,
        "feature": features,
        "plan_feature": plan_features,
        "document_setting": CATALOG["document_setting"] + edge_case_settings,
    }


def edge_case_tables(seed: int) -> Rows:
    """Generate dirty tables that satisfy only the export's data contract."""
    rng = _DirtyDataGenerator(seed)
    tables = _edge_case_catalog(rng)

    def make_account(n: int, user_id: int) -> tuple:
        created_at = rng.choice([at("2023-11-15"), rng.time()])
        emails = [
            "a@example.com",
            " A@Example.com ",
            "É@example.com",
            "é@example.com",
            " ",
            None,
        ]
        phone_numbers = [
            "555-0100",
            "(555) 0100",
            "555-0101",
            "٥٥٥",
            "n/a",
            "5" * 21,
            None,
        ]
        return (
            user_id,
            rng.mostly(f"user {n}", "sam", "Sam", "😀" * 50, "😀" * 51, 'a,"b"\n'),
            rng.choice(emails) if n % 4 == 1 else f"{n}@example.com",
            rng.mostly("x", "", "x" * 255),
            rng.choice(phone_numbers) if n % 3 == 1 else f"555-02{n:02}",
            created_at,
            rng.maybe(rng.after(created_at)),
        )

    def make_subscription_fields() -> tuple:
        start = rng.time()
        end = rng.after(start)
        status = rng.mostly(
            rng.choice(["active", "active", "canceled", "past_due"]), "cancelled"
        )
        next_renewal = rng.mostly(end, None, rng.time())
        return (
            rng.key(users),
            rng.key(tables["plan_price"]),
            start,
            end,
            next_renewal,
            status,
        )

    def make_payment(i: int) -> tuple:
        amount = Decimal(
            rng.choice(["13.99", "13.99", "129.99", "5.00", "0.00", "-0.13", "0.11"])
        )
        currency = rng.mostly("USD", "usd", "USD\n", "", "EUR", "ДОЛ")
        status = rng.mostly(rng.choice(["succeeded", "failed"]), "pending", "SUCCEEDED")
        return i, rng.key(subscriptions), amount, currency, rng.time(), status

    def make_document(i: int) -> tuple:
        created_at = rng.time()
        word_count = rng.choice([None, -5, 0, 100, 100, 2**31 - 1])
        setting_id = rng.key(tables["document_setting"])
        return (
            i,
            rng.key(users),
            setting_id,
            created_at,
            rng.after(created_at),
            word_count,
        )

    def make_ai_request(i: int) -> tuple:
        request_type = rng.mostly(
            rng.choice(["feedback", "suggestion", "rewrite"]), "", "Feedback"
        )
        typical_length = rng.choice([0, 5, 1000, 1001, 10_000, 10_001])
        length = rng.mostly(typical_length, -99_005, 99_000, 499_000)
        return i, rng.key(users), rng.key(documents), request_type, length, rng.time()

    def make_ad_event(i: int) -> tuple:
        event_type = rng.choice(["impression", "impression", "click"])
        return (
            i,
            rng.key(users),
            rng.mostly(event_type, "Impression", "hover"),
            rng.time(),
        )

    def make_change_event(i: int) -> tuple:
        operation = rng.mostly(
            rng.choice(["insert", "update", "update", "delete"]), "UPDATE"
        )
        values = (
            (None,) * 6
            if operation == "delete"
            else tuple(map(rng.maybe, make_subscription_fields()))
        )
        return i, rng.key(subscriptions[:60]), operation, rng.time(), *values

    users = [make_account(n, user_id) for n, user_id in enumerate(rng.ids(60))]
    subscriptions = [(i, *make_subscription_fields()) for i in rng.ids(900)]
    documents = [make_document(i) for i in rng.ids(150)]
    tables |= {
        "user_account": users,
        "user_subscription": subscriptions,
        "document_metadata": documents,
        "payment": rng.redelivered([make_payment(i) for i in rng.ids(700)]),
        "ai_request": rng.redelivered([make_ai_request(i) for i in rng.ids(1500)]),
        "ad_impression": rng.redelivered([make_ad_event(i) for i in rng.ids(1500)]),
        "subscription_change": rng.redelivered(
            [make_change_event(i) for i in rng.ids(500)]
        ),
    }
    return {name: make_records(name, rows) for name, rows in tables.items()}
