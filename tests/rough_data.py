"""Generate a small synthetic marketplace dataset that covers edge cases.

Primary keys are valid. Other columns contain nulls, orphaned foreign keys, ties, skewed keys,
negative amounts, fractional seconds, timestamps in a daylight-saving gap, invalid coordinates and
deliberately corrupted text.
"""

import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

from marketmart.schema.base import EXPORT_FILES, ORDER_TIMESTAMPS, PRODUCT_MEASURES


def unicode_variants(word: str) -> list[str]:
    """Return the NFC and NFD forms of a word, which look alike but encode accents differently."""
    return [unicodedata.normalize(form, word) for form in ("NFC", "NFD")]


TEXTS = [
    "",
    " ",
    "NULL",
    'a "b", c',
    "a\nb",
    "a\r\nb\r",
    "\\",
    '\\"',
    "#x",
    *unicode_variants("são"),
    "📦",
]
STATES = ["SP", "SP", "SP", "RJ", "NA", "sp", "", "é ", "MG  "]
ZIP_PREFIXES = ["00501", "00501", "0501", *(f"{i:05}" for i in range(12))]
CATEGORIES = [f"cat_{i}" for i in range(14)] + ["Cat_1", "", "｡", "📦"]
STATUSES = ["delivered"] * 4 + ["canceled", "Canceled", "unavailable", "shipped"]
PAYMENT_TYPES = [
    "credit_card",
    "credit_card",
    "voucher",
    "mixed",
    "not_defined",
    "",
    "Voucher",
]
WORDS = [
    *unicode_variants("ótimo"),
    "ÓTIMO",
    "otimo",
    "ruim",
    "não",
    "é",
    "bom123bom",
    "a_b_ccc",
    "📦",
]
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 15),
    datetime(2024, 6, 30, 18),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(hours=168),
    timedelta(hours=168, microseconds=1),
    timedelta(days=-30),
]
BAD_FIELDS = [
    *[
        '""',
        " 1",
        "1 ",
        "+7",
        "007",
        "2147483648",
        "1.",
        ".5",
        '"12,50"',
        "1e2",
        "1e999",
        "NaN",
    ],
    *[
        "99999999.995",
        "-0.005",
        "٣",
        '"1\n"',
        'a"b',
        '"a"b',
        '"open',
        "a\nb",
        "a,b",
        "ABC",
        "",
    ],
    *[
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-1-1 0:0:0",
        '"x""y"',
    ],
    *["2024-01-01T00:00:00", "2024-01-01 00:00:00.5", "2024-01-01 23:59:60"],
]


class _DataGenerator:
    def __init__(self, seed: int, orders: int, orphans: bool):
        self.random = random.Random(seed)
        self.orphans = orphans
        self.order_ids = self.ids("o", orders)
        self.customer_ids = self.ids("c", orders // 2)
        self.seller_ids = self.ids("s", 14)
        self.product_ids = self.ids("p", orders // 5)

    @staticmethod
    def ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)] + [
            "",
            f"{prefix.upper()}1",
            f"{prefix}1 ",
        ]

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def pick(self, values):
        return self.maybe(self.random.choice(values))

    def foreign_key(self, ids: list[str]):
        if self.orphans and self.random.random() < 0.05:
            return "unlisted"
        return ids[0] if self.random.random() < 0.25 else self.pick(ids)

    def money(self):
        cents = self.random.choice(
            [0, 1, 1000, 1000, -250, self.random.randrange(50_000)]
        )
        return self.maybe(Decimal(cents).scaleb(-2))

    def moment(self) -> datetime:
        if self.random.random() < 0.3:
            return self.random.choice(TIMESTAMPS)
        return TIMESTAMPS[0] + timedelta(days=self.random.uniform(0, 610))

    def after(self, timestamp: datetime) -> datetime:
        if self.random.random() < 0.3:
            return timestamp + self.random.choice(TIME_OFFSETS)
        return timestamp + timedelta(days=self.random.uniform(0, 6))

    def order(self, order_id: str) -> dict:
        timestamps = [self.moment()]
        for _ in range(3):
            timestamps.append(self.after(timestamps[-1]))
        timestamps.append(self.after(timestamps[2]))
        return {
            "order_id": order_id,
            "customer_id": self.foreign_key(self.customer_ids),
            "order_status": self.pick(STATUSES),
            **{name: self.maybe(ts) for name, ts in zip(ORDER_TIMESTAMPS, timestamps)},
        }

    def line_count(self, order_id: str) -> int:
        return self.random.choice([0, 1, 1, 2, 3, 4]) + 30 * (
            order_id == self.order_ids[0]
        )

    def place(self, column_prefix: str) -> dict:
        return {
            f"{column_prefix}_zip_code_prefix": self.pick(ZIP_PREFIXES),
            f"{column_prefix}_city": self.pick(TEXTS),
            f"{column_prefix}_state": self.pick(STATES),
        }

    def review(self, orders: list[dict]) -> dict:
        order = self.random.choice(orders)
        delivered_at = order["order_delivered_customer_date"] or self.moment()
        words = self.random.choices(WORDS + TEXTS, k=self.random.randrange(6))
        return {
            "review_id": f"r{self.random.randrange(len(orders))}",
            "order_id": self.foreign_key([order["order_id"]]),
            "review_score": self.pick([1, 1, 2, 3, 4, 5, 5, 0, 10, -1]),
            "review_comment_title": self.pick(TEXTS),
            "review_comment_message": self.maybe(" ".join(words)),
            "review_creation_date": self.pick(TIMESTAMPS),
            "review_answer_timestamp": self.pick(
                [self.after(delivered_at), TIMESTAMPS[-1]]
            ),
        }

    def point(self) -> dict:
        edge_cases = [float("nan"), float("inf"), -0.0, 0.0, 90.0, -180.0, 200.0, 1e-7]

        def sample_coordinate(mean: float):
            is_typical = self.random.random() < 0.8
            return self.random.gauss(mean, 9) if is_typical else self.pick(edge_cases)

        coordinates = {
            "geolocation_lat": sample_coordinate(-20),
            "geolocation_lng": sample_coordinate(-45),
        }
        return self.place("geolocation") | coordinates

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def base_tables(self) -> dict[str, list[dict]]:
        orders = [self.order(order_id) for order_id in self.order_ids]
        parent_order_ids = self.order_ids + ["unlisted"] * self.orphans
        return {
            "customers": [
                {"customer_id": key, "customer_unique_id": self.pick(self.ids("b", 40))}
                | self.place("customer")
                for key in self.customer_ids
            ],
            "sellers": [
                {"seller_id": key} | self.place("seller") for key in self.seller_ids
            ],
            "products": [
                {"product_id": key, "product_category_name": self.pick(CATEGORIES)}
                | {name: self.pick(range(-5, 3000, 5)) for name in PRODUCT_MEASURES}
                for key in self.product_ids
            ],
            "category_translation": [
                {
                    "product_category_name": name,
                    "product_category_name_english": self.pick(
                        [name.upper(), "toys", "cat_0"]
                    ),
                }
                for name in CATEGORIES[6:]
            ],
            "market_orders": orders,
            "order_items": [
                {
                    "order_id": order_id,
                    "order_item_id": i + 1,
                    "product_id": self.foreign_key(self.product_ids),
                    "seller_id": self.foreign_key(self.seller_ids),
                    "shipping_limit_date": self.pick(
                        [self.moment(), datetime(2030, 1, 1)]
                    ),
                    "price": self.money(),
                    "freight_value": self.money(),
                }
                for order_id in parent_order_ids
                for i in range(self.line_count(order_id))
            ],
            "order_payments": [
                {
                    "order_id": order_id,
                    "payment_sequential": i + 2,
                    "payment_type": self.pick(PAYMENT_TYPES),
                    "payment_installments": self.pick([-1, 0, 1, 3, 7, 120, 121]),
                    "payment_value": self.money(),
                }
                for order_id in parent_order_ids
                for i in range(self.random.choice([0, 1, 1, 2, 3]))
            ],
            "order_reviews": self.with_repeats([self.review(orders) for _ in orders]),
            "geolocation": self.with_repeats([self.point() for _ in orders]),
        }

    def order_updates(self, orders: list[dict]) -> list[dict]:
        def make_update(update_id: int) -> dict:
            existing = self.random.choice(orders[: len(orders) // 3])
            payload = self.random.choice(
                [
                    existing,
                    self.order(existing["order_id"]),
                    self.order(f"new{update_id % 9}"),
                ]
            )
            updated_at = datetime(2024, 9, 1 + self.random.randrange(3))
            return {"update_id": update_id, "updated_at": updated_at} | payload

        return self.with_repeats([make_update(i) for i in range(len(orders) // 2)])

    def line_updates(self, lines: list[dict]) -> list[dict]:
        def make_update(update_id: int) -> dict:
            existing = self.random.choice(lines[: len(lines) // 4])
            other = self.random.choice(lines)
            key = {name: existing[name] for name in ("order_id", "order_item_id")}
            new_keys = [
                key | {"order_item_id": 99},
                {"order_id": f"new{update_id % 11}"},
            ]
            payload = self.random.choice(
                [existing, *(other | k for k in (key, key, *new_keys))]
            )
            updated_at = datetime(2024, 9, 1) + timedelta(
                days=self.random.choice([0, 15, 29, 30])
            )
            removed = self.random.random() < 0.3
            return {
                "update_id": update_id,
                "updated_at": updated_at,
                "removed": removed,
            } | payload

        return self.with_repeats([make_update(i) for i in range(len(lines) // 2)])


def csv_field(value, always_quote: bool = False) -> str:
    if value is None:
        return ""
    text = str(value.replace(microsecond=0) if isinstance(value, datetime) else value)
    needs_quotes = always_quote or text == "" or any(char in text for char in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_upload_records(upload_id: int) -> list[tuple[str, int, str]]:
    """Return (file name, record number, text) tuples. The upload ID selects the defect to inject."""
    defect = ["none", "orphans", "fields", "fields", "repeats", "missing"][
        upload_id % 6
    ]
    generator = _DataGenerator(
        upload_id, orders=20, orphans=defect in ("orphans", "repeats")
    )
    tables = generator.base_tables()
    coordinate_overrides = {"geolocation_lat": -1.5e-7, "geolocation_lng": None}
    tables["geolocation"] = [
        point | coordinate_overrides for point in tables["geolocation"]
    ]
    records = [("notes", 1, 'not one of the "nine')]
    for spec in EXPORT_FILES:
        if defect == "missing" and generator.random.random() < 0.3:
            continue
        rows = (
            generator.with_repeats(tables[spec.name])
            if defect == "repeats"
            else tables[spec.name]
        )
        records.append((spec.name, 0, 'a "header'))
        for record_no, row in enumerate(rows, 1):
            fields = [
                csv_field(row[name], generator.random.random() < 0.3)
                for name in spec.columns
            ]
            while defect == "fields" and generator.random.random() < 0.5:
                fields[generator.random.randrange(len(fields))] = (
                    generator.random.choice(BAD_FIELDS)
                )
            records.append((spec.name, record_no, ",".join(fields)))
    return records


def generate_edge_case_tables(
    seed: int = 7, orphans: bool = True
) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed, orders=300, orphans=orphans)
    tables = generator.base_tables()
    records = [
        (upload_id, *record)
        for upload_id in range(seed, seed + 12)
        for record in _generate_upload_records(upload_id)
    ]
    records += [(-1, "notes", 0, "an upload without any known file")]
    records += [(-2, spec.name, 0, "only a header") for spec in EXPORT_FILES]
    columns = ("record_id", "upload_id", "file_name", "record_no", "record_text")
    return tables | {
        "order_updates": generator.order_updates(tables["market_orders"]),
        "order_item_updates": generator.line_updates(tables["order_items"]),
        "csv_records": [
            dict(zip(columns, (record_id, *record)))
            for record_id, record in enumerate(records)
        ],
    }
