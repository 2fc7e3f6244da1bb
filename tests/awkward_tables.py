"""Small marketplace dataset with many nulls, blanks, duplicates, orphans, ties and skewed keys.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from bazaarlens.schemas import BATCH_TABLES
from tests.support import write_tables

NUM_ORDERS = 240
STATES = [
    "SP",
    "SP",
    "RJ",
    "sp",
    " SP",
    "",
    " ",
    None,
    "Unknown",
    "\uff21",
    "\U0001f600",
]
CATEGORIES = [
    "casa",
    "Casa",
    "lar",
    "livros",
    "sem_nome",
    "vazio",
    "nova",
    "a,b",
    "",
    None,
]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "", " ", None]
SCORES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "5",
    " 3 ",
    "4.0",
    "3.5",
    "-2",
    "4,5",
    "NaN",
    "",
    None,
]
COMMENTS = [
    None,
    "ótimo",
    'diz "bom", não é',
    "a\nb",
    "a\r\nb",
    "c:\\",
    " \U0001f44d ",
    '"',
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-30 10:00:00",
    "2023-03-12",
    "2023-03-12T02:30:00",
]
INVALID_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"null",
    b"{}",
    b'[{"order_id": "x"}]',
    b'{"order_id": "c',
]

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)


class _EdgeCaseGenerator(random.Random):
    def key(self, prefix: str, cardinality: int, nullable: bool = True) -> str | None:
        """Return a skewed key: a third of rows share one value, and some are null or orphaned."""
        if self.random() < 1 / 3:
            return f"{prefix}0"
        if nullable and self.random() < 0.1:
            return None
        return f"{prefix}{self.randrange(cardinality + cardinality // 10 + 1)}"

    def money(self) -> float | None:
        return self.choice(
            [None, 0.0, -35.5, 0.1, 0.2, 250.0, 500.0, self.randrange(99999) / 100]
        )

    def time(self, days: float) -> str | None:
        if self.random() < 0.1:
            return self.choice(INVALID_TIMESTAMPS)
        return str(
            DST_GAP_TIMESTAMP + timedelta(days=days, hours=self.choice([0, 0, 9, 21.5]))
        )

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return records + self.sample(records, len(records) // 8) + records[:1] * 20

    def order(self, index: int) -> dict:
        day = self.choice([0, 0, -200, -71, 19, 238])
        return {
            "order_id": f"o{index}",
            "customer_id": self.key("c", 100),
            "order_status": self.choice(
                ["delivered"] * 9 + ["Delivered", None, f"s{index}"]
            ),
            "order_purchase_timestamp": self.time(day),
            "order_approved_at": self.time(day),
            "order_delivered_carrier_date": self.time(day + 1),
            "order_delivered_customer_date": self.time(
                day + self.choice([-1, 5, 6, 10, 11, 20])
            ),
            "order_estimated_delivery_date": self.time(day + self.choice([8, 10, 12])),
        }

    def item(self, index: int) -> dict:
        return {
            "order_id": self.key("o", NUM_ORDERS, nullable=False),
            "order_item_id": index * 7919 % 1009,
            "product_id": self.key("p", 30),
            "seller_id": self.key("s", 12),
            "shipping_limit_date": self.time(3),
            "price": self.money(),
            "freight_value": self.money(),
        }

    def payment(self, index: int) -> dict:
        return {
            "order_id": self.key("o", NUM_ORDERS, nullable=False),
            "payment_sequential": index * 7919 % 1009,
            "payment_type": self.choice(PAYMENT_TYPES),
            "payment_installments": self.choice([None, 0, 1, 12]),
            "payment_value": self.money(),
        }

    def review(self) -> dict:
        return {
            "review_id": self.key("r", 300),
            "order_id": self.key("o", NUM_ORDERS),
            "review_score": self.choice(SCORES),
            "review_comment_title": self.choice(COMMENTS),
            "review_comment_message": self.choice(COMMENTS),
            "review_creation_date": self.time(20),
            "review_answer_timestamp": self.time(21),
        }

    def product(self, index: int) -> dict:
        int_columns = [
            name for name, dtype in BATCH_TABLES["products"].items() if dtype == "int"
        ]
        return {
            "product_id": f"p{index}",
            "product_category_name": CATEGORIES[index % len(CATEGORIES)],
            **{name: self.choice([None, 0, 7, 30, 40, 90_000]) for name in int_columns},
        }

    def cart_line(self, index: int) -> dict:
        return {
            "cart_id": self.choice([0, self.randrange(60), self.randrange(60)]),
            "line_no": index * 7919 % 20_011 - 100,
            "product_id": self.key("p", 30, nullable=False),
            "product_category_name": self.choice(CATEGORIES),
            "price": self.money() or 0.0,
            "qty": self.choice([-1, 0, 1, 1, 3]),
            "customer_id": self.key("c", 100),
            "customer_city": self.choice(COMMENTS),
            "payment_type": self.choice(PAYMENT_TYPES),
            "freight_value": self.money(),
            "checked_out_at": self.choice(
                [None, DST_GAP_TIMESTAMP.replace(microsecond=999_999)]
            ),
        }

    def message(self, index: int) -> dict:
        received_at = DST_GAP_TIMESTAMP + timedelta(
            seconds=self.choice([0, 9.999, 10, 5000, 90_000])
        )
        purchased_at = received_at + timedelta(
            seconds=self.choice([0, -600, 600, -601, -300_000])
        )
        price, freight = self.money(), self.money()
        event = {
            "order_id": self.key(self.choice(["o", "live"]), 40),
            "order_purchase_timestamp": self.choice(
                [f"{purchased_at:%F %T}"] * 20 + INVALID_TIMESTAMPS
            ),
            "product_category_name": ", ".join(
                filter(None, self.choices(CATEGORIES, k=3))
            ),
            "price": self.choice([price, price, price, "12.5", "NaN", True, 7]),
            "freight_value": freight,
            "payment_type": self.choice(PAYMENT_TYPES),
            "payment_value": self.choice(
                [round((price or 0) + (freight or 0), 2), self.money()]
            ),
            self.choice(["customer_city", "Customer_City"]): self.choice(COMMENTS),
            "client": {"order_id": "draft"},
        }
        payload = json.dumps(
            event, indent=self.choice([None, 1]), ensure_ascii=index % 2 == 0
        )
        payload = self.choice([payload.encode()] * 50 + INVALID_PAYLOADS)
        return {"received_at": received_at, "payload": payload}

    def csv_text(self, table: str, records: list[dict]) -> str:
        header = [*BATCH_TABLES[table], "export.batch"]
        header = self.sample(header, len(header) - self.choice([0, 0, 1]))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for record in records:
            fields = [
                self.choice([record.get(name, 7)] * 30 + ["n/a"]) for name in header
            ]
            writer.writerow(
                self.choice([fields] * 12 + [fields[:-2], [*fields, "surplus"], []])
            )
        body = buffer.getvalue()
        return self.choice(["", "\ufeff"]) + self.choice([body, body.rstrip("\r\n")])


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all tables to ``output_dir`` and return its path."""
    gen = _EdgeCaseGenerator(seed)
    translations = {
        "casa": "home",
        "lar": "home",
        "livros": 'a, "b"',
        "sem_nome": None,
        "vazio": " ",
    }
    tables = {
        "shop_orders": [gen.order(index) for index in range(NUM_ORDERS)],
        "shop_customers": [
            {
                "customer_id": f"c{index}",
                "customer_unique_id": gen.key("u", 60),
                "customer_zip_code_prefix": f"0{index}",
                "customer_city": gen.choice([*COMMENTS, "  ", "\t", "\u00a0"]),
                "customer_state": gen.choice(STATES),
            }
            for index in range(100)
        ],
        "order_items": gen.with_repeats([gen.item(index) for index in range(700)]),
        "order_payments": gen.with_repeats(
            [gen.payment(index) for index in range(500)]
        ),
        "order_reviews": gen.with_repeats([gen.review() for _ in range(600)]),
        "products": [gen.product(index) for index in range(30)],
        "sellers": [
            {"seller_id": f"s{n}", "seller_state": gen.choice(STATES)}
            for n in range(12)
        ],
        "category_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": translation,
            }
            for name, translation in translations.items()
        ],
        "geolocation": [
            {"geolocation_lat": gen.money(), "geolocation_state": gen.choice(STATES)}
            for _ in range(200)
        ],
    }
    files = [
        {
            "table_name": table,
            "landed_at": DST_GAP_TIMESTAMP + timedelta(hours=gen.randrange(2)),
            "csv_text": gen.csv_text(table, gen.choices(records, k=size)),
        }
        for table, records in tables.items()
        for size in (0, 5, 60, 120)
    ]
    messages = gen.with_repeats([gen.message(index) for index in range(400)])
    return write_tables(
        output_dir,
        **tables,
        csv_files=[{**file, "file_id": n} for n, file in enumerate(files + files[::5])],
        order_messages=[
            {**message, "message_id": n} for n, message in enumerate(messages)
        ],
        cart_lines=[gen.cart_line(index) for index in range(400)],
    )
