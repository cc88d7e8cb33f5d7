"""A small random retail dataset with frequent data quality issues of every kind. All data is synthetic.

Low-cardinality codes and prices make ties frequent, the data is heavily skewed towards one store
and one code, and IDs are reused across stores and days.
"""

import random
from typing import NamedTuple

from pyspark.sql import SparkSession

from ringup import schemas
from tests.support import rows
from tests.support.rows import (
    MARKETPLACE_CARD,
    OTHER_CARD,
    day,
    make_export,
    moment,
    make_order_line,
    make_pos_line,
)

STORES = [
    (1, "Alder", "N"),
    (2, "Alder", "N"),
    (3, "L'Île", None),
    (4, "Alder ", "S"),
    (5, None, "S"),
    (6, "Far", "S"),
]
ORDER_STORE_IDS = [1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 99]
PRODUCT_CODES = [
    str(code) for code in (*range(3000, 3012), *range(4000000000, 4000000012))
]
SKEWED_CODE = PRODUCT_CODES[0]
FEE_PRODUCTS = [
    ("6000", "Crv 5 cents"),
    ("6001", "SERVICE FEE X"),
    ("6002", "big Reusable Bag red"),
    ("487", None),
]
DESCRIPTION_WORDS = [
    "red",
    "green",
    "sweet",
    "açaí",
    "tea",
    "rice",
    "12",
    "oz",
    "coffee",
]
PRICES = [0.5, 1, 1.25, 2]


class RetailDataset(NamedTuple):
    order_lines: list[dict]
    pos_lines: list[dict]
    stores: list[tuple]
    products: list[tuple]
    order_exports: list[dict]
    match_reviews: list[tuple]
    order_line_arrivals: list[tuple]

    def write(self, spark: SparkSession, output_dir: str) -> str:
        table_schemas = (
            schemas.ORDER_LINES,
            schemas.POS_FEED,
            schemas.STORES,
            schemas.PRODUCTS,
            schemas.ORDER_EXPORTS,
            schemas.MATCH_REVIEWS,
            schemas.ORDER_ARRIVALS,
        )
        for name, schema, records in zip(
            self._fields, table_schemas, self, strict=True
        ):
            rows.table(spark, schema, records).coalesce(2).write.parquet(
                f"{output_dir}/{name}.parquet"
            )
        return output_dir


class _DatasetBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.names = {
            code: " ".join(
                self.random.sample(DESCRIPTION_WORDS, self.random.randint(1, 5))
            )
            for code in PRODUCT_CODES
        }
        self.orders, self.till, self.reviews = [], [], []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def basket(self) -> list[tuple[str, float, float]]:
        codes = self.random.sample(
            PRODUCT_CODES, self.random.choice([1, 1, 2, 3, 4, 5, 8])
        )
        codes += [SKEWED_CODE] * self.random.choice([0, 0, 1, 2])
        return [
            (code, self.random.choice([1, 1, 2, 3, 0.8]), PRICES[int(code) % 4])
            for code in codes
        ]

    def ring(self, basket: list, store_id: int, day_offset: int, card: str) -> int:
        txn_id = self.random.randint(1, 5) if self.chance(0.05) else len(self.till) + 10
        for code, qty, price in basket + [
            (self.random.choice(FEE_PRODUCTS)[0], 1, 0.1)
        ] * self.chance(0.3):
            for units in [1] * qty if qty > 1 and self.chance(0.5) else [qty]:
                line = make_pos_line(
                    txn_id,
                    code,
                    store_id=store_id,
                    qty=units,
                    net_sales=round(units * price, 2),
                )
                line["pos_date"] = day(day_offset + self.chance(0.03))
                line["account"] = (
                    self.random.choice([MARKETPLACE_CARD, "CASH", ""])
                    if self.chance(0.06)
                    else card
                )
                line["product_type"] = (
                    self.random.choice(["Promo", "promo"])
                    if self.chance(0.03)
                    else "Item"
                )
                line["posted_at"] = moment(
                    24 * day_offset + self.random.choice([9, 9, 23, 70])
                )
                self.till.append(line | ({"qty": -1} if self.chance(0.02) else {}))
        return txn_id

    def order(self, order_id: int) -> None:
        basket = self.basket()
        store_id = self.random.choice(ORDER_STORE_IDS)
        day_offset = self.random.randint(-1, 6)
        markup = self.random.choice([1, 1.07])
        for code, qty, price in basket:
            raw_code = (
                f"M{code[-2:]}"
                if code.startswith("3") and self.chance(0.15)
                else code + "7" * (len(code) > 8)
            )
            delivery_date = day(day_offset + self.chance(0.04))
            online_price = round(price * markup, 2)
            line = make_order_line(
                order_id,
                raw_code,
                unit_price=online_price,
                revenue=round(qty * online_price, 2),
            )
            line["qty"] = 0 if qty < 1 else qty
            line["item"] = "Bag Fee" if self.chance(0.02) else self.names[code].title()
            line["store_id"] = (
                self.random.choice(ORDER_STORE_IDS) if self.chance(0.04) else store_id
            )
            line["delivery_date"] = self.random.choice(
                [f"{delivery_date} 14:30:00", f"2025/3/{delivery_date.day}"]
            )
            line["is_redelivered"] = (
                self.random.choice(["true", " false", "FALSE"])
                if self.chance(0.05)
                else "false"
            )
            line["fulfilment_type"] = (
                "Substitution Item" if self.chance(0.2) else "Ordered Item"
            )
            self.orders.append(line)

        total = sum(round(qty * price, 2) for _, qty, price in basket)
        txn_scenarios = [[basket]] * 5 + [
            [],
            [basket, basket],
            [basket[::2], basket[1::2]],
            [[("999", 1, total)]],
        ]
        for txn_basket in self.random.choice(txn_scenarios):
            pos_store_id = 2 if self.chance(0.1) else store_id
            txn_id = self.ring(
                txn_basket,
                pos_store_id,
                day_offset,
                OTHER_CARD if self.chance(0.15) else MARKETPLACE_CARD,
            )
            for _ in range(self.random.randint(0, 2)):
                verdict = self.random.choice([True, True, False, None])
                self.reviews.append(
                    (
                        len(self.reviews),
                        order_id,
                        txn_id,
                        verdict,
                        moment(self.random.randint(0, 1)),
                    )
                )

    def spoil(self, lines: list[dict]) -> list[dict]:
        return [
            {
                column: None if column != "posted_at" and self.chance(0.012) else value
                for column, value in line.items()
            }
            for line in lines
        ]

    def files(self, lines: list[dict]) -> list[dict]:
        by_store = [
            [line for line in lines if line["store_id"] in store_ids]
            for store_ids in ([1], [2], [3, 4], [2, 3, 99])
        ]
        restated = [self.random.sample(lines, 40), by_store[1], []]
        bodies = [*by_store, *restated, None, "Export failed\n"]
        exports = [
            make_export(export_id, body, hour=self.random.randint(0, 2))
            for export_id, body in enumerate(bodies)
        ]
        return [
            *exports,
            make_export(len(exports), by_store[0], hour=9, name="orders.txt"),
        ]


def _build_edge_case_lines(first_id: int) -> tuple[list[dict], list[dict]]:
    """Build cases unlikely to occur at random: an outlier, and code mappings that take successive iterations to learn."""
    order_lines = [make_order_line(first_id, "700", revenue=900)]
    pos_lines = [make_pos_line(-first_id, "700")]
    for index in range(1, 5):
        codes = [
            f"7{index}1",
            f"7{index}2",
            *(f"U{step}" for step in (index - 1, index) if step),
        ]
        order_lines += [
            make_order_line(first_id + index, code, store_id=3, revenue=9.01)
            for code in codes
        ]
        pos_lines += [
            make_pos_line(-first_id - index, code.replace("U", "8"), store_id=3)
            for code in codes
        ]
    return order_lines, pos_lines


def _assign_line_ids(lines: list[dict]) -> list[dict]:
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def generate_messy_dataset(seed: int, num_orders: int = 150) -> RetailDataset:
    builder = _DatasetBuilder(seed)
    for order_id in range(num_orders):
        builder.order(order_id % 3 if builder.chance(0.03) else order_id)
        store_id = builder.random.choice([*ORDER_STORE_IDS, 6])
        day_offset = builder.random.randint(-4, 10)
        builder.ring(
            builder.basket(),
            store_id,
            day_offset,
            builder.random.choice([OTHER_CARD, OTHER_CARD, "5553xxxx0003"]),
        )

    edge_case_orders, edge_case_pos = _build_edge_case_lines(first_id=num_orders)
    order_lines = _assign_line_ids(builder.spoil(builder.orders) + edge_case_orders)
    pos_lines = _assign_line_ids(builder.spoil(builder.till) + edge_case_pos)
    pos_lines += builder.random.sample(pos_lines, len(pos_lines) // 25)
    exports = builder.files(order_lines)
    builder.random.shuffle(order_lines)
    builder.random.shuffle(pos_lines)
    products = [(code, name.upper()) for code, name in builder.names.items()][
        :-2
    ] + FEE_PRODUCTS
    arrival_times = [None, *map(moment, range(0, 200, 5))]
    arrivals = [
        (line["line_id"], builder.random.choice(arrival_times))
        for line in order_lines[10:]
    ]
    return RetailDataset(
        order_lines, pos_lines, STORES, products, exports, builder.reviews, arrivals
    )
