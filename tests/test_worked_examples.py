"""Hand-computed test cases for reports, audits and record linkage, covering ties, nulls and boundary values.

Card numbers and invalid codes are synthetic. Unless overridden, each line is one unit at
1.00 in store 1 on day 0, paid with a marketplace card. Stores 1 and 2 are in Alder, 3 in Birch and 4 in Cedar.
"""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from math import log
from typing import NamedTuple

import pytest

from ringup import schemas
from ringup.catalog import QUERIES
from tests.support import rows
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    BASE_DATE,
    OTHER_CARD,
    day,
    make_order_line,
    make_pos_line,
)


class WorkedExample(NamedTuple):
    orders: list[dict]
    till: list[dict]
    expected: list[tuple]
    products: list[tuple] = rows.PRODUCTS


def order(order_id: int | None, codes: Iterable, **overrides: object) -> list[dict]:
    return [make_order_line(order_id, code, **overrides) for code in codes]


def basket(txn_id: int | None, codes: Iterable, **overrides: object) -> list[dict]:
    return [make_pos_line(txn_id, code, **overrides) for code in codes]


def make_duplicate_lines(line: dict) -> list[dict]:
    return [line | {"line_id": 10**6}] * 2


def make_date_fields(offset: int) -> dict:
    return {"delivery_date": str(day(offset)), "pos_date": day(offset)}


NULL_DATE_FIELDS = {"delivery_date": None, "pos_date": None}
NON_MARKETPLACE_FIELDS = {"account": OTHER_CARD}


def order_match_status():
    orders = [
        make_order_line(1, "a"),
        make_order_line(2, "b"),
        make_order_line(3, "c"),
        make_order_line(4, "d", revenue=7),
    ]
    orders += [
        make_order_line(5, "a", revenue=None),
        make_order_line(6, "a", is_redelivered="true"),
        make_order_line(None, "a"),
    ]
    pos_lines = [
        make_pos_line(10, "a"),
        make_pos_line(21, "b"),
        make_pos_line(20, "b"),
        make_pos_line(30, "c", store_id=2),
        make_pos_line(40, "sum", net_sales=7),
    ]
    expected = [
        (1, 1, BASE_DATE, 1, "single", 1, 10, "store"),
        (2, 1, BASE_DATE, 1, "tied", 2, 20, "store"),
        (3, 1, BASE_DATE, 1, "single", 1, 30, "city"),
        (4, 1, BASE_DATE, 7, "single", 1, 40, "amount"),
        (5, 1, BASE_DATE, None, "unmatched", 0, None, None),
    ]
    return WorkedExample(orders, pos_lines, expected)


def shortlist_sizes():
    orders = [*order(1, "ab", revenue=None), make_order_line(1, "c", store_id=2)]
    pos_lines = [
        *basket(10, "ab", **NON_MARKETPLACE_FIELDS),
        make_pos_line(11, "a"),
        make_pos_line(12, "b"),
        make_pos_line(20, "c", store_id=2, **NON_MARKETPLACE_FIELDS),
    ]
    return WorkedExample(
        orders,
        pos_lines,
        [(1, 1, 11, 1, 1, 3), (1, 1, 12, 1, 1, 3), (2, 1, 20, 0, 1, 3)],
    )


def match_date_lags():
    orders = [
        make_order_line(1, "a"),
        make_order_line(2, "b"),
        make_order_line(3, "c"),
        make_order_line(4, "d", store_id=3),
    ]
    pos_lines = [
        make_pos_line(10, "a", **make_date_fields(-1)),
        make_pos_line(11, "a", **make_date_fields(1)),
        make_pos_line(20, "b"),
        make_pos_line(30, "c", **make_date_fields(2)),
    ]
    pos_lines += [make_pos_line(40, "d", store_id=3, **make_date_fields(6))]
    expected_alder = [
        (-1, 1, 0.25, 0.25, 0.75),
        (0, 1, 0.25, 0.5, 0.25),
        (1, 1, 0.25, 0.75, 0.75),
        (2, 1, 0.25, 1, 1),
    ]
    return WorkedExample(
        orders,
        pos_lines,
        [*(("Alder", *row) for row in expected_alder), ("Birch", 6, 1, 1, 1, 1)],
    )


def pair_volume_by_block():
    scan_counts = {
        **{f"c{number}": 3 for number in range(99)},
        "tied": 2,
        "tied too": 2,
        "cut": 1,
    }
    orders = [*order(1, [*scan_counts, None]), make_order_line(None, "cut")]
    pos_lines = [
        make_pos_line(10, code, **NON_MARKETPLACE_FIELDS)
        for code, count in scan_counts.items()
        for _ in range(count)
    ]
    pos_lines += [
        make_pos_line(None, "cut"),
        make_pos_line(10, None),
        make_pos_line(20, "c0", store_id=2),
    ]
    rank_by_count = {3: 1, 2: 100}
    expected = [
        ("store", 1, None, code, 1, n, n, n / 302, rank_by_count[n])
        for code, n in scan_counts.items()
        if n in rank_by_count
    ]
    return WorkedExample(
        orders, pos_lines, [*expected, ("city", None, "Alder", "c0", 1, 1, 1, 1, 1)]
    )


def review_queue():
    orders = [
        *order(1, "ab"),
        *order(2, "xyz"),
        make_order_line(3, "n", **NULL_DATE_FIELDS),
        make_order_line(4, "none", revenue=9),
    ]
    pos_lines = [
        make_pos_line(10, "a"),
        *basket(20, "xyz", **NON_MARKETPLACE_FIELDS),
        make_pos_line(23, "x", **NON_MARKETPLACE_FIELDS),
        make_pos_line(30, "n"),
    ]
    pos_lines += [
        *basket(22, "xy", **NON_MARKETPLACE_FIELDS, **make_date_fields(-1)),
        *basket(21, "xy", **NON_MARKETPLACE_FIELDS, **make_date_fields(1)),
    ]
    expected = [
        (2, 1, 1, 20, 3, 0, 0, 1, True),
        (2, 2, 1, 21, 2, 0, 1, 0, False),
        (2, 3, 1, 22, 2, 0, -1, 1, False),
        (3, 1, 1, 30, 1, 1, None, None, False),
    ]
    return WorkedExample(orders, pos_lines, expected)


def unclaimed_transactions():
    pos_lines = [
        make_pos_line(10, "a"),
        make_pos_line(11, "a"),
        make_pos_line(
            20, "y", net_sales=2, **NON_MARKETPLACE_FIELDS, **make_date_fields(6)
        ),
    ]
    pos_lines += [
        *make_duplicate_lines(make_pos_line(20, "x", **make_date_fields(6))),
        make_pos_line(21, "x", **make_date_fields(7)),
        make_pos_line(22, "x", store_id=99, **make_date_fields(-2)),
    ]
    pos_lines += [
        make_pos_line(23, "x", **NULL_DATE_FIELDS),
        make_pos_line(24, "x", **NON_MARKETPLACE_FIELDS),
        make_pos_line(25, "a", store_id=3),
    ]
    expected = [
        (20, 1, "Alder", day(6), 3, 1, True),
        (22, 99, None, day(-2), 1, 1, False),
    ]
    return WorkedExample(
        [make_order_line(1, "a")],
        pos_lines,
        [*expected, (25, 3, "Birch", BASE_DATE, 1, 1, False)],
    )


def shared_transactions():
    orders = [
        make_order_line(1, "a", revenue=2),
        make_order_line(2, "b", revenue=3),
        make_order_line(3, "c"),
        make_order_line(4, "c", revenue=None),
    ]
    pos_lines = [
        *basket(10, "ab"),
        *make_duplicate_lines(make_pos_line(10, "x", net_sales=10)),
        make_pos_line(11, "b"),
        make_pos_line(30, "c"),
    ]
    return WorkedExample(orders, pos_lines, [(10, 2, 1, 1, 5, 12, -7)])


def line_reconciliation():
    orders = [
        make_order_line(1, "a", qty=2, revenue=2),
        make_order_line(1, "c", revenue=1.5),
        *order(1, ["b", "d", None]),
    ]
    pos_lines = [
        *basket(10, ["a", "c", "e", None]),
        *make_duplicate_lines(make_pos_line(10, "a")),
        make_pos_line(10, "b", qty=2, net_sales=2),
    ]
    expected = [
        (1, 10, "a", 2, 2, 2, 2, "equal"),
        (1, 10, "b", 1, 1, 2, 2, "qty_differs"),
        (1, 10, "c", 1, 1.5, 1, 1, "amount_differs"),
        (1, 10, "d", 1, 1, None, None, "order_only"),
        (1, 10, "e", None, None, 1, 1, "pos_only"),
    ]
    return WorkedExample(orders, pos_lines, expected)


def store_day_settlement():
    orders = [
        make_order_line(1, "a", revenue=5),
        make_order_line(2, "a", revenue=None),
        make_order_line(3, "a", **make_date_fields(2)),
    ]
    orders += [
        make_order_line(4, "a", **NULL_DATE_FIELDS),
        make_order_line(5, "a", store_id=99),
    ]
    pos_lines = [
        *make_duplicate_lines(make_pos_line(10, "x", net_sales=3)),
        make_pos_line(None, "x"),
        make_pos_line(11, "x", net_sales=2, **make_date_fields(1)),
    ]
    pos_lines += [
        make_pos_line(12, "x", **NON_MARKETPLACE_FIELDS),
        make_pos_line(13, "x", store_id=None),
    ]
    expected = [
        (1, BASE_DATE, 2, 1, 5, 1, 4, 1, 1),
        (1, day(1), 0, 0, 0, 1, 2, -2, -1),
        (1, day(2), 1, 0, 1, 0, 0, 1, 0),
        (99, BASE_DATE, 1, 0, 1, 0, 0, 1, 1),
    ]
    return WorkedExample(orders, pos_lines, expected)


def cross_store_fulfilment():
    orders = [
        make_order_line(1, "a"),
        make_order_line(2, "b", revenue=2),
        make_order_line(3, "c"),
        make_order_line(4, "d"),
    ]
    orders += [
        make_order_line(5, "e", store_id=2),
        make_order_line(6, "e", store_id=None),
    ]
    pos_lines = [
        *basket(10, "ab", store_id=2),
        make_pos_line(30, "c"),
        make_pos_line(50, "e"),
    ]
    pos_lines += [
        make_pos_line(40, "d", store_id=2),
        make_pos_line(41, "d", store_id=2),
    ]
    return WorkedExample(
        orders, pos_lines, [(1, 2, 2, 3, 2 / 3, 1), (2, 1, 1, 1, 1, 2)]
    )


def online_markup_by_item():
    prices = [(1, 2), (1, 4), (2, 3), (2, 10), (1, 0), (1, None), (3, 5), (None, 5)]
    orders = [
        *(
            make_order_line(1, "a", store_id=store_id, unit_price=price)
            for store_id, price in prices
        ),
        make_order_line(1, "a", **NULL_DATE_FIELDS),
    ]
    pos_lines = [
        make_pos_line(10, "a", qty=2, net_sales=2, **make_date_fields(-30)),
        make_pos_line(
            11, "a", net_sales=4, **NON_MARKETPLACE_FIELDS, **make_date_fields(-30)
        ),
    ]
    pos_lines += [
        make_pos_line(9, "a", net_sales=50, **make_date_fields(-31)),
        make_pos_line(12, "a", net_sales=100, **make_date_fields(1)),
        make_pos_line(20, "a", store_id=2),
    ]
    return WorkedExample(orders, pos_lines, [("a", 4, 2, 4, 2.5)])


def substitution_rates():
    substitution_counts = {
        **{f"c{number}": 3 for number in range(9)},
        "tied": 2,
        "tied too": 2,
        "cut": 1,
    }
    orders = order(
        1,
        [code for code, n in substitution_counts.items() for _ in range(n)],
        fulfilment_type="Substitution Item",
    )
    orders += [
        make_order_line(2, "c0"),
        make_order_line(2, "c0", fulfilment_type=None),
        *order(3, ["c0", "c0"], store_id=2),
    ]
    expected = [
        (1, "c0", 4, 3, 0.75, 0.5, 1),
        *((1, f"c{number}", 3, 3, 1, 1, 1) for number in range(1, 9)),
    ]
    return WorkedExample(
        orders,
        [],
        [*expected, (1, "tied", 2, 2, 1, 1, 10), (1, "tied too", 2, 2, 1, 1, 10)],
    )


def marketplace_share():
    pos_lines = [
        *make_duplicate_lines(make_pos_line(1, "a")),
        make_pos_line(2, "a", store_id=2, net_sales=3, **NON_MARKETPLACE_FIELDS),
        make_pos_line(3, "a", **NULL_DATE_FIELDS),
    ]
    pos_lines += [
        make_pos_line(
            4, "a", net_sales=4, **NON_MARKETPLACE_FIELDS, **make_date_fields(6)
        ),
        make_pos_line(5, "a", net_sales=4, **make_date_fields(7)),
    ]
    expected = [
        (BASE_DATE, 4, 1, 0.25, 0.25),
        (day(6), 4, 0, 0, 0.125),
        (day(7), 4, 4, 1, 0.5),
    ]
    return WorkedExample(
        [],
        [*pos_lines, make_pos_line(6, "a", store_id=99)],
        [("Alder", *row) for row in expected],
    )


def approx_popular_items():
    pos_lines = [
        *basket(1, ["common"] * 993 + ["on the limit"] * 5 + ["rare", None]),
        *make_duplicate_lines(make_pos_line(1, "rare")) * 3,
    ]
    expected = [("Alder", "common", 993, 1000), ("Alder", "on the limit", 5, 1000)]
    return WorkedExample(
        [], [*pos_lines, make_pos_line(2, "rare", store_id=99)], expected
    )


def item_code_quality():
    codes = [
        "40000000013",
        "40000000017",
        "12345678",
        "123456784",
        "",
        " 5002",
        "٣",
        None,
    ]
    expected = [
        ("40000000013", "4000000001", 2, "valid", True, False, 2),
        ("40000000017", "4000000001", 1, "invalid", True, False, 2),
        ("12345678", "12345678", 1, "short", False, True, 2),
        ("123456784", "12345678", 1, "valid", False, True, 2),
        *((code, code, 1, "malformed", False, False, 1) for code in ("", " 5002", "٣")),
    ]
    return WorkedExample(
        [*order(1, codes), make_order_line(2, codes[0], qty=None)],
        [make_pos_line(10, "12345678", qty=-1)],
        expected,
    )


def identifier_conflicts():
    orders = [
        make_order_line(1, "a"),
        make_order_line(1, "a", store_id=2),
        make_order_line(None, "a"),
        make_order_line(None, "a", store_id=2),
    ]
    orders += [
        make_order_line(2, "a"),
        make_order_line(2, "a", store_id=None, delivery_date="2025/3/6 9:00"),
    ]
    orders += [
        make_order_line(3, "a"),
        make_order_line(3, "a", **make_date_fields(1)),
        make_order_line(3, "a", **NULL_DATE_FIELDS),
    ]
    pos_lines = [
        *make_duplicate_lines(make_pos_line(10, "a")),
        make_pos_line(10, "a", qty=-1, **make_date_fields(1)),
    ]
    pos_lines += [
        make_pos_line(11, "a", **NULL_DATE_FIELDS),
        make_pos_line(11, "a", store_id=2, **NULL_DATE_FIELDS),
    ]
    expected = [
        ("order", 1, 2, 2, 1, BASE_DATE, BASE_DATE),
        ("order", 3, 3, 1, 2, BASE_DATE, day(1)),
        ("transaction", 10, 2, 1, 2, BASE_DATE, day(1)),
        ("transaction", 11, 2, 2, 0, None, None),
    ]
    return WorkedExample(orders, pos_lines, expected)


def unknown_references():
    orders = [
        *order(1, ["40000000017", "05002"]),
        make_order_line(2, "05002", **make_date_fields(1)),
        make_order_line(3, "dropped", qty=None),
    ]
    pos_lines = [
        make_pos_line(10, "6000"),
        *make_duplicate_lines(make_pos_line(10, "X", qty=-1)),
        make_pos_line(11, "5002", store_id=None),
    ]
    expected = [
        ("orders", "store_id", "99", 1, None, None),
        ("orders", "upc", "05002", 2, BASE_DATE, day(1)),
        ("pos", "upc", "X", 1, BASE_DATE, BASE_DATE),
    ]
    return WorkedExample(
        [*orders, make_order_line(4, None, store_id=99, **NULL_DATE_FIELDS)],
        pos_lines,
        expected,
    )


def pos_filter_funnel():
    pos_lines = [
        make_pos_line(1, "a", qty=0, **make_date_fields(7)),
        make_pos_line(1, "a", **NULL_DATE_FIELDS),
        make_pos_line(1, "a", qty=None, product_type="Promo"),
    ]
    pos_lines += [
        make_pos_line(1, "487", product_type="Promo"),
        make_pos_line(1, "487", net_sales=-1),
    ]
    pos_lines += [
        make_pos_line(1, "a", net_sales=None, store_id=None),
        make_pos_line(1, "6000", store_id=3),
        make_pos_line(1, "6000"),
    ]
    pos_lines += [
        *make_duplicate_lines(make_pos_line(None, None, **make_date_fields(-2))),
        make_pos_line(1, "a", product_type="promo", **make_date_fields(6)),
    ]
    expected = [
        (1, "window", 2, 2),
        (1, "qty", 1, 1),
        (1, "promo", 1, 1),
        (1, "code", 1, -1),
        (None, "sales", 1, 0),
    ]
    expected += [(3, "city", 1, 1), (1, "description", 1, 1), (1, "kept", 3, 3)]
    return WorkedExample([make_order_line(1, "a")], pos_lines, expected)


def pos_feed_gaps():
    pos_lines = [
        make_pos_line(1, "a"),
        make_pos_line(1, "a", qty=-1, **make_date_fields(3)),
        make_pos_line(2, "a", store_id=2, **NULL_DATE_FIELDS),
    ]
    pos_lines += [
        *(
            make_pos_line(3, "a", store_id=3, **make_date_fields(offset))
            for offset in range(5)
        ),
        make_pos_line(4, "a", store_id=4, **make_date_fields(4)),
    ]
    expected = [
        (1, day(1), day(2), 2, 2),
        (1, day(4), day(4), 1, 0),
        (2, BASE_DATE, day(4), 5, 0),
        (4, BASE_DATE, day(3), 4, 0),
    ]
    return WorkedExample(
        [
            make_order_line(offset, "a", **make_date_fields(offset))
            for offset in (1, 2, 3)
        ],
        pos_lines,
        expected,
    )


def double_rung_transactions():
    two_unit_fields = {"qty": 2, "net_sales": 2}
    pos_lines = [
        *basket(12, [None, "a", "a"]),
        make_pos_line(10, "a", **two_unit_fields),
        make_pos_line(10, None),
    ]
    pos_lines += [
        *make_duplicate_lines(make_pos_line(11, "a", **two_unit_fields)),
        make_pos_line(11, None, **NON_MARKETPLACE_FIELDS),
    ]
    pos_lines += [
        *basket(13, [None, "a", "a"], **make_date_fields(1)),
        *basket(14, [None, "a", "a"], **NON_MARKETPLACE_FIELDS),
        *basket(15, "aa"),
    ]
    pos_lines += [
        make_pos_line(16, "a", qty=2, net_sales=2.01),
        make_pos_line(16, None),
        make_pos_line(17, "a", **NULL_DATE_FIELDS),
        make_pos_line(18, "a", **NULL_DATE_FIELDS),
    ]
    return WorkedExample(
        [], pos_lines, [(11, 10, 1, BASE_DATE, 3, 3), (12, 10, 1, BASE_DATE, 3, 3)]
    )


def tender_prefix_discovery():
    pos_lines = [
        *basket(10, "abc", **NON_MARKETPLACE_FIELDS, **make_date_fields(6)),
        *basket(11, "abc", **NON_MARKETPLACE_FIELDS, **make_date_fields(7)),
        *basket(12, "abcd"),
    ]
    accounts = {"a": OTHER_CARD, "b": " 5391", "c": None, None: None}
    pos_lines += [
        *basket(13, "xy", account="CA"),
        *(
            make_pos_line(14, code, account=account, **make_date_fields(-2))
            for code, account in accounts.items()
        ),
    ]
    expected = [
        ("4000", 3, 2, 2 / 3, False),
        ("5391", 1, 0, 0, True),
        ("CA", 1, 0, 0, False),
        (" 539", 1, 1, 1, False),
    ]
    return WorkedExample([*order(1, "abc"), *order(2, "xy")], pos_lines, expected)


def split_transaction_matches():
    half_unordered_basket = basket(12, "cdxy")
    high_coverage_basket = basket(13, "abcd")
    low_overlap_basket = basket(16, "c")
    pos_lines = [
        *basket(11, "cdx"),
        *basket(10, ["a", "b", None]),
        *half_unordered_basket,
        *high_coverage_basket,
        *low_overlap_basket,
    ]
    pos_lines += [
        *basket(14, "cd", **make_date_fields(1)),
        *basket(15, "de", **NON_MARKETPLACE_FIELDS),
    ]
    pos_lines += [
        *basket(17, "ab", **make_date_fields(7)),
        *basket(18, "cd", **make_date_fields(7)),
    ]
    return WorkedExample(
        [*order(1, "abcde"), *order(2, "abcde", **NULL_DATE_FIELDS)],
        pos_lines,
        [(1, 10, 11, BASE_DATE, 5, 4, 6)],
    )


def weighted_basket_matches():
    pos_lines = [
        *basket(10, "aab", store_id=2, **NON_MARKETPLACE_FIELDS, **make_date_fields(6)),
        *basket(11, "ab", **make_date_fields(7)),
    ]
    pos_lines += [
        *basket(12, "ab", store_id=3),
        make_pos_line(13, "b"),
        make_pos_line(14, "a"),
    ]
    pos_lines += [make_pos_line(txn_id, "a", store_id=None) for txn_id in range(15, 20)]
    common_idf = 1 + log(11 / 10)
    rare_idf = 1 + log(11 / 5)
    expected = [(1, 10, 2, 1, 6), (1, 13, 1, rare_idf / (common_idf + rare_idf), 0)]
    return WorkedExample(
        [*order(1, "ab"), make_order_line(2, "a", store_id=None)], pos_lines, expected
    )


def item_name_matches():
    names = {
        None: "Tea  RED red",
        "u1": "a-b-c",
        "u2": "a b",
        "u3": "cafe",
        "u4": "!!",
        "p1": "red tea",
    }
    descriptions = ["RED TEA", "tea, red", "RED TEA BAG", "A B C D E", "CAFÉ", None]
    return WorkedExample(
        [make_order_line(1, code, item=name) for code, name in names.items()] * 2,
        [],
        [
            (None, names[None], "p1", 1),
            (None, names[None], "p2", 1),
            ("u1", "a-b-c", "p4", 0.6),
        ],
        [(f"p{number}", text) for number, text in enumerate(descriptions, 1)],
    )


def code_crosswalk():
    orders = [
        *order(1, "abM"),
        *order(2, ["c", "d", "M", None]),
        *order(3, "eN"),
        *order(4, ["f", "g", "5002"]),
    ]
    pos_lines = [
        *basket(10, "abp"),
        *basket(11, "abq"),
        *basket(20, "cdp"),
        *basket(30, "er"),
        *basket(40, "fgs"),
    ]
    return WorkedExample(
        orders, pos_lines, [("M", "p", 2, 2 / 3), ("M", "q", 1, 1 / 3)]
    )


def store_item_pairs():
    orders = [
        make_order_line(1, "a"),
        make_order_line(1, "a", **make_date_fields(1)),
        make_order_line(None, "a"),
    ]
    pos_lines = [
        make_pos_line(10, "a"),
        make_pos_line(10, "a", **make_date_fields(1)),
        make_pos_line(10, "a", **NON_MARKETPLACE_FIELDS),
    ]
    return WorkedExample(orders, pos_lines, [(1, 1, 10, "a", 2, 3, 2)])


EXAMPLES = [
    *(
        order_match_status,
        shortlist_sizes,
        match_date_lags,
        pair_volume_by_block,
        review_queue,
    ),
    *(
        unclaimed_transactions,
        shared_transactions,
        line_reconciliation,
        store_day_settlement,
        cross_store_fulfilment,
    ),
    *(
        online_markup_by_item,
        substitution_rates,
        marketplace_share,
        approx_popular_items,
        item_code_quality,
    ),
    *(
        identifier_conflicts,
        unknown_references,
        pos_filter_funnel,
        pos_feed_gaps,
        double_rung_transactions,
    ),
    *(
        tender_prefix_discovery,
        split_transaction_matches,
        weighted_basket_matches,
        item_name_matches,
        code_crosswalk,
    ),
    store_item_pairs,
]


def check(spark, example, folder):
    orders, pos_lines, expected, products = example()
    tables = {
        "order_lines": rows.order_lines(spark, orders),
        "pos_lines": rows.pos_lines(spark, pos_lines),
        "stores": rows.table(spark, schemas.STORES, rows.STORES),
        "products": rows.table(spark, schemas.PRODUCTS, products),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert_rows_equal(QUERIES[example.__name__](spark, str(folder)), expected)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield a future per selected example. Checks run concurrently because planning dominates small queries' runtime."""
    selected_examples = [
        item.callspec.params["example"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            example: pool.submit(
                check, spark, example, tmp_path_factory.mktemp("example")
            )
            for example in selected_examples
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("example", EXAMPLES)
def test_query_returns_expected_rows(checks, example):
    checks[example].result()
