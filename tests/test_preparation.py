"""Edge-case tests for the order line and POS line cleaning rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ringup import schemas
from ringup.operators import orders, scope, till
from ringup.rules import MatchRules
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.rows import day, make_order_line, make_pos_line


def collect_prepared_orders(spark, lines, *columns):
    stores, _ = rows.create_dimension_tables(spark)
    return collect_sorted_rows(
        orders.prepare_orders(rows.order_lines(spark, lines), stores),
        "line_id",
        *columns
    )


def test_prepare_orders_keeps_only_valid_lines(spark):
    valid = [
        {"qty": -1},
        {"item": "bag fee"},
        {"is_redelivered": "FALSE"},
        {"order_id": None},
    ]
    rejected = [{"qty": None}, {"item": None}, {"item": "Bag Fee"}]
    rejected += [{"is_redelivered": " false"}, {"is_redelivered": None}]
    assert collect_prepared_orders(
        spark, [make_order_line(1, "1") | overrides for overrides in valid + rejected]
    ) == [(1,), (2,), (3,), (4,)]


def test_zero_quantities_are_imputed_from_revenue_and_price(spark):
    lines = [make_order_line(1, "1", qty=0, unit_price=price) for price in (8, 0, None)]
    assert collect_prepared_orders(spark, lines, "qty") == [
        (1, Decimal("0.12")),
        (2, None),
        (3, None),
    ]


def test_null_propagates_only_to_its_own_order_total(spark):
    lines = [
        make_order_line(1, "1", revenue=None),
        make_order_line(1, "2", qty=2),
        make_order_line(None, "1"),
        make_order_line(None, "2"),
    ]
    assert collect_prepared_orders(spark, lines, "order_qty", "order_sales") == [
        (1, 3, None),
        (2, 3, None),
        (3, 2, 2),
        (4, 2, 2),
    ]


def test_excludes_deposits_fees_and_bags_by_description(spark):
    descriptions = [
        "crv x",
        "a FEE b",
        "a reusable bag b",
        "bag fee",
        "coffee beans",
        " crv",
        None,
    ]
    products = rows.table(
        spark,
        schemas.PRODUCTS,
        [(str(code), text) for code, text in enumerate(descriptions)],
    )
    lines = rows.pos_lines(
        spark, [make_pos_line(1, code) for code in [*map(str, range(8)), None]]
    )
    filtered_rows = collect_sorted_rows(
        till.exclude_descriptions(lines, products), "upc"
    )
    assert [code for (code,) in filtered_rows] == ["3", "4", "5", "6", "7", None]


def test_tender_flag_is_derived_from_account_prefix(spark):
    # The account numbers are synthetic.
    expected_flags = {
        "53910000": 1,
        "5553": 1,
        "00005391": 0,
        " 5391": 0,
        "539": 0,
        "": 0,
        None: 0,
    }
    lines = rows.pos_lines(
        spark, [make_pos_line(1, "1", account=account) for account in expected_flags]
    )
    assert (
        dict(collect_sorted_rows(till.flag_tender(lines), "account", "tender_flag"))
        == expected_flags
    )


def test_all_rule_lists_can_be_empty(spark):
    list_fields = (
        "excluded_product_types",
        "excluded_codes",
        "excluded_description_starts",
        "tender_prefixes",
    )
    rules = MatchRules(
        **dict.fromkeys(list_fields, ()), excluded_description_phrases=()
    )
    lines = [
        make_pos_line(1, "487"),
        make_pos_line(1, "6000"),
        make_pos_line(1, "1", product_type="Promo"),
    ]
    assert (
        collect_sorted_rows(
            till.merchandise_lines(*rows.till_tables(spark, lines), rules),
            "tender_flag",
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    "settings", [{"pos_totals": "basket"}, {"window_end": "last"}, {"days_before": -1}]
)
def test_invalid_rules_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        MatchRules(**settings)


@pytest.mark.parametrize(
    "bound",
    [date(2025, 3, 4), datetime(2025, 3, 4, 23), "2025-03-04", "20250304", 20250304],
)
def test_parse_date_bound_accepts_supported_formats(bound):
    assert scope.parse_date_bound(bound) == date(2025, 3, 4)


@pytest.mark.parametrize("bound", ["03/04/2025", "20250230", "2025-W10-2", "", 2025])
def test_invalid_start_bound_is_rejected_even_without_end_bound(bound):
    with pytest.raises(ValueError, match="cannot read"):
        scope.parse_explicit_window(bound, None)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, (day(-2), day(6))),
        ({"start": day(1)}, (day(-2), day(6))),
        ({"start": day(1), "end": day(3)}, (day(1), day(3))),
        ({"rules": MatchRules(window_end="latest")}, (day(-2), day(26))),
    ],
)
def test_search_window(spark, settings, expected):
    lines = [
        make_order_line(None, "1"),
        make_order_line(2, "1", delivery_date=str(day(20))),
        make_order_line(3, "1", delivery_date=None),
    ]
    assert rows.build_reconciliation(spark, lines, [], **settings).window == expected


def test_sentinel_dates_clamp_window_to_min_and_max_date(spark):
    lines = [
        make_order_line(1, "1", delivery_date="0001-01-01"),
        make_order_line(2, "1", delivery_date="9999-12-31"),
    ]
    assert rows.build_reconciliation(
        spark, lines, [], rules=MatchRules(window_end="latest")
    ).window == (date.min, date.max)
