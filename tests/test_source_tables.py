"""Tests that the entry point accepts tables in their raw source formats."""

import pytest
from pyspark.sql.functions import expr

from ringup import SchemaError, match_orders
from ringup.sources.order_table import HEADERS
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.rows import OTHER_CARD, day, make_order_line, make_pos_line

ACME_HEADERS = {
    column: header.format(marketplace="Acme").replace(" ", ".")
    for column, header in HEADERS.items()
}


def as_delivered(table):
    """Drop line_id and convert the IDs to distinct strings that would collide if cast to numbers."""
    id_columns = (
        name for name in ("order_id", "txn_id", "store_id") if name in table.columns
    )
    return table.drop("line_id").withColumns(
        {name: expr(f"lpad('7', int({name}), '0')") for name in id_columns}
    )


def test_accepts_source_headers_string_ids_and_missing_line_ids(spark):
    orders = [
        make_order_line(1, "b", delivery_date=None),
        make_order_line(1, "x", delivery_date=str(day(1))),
        make_order_line(1, "y"),
    ]
    orders += [make_order_line(1, "z", store_id=2), make_order_line(2, "c", store_id=3)]
    pos_lines = [
        make_pos_line(1, None, qty=9),
        make_pos_line(1, "b"),
        make_pos_line(1, "a", qty=2, pos_date=day(2)),
    ]
    pos_lines += [
        make_pos_line(1, "a", qty=2, pos_date=day(1), store_id=3),
        make_pos_line(1, "a", pos_date=day(1)),
        make_pos_line(2, "c", store_id=3),
    ]
    export_df = as_delivered(rows.order_lines(spark, orders)).withColumnsRenamed(
        ACME_HEADERS
    )
    pos_tables = list(
        map(
            as_delivered,
            rows.till_tables(
                spark, [line | {"account": OTHER_CARD} for line in pos_lines]
            ),
        )
    )

    matches = match_orders(export_df, *pos_tables, marketplace="Acme")
    assert collect_sorted_rows(
        matches,
        "order_id",
        "txn_id",
        "store_id",
        "delivery_date",
        "pos_date",
        "city",
        "pos_qty",
    ) == [
        ("07", "07", "007", day(0), day(0), "Birch", 1),
        ("7", "7", "7", day(0), day(1), "Alder", 5),
    ]
    with pytest.raises(
        SchemaError, match="Marketplace Online Price, Marketplace Online Revenue"
    ):
        match_orders(export_df, *pos_tables)


def test_accepts_splittable_csv_with_custom_marketplace_and_string_order_ids(
    spark, tmp_path
):
    path = tmp_path / "orders.csv"
    path.write_text(
        "\r\n"
        + rows.make_csv_body([make_order_line("A-17", "a")]).replace(
            "Marketplace", "Acme"
        ),
        newline="",
    )
    matches = match_orders(
        str(path),
        *rows.till_tables(spark, [make_pos_line(10, "a")]),
        marketplace="Acme",
        multi_line=False,
    )
    assert collect_sorted_rows(matches, "order_id", "txn_id", "store_id") == [
        ("A-17", 10, 1)
    ]
