"""Tests for reading tables and export files. The malformed files are synthetic test data."""

import csv
import io
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lower

from ringup import schemas
from ringup.operators.orders import filter_order_lines
from ringup.schemas import SchemaError
from ringup.sources.deliveries import split_into_batches
from ringup.sources.exports import (
    check_order_exports,
    log_rejected_exports,
    read_export_files,
    read_order_csv,
    quarantine_rejected_exports,
)
from ringup.sources.order_table import header_key, load_order_table, read_order_file
from ringup.sources.tables import DataFolder, read_products, read_stores
from tests.support import rows
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.rows import CSV_HEADER, make_export, make_order_line

MESSY_CSV = (
    "\ufeffQTY,Note,order.id,Delivery_Date,Store Location,UPC/PLU,Item,Is Redelivered,"
    'Marketplace Online Price,"Marketplace Online Revenue",Fulfilled Item Type,Qty\r\n'
    ' 1.23455 ,"two\nlines", 7 ,2025/3/4,1,0041,"Tea, ""green""",FALSE,$3.49,2.005,NA,9\r\n'
    "\r\n"
    '"NA",,99999999999999999999,"",2\r\n'
    "1,,8,x,3, 007, padded ,True,1,1e30,Added Item,9,surplus"
)
EXPECTED_MESSY_RECORDS = [
    (
        7,
        "2025/3/4",
        1,
        "41",
        Decimal("1.2346"),
        'Tea, "green"',
        "false",
        None,
        Decimal("2.01"),
        None,
    ),
    (None, None, 2, None, None, None, None, None, None, None),
    (8, "x", 3, " 007", 1, " padded ", "true", 1, None, "Added Item"),
]


def test_each_file_gets_first_applicable_status(spark):
    files = [
        make_export(1, None, name="orders.txt"),
        make_export(2, None),
        make_export(3, "\ufeff\r\n\n"),
        make_export(4, CSV_HEADER.replace("Qty,", "").replace("Order ID", "Order")),
        make_export(5, CSV_HEADER, name="ORDERS.CSV"),
        make_export(6, MESSY_CSV),
    ]
    assert collect_sorted_rows(
        check_order_exports(rows.order_exports(spark, files)).drop("file_name")
    ) == [
        (1, "not_csv", None, None),
        (2, "empty", None, None),
        (3, "empty", None, None),
        (4, "missing_columns", "orderid,qty", None),
        (5, "accepted", None, 0),
        (6, "accepted", None, 3),
    ]


def test_rejected_files_are_quarantined_intact_and_logged_by_name(
    spark, tmp_path, caplog
):
    files = [
        make_export(1, CSV_HEADER),
        make_export(2, CSV_HEADER.replace("Qty,", ""), name="short.csv"),
        make_export(3, "", name="x.csv"),
    ]
    rejected = quarantine_rejected_exports(
        rows.order_exports(spark, files), str(tmp_path / "refused")
    )
    quarantined = spark.read.parquet(str(tmp_path / "refused"))
    assert collect_sorted_rows(quarantined, "export_id", "body") == [
        (2, files[1]["body"]),
        (3, ""),
    ]
    log_rejected_exports(rejected)
    assert sorted(caplog.messages) == [
        "refused short.csv: missing_columns qty",
        "refused x.csv: empty",
    ]


def test_fields_are_resolved_by_header_and_cast(spark):
    files = rows.order_exports(
        spark, [make_export(1, MESSY_CSV), make_export(2, MESSY_CSV, name="refused")]
    )
    assert_rows_equal(
        read_order_csv(files),
        [
            (1, record_no, *record)
            for record_no, record in enumerate(EXPECTED_MESSY_RECORDS, 1)
        ],
    )


def test_downstream_filters_do_not_repeat_parsing(spark, sample_dir):
    records = read_order_csv(DataFolder(spark, sample_dir).order_exports)
    unfiltered_parse_count, filtered_parse_count = (
        get_physical_plan(df).count("regexp_extract_all")
        for df in (records, filter_order_lines(records))
    )
    assert filtered_parse_count == unfiltered_parse_count


def test_sample_file_parsing_matches_python_csv_module(spark, sample_dir):
    files = DataFolder(spark, sample_dir).order_exports
    accepted = files.join(
        check_order_exports(files).filter("status = 'accepted'"),
        "export_id",
        "left_semi",
    )
    expected = []
    for export_id, body in collect_sorted_rows(accepted, "export_id", "body"):
        header, *records = filter(
            None, csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
        )
        for record_no, record in enumerate(records, 1):
            non_null_fields = {
                header_key(name): text
                for name, text in zip(header, record)
                if text not in ("", "NA")
            }
            expected.append(
                (
                    export_id,
                    record_no,
                    *map(
                        non_null_fields.get,
                        ("item", "deliverydate", "fulfilleditemtype"),
                    ),
                )
            )
    parsed = read_order_csv(files).select(
        "export_id", "record_no", "item", "delivery_date", "fulfilment_type"
    )
    assert_rows_equal(parsed, expected)


@pytest.mark.parametrize("opening", ["\ufeff", "\r\n", "\ufeff\r\n\n\r\n"])
def test_single_file_reader_matches_export_table_reader(spark, tmp_path, opening):
    path = tmp_path / "week 11.CSV"
    path.write_bytes(MESSY_CSV.replace("\ufeff", opening).encode())
    assert [
        row[1:] for row in collect_sorted_rows(read_order_file(spark, str(path)))
    ] == EXPECTED_MESSY_RECORDS


def test_non_numeric_ids_are_not_silently_nulled(spark, tmp_path, caplog):
    path = tmp_path / "orders.csv"
    path.write_text(
        rows.make_csv_body(
            [
                make_order_line("A-17", "1", store_id="007"),
                make_order_line("NA", "1", store_id="closed"),
            ]
        )
    )
    assert collect_sorted_rows(
        read_order_file(spark, str(path)), "order_id", "store_id"
    ) == [("A-17", 7), (None, None)]
    assert caplog.messages == [
        f"{path}: 1 of store_id are not whole numbers and count as missing"
    ]
    assert collect_sorted_rows(
        read_order_file(spark, str(path), text_ids=True), "store_id"
    ) == [("007",), ("closed",)]


def test_invalid_id_cast_raises_with_column_name(spark):
    stores = spark.range(1).selectExpr(
        "explode(array('7', NULL, 'S-1')) AS store_id", "'' AS city", "'' AS division"
    )
    valid_stores = schemas.conform(
        stores.filter("NOT store_id <=> 'S-1'"), schemas.STORES, "stores"
    )
    assert collect_sorted_rows(valid_stores, "store_id") == [(7,), (None,)]
    with pytest.raises(
        PySparkException, match="store_id must be a whole number here, not S-1"
    ):
        schemas.conform(stores, schemas.STORES, "stores").collect()


def test_line_ids_follow_file_order_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    path = tmp_path / "long.csv"
    path.write_text(
        rows.make_csv_body(
            make_order_line(order_id, "1") for order_id in range(300)
        ).replace("Marketplace", "Acme")
    )
    lines = read_order_file(spark, str(path), marketplace="Acme", multi_line=False)
    assert lines.rdd.getNumPartitions() > 1
    assert [
        order_id for _, order_id in collect_sorted_rows(lines, "line_id", "order_id")
    ] == list(range(300))


@pytest.mark.parametrize(
    ("name", "body", "message"),
    [
        ("orders.txt", CSV_HEADER, "not a CSV file"),
        ("absent.csv", None, "cannot read"),
        ("empty.csv", "", "Order ID"),
        ("short.csv", CSV_HEADER.replace("UPC/PLU,", ""), "UPC/PLU"),
    ],
)
def test_unreadable_file_raises_with_file_name_and_reason(
    spark, tmp_path, name, body, message
):
    if body is not None:
        (tmp_path / name).write_text(body)
    with pytest.raises(ValueError, match=message) as error:
        read_order_file(spark, str(tmp_path / name))
    assert name in str(error.value)


def test_reading_export_directory_includes_zero_byte_files(spark, tmp_path):
    for name, body in {
        "a b+c.csv": MESSY_CSV,
        "no thing+.csv": "",
        "notes.txt": "x",
    }.items():
        (tmp_path / name).write_bytes(body.encode())
    file_statuses = collect_sorted_rows(
        check_order_exports(read_export_files(spark, str(tmp_path))),
        "file_name",
        "status",
    )
    assert [(path.rpartition("/")[2], status) for path, status in file_statuses] == [
        ("a b+c.csv", "accepted"),
        ("no thing+.csv", "empty"),
        ("notes.txt", "not_csv"),
    ]


def test_loaded_table_is_cast_to_declared_schema(spark):
    headers = [
        name.replace(" ", ".").replace("/", ".") for name in CSV_HEADER.split(",")
    ]
    line = (
        1,
        "2025-03-04",
        2,
        40000000017.0,
        1.5,
        "milk",
        False,
        3.0,
        4.5,
        "Ordered Item",
        "extra",
    )
    loaded = load_order_table(spark.createDataFrame([line], [*headers, "Aisle"]))
    assert dict(loaded.dtypes) == schemas.ORDER_LINES
    assert collect_sorted_rows(loaded, "raw_code", "qty", "is_redelivered") == [
        ("40000000017", Decimal("1.5"), "false")
    ]


def test_loading_conforming_table_only_lowercases_redelivery_flag(spark, messy_dir):
    lines = DataFolder(spark, messy_dir).order_lines
    loaded = load_order_table(lines.select(*reversed(lines.columns)))
    assert_rows_equal(
        loaded, lines.withColumn("is_redelivered", lower("is_redelivered"))
    )


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError) as error:
        load_order_table(rows.order_lines(spark, []).drop("qty", "revenue"))
    assert error.value.missing == ["Qty", "Marketplace Online Revenue"]


def test_reads_tables_from_catalog_or_files(spark, tmp_path):
    stores, products = rows.create_dimension_tables(spark)
    stores.selectExpr(
        "division", "city AS CITY", "int(store_id) AS shop_no", "1 AS extra"
    ).createTempView("shops")
    assert_rows_equal(
        read_stores(spark, "table:shops", store_id="shop_no"), rows.STORES
    )
    products.write.csv(str(tmp_path / "products"), header=True)
    assert_rows_equal(
        read_products(spark, str(tmp_path / "products"), "csv"), rows.PRODUCTS
    )


@pytest.mark.parametrize("values", [[], [None], [5], [-3, -3, 0, 1, 50, 2**62, None]])
def test_batches_contain_each_row_exactly_once_in_order(spark, values):
    batches = split_into_batches(
        rows.table(spark, {"at": "bigint"}, [(value,) for value in values]), "at", 4
    )
    assert len(batches) == 4
    assert [
        value for batch in batches for (value,) in collect_sorted_rows(batch)
    ] == values
