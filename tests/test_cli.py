"""Tests for the command-line interface."""

import pytest

from ringup.catalog import QUERIES
from ringup.cli import main
from ringup.definitions import build_sql_definition
from ringup.models.logistic import FoldModels
from tests.support.compare import assert_matches_sql


def build_source_args(data_dir):
    tables = {
        "orders": "order_lines",
        "pos": "pos_lines",
        "stores": "stores",
        "products": "products",
    }
    return [
        f"--{option}={data_dir}/{table}.parquet" for option, table in tables.items()
    ]


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_match_writes_match_table(spark, messy_dir, tmp_path):
    output = str(tmp_path / "matches")
    main(
        [
            "match",
            *build_source_args(messy_dir),
            "--start=2025-03-04",
            "--end=20250313",
            f"--output={output}",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output),
        build_sql_definition("match_orders_date_range"),
        messy_dir,
    )


def test_run_prints_query_result(spark, messy_dir, capsys):
    main(["run", "order_cities", f"--data={messy_dir}"])
    assert "L'Île" in capsys.readouterr().out


def test_new_session_loads_models_from_state_dir(spark, messy_dir, tmp_path):
    main(
        ["run", "match_probability_model", f"--data={messy_dir}", f"--state={tmp_path}"]
    )
    assert (
        "same_store"
        in FoldModels.load(spark.newSession(), f"{tmp_path}/match-models").weights
    )


def test_invalid_input_reports_error_without_traceback(spark, messy_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "match",
                *build_source_args(messy_dir),
                f"--stores={messy_dir}/products.parquet",
            ]
        )
    assert (
        "stores lacks the column(s) store_id, city, division" in capsys.readouterr().err
    )


def test_existing_output_dir_is_not_overwritten(spark, messy_dir, tmp_path, capsys):
    (tmp_path / "keep.txt").write_text("earlier work")
    with pytest.raises(SystemExit, match="1"):
        main(["run", "order_cities", f"--data={messy_dir}", f"--output={tmp_path}"])
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]
