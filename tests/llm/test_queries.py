"""Tests for the operators with production settings, on sample and empty tables."""

import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from ringup.definitions import build_sql_definition
from ringup.llm import queries
from ringup.llm.common.tables import read
from ringup.llm.quality import score_quality
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.plans import UNSCALABLE_OPERATORS, written_plans

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}
QUERIES_WITHOUT_PYTHON_UDFS = (
    "chat_perspectives",
    "exact_dedup",
    "source_mix",
    "length_batches",
)


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "embeddings", "conversations"):
        read(spark, sample_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def runs(spark, sample_dir, empty_dir):
    """Return futures of each query's DataFrame, rows and plans. Planning dominates small queries, so run them concurrently."""

    def run_query(name, data_dir):
        with written_plans() as plans:
            result_df = QUERIES[name](spark, data_dir)
        return (
            result_df,
            result_df.collect(),
            "\n".join([*plans, get_physical_plan(result_df)]),
        )

    with ThreadPoolExecutor(5) as pool:
        data_dirs = {"sample": sample_dir, "empty": empty_dir}
        return {
            (name, dataset): pool.submit(run_query, name, data_dir)
            for name in QUERIES
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_same_schema_and_no_rows(runs, name):
    (sample_df, sample_rows, _), (empty_df, empty_rows, _) = (
        runs[name, "sample"].result(),
        runs[name, "empty"].result(),
    )
    assert sample_rows and not empty_rows and empty_df.dtypes == sample_df.dtypes


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_unscalable_operators(runs, name):
    banned_operators = [
        *UNSCALABLE_OPERATORS,
        *(("Python", "Pandas", "Arrow") if name in QUERIES_WITHOUT_PYTHON_UDFS else ()),
    ]
    assert not [
        operator
        for operator in banned_operators
        if operator in runs[name, "sample"].result()[2]
    ]


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join"])
def test_query_matches_sql_definition(runs, sample_dir, name):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    result_df = runs[name, "sample"].result()[0]
    sql_result = connection.execute(build_sql_definition(name))
    assert result_df.columns == [column for column, *_ in sql_result.description]
    assert_rows_equal(result_df, sql_result.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, runs, sample_dir):
    true_languages = dict(
        read(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = runs["language_id", "sample"].result()[1]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(runs):
    rows = runs["language_model_scores", "sample"].result()[1]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_accuracy_on_held_out_labels(spark, sample_dir):
    labels = read(spark, sample_dir, "labels")
    scored_df = score_quality(
        read(spark, sample_dir, "documents"), labels.where("doc_id % 3 != 0")
    )
    is_correct = (col("keep") == (col("quality") == 1)).cast("int")
    accuracy_by_class = (
        scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
        .groupBy("quality")
        .agg(avg(is_correct))
        .collect()
    )
    assert len(accuracy_by_class) == 2 and all(
        accuracy >= 0.9 for _, accuracy in accuracy_by_class
    )
