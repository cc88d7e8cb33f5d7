"""Tests for each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from ringup.llm.common.tables import DOCUMENTS_SCHEMA
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    doc,
    create_documents_df,
    generate_text,
    split,
    texts_by_id,
    with_clashing_columns,
)

CLEAN_ROWS = [
    doc(n, generate_text(n, 150, lang), lang, f"src{n % 20}")
    for n, lang in enumerate(["en", "de", "en", "ru"] * 30)
]
COPY = doc(500, CLEAN_ROWS[0][1].upper())
NEAR_COPY = doc(501, f"{CLEAN_ROWS[2][1]} and more")
ROWS = [*EDGE_CASE_ROWS, *CLEAN_ROWS, COPY, NEAR_COPY]


def test_stages_drop_expected_rows_and_preserve_the_rest(spark, tmp_path):
    docs = create_documents_df(spark, ROWS)
    texts = texts_by_id(ROWS)
    dropped_ids = {}
    remaining_ids = set(texts)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, with_clashing_columns(docs), "unused").write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_id = collect_by_id(docs)
        assert docs.dtypes == list(DOCUMENTS_SCHEMA.items()) and set(
            map(tuple, rows_by_id.values())
        ) <= set(ROWS)
        dropped_ids[name], remaining_ids = remaining_ids - rows_by_id.keys(), set(
            rows_by_id
        )

    assert {-1, -2, -3, -4} <= dropped_ids["language_id"] <= {-1, -2, -3, -4, -7, 2**62}
    assert (dropped_ids["exact_dedup"], dropped_ids["jaccard_join"]) == ({500}, {501})
    token_counts_df = (
        pack(spark, with_clashing_columns(docs), "unused")
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(split(texts[doc_id])) for doc_id in remaining_ids
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("exact_dedup", {-1}),
        ("jaccard_join", set()),
        ("source_mix", {-1, -2, -3}),
        ("length_batches", {-1, -2, -3}),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, name, dropped):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, EDGE_CASE_ROWS), "unused"
    )
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == texts_by_id(
        EDGE_CASE_ROWS
    ).keys() - dropped


def test_mixing_drops_a_fifth_of_tokens_by_downsampling_dominant_source(spark):
    docs = create_documents_df(
        spark,
        [
            doc(n, generate_text(n, 10), "en", "src0" if n % 5 else "src19")
            for n in range(200)
        ],
    )
    assert dict(
        corpus_pipeline.mix(spark, docs, "unused").groupBy("source").count().collect()
    ) == {
        "src0": 120,
        "src19": 40,
    }


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    create_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
