"""Tests for held-out model accuracy and the absence of label leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from ringup.definitions import build_sql_definition
from ringup.models import linkage, pairs, traits
from ringup.models.logistic import FoldModels
from ringup.models.queries import FIRST_SCORED_DAY
from ringup.plans.passes import store_candidates
from ringup.reports.clerks import get_latest_verdicts
from ringup.sources.tables import DataFolder
from tests.support.brute_force import roc_auc, brier_score
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows


def query_as_pandas(data_dir, name):
    return connect_duckdb(data_dir).execute(build_sql_definition(name)).df()


@pytest.fixture(scope="module")
def sample_verdicts(spark, sample_dir):
    return get_latest_verdicts(DataFolder(spark, sample_dir).match_reviews)


@pytest.fixture(scope="module")
def messy_verdicts(spark, messy_dir):
    return get_latest_verdicts(DataFolder(spark, messy_dir).match_reviews)


def test_linkage_weights_match_row_level_expectation_maximisation(messy_run, messy_dir):
    cursor = connect_duckdb(messy_dir).execute(f"""
        SELECT tender_flag > 0, match_ratio >= 0.5, date_diff = 0, abs(basket_sales - order_sales) <= 0.15 * order_sales
        FROM ({build_sql_definition("store_candidates")}) JOIN ({build_sql_definition("pos_baskets")}) USING (txn_id)
    """)
    agreements = np.array(cursor.fetchall(), dtype=bool)
    prior = 0.1
    m = np.full(4, 0.9)
    u = np.full(4, 0.1)
    for _ in range(25):
        p_match = prior * np.where(agreements, m, 1 - m).prod(1)
        p_non_match = (1 - prior) * np.where(agreements, u, 1 - u).prod(1)
        posterior = p_match / (p_match + p_non_match)
        updates = posterior.mean(), *(
            weights @ agreements / weights.sum()
            for weights in (posterior, 1 - posterior)
        )
        prior, m, u = (np.clip(update, 1e-6, 1 - 1e-6) for update in updates)

    candidates = store_candidates(messy_run.passes.orders, messy_run.passes.till)
    expected = zip(
        ["tender", "items", "day", "amount"],
        agreements.sum(0),
        m,
        u,
        [prior] * 4,
        strict=True,
    )
    assert_rows_equal(linkage.linkage_weights(candidates, messy_run.baskets), expected)
    assert linkage.linkage_weights(candidates.limit(0), messy_run.baskets).isEmpty()


def test_match_probabilities_are_accurate_and_reproducible_from_saved_models(
    spark, sample_run, sample_dir, sample_verdicts, tmp_path
):
    result = pairs.match_probability_model(sample_run, sample_verdicts, str(tmp_path))
    labels = query_as_pandas(sample_dir, "verdicts")
    labels = labels[
        labels.order_id.isin(query_as_pandas(sample_dir, "order_headers").order_id)
    ]
    labels = labels[
        labels.txn_id.isin(query_as_pandas(sample_dir, "pos_baskets").txn_id)
    ]
    shared_codes = labels.merge(query_as_pandas(sample_dir, "order_codes")).merge(
        query_as_pandas(sample_dir, "basket_codes")
    )
    scored = result.toPandas().merge(
        shared_codes.value_counts(["order_id", "txn_id"]).reset_index(), how="left"
    )

    assert len(scored) == len(scored.merge(labels)) == len(labels)
    assert (scored.fold == scored.order_id % 5).all() and scored.probability.between(
        0, 1
    ).all()
    baseline_auc = roc_auc(scored.verdict, scored["count"].fillna(0))
    assert roc_auc(scored.verdict, scored.probability) >= baseline_auc
    assert (
        brier_score(scored.verdict, scored.probability)
        <= brier_score(scored.verdict, scored.verdict.mean()) / 2
    )

    saved_models = FoldModels.load(spark, str(tmp_path))
    rescored = pairs.predict_match_probability(
        pairs.PairFeatures(sample_run).of_pairs(sample_verdicts), saved_models
    )
    assert_rows_equal(rescored.select(result.columns), result)


def test_held_out_verdicts_do_not_leak_into_fold_probabilities(
    messy_run, messy_verdicts, tmp_path
):
    flipped_verdicts = messy_verdicts.withColumn(
        "verdict", col("verdict") != (col("order_id") % 5 == 0)
    )
    original_scores, flipped_scores = (
        pairs.match_probability_model(messy_run, verdicts, str(tmp_path)).drop(
            "verdict"
        )
        for verdicts in (messy_verdicts, flipped_verdicts)
    )
    assert_rows_equal(
        flipped_scores.where("fold = 0"), original_scores.where("fold = 0")
    )
    assert collect_sorted_rows(flipped_scores.where("fold = 1")) != collect_sorted_rows(
        original_scores.where("fold = 1")
    )


def test_learned_best_match_is_at_least_as_accurate_as_store_pass(
    sample_run, sample_dir, sample_verdicts
):
    best_matches = pairs.learned_best_match(sample_run, sample_verdicts).toPandas()
    candidates = query_as_pandas(sample_dir, "store_candidates")[
        ["order_id", "txn_id"]
    ].drop_duplicates()
    assert (
        best_matches.set_index("order_id").candidate_count.to_dict()
        == candidates.order_id.value_counts().to_dict()
    )
    assert (
        len(best_matches.merge(candidates)) == len(best_matches)
        and np.isfinite(best_matches.score).all()
    )

    confirmed = (
        query_as_pandas(sample_dir, "verdicts").query("verdict").merge(candidates)
    )
    rule_matches = (
        query_as_pandas(sample_dir, "match_by_store")
        .groupby("order_id", as_index=False)
        .txn_id.min()
    )
    assert len(best_matches.merge(confirmed)) >= max(
        len(rule_matches.merge(confirmed)), 0.85 * confirmed.order_id.nunique()
    )


def test_single_class_labels_fall_back_to_lowest_txn_id(
    messy_run, messy_dir, messy_verdicts
):
    best_matches = pairs.learned_best_match(messy_run, messy_verdicts.where("verdict"))
    min_txn_ids = (
        query_as_pandas(messy_dir, "store_candidates").groupby("order_id").txn_id.min()
    )
    assert_rows_equal(best_matches.select("order_id", "txn_id"), min_txn_ids.items())


def test_marketplace_baskets_are_classified_without_tender_features(sample_run):
    scored = traits.marketplace_basket_model(sample_run.goods).toPandas()
    assert scored.txn_id.is_unique and len(scored) == sample_run.baskets.count()
    assert roc_auc(scored.marketplace, scored.probability) >= 0.75
    assert brier_score(scored.marketplace, scored.probability) < brier_score(
        scored.marketplace, scored.marketplace.mean()
    )


def test_held_out_tender_flags_do_not_leak_into_fold_probabilities(messy_run):
    lines = messy_run.goods
    masked_lines = lines.withColumn(
        "tender_flag", when(col("txn_id") % 3 == 0, 0).otherwise(col("tender_flag"))
    )
    original_scores, masked_scores = (
        traits.marketplace_basket_model(df).where("fold = 0")
        for df in (lines, masked_lines)
    )
    assert_rows_equal(
        original_scores.drop("marketplace"), masked_scores.drop("marketplace")
    )


def test_substitution_model_trains_only_on_earlier_days(sample_run):
    lines = sample_run.cleaned_lines.dropna(subset=["delivery_date", "substituted"])
    is_held_out = col("delivery_date") >= FIRST_SCORED_DAY
    result = traits.substitution_risk_model(lines, FIRST_SCORED_DAY)
    scored = result.toPandas()
    baseline_rate = lines.where(~is_held_out).agg(avg("substituted")).first()[0]
    assert len(scored) == lines.where(is_held_out).count()
    assert roc_auc(scored.substituted, scored.probability) >= 0.65
    assert brier_score(scored.substituted, scored.probability) < brier_score(
        scored.substituted, baseline_rate
    )

    masked_lines = lines.withColumn(
        "substituted", when(is_held_out, 0).otherwise(col("substituted"))
    )
    masked_result = traits.substitution_risk_model(masked_lines, FIRST_SCORED_DAY)
    assert_rows_equal(masked_result.drop("substituted"), result.drop("substituted"))
    untrained_result = traits.substitution_risk_model(
        lines.where(is_held_out), FIRST_SCORED_DAY
    )
    assert_rows_equal(untrained_result.select("probability").distinct(), [(0.5,)])
