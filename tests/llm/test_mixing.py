"""Tests for document sampling, and for hierarchical budgets against hand-computed values and exact fractions."""

import random
from collections import ChainMap, Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from ringup.llm.mixing import (
    Recipe,
    filter_sampled_documents,
    mix_sources,
    plan_budgets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    create_documents_df,
    split,
    texts_by_id,
)
from tests.support.compare import collect_sorted_rows

RECIPE = Recipe(
    domains={"s0": "books", "s1": "books", "s2": "code"},
    domain_weights={"books": 0.7, "code": 0.1, "web": 0.2},
    language_weights={"en": 3, "fr": 0},
    source_weights={"s0": 0.3},
    total_tokens=20_001,
    max_epochs=2.5,
)


def make_random_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["s0", "s1", "s2", "s3", "s4", None], [6, 1, 1, 9, 2, 1], k=900
    )
    languages = rng.choices(["en", "de", "fr", None], [6, 2, 1, 1], k=900)
    return [
        *EDGE_CASE_ROWS,
        *(
            doc(n, "w " * rng.randint(1, 40), languages[n], sources[n])
            for n in range(900)
        ),
    ]


def allocate_fair_shares(budget, capacities, depth=0):
    """Allocate a budget across leaves, redistributing any excess to siblings until no node exceeds its capacity."""
    if depth == 3:
        return dict.fromkeys(capacities, budget)
    children, configured_weights, shares = (
        defaultdict(dict),
        list(RECIPE.weights.values())[depth],
        {},
    )
    for leaf, capacity in capacities.items():
        children[leaf[depth]][leaf] = capacity
    child_capacities = {name: sum(leaves.values()) for name, leaves in children.items()}
    while weights := {
        name: Fraction(configured_weights.get(name, 1))
        for name in children
        if name not in shares
    }:
        budget_per_weight = (budget - sum(shares.values())) / sum(weights.values())
        quotas = {name: budget_per_weight * weight for name, weight in weights.items()}
        shares |= {
            name: child_capacities[name]
            for name in quotas
            if quotas[name] >= child_capacities[name]
        } or quotas
    return ChainMap(
        *(
            allocate_fair_shares(shares[name], leaves, depth + 1)
            for name, leaves in children.items()
        )
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (80, {"tiny": 10, "sibling": 10, "cousin": 20, "stranger": 40}),
        (200, {"tiny": 10, "sibling": 40, "cousin": 50, "stranger": 100}),
        (400, {"tiny": 10, "sibling": 50, "cousin": 140, "stranger": 200}),
        (800, {"tiny": 10, "sibling": 50, "cousin": 200, "stranger": 540}),
        (10**12, {"tiny": 10, "sibling": 50, "cousin": 200, "stranger": 1000}),
    ],
)
def test_redistributes_unused_budget_to_siblings_first(spark, budget, expected):
    leaves = [
        ("tiny", "en", 10),
        ("sibling", "en", 50),
        ("cousin", "de", 200),
        ("stranger", "en", 1000),
    ]
    docs = create_documents_df(
        spark, [doc(size, "w " * size, lang, source) for source, lang, size in leaves]
    )
    budgets_df = plan_budgets(
        docs, Recipe(domains={"stranger": "books"}, total_tokens=budget)
    )
    assert dict(collect_sorted_rows(budgets_df, "source", "leaf_budget")) == expected


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(create_documents_df(spark, make_random_rows()), RECIPE).collect()


@pytest.fixture(scope="module")
def leaf_sizes():
    texts = texts_by_id(make_random_rows())
    sizes = defaultdict(dict)
    for doc_id, _, lang, source, _ in make_random_rows():
        if doc_id is not None and lang != "fr" and (size := len(split(texts[doc_id]))):
            sizes[
                RECIPE.domains.get(source, "web"),
                lang or "unknown",
                source or "unknown",
            ][doc_id] = size
    return sizes


def test_sampled_token_counts_match_fair_shares(mixture, leaf_sizes):
    token_counts = Counter()
    for row in mixture:
        token_counts[row.domain, row.lang, row.source] += row.tokens_taken
    capacities = {
        leaf: int(sum(sizes.values()) * RECIPE.max_epochs)
        for leaf, sizes in leaf_sizes.items()
    }
    assert token_counts.total() == RECIPE.total_tokens and token_counts <= Counter(
        capacities
    )
    assert all(
        abs(token_counts[leaf] - share) < 3
        for leaf, share in allocate_fair_shares(RECIPE.total_tokens, capacities).items()
    )


def test_leaf_samples_are_prefix_of_shuffled_epochs(
    spark, mixture, leaf_sizes, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    full_recipe = replace(RECIPE, total_tokens=10**9, max_epochs=3)
    full_mixture = mix_sources(
        create_documents_df(spark, make_random_rows()[::-1]).repartition(5), full_recipe
    ).collect()

    def get_leaf_samples(rows, leaf):
        return sorted(
            (row.epoch, row.draw, row.doc_id, row.tokens_taken)
            for row in rows
            if row[1:4] == leaf
        )

    for leaf, sizes in leaf_sizes.items():
        (*prefix, last_sample), all_samples = get_leaf_samples(
            mixture, leaf
        ), get_leaf_samples(full_mixture, leaf)
        assert Counter(sample[2:] for sample in all_samples) == dict.fromkeys(
            sizes.items(), 3
        )
        assert (
            prefix == all_samples[: len(prefix)]
            and last_sample[:3] == all_samples[len(prefix)][:3]
        )
        epoch_orders = {
            tuple(sample[2] for sample in all_samples if sample[0] == epoch)
            for epoch in range(3)
        }
        assert len(epoch_orders) == 3 or len(sizes) < 8


def test_filter_deduplicates_sampled_documents_and_preserves_columns(spark, mixture):
    sampled_df = filter_sampled_documents(
        create_documents_df(spark, make_random_rows()), RECIPE
    )
    assert collect_sorted_rows(sampled_df, "doc_id", "domain") == sorted(
        {(row.doc_id, "extra") for row in mixture}
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        Recipe(source_weights={"s0": -1})
