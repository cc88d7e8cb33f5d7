"""Tests for patience alignment and license notice detection in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringup.llm.licenses import Template, scan_licenses, standard_templates
from ringup.llm.licenses.patience import align, longest_increasing_subsequence
from ringup.llm.licenses.scan import CompiledTemplate, find_notices
from ringup.llm.licenses.templates import tokenize_notice
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    doc,
    create_documents_df,
    generate_text,
    texts_by_id,
)

TEMPLATES = standard_templates()
WORDINGS = [CompiledTemplate(template, 0.8) for template in TEMPLATES]
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < b and x < y for (a, x), (b, y) in pairwise(subsequence))
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@HYPOTHESIS_SETTINGS
@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_aligns_equal_tokens_in_order(template, text):
    pairs = align(template, text)
    assert all(template[a] == text[x] for a, x in pairs)
    assert all(a < b and x < y for (a, x), (b, y) in pairwise(pairs))
    assert align(template, template + text) == [(i, i) for i in range(len(template))]


def test_aligns_repeated_token_when_unique_within_gap():
    assert align("1t2A3t4", "5t6A7t8") == [(1, 1), (3, 3), (5, 5)]
    assert align("ABCD", "CABD") == [(0, 1), (1, 2), (3, 3)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_similar_licenses_regardless_of_formatting(template):
    notice = "\n * ".join(template.text.upper().split())
    text = f"{generate_text(1, 50, 'de')} /* {notice} {notice} */ the {generate_text(2, 50)}"
    matches = find_notices(text, WORDINGS)
    assert [(name, coverage) for name, _, _, coverage in matches] == [
        (template.license, 1)
    ] * 2
    assert all(
        tokenize_notice(text[start:end]) == tokenize_notice(notice)
        for _, start, end, _ in matches
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This book is licenced under the terms of the GNU General Public Licence version 3",
            [("GPL-3.0", 11 / 12)],
        ),
        ("Distributed under the MIT license", [("MIT", 0.8)]),
        ("Released under the Acme License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("License MIT the under released", []),
        ("Er kommt mit der License, the rights were reserved", []),
    ],
)
def test_changed_words_reduce_coverage(text, expected):
    assert [
        (name, coverage) for name, _, _, coverage in find_notices(text, WORDINGS)
    ] == expected


def test_scans_full_text_of_every_document(spark):
    licensed_docs = [
        doc(doc_id, f"{generate_text(doc_id, 9)}\n{template.text}")
        for doc_id, template in enumerate(TEMPLATES)
    ]
    multi_notice_doc = doc(
        100,
        f"All rights reserved. {generate_text(1, 200_000, 'ru')}\nReleased under the MIT License.",
    )
    results = collect_by_id(
        scan_licenses(
            create_documents_df(
                spark, [*EDGE_CASE_ROWS, *licensed_docs, multi_notice_doc]
            )
        )
    )
    assert [results[doc_id].licenses for doc_id in range(len(licensed_docs))] == [
        [template.license] for template in TEMPLATES
    ]
    assert all(
        results[doc_id][1:] == (None, 0, [], [])
        for doc_id in texts_by_id(EDGE_CASE_ROWS)
    )
    assert results[100][1:4] == ("MIT", 1, ["LicenseRef-All-Rights-Reserved", "MIT"])
    assert (
        multi_notice_doc[1][results[100].notices[0].start : results[100].notices[0].end]
        == "Released under the MIT License"
    )


def test_breaks_custom_template_ties_by_name(spark):
    templates = [
        Template(name, "free for the bees", "bees") for name in ("Hive-2", "Hive-1")
    ]
    assert (
        scan_licenses(
            create_documents_df(spark, [doc(1, "Free for the bees!")]), templates
        )
        .first()
        .license
        == "Hive-1"
    )


def test_rejects_keywords_missing_from_template():
    with pytest.raises(ValueError, match="key words"):
        CompiledTemplate(Template("Hive-1", "free for the bees", "wasps"), 0.8)
