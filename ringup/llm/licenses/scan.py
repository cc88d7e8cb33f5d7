"""Scan a corpus for license notices. Texts are processed within their partitions, so only ids are shuffled."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, get, lit, sort_array

from ringup.llm.common.tables import select_documents
from ringup.llm.licenses.patience import align
from ringup.llm.licenses.templates import (
    CANONICAL_SPELLINGS,
    WORD_PATTERN,
    Template,
    tokenize_notice,
    standard_templates,
)

NOTICES_SCHEMA = "doc_id bigint, notices array<struct<license: string, start: int, end: int, coverage: double>>"
NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "coverage": pa.float64(),
    }
)
# Maximum length of a notice relative to its template, allowing for inserted words.
MAX_SPAN_RATIO = 1.5


class Match(NamedTuple):
    """A template aligned with the words ``first`` to ``last`` of a text. Better matches sort first."""

    misfit: int
    first: int
    last: int
    license: str
    coverage: float


class CompiledTemplate:
    """A template tokenized and validated for alignment."""

    def __init__(self, template: Template, min_coverage: float) -> None:
        self.license = template.license
        self.words = tokenize_notice(template.text)
        self.key_words = set(tokenize_notice(template.key_words))
        if not self.key_words or not self.key_words.issubset(self.words):
            raise ValueError(
                f"a template of {template.license} needs key words that occur in its text"
            )
        self.needed = math.ceil(round(min_coverage * len(self.words), 9))
        self.openers = set(self.words[: len(self.words) - self.needed + 1])
        self.bag = Counter(self.words)

    def signs(self) -> list[str]:
        """Return prefilter terms: all spellings of the longest keyword. Every matching text contains one."""
        longest = max(sorted(self.key_words), key=len)
        return [
            longest,
            *(
                variant
                for variant, canonical in CANONICAL_SPELLINGS.items()
                if canonical == longest
            ),
        ]

    def matches(self, words: list[str]) -> Iterator[Match]:
        """Yield matches, aligning only the windows with enough template words to reach the minimum coverage."""
        for start in (pos for pos, word in enumerate(words) if word in self.openers):
            window = words[start : start + math.ceil(MAX_SPAN_RATIO * len(self.words))]
            if (
                not self.key_words.issubset(window)
                or (self.bag & Counter(window)).total() < self.needed
            ):
                continue
            pairs = align(self.words, window)
            if len(pairs) >= self.needed and self.key_words.issubset(
                self.words[pos] for pos, _ in pairs
            ):
                first = start + pairs[0][1]
                last = start + pairs[-1][1]
                deletions = len(self.words) - len(pairs)
                insertions = last - first + 1 - len(pairs)
                yield Match(
                    deletions + insertions - len(pairs),
                    first,
                    last,
                    self.license,
                    len(pairs) / len(self.words),
                )


def find_notices(
    text: str, wordings: Sequence[CompiledTemplate]
) -> list[tuple[str, int, int, float]]:
    """Return ``(license, start, end, coverage)`` for each notice, keeping the best of any overlapping matches."""
    words = tokenize_notice(text)
    distinct_words = set(words)
    matches = [
        match
        for template in wordings
        if template.key_words <= distinct_words
        for match in template.matches(words)
    ]
    is_covered = np.zeros(len(words), dtype=bool)
    notices = []
    spans = [word.span() for word in WORD_PATTERN.finditer(text)] if matches else []
    for match in sorted(matches):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            notices.append(
                (
                    match.license,
                    spans[match.first][0],
                    spans[match.last][1],
                    match.coverage,
                )
            )
    return notices


def _scan(
    batches: Iterable[pa.RecordBatch], wordings: Sequence[CompiledTemplate]
) -> Iterator[pa.RecordBatch]:
    prefilter_pattern = "|".join(
        sorted(
            {
                re.escape(keyword)
                for template in wordings
                for keyword in template.signs()
            }
        )
    )
    for batch in batches:
        has_keyword = pc.match_substring_regex(
            batch["text"], prefilter_pattern, ignore_case=True
        ).to_pylist()
        text_bytes = batch["text"].cast(pa.large_binary())
        texts = (
            text_bytes[row].as_py().decode(errors="replace") if is_candidate else ""
            for row, is_candidate in enumerate(has_keyword)
        )
        notices = [find_notices(text, wordings) if text else [] for text in texts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "notices": pa.array(notices, pa.list_(NOTICE_TYPE)),
            }
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find license notices anywhere in each text, ignoring case, punctuation and line breaks.

    Coverage is the fraction of a template's words matched by patience alignment. Matches are ranked by
    aligned words minus deletions and insertions; ties go to the earlier match and then to the license
    that sorts first. Repeated notices are listed once per occurrence.

    Null and empty texts have no notices, and long texts are not truncated. Rows with a null ``doc_id`` are
    dropped, and rows with the same ``doc_id`` are treated as one document. Other columns are ignored, and
    empty input gives an empty result.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        templates: Notice templates to match. Defaults to :func:`standard_templates`.

    Returns:
        ``doc_id``; the ``license`` and ``coverage`` of the best notice, or null and 0; the sorted distinct
        ``licenses``; and the ``notices``, best first, each with ``license``, ``coverage``, and the character
        offsets ``start`` (zero-based) and ``end`` (exclusive).
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    compiled_templates = [
        CompiledTemplate(template, min_coverage)
        for template in (standard_templates() if templates is None else templates)
    ]
    scanned = select_documents(docs, "text").mapInArrow(
        partial(_scan, wordings=compiled_templates), NOTICES_SCHEMA
    )
    best_notice = get("notices", 0)
    return scanned.select(
        "doc_id",
        best_notice["license"].alias("license"),
        coalesce(best_notice["coverage"], lit(0.0)).alias("coverage"),
        sort_array(array_distinct("notices.license")).alias("licenses"),
        "notices",
    )
