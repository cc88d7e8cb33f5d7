"""Helpers for building small test corpora. All texts, names and chat turns in these tests are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringup.llm.common.tables import DOCUMENTS_SCHEMA
from ringup.schemas import create_local_df

SYLLABLES = {
    "en": ["th", "ing", "wh", "ed", "ly", "ou", "sh"],
    "de": ["sch", "ung", "ß", "ein", "ü", "keit", "ge"],
    "ru": ["ст", "ов", "ий", "про", "ни", "ка", "ть"],
}
# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "content",
        "hash",
        "count",
        "size",
        "digest",
        "score",
        "rank",
        "label",
        "row",
        "draw",
        "before",
        "part",
    ),
    *(
        "n_tokens",
        "domain",
        "kept",
        "keep_id",
        "component_id",
        "training",
        "vector",
        "speaker",
        "_range",
        "_lane",
    ),
)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "crawl",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    doc(None, generate_text("no id", 30)),
    doc(-1, None, None, None),
    doc(-2, ""),
    doc(-3, " \t\r\n\x0b\x0c"),
    doc(-4, "1234 !!"),
    doc(-5, generate_text("long", 400_000)),
    *[doc(-6, generate_text("repeated", 40), None, None)] * 2,
    doc(-7, "an earlier text"),
    doc(-7, "the greater text of its id"),
    doc(2**62, "É é \x00 🙂 x"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def create_documents_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return with_clashing_columns(create_local_df(spark, DOCUMENTS_SCHEMA, rows))


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, treating null text as empty."""
    texts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def fold(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
