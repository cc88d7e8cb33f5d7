"""License notice templates and their tokenization."""

import re
import tomllib
from importlib.resources import files
from typing import NamedTuple

# Match dotted version numbers and alphanumeric runs, ignoring other punctuation and comment markers.
WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Spelling variants that are equivalent in a notice, mapped to their canonical form.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
}


class Template(NamedTuple):
    """A license notice template. A match must align all ``key_words``, which distinguish it from similar licenses."""

    license: str
    text: str
    key_words: str


def tokenize_notice(text: str) -> list[str]:
    """Split text into lowercase words and normalize spelling variants."""
    return [
        CANONICAL_SPELLINGS.get(word, word)
        for word in map(str.lower, WORD_PATTERN.findall(text))
    ]


def standard_templates() -> list[Template]:
    """Load the bundled notice templates for common software and content licenses."""
    config = tomllib.loads(
        files(__package__).joinpath("notices.toml").read_text(encoding="utf-8")
    )
    return [Template(**notice) for notice in config["notice"]]
