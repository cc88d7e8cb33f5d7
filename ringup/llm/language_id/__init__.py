"""Language identification with a byte-level bidirectional gated recurrent network."""

from ringup.llm.language_id.identifier import (
    LanguageIdentifier,
    Training,
    keep_identified,
)

__all__ = ["LanguageIdentifier", "Training", "keep_identified"]
