"""Score documents with an n-gram model smoothed by deleted interpolation."""

from ringup.llm.language_model.model import InterpolatedModel

__all__ = ["InterpolatedModel"]
