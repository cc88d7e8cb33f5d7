"""Document quality scoring with two co-trained classifiers (Blum and Mitchell, 1998)."""

from ringup.llm.quality.cotraining import (
    CoTraining,
    QualityModel,
    co_train,
    score_quality,
    score_views,
)
from ringup.llm.quality.views import extract_views

__all__ = [
    "CoTraining",
    "QualityModel",
    "co_train",
    "extract_views",
    "score_quality",
    "score_views",
]
