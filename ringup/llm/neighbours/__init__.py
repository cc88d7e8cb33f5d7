"""Approximate nearest neighbours by inner product, using greedy search over an NN-descent graph."""

from ringup.llm.neighbours.descent import Descent
from ringup.llm.neighbours.index import NeighbourIndex, recall

__all__ = ["Descent", "NeighbourIndex", "recall"]
