"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_pairs: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        predecessors[pair] = top_pairs[pile - 1] if pile else None
        pile_tops[pile : pile + 1], top_pairs[pile : pile + 1] = [pair[1]], [pair]

    subsequence = []
    pair = top_pairs[-1] if top_pairs else None
    while pair is not None:
        subsequence.append(pair)
        pair = predecessors[pair]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, stop: int
) -> dict[str, int]:
    positions: dict[str, int | None] = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def align(template: Sequence[str], text: Sequence[str]) -> list[Pair]:
    """Return the (template position, text position) pairs of aligned words, in increasing order.

    Each gap's common prefix and suffix are matched first. Among the remaining words that occur exactly once
    on each side, the longest increasing subsequence gives the anchors. Gaps around them are aligned the same way.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        start, stop, text_start, text_stop = gaps.pop()
        while (
            start < stop
            and text_start < text_stop
            and template[start] == text[text_start]
        ):
            pairs.append((start, text_start))
            start, text_start = start + 1, text_start + 1
        # Skip suffix matching at the end of the text, which may continue past the notice.
        while (
            start < stop
            and text_start < text_stop < len(text)
            and template[stop - 1] == text[text_stop - 1]
        ):
            stop, text_stop = stop - 1, text_stop - 1
            pairs.append((stop, text_stop))

        text_positions = _unique_word_positions(text, text_start, text_stop)
        candidates = [
            (pos, text_positions[word])
            for word, pos in _unique_word_positions(template, start, stop).items()
            if word in text_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            boundaries = [(start - 1, text_start - 1), *anchors, (stop, text_stop)]
            gaps += [
                (a + 1, b, x + 1, y)
                for (a, x), (b, y) in pairwise(boundaries)
                if b - a > 1 and y - x > 1
            ]
    return sorted(pairs)
