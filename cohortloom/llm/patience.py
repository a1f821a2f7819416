"""Patience diff: sequence alignment anchored on items that occur exactly once in each sequence."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[range]:
    """Return the index ranges of ``new`` that align with a contiguous block of ``old``."""
    diagonals = groupby(
        enumerate(align(old, new)),
        lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    )
    blocks = ([new_pos for _, (_, new_pos) in entries] for _, entries in diagonals)
    return [range(block[0], block[-1] + 1) for block in blocks]


def align(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matched items, increasing in both sequences.

    The common prefix and suffix are matched first. The longest common subsequence of the remaining
    unique items provides anchors, and the gaps between anchors are aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_gap, new_gap = gaps.pop()
        for end, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while old_gap and new_gap and old[old_gap[end]] == new[new_gap[end]]:
                matches.append((old_gap[end], new_gap[end]))
                old_gap = old_gap[remainder]
                new_gap = new_gap[remainder]
        if anchors := _longest_increasing_subsequence(
            _find_anchor_candidates(old, old_gap, new, new_gap)
        ):
            matches += anchors
            bounds = [
                (old_gap.start - 1, new_gap.start - 1),
                *anchors,
                (old_gap.stop, new_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(matches)


def _find_anchor_candidates(
    old: Sequence[Hashable], old_gap: range, new: Sequence[Hashable], new_gap: range
) -> list[Match]:
    """Match items that occur once in each gap; if none do, pair common occurrences in order."""
    if not (old_gap and new_gap):
        return []
    old_index = _positions_by_item(old, old_gap)
    new_index = _positions_by_item(new, new_gap)
    common = old_index.keys() & new_index.keys()
    unique = [
        item for item in common if len(old_index[item]) == len(new_index[item]) == 1
    ]
    return sorted(
        match
        for item in unique or common
        for match in zip(old_index[item], new_index[item])
    )


def _positions_by_item(
    items: Sequence[Hashable], gap: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in gap:
        positions[items[pos]].append(pos)
    return positions


def _longest_increasing_subsequence(candidates: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing ``new`` positions, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices: list[int] = []
    for _, new_pos in candidates:
        pile = bisect_left(pile_tops, new_pos)
        pile_tops[pile : pile + 1] = [new_pos]
        pile_indices.append(pile)
    subsequence: list[Match] = []
    for candidate, pile in zip(reversed(candidates), reversed(pile_indices)):
        if pile == len(pile_tops) - 1 - len(subsequence):
            subsequence.append(candidate)
    return subsequence[::-1]
