"""Count MinHash collisions over inverted lists within a single task.

The merge algorithm follows Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). A set that collides with a query in ``threshold`` of n
coordinates appears in at least one of any n - threshold + 1 of the query's posting lists. Only that
many of the shortest lists, the *prefix*, are merged. The long lists are *skipped* and checked only
for the candidates, which are pruned as soon as they cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

_LISTS_PER_SKIP = 24


@dataclass(frozen=True)
class MatchCriteria:
    """Minimum collision count (``threshold``) and Jaccard ``similarity`` for two sets to match."""

    threshold: int
    similarity: Fraction


class InvertedIndex:
    """Maps each value to a posting list of the row indices that contain it."""

    def __init__(self, rows: Sequence[np.ndarray]):
        values = np.concatenate(rows)
        order = np.argsort(values)
        self.sizes = np.array([len(row) for row in rows])
        self._values = values[order]
        self._holders = np.repeat(np.arange(len(rows)), self.sizes)[order]

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each value's posting list."""
        starts = np.searchsorted(self._values, values)
        return starts, np.searchsorted(self._values, values, "right") - starts

    def merge(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each row."""
        offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        row_indices = self._holders[offsets + np.arange(len(offsets))]
        return np.bincount(row_indices, minlength=len(self.sizes))


class SetIndex:
    """Indexes sets, each stored as a sorted array, by their signature coordinates."""

    def __init__(
        self,
        signatures: Sequence[np.ndarray],
        sets: Sequence[np.ndarray],
        criteria: MatchCriteria,
    ):
        self._signatures = signatures
        self._sets = sets
        self._criteria = criteria
        self._by_coordinate = np.stack(signatures, axis=1)
        self._postings = InvertedIndex(signatures)

    def matches(
        self, signature: np.ndarray, query_set: np.ndarray, among: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the sets in the ``among`` mask that match the query."""
        candidates = self.colliding(signature, among)
        return (
            candidates[self._are_similar(query_set)[candidates]]
            if len(candidates)
            else candidates
        )

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over the matching sets.

        Once a component contains most of the sets, its members are skipped as queries because the
        remaining sets will find them.
        """
        components = np.arange(len(self._sets))
        for i, query in enumerate(zip(self._signatures, self._sets)):
            is_outside = components != components[i]
            if 2 * is_outside.sum() < len(components):
                continue
            matched = self.matches(*query, among=is_outside)
            matched_components, first_indices = np.unique(
                components[matched], return_index=True
            )
            components[np.isin(components, matched_components)] = components[i]
            yield from ((i, j) for j in matched[first_indices])

    def colliding(self, signature: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Return the indices of the sets in ``among`` that meet the collision threshold."""
        threshold = self._criteria.threshold
        starts, lengths = self._postings.find(signature)
        prefix, skipped = np.split(
            np.argsort(lengths), [len(signature) - threshold + 1]
        )
        counts = self._postings.merge(starts[prefix], lengths[prefix])
        candidates = np.flatnonzero((counts > 0) & among)
        counts = counts[candidates]
        while len(candidates) and len(skipped):
            batch = skipped[:_LISTS_PER_SKIP]
            skipped = skipped[_LISTS_PER_SKIP:]
            counts += (
                self._by_coordinate[batch][:, candidates] == signature[batch, None]
            ).sum(axis=0)
            can_reach_threshold = counts + len(skipped) >= threshold
            candidates = candidates[can_reach_threshold]
            counts = counts[can_reach_threshold]
        return candidates

    def _are_similar(self, query_set: np.ndarray) -> np.ndarray:
        """Check each set's exact Jaccard similarity with the query against the minimum."""
        consensus, delta_index, sizes = self._as_departures
        query_delta = np.setxor1d(query_set, consensus, assume_unique=True)
        n_different = (
            len(query_delta)
            + delta_index.sizes
            - 2 * delta_index.merge(*delta_index.find(query_delta))
        )
        n_common = (len(query_set) + sizes - n_different) // 2
        min_similarity = self._criteria.similarity
        return (
            n_common * min_similarity.denominator
            >= (n_common + n_different) * min_similarity.numerator
        )

    @cached_property
    def _as_departures(self) -> tuple[np.ndarray, InvertedIndex, np.ndarray]:
        """The majority consensus set, an index of each set's delta from it, and the set sizes.

        Two sets have the same symmetric difference as their deltas, and the deltas of
        near-duplicates are small.
        """
        values, counts = np.unique(np.concatenate(self._sets), return_counts=True)
        consensus = values[2 * counts > len(self._sets)]
        deltas = [
            np.setxor1d(members, consensus, assume_unique=True)
            for members in self._sets
        ]
        return (
            consensus,
            InvertedIndex(deltas),
            np.array([len(members) for members in self._sets]),
        )
