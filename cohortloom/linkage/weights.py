"""Match weights for probabilistic record linkage (Fellegi and Sunter, 1969).

Record pairs are compared field by field, giving each field an *agreement level*. A level has
probability m among true matches and u among non-matches, and its weight is log2(m / u). The pairs
are unlabelled, so m and u are estimated by expectation maximisation. This needs only the number of
pairs with each agreement pattern, which Spark counts in a single pass regardless of data size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.literal import literal_table

# For each field, the expected proportion of true matches at each agreement level.
AgreementPriors = Mapping[str, Mapping[str, float]]

# Prior strength, as a pseudo-count of true matches. When real matches are rare, this stops the
# model from treating some other kind of similarity as a match.
PRIOR_MATCHES = 50

_INITIAL_MATCH_RATE = 0.01
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinkModel:
    """A Fellegi-Sunter model: the match rate (``share``) and each field's m and u probabilities."""

    fields: AgreementPriors
    share: float
    m: Mapping[str, np.ndarray]
    u: Mapping[str, np.ndarray]

    @classmethod
    def fit(cls, pairs: DataFrame, priors: AgreementPriors) -> LinkModel:
        """Fit on pairs with one column per field, holding its level index or null if missing."""
        patterns = pairs.groupBy(*priors).count().orderBy(*priors).collect()
        counts = np.array([pattern["count"] for pattern in patterns], float)
        one_hot = {
            field: np.equal.outer(
                [pattern[field] for pattern in patterns], range(len(levels))
            )
            for field, levels in priors.items()
        }
        matches = np.zeros_like(counts)
        match_rate = _INITIAL_MATCH_RATE
        while True:
            m = {}
            u = {}
            log_odds = np.full_like(counts, np.log(match_rate / (1 - match_rate)))
            for field, levels in priors.items():
                pseudo_counts = PRIOR_MATCHES * np.array(list(levels.values()))
                m[field] = _normalise_counts(matches @ one_hot[field] + pseudo_counts)
                u[field] = _normalise_counts((counts - matches) @ one_hot[field] + 0.5)
                log_odds += one_hot[field] @ np.log(m[field] / u[field])
            prev_matches = matches
            matches = counts / (1 + np.exp(-log_odds))
            if np.all(np.abs(matches - prev_matches) <= _TOLERANCE * counts):
                return cls(priors, float(match_rate), m, u)
            match_rate = (matches.sum() + _INITIAL_MATCH_RATE) / (counts.sum() + 1)

    def weight(self) -> Column:
        """Return a pair's total match weight in bits. Missing fields contribute 0."""
        weights = (
            F.coalesce(F.get(F.lit(self._weights(field)), field), F.lit(0.0))
            for field in self.fields
        )
        return sum(weights, F.lit(0.0))

    def probability(self, weight: Column) -> Column:
        """Convert a match weight to a match probability."""
        return 1 / (1 + (1 - self.share) / self.share * F.pow(2.0, -weight))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return m, u and the weight for each field and level, for manual review."""
        rows = (
            (field, *entry)
            for field, levels in self.fields.items()
            for entry in zip(levels, self.m[field], self.u[field], self._weights(field))
        )
        ddl = "field string, level string, m double, u double, weight double"
        return literal_table(spark, rows, ddl)

    def _weights(self, field: str) -> list[float]:
        return np.log2(self.m[field] / self.u[field]).tolist()


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum()
