"""Estimate the accuracy of labeling functions (LFs) from their agreement, without ground truth.

Implements the Dawid and Skene (1979) model, fitted by expectation-maximisation. It assumes that LFs
are conditionally independent given the true class and that abstentions are uninformative.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting needs only a count per vote pattern, and there are at most 3 ** n_lfs patterns.
MAX_LABELING_FUNCTIONS = 13

# Pseudo-counts of (correct, incorrect) votes, which stabilize the fit when a class is rare. A
# heuristic rarely rejects a good document, but detects only some kinds of bad ones.
_PRIOR_ON_GOOD = (49.0, 1.0)
_PRIOR_ON_BAD = (4.0, 6.0)
# Pseudo-counts of (good, bad) documents.
_CLASS_PRIOR = (8.0, 2.0)

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def _smoothed_rate(
    hits: np.ndarray, misses: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (hits + prior[0]) / (hits + misses + sum(prior))


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and each LF's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, votes: Column, n_lfs: int) -> "LabelModel":
        """Fit the model on all rows, using a single aggregation over the ``votes`` array column."""
        if n_lfs > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"At most {MAX_LABELING_FUNCTIONS} voters are supported, not {n_lfs}"
            )
        patterns = df.groupBy(votes.alias("votes")).count().toArrow()
        vote_matrix = (
            patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_lfs)
        )
        order = np.lexsort(vote_matrix.T)
        return cls.from_patterns(
            vote_matrix[order], patterns["count"].to_numpy()[order]
        )

    @classmethod
    def from_patterns(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model on distinct vote patterns and their counts, initialized from the priors."""
        good_votes = patterns == GOOD
        bad_votes = patterns == BAD
        n_good = n_bad = np.zeros(len(counts))
        for _ in range(_MAX_ITERATIONS):
            tpr = _smoothed_rate(
                n_good @ good_votes, n_good @ bad_votes, _PRIOR_ON_GOOD
            )
            tnr = _smoothed_rate(n_bad @ bad_votes, n_bad @ good_votes, _PRIOR_ON_BAD)
            good_share = float(_smoothed_rate(n_good.sum(), n_bad.sum(), _CLASS_PRIOR))
            # Constrain each LF to be no worse than random, which prevents label switching.
            model = cls(good_share, tpr, np.maximum(tnr, 1 - tpr), int(counts.sum()))

            bias, w_good, w_bad = model._log_odds()
            prev_n_good = n_good
            n_good = counts / (
                1 + np.exp(-(bias + good_votes @ w_good + bad_votes @ w_bad))
            )
            n_bad = counts - n_good
            if np.abs(n_good - prev_n_good).sum() <= _TOLERANCE * counts.sum():
                break
        return model

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good row and each LF's weights for good and bad votes."""
        tpr = self.accuracy_on_good
        tnr = self.accuracy_on_bad
        bias = float(np.log(self.good_share / (1 - self.good_share)))
        return bias, np.log(tpr / (1 - tnr)), np.log((1 - tpr) / tnr)

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        bias, w_good, w_bad = self._log_odds()
        vote_weights = F.lit(
            [[float(bad), 0.0, float(good)] for bad, good in zip(w_bad, w_good)]
        )
        log_ratios = F.zip_with(
            votes, vote_weights, lambda vote, weights: weights[vote - BAD]
        )
        return 1 / (
            1 + F.exp(-F.aggregate(log_ratios, F.lit(bias), lambda acc, x: acc + x))
        )
