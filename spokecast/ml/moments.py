"""The numpy computations that `least_squares` runs on each partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd

SUMMARY_SCHEMA = (
    "group bigint, n_rows bigint, means array<double>, scatter array<double>"
)
SUMMARIES_PER_BATCH = 1_000

# Terms are treated as collinear along directions with less than this fraction of the variance.
COLLINEARITY_TOLERANCE = 1e-12


class Moments:
    """The means and scatter matrix (sums of centred cross products) of a set of variables.

    A constant variable's scatter entries are exactly zero. In a fit, the last variable is the label.
    """

    def __init__(self, n_rows: int, means: Sequence[float], scatter: Sequence[float]):
        self.n_rows = int(n_rows)
        self.means = np.asarray(means)
        self.scatter = np.reshape(scatter, (len(self.means), -1))

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        # Shift by the first row so that the mean of a constant column has no rounding error.
        means = rows[0] + (rows - rows[0]).mean(axis=0)
        deviations = rows - means
        return cls(len(rows), means, deviations.T @ deviations)

    def merged_with(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        weight = other.n_rows / n_rows
        scatter = (
            self.scatter + other.scatter + np.outer(delta, delta) * self.n_rows * weight
        )
        return Moments(n_rows, self.means + delta * weight, scatter)

    def correlation(self, i: int, j: int) -> float | None:
        denominator = np.sqrt(self.scatter[i, i]) * np.sqrt(self.scatter[j, j])
        if not 0 < denominator < np.inf:
            return None
        return float(np.clip(self.scatter[i, j] / denominator, -1, 1))

    def solve(self) -> np.ndarray:
        """Return the minimum-norm least-squares fit: the intercept, then one slope per term."""
        norms = np.sqrt(np.diag(self.scatter)[:-1])
        valid = np.flatnonzero((norms > 0) & np.isfinite(norms))
        scale = norms[valid]
        # Solve on the correlation matrix so that collinearity detection is independent of units.
        corr = self.scatter[np.ix_(valid, valid)] / np.outer(scale, scale)
        solution = np.linalg.lstsq(
            corr, self.scatter[valid, -1] / scale, rcond=COLLINEARITY_TOLERANCE
        )[0]
        slopes = np.zeros_like(norms)
        slopes[valid] = solution / scale
        return np.r_[self.means[-1] - slopes @ self.means[:-1], slopes]

    def rmse(self, coefficients: Sequence[float]) -> float:
        """Return the RMSE of the given linear model on the summarised rows."""
        weights = np.r_[coefficients[1:], -1.0]
        bias = coefficients[0] + weights @ self.means
        return float(
            np.sqrt(max(weights @ self.scatter @ weights, 0.0) / self.n_rows + bias**2)
        )

    def rmse_of_mean(self) -> float:
        """Return the RMSE of a baseline that always predicts the label mean."""
        return float(np.sqrt(self.scatter[-1, -1] / self.n_rows))


def summarise_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate the variable columns into one summary per group. Rows must be sorted by `group`."""

    def summarise_batch(batch: pd.DataFrame) -> Iterator[tuple[int, Moments]]:
        groups, starts = np.unique(batch.pop("group"), return_index=True)
        return zip(
            groups, map(Moments.of, np.split(batch.to_numpy(), starts[1:])), strict=True
        )

    return _merge_by_group(
        partial for batch in batches if len(batch) for partial in summarise_batch(batch)
    )


def merge_summaries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge partial summaries into one per group. Rows must be sorted by `group`."""
    return _merge_by_group(
        partial for batch in batches for partial in read_summaries(batch)
    )


def read_summaries(batch: pd.DataFrame) -> Iterator[tuple[int, Moments]]:
    """Convert each `SUMMARY_SCHEMA` row to a (group, moments) pair."""
    return (
        (group, Moments(*summary)) for group, *summary in batch.itertuples(index=False)
    )


def _merge_by_group(pieces: Iterable[tuple[int, Moments]]) -> Iterator[pd.DataFrame]:
    def iter_summaries() -> Iterator[tuple]:
        for group, partials in groupby(pieces, key=itemgetter(0)):
            merged = reduce(Moments.merged_with, map(itemgetter(1), partials))
            yield group, merged.n_rows, merged.means, merged.scatter.ravel()

    return map(pd.DataFrame, batched(iter_summaries(), SUMMARIES_PER_BATCH))
