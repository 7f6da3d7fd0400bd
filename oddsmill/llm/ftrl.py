"""Logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each feature has its own learning rate, and its weight is exactly zero until its accumulated
gradient exceeds the L1 penalty. The model stays sparse even with millions of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(n))``. `l1` and `l2` are the
    regularization strengths.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.05

    def inverse(self, n: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(n)) / self.alpha

    def stiffening(self, n: np.ndarray, new_n: np.ndarray) -> np.ndarray:
        """Return sigma, the increase in the inverse learning rate from `n` to `new_n`."""
        return (np.sqrt(new_n) - np.sqrt(n)) / self.alpha


class FtrlState(NamedTuple):
    """Adjusted gradient sums `z` and squared gradient sums `n`, in ascending feature order."""

    features: np.ndarray
    z: np.ndarray
    n: np.ndarray

    @classmethod
    def blank(cls) -> FtrlState:
        return cls(
            np.empty(0, np.int32), np.empty(0, np.float32), np.empty(0, np.float32)
        )

    def at(self, features: np.ndarray) -> FtrlState:
        """Look up the state of `features`, with zeros for unseen ones.

        The indices should be close together, as a dense buffer spans their whole range.
        """
        start, end = (features.min(), features.max() + 1) if len(features) else (0, 0)
        span = slice(
            *np.searchsorted(self.features, np.array([start, end], self.features.dtype))
        )
        dense = np.zeros((2, end - start), np.float32)
        dense[:, self.features[span] - start] = self.z[span], self.n[span]
        return FtrlState(features, *dense.take(features - start, axis=1))

    def weights(self, rates: FtrlParams) -> np.ndarray:
        clipped_z = np.minimum(np.maximum(self.z, -rates.l1), rates.l1)
        return (clipped_z - self.z) / (rates.inverse(self.n) + rates.l2)


class FtrlUpdate(NamedTuple):
    """State deltas, however small, for every feature seen in a set of examples."""

    features: np.ndarray
    steps: np.ndarray
    """The change in `z`, excluding the proximal term that preserves the initial weight."""
    growth: np.ndarray
    """The change in `n`."""
    sightings: np.ndarray


class FtrlLearner:
    """Online learner that trains on one example at a time from an initial state."""

    def __init__(self, size: int, rates: FtrlParams, start: FtrlState):
        self._rates, self._start = rates, start
        # Pack each feature's z and n into a complex number so one memory access fetches both.
        self._table = np.zeros(size, np.complex64)
        self._table.real[start.features], self._table.imag[start.features] = (
            start.z,
            start.n,
        )
        self._sightings = np.zeros(size, np.int32)
        self.loss = 0.0

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Train on one example and add its pre-update log loss to `loss`.

        `features` must be distinct.
        """
        entries = self._table.take(features)
        z, n = entries.real.copy(), entries.imag.copy()
        weights = FtrlState(features, z, n).weights(self._rates)
        margin = (weights * values).sum()
        gradients = np.float32(logistic(margin) - label) * values
        entries.imag = new_n = n + gradients * gradients
        entries.real = z + gradients - self._rates.stiffening(n, new_n) * weights
        self._table.put(features, entries)
        self._sightings[features] += 1
        self.loss += float(np.logaddexp(0, -margin if label else margin))

    def progress(self, start: int, end: int) -> FtrlUpdate:
        """Return the accumulated update for the features seen in ``[start, end)``."""
        features = (start + np.flatnonzero(self._sightings[start:end])).astype(np.int32)
        initial = self._start.at(features)
        entries = self._table.take(features)
        proximal = self._rates.stiffening(initial.n, entries.imag) * initial.weights(
            self._rates
        )
        delta_z = entries.real - initial.z + proximal
        delta_n = entries.imag - initial.n
        return FtrlUpdate(features, delta_z, delta_n, self._sightings.take(features))


def merged(start: FtrlState, updates: FtrlUpdate, rates: FtrlParams) -> FtrlState:
    """Merge `updates` from learners initialized at `start` and return those features' new state.

    A learner that saw a feature once computed its gradient at the initial weight, so such updates
    are summed, as for a single learner. Learners that saw it often have each converged to its
    optimal weight, so their weight deltas are averaged. Other cases interpolate between the two by
    the fraction of occurrences that were a learner's first. The L1 penalty does not affect this
    and is applied to the merged state.
    """
    indices = updates.features - updates.features.min()
    learner_counts = np.bincount(indices)
    active = np.flatnonzero(learner_counts)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values)[active]

    initial = start.at(active + updates.features.min())
    learner_counts = learner_counts[active]
    n = initial.n + sum_by_feature(updates.growth)
    deltas = updates.steps / rates.inverse(
        start.at(updates.features).n + updates.growth
    )
    first_seen_ratio = learner_counts / sum_by_feature(updates.sightings)
    summed = sum_by_feature(updates.steps)
    averaged = rates.inverse(n) * sum_by_feature(deltas) / learner_counts
    delta_z = first_seen_ratio * summed + (1 - first_seen_ratio) * averaged
    z = initial.z + delta_z - rates.stiffening(initial.n, n) * initial.weights(rates)
    return FtrlState(
        initial.features.astype(np.int32), z.astype(np.float32), n.astype(np.float32)
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
