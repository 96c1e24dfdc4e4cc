"""Vectorised Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend only on the number of tables per dish, so these counts are sampled instead of the full seating
arrangement (Teh, 2006). With discount d and strength s, a restaurant with T tables has weight
(s + d)(s + 2d)...(s + (T - 1)d), which can be written as a Gamma integral. Dishes are conditionally independent given
that integral's auxiliary variable a (``appetite`` in the API). For a dish with c customers and parent probability p,
the probability of t tables is proportional to S(c, t) (a p)^t, where S are the generalised Stirling numbers.

Random numbers are derived by hashing each dish's key, so samples are deterministic across tasks and retries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hoopledger.llm.arrays import cache_sized, scramble

# Maximum customer count for which Stirling numbers are tabulated. Larger dishes are sampled in constant time from
# the asymptotic mean and variance, which supports bigrams that occur billions of times.
TABULATED_CUSTOMERS = 64
_NEWTON_STEPS = 4


@dataclass(frozen=True)
class Restaurant:
    """Pitman-Yor parameters shared by one level of the hierarchy: ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float

    def own_share(self, customers, tables, total_customers):
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(self, total_tables, total_customers):
        """Return the backoff weight: the probability of opening a new table and sampling its dish from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_appetites(self, total_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return self.discount * gamma(self.strength / self.discount + total_tables, keys)

    def draw_tables(
        self, customers: np.ndarray, odds: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Resample each dish's table count. ``odds`` is the auxiliary variable times the dish's parent probability."""
        tables = np.minimum(customers, 1)
        log_odds = np.log(np.maximum(odds, 1e-300))
        buckets = np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.uint8)
        bucket_sizes = np.bincount(buckets, minlength=TABULATED_CUSTOMERS + 2)
        *small_buckets, large_dishes = np.split(
            np.argsort(buckets, kind="stable"), np.cumsum(bucket_sizes)[:-1]
        )

        stirling = np.ones(1)
        for count, dishes in enumerate(small_buckets[2:], start=2):
            existing_table_weights = stirling * (
                count - 1 - self.discount * np.arange(1, count)
            )
            stirling = np.append(existing_table_weights, 0) + np.append(0, stirling)
            tables[dishes] += _sample_power_series(
                stirling, log_odds[dishes], keys[dishes]
            )

        tables[large_dishes] += cache_sized(self._draw_further_tables)(
            customers[large_dishes], log_odds[large_dishes], keys[large_dishes]
        )
        return tables

    def _draw_further_tables(
        self, customers: np.ndarray, log_odds: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        mean, variance = self._saddle_point(customers, log_odds)
        samples = variance / mean * gamma(mean * mean / variance, keys) + uniform(keys)
        return np.minimum(samples, customers - 1).astype(np.int64)

    def _saddle_point(
        self, customers: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the mean and variance of a large dish's table count, excluding its first table.

        Solves ``odds * z * (1 - z)^(d - 1) = customers - 1`` for the saddle point z, by Newton's method in logit space.
        """
        discount = self.discount
        other_customers = customers - 1.0
        target = np.clip(np.log(other_customers) - log_odds, -30, 600 * (1 - discount))
        logit = np.maximum(target, target / (1 - discount))
        for _ in range(_NEWTON_STEPS):
            ratio = np.exp(logit)
            logit -= (logit - discount * np.log1p(ratio) - target) / (
                1 - discount * ratio / (1 + ratio)
            )
        ratio = np.exp(logit)
        mean = -np.exp(log_odds) / discount * np.expm1(-discount * np.log1p(ratio))
        return np.maximum(mean, 1e-9), np.maximum(
            mean - other_customers / (1 + (1 - discount) * ratio), 1e-9
        )


def uniform(keys: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform sample in the open interval (0, 1) for each key."""
    return ((scramble(keys) >> 12).view(np.int64) + 0.5) * 2.0**-52


@cache_sized
def gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a Gamma sample for each key, independent of its :func:`uniform` sample (Marsaglia and Tsang, 2000)."""
    keys = scramble(~keys)
    # The method requires shape >= 1, so sample with shape + 1 and scale the result down.
    samples = np.exp(np.log(uniform(keys)) / shapes)
    pending = np.arange(len(keys))
    centre = shapes + 2 / 3
    while len(pending):
        angle = (2 * np.pi * uniform(keys + 1)).astype(np.float32)
        normal = np.sqrt(-2 * np.log(uniform(keys + 2))) * np.cos(angle)
        root = np.maximum(1 + normal / np.sqrt(9 * centre), 1e-100)
        cube = root * root * root
        accepted = np.log(uniform(keys + 3)) < normal * normal / 2 + centre * (
            1 - cube + np.log(cube)
        )
        samples[pending] *= np.where(accepted, centre * cube, 1)
        rejected = np.flatnonzero(~accepted)
        pending = pending[rejected]
        centre = centre[rejected]
        keys = keys[rejected] + 3
    return samples


def _sample_power_series(
    coefficients: np.ndarray, log_x: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """For each x, sample an index i with probability proportional to ``coefficients[i] * x^i``."""
    # Clip to keep the scaled powers from overflowing. Beyond these bounds, the first or last index is almost certain.
    log_x = np.clip(log_x, -15, 20)
    x = np.exp(log_x)
    power = np.exp(-len(coefficients) / 2 * log_x)
    cumulative_weights = np.zeros((len(coefficients) + 1, len(x)))
    for index, coefficient in enumerate(coefficients / coefficients[0] ** 0.5):
        np.add(
            cumulative_weights[index],
            coefficient * power,
            out=cumulative_weights[index + 1],
        )
        power *= x
    return (cumulative_weights[1:] < uniform(keys) * cumulative_weights[-1]).sum(
        axis=0, dtype=np.uint8
    )
