"""Gibbs sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through these counts. With discount d and
concentration a, a restaurant with T tables in total has a weight proportional to

    d^T Gamma(a / d + T)  *  the product over its dishes of  S(c, t) p^t,

where a dish has c customers at t tables and probability p under the parent distribution, and S are
generalized Stirling numbers (Teh, 2006). Writing the Gamma function as an integral introduces one
auxiliary variable per restaurant, sampled by ``draw_appetite``. Dishes are conditionally
independent given that variable, so a large restaurant can be resampled by many tasks in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from casemart.llm.arrays import run_bounds

# Maximum customer count for which Stirling numbers are precomputed.
_STIRLING_TABLE_SIZE = 512
_BISECTIONS = 50


@dataclass(frozen=True)
class PitmanYor:
    """The prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    concentration: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.concentration <= 0:
            raise ValueError(
                "discount must lie between 0 and 1, and concentration be positive"
            )

    def own_weight(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return a dish's discounted count: the weight of joining one of its existing tables."""
        return customers - self.discount * tables

    def parent_weight(self, total_tables: np.ndarray) -> np.ndarray:
        """Return the backoff weight of opening a new table with a dish drawn from the parent."""
        return self.concentration + self.discount * total_tables

    def draw_appetite(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        return rng.gamma(
            self.concentration / self.discount + total_tables, self.discount
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t with probability proportional to S(c, t) rate^t.

        A dish's rate is its restaurant's auxiliary variable times its probability under the parent.
        """
        tables = np.empty(len(customers), np.int64)
        is_large = customers > _STIRLING_TABLE_SIZE
        tables[is_large] = self._draw_for_crowds(
            customers[is_large], rates[is_large], rng
        )
        order = np.flatnonzero(~is_large)
        order = order[np.argsort(customers[order].astype(np.uint16), kind="stable")]
        sorted_counts = customers[order]
        log_rates = np.log(rates[order])
        uniforms = rng.random(len(order))
        draws = np.ones(len(order), np.int64)
        for start, end in pairwise(run_bounds(sorted_counts).tolist()):
            if sorted_counts[start] > 1:
                group = slice(start, end)
                draws[group] = self._quantiles(
                    sorted_counts[start], log_rates[group], uniforms[group]
                )
        tables[order] = draws
        return tables

    def _quantiles(
        self, customers: int, log_rates: np.ndarray, uniforms: np.ndarray
    ) -> np.ndarray:
        """Invert the table count CDF at ``uniforms``, for dishes with the same customer count."""
        # NumPy is only fast along the contiguous axis, so make the longer axis contiguous.
        layout = "C" if len(uniforms) > customers else "F"
        log_weights = np.multiply(
            np.arange(1.0, customers + 1)[:, None], log_rates, order=layout
        )
        log_weights += _log_stirling(self.discount)[customers, 1 : customers + 1, None]
        log_weights -= log_weights.max(axis=0)
        weights = np.exp(log_weights, out=log_weights)
        if layout == "C":
            for previous_row, row in pairwise(weights):
                row += previous_row
        else:
            weights.cumsum(axis=0, out=weights)
        return 1 + (weights < uniforms * weights[-1]).sum(axis=0)

    def _draw_for_crowds(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for large customer counts from a normal approximation.

        The approximation is taken at the saddle point of the generating function of S.
        """
        discount = self.discount
        low = np.full(len(customers), -300.0)
        high = np.zeros(len(customers))
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            exceeds_count = (
                -rates * np.expm1(mid) * np.exp((discount - 1) * mid) > customers
            )
            low = np.where(exceeds_count, mid, low)
            high = np.where(exceeds_count, high, mid)
        # The unconstrained table count is Poisson; conditioning on the customer count reduces its
        # variance and shifts its mean.
        poisson_mean = -rates * np.expm1(discount * low) / discount
        odds = np.expm1(-low)
        dispersion = 1 + (1 - discount) * odds
        mean = poisson_mean + (dispersion - 1) * (1 + odds) / (2 * dispersion**2)
        draws = rng.normal(
            mean, np.sqrt(np.maximum(poisson_mean - customers / dispersion, 0))
        )
        return np.clip(np.rint(draws), 1, customers)


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    log_s = np.full((_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, _STIRLING_TABLE_SIZE):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            existing_table_term, log_s[customers, tables - 1]
        )
        log_s[customers + 1, customers + 1] = 0
    return log_s
