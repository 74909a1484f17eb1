"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island of an island model.

A packing maps each item to a bin index. Genes are whole bins: crossover injects well-filled bins from one parent,
removes the other parent's bins that contain the same items, and reinserts the displaced items using best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1

# Maximum number of bins injected per crossover, and number of underfilled bins emptied by each child's mutation.
INJECTED_BINS = 24
MUTATED_BINS = 3


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then a larger sum of squared fills (full bins over half-full ones)."""
        fills = self.fills(packing)
        return len(fills), -float(fills @ fills)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count meets the lower bound from total length or from items over half the capacity."""
        length_bound = -(-int(self.lengths.sum()) // self.capacity)
        return packing.max() < max(
            length_bound, np.count_nonzero(self.lengths > self.capacity / 2)
        )

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item in the fullest bin that fits it, in decreasing length order perturbed by ``noise``."""
        assigned = np.flatnonzero(packing != UNASSIGNED)
        items = np.flatnonzero(packing == UNASSIGNED)
        fills = np.bincount(packing[assigned], self.lengths[assigned]).astype(np.int64)
        packing[assigned] = (np.cumsum(fills > 0) - 1)[packing[assigned]]
        residuals = self.capacity - fills[fills > 0]
        usable = np.flatnonzero(
            residuals >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(residuals[usable].tolist(), usable.tolist()))
        n_bins = len(residuals)
        items = items[
            np.argsort(
                -self.lengths[items] * self.random.lognormal(0, noise, len(items)),
                kind="stable",
            )
        ]
        assignments = []
        for length in self.lengths[items].tolist():
            best_index = bisect_left(open_bins, (length,))
            if best_index < len(open_bins):
                residual, bin_id = open_bins.pop(best_index)
            else:
                residual = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return packing

    def _pick_bins(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of ``count`` bins, sampled without replacement in proportion to ``weights``."""
        mask = np.zeros(len(weights), bool)
        mask[
            np.argsort(self.random.exponential(size=len(weights)) / weights)[:count]
        ] = True
        return mask

    def child(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        donor_residuals, receiver_residuals = (
            self.capacity - self.fills(parent) + 0.5 for parent in (donor, receiver)
        )
        count = (
            self.random.integers(min(INJECTED_BINS, len(donor_residuals) // 2 + 1)) + 1
        )
        injected = self._pick_bins(donor_residuals**-2, count)[donor]
        removed_bins = self._pick_bins(receiver_residuals**2, MUTATED_BINS)
        removed_bins[receiver[injected]] = True
        packing = np.where(
            injected,
            donor + len(receiver_residuals),
            np.where(removed_bins[receiver], UNASSIGNED, receiver),
        )
        return self.best_fit(packing, self.random.choice([0, 0.3]))

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it sorted best first.

        The budget is ``n_children`` offspring plus another ``n_children`` for each bin saved, so the search continues
        while it improves. It stops early at an optimal packing. An empty population is seeded with best-fit
        decreasing, so the best packing is never worse than that baseline.
        """
        population = sorted(population, key=self.cost) or [
            self.best_fit(np.full(len(self.lengths), UNASSIGNED), 0)
        ]
        initial_max_bin = population[0].max(initial=0)
        n_generated = 0
        while n_generated < n_children * (
            1 + initial_max_bin - population[0].max(initial=0)
        ):
            n_generated += 1
            if self.is_optimal(population[0]):
                return population[:1]
            if len(population) < population_size:
                packing = self.best_fit(
                    np.full(len(self.lengths), UNASSIGNED), self.random.uniform(0, 0.5)
                )
            else:
                receiver, donor = sorted(self.random.integers(len(population), size=2))
                packing = self.child(population[receiver], population[donor])
            rank = bisect_left(population, self.cost(packing), key=self.cost)
            if rank == len(population) or self.cost(population[rank]) != self.cost(
                packing
            ):
                population = [*population[:rank], packing, *population[rank:]][
                    :population_size
                ]
        return population
