"""Single-island evolution for a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A packing is stored as an array of bin IDs, one per item, with the bins
numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
INJECTED_BINS = 12
MUTATED_BINS = 3


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng

    def loads(self, bins: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which rewards uneven loads."""
        fill_ratios = self.loads(bins) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins in any packing."""
        num_large_items = np.count_nonzero(2 * self.lengths > self.capacity)
        return max(num_large_items, -(-int(self.lengths.sum()) // self.capacity))

    def best_fit(self, bins: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, with ``jitter`` perturbing the order."""
        items = np.flatnonzero(bins == UNPLACED)
        priority = self.lengths[items] * self.random.uniform(
            1 - jitter, 1 + jitter, len(items)
        )
        items = items[np.argsort(-priority, kind="stable")]

        loads = self.loads(bins)
        open_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Encode each open bin as one integer: free space in the high bits, bin ID in the low bits.
        open_bins = np.sort((self.capacity - loads[open_ids]) << 32 | open_ids).tolist()
        assigned_bins, num_bins = [], len(loads)
        for required in (self.lengths[items] << 32).tolist():
            index = bisect_left(open_bins, required)
            if index < len(open_bins):
                best_bin = open_bins.pop(index)
            else:
                best_bin = self.capacity << 32 | num_bins
                num_bins = num_bins + 1
            assigned_bins.append(best_bin & 0xFFFFFFFF)
            if (best_bin - required) >> 32:
                insort(open_bins, best_bin - required)

        bins = bins.copy()
        bins[items] = assigned_bins
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and remove the receiver bins that share items with them.

        A donor bin is more likely to be selected if the receiver packs its items poorly.
        """
        donor_loads = self.loads(donor)
        loads = self.loads(receiver)
        gain = (
            np.bincount(donor, np.maximum(donor_loads[donor] - loads[receiver], 0)) + 1
        )
        priority = (
            gain
            * (donor_loads >= np.median(donor_loads))
            * self.random.random(len(gain))
        )
        selected = np.argsort(-priority)[: self.random.integers(1, INJECTED_BINS + 1)]
        injected = np.isin(donor, selected[priority[selected] > 0], kind="table")
        child = np.where(
            np.isin(receiver, receiver[injected], kind="table"), UNPLACED, receiver
        )
        child[injected] = donor[injected] + len(loads)
        return child

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, favouring bins with the most free space."""
        loads = self.loads(bins)
        priority = (
            (self.capacity - loads) * (loads > 0) * self.random.random(len(loads))
        )
        removed_bins = np.argsort(-priority)[:MUTATED_BINS]
        return np.where(np.isin(bins, removed_bins), UNPLACED, bins)

    def found(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with increasing jitter."""
        unassigned = np.full(len(self.lengths), UNPLACED)
        return [
            self.best_fit(unassigned, jitter)
            for jitter in np.linspace(0, 0.5, population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_children: int
    ):
        """Evolve the packings and return the best ``population_size`` as ``(cost, bins)`` pairs."""
        population = sorted({self.cost(bins): bins for bins in packings}.items())[
            :population_size
        ]
        lower_bound = self.fewest_bins()
        for _ in range(num_children):
            if population[0][0] < lower_bound:
                break
            idx_a, idx_b, donor_idx = self.random.integers(len(population), size=3)
            recombined = self.crossover(
                population[min(idx_a, idx_b)][1], population[donor_idx][1]
            )
            child = self.best_fit(self.mutate(recombined), self.random.uniform(0, 0.3))
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in population):
                population = sorted([*population, (cost, child)])[:population_size]
        return population
