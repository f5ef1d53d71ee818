"""Sequence packing plans computed from a length histogram by column generation.

A *pattern* gives the number of items of each length in one sequence. The linear program of Gilmore
and Gomory (1961) chooses how often to use each pattern to pack all items into the fewest sequences.
Its dual assigns each length a price, and a knapsack over these prices finds improving patterns.
The cost depends only on the sequence length, not on the number of items.
"""

import numpy as np

_TOLERANCE = 1e-7
# Pricing stops once the plan is provably within this relative gap of the linear program's optimum.
_OPTIMALITY_GAP = 1e-3
# Every basis is a feasible plan, so hitting these limits at worst adds padding.
_MAX_PRICINGS = 100
_PIVOTS_PER_PRICING = 100


def choose_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Select up to ``max_classes`` of the ascending lengths so the rest round up with little padding."""
    counts = counts.astype(float)
    while len(lengths) > max_classes:
        merge_idx = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_idx + 1] += counts[merge_idx]
        lengths = np.delete(lengths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return lengths


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer usage counts that exactly meet the ``demand`` for each size.

    The solution of the linear program is rounded down, and the few remaining items are packed
    greedily.
    """
    if not len(sizes):
        return []
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_uses: float) -> None:
        uses = int(
            min(max_uses, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if uses > 0:
            plan.append((pattern, uses))
            remaining[:] -= uses * pattern

    for pattern, uses in zip(*solve_relaxation(sizes, demand, capacity)):
        add_pattern(pattern, uses + 0.01)
    while remaining.any():
        add_pattern(_find_fullest_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning its patterns (one per row) and fractional usage counts."""
    # Randomly perturb the demand so the simplex method does not stall on degenerate pivots.
    basis = _SimplexBasis(
        demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    )
    # Greedy warm start: use each pattern until the demand for one of its sizes is met.
    has_demand = np.ones(len(sizes), bool)
    for _ in sizes:
        remaining = np.maximum(np.ceil(basis.uses), 1).astype(np.int64) * has_demand
        has_demand[basis.admit(_find_fullest_pattern(sizes, remaining, capacity))] = (
            False
        )

    pattern_pool = basis.patterns.astype(float)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICINGS):
        new_patterns = _solve_pricing_knapsack(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound, basis.uses.sum() / basis.values(new_patterns).max()
        )
        if basis.uses.sum() <= max(
            np.ceil(lower_bound), lower_bound * (1 + _OPTIMALITY_GAP)
        ):
            break
        pattern_pool = np.vstack([new_patterns, pattern_pool[: 2 * len(sizes)]])
        for _ in range(_PIVOTS_PER_PRICING):
            values = basis.values(pattern_pool)
            if values.max() <= 1 + _TOLERANCE:
                break
            basis.admit(pattern_pool[values.argmax()])
    return basis.patterns, basis.uses


class _SimplexBasis:
    """State of the revised simplex method, initialised with one item per sequence.

    Matrix products avoid BLAS, whose threading overhead dominates for such small matrices on a busy
    machine.
    """

    def __init__(self, demand: np.ndarray):
        self.patterns = np.identity(len(demand), np.int64)
        self.uses = demand
        self.prices = np.ones(len(demand))
        self._inverse = np.identity(len(demand))

    def values(self, patterns: np.ndarray) -> np.ndarray:
        """Return the total dual price of each pattern. A pattern priced above 1 improves the plan."""
        return np.einsum("ij,j->i", patterns, self.prices)

    def admit(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the row index of the pattern it replaces."""
        nonzero_idx = np.flatnonzero(pattern)
        direction = np.einsum(
            "ij,j->i", self._inverse[:, nonzero_idx], pattern[nonzero_idx]
        )
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(self.uses[candidate_rows] / direction[candidate_rows])
        ]

        step_size = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        self.uses -= step_size * direction
        self.prices -= (direction.sum() - 1) * pivot_row
        self._inverse -= np.outer(direction, pivot_row)
        self.patterns[leaving], self.uses[leaving], self._inverse[leaving] = (
            pattern,
            step_size,
            pivot_row,
        )
        return leaving


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space in range(sizes[0], capacity + 1):
        num_fitting = sizes.searchsorted(free_space, "right")
        values = best_value[free_space - sizes[:num_fitting]] + prices[:num_fitting]
        item = values.argmax()
        if values[item] > 0:
            best_value[free_space], last_item[free_space] = values[item], item

    patterns = np.identity(len(sizes), np.int64)
    for pattern, free_space in zip(patterns, capacity - sizes):
        while last_item[free_space] >= 0:
            pattern[last_item[free_space]] += 1
            free_space -= sizes[last_item[free_space]]
    return patterns


def _find_fullest_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the pattern of remaining items that includes the longest one and minimises padding."""
    longest, *other_items = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining, capacity // sizes)
    )[::-1]
    free_space = int(capacity - sizes[longest])
    # Subset-sum bitsets: bit n of entry i is set if a subset of the i longest other items sums to n.
    subset_sums = [1]
    for item in other_items:
        if subset_sums[-1] >> free_space:
            break
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << int(sizes[item])) % (2 << free_space)
        )

    selected = [longest]
    total = subset_sums.pop().bit_length() - 1
    for item, sums_without_item in reversed(list(zip(other_items, subset_sums))):
        if not sums_without_item >> total & 1:
            selected.append(item)
            total -= int(sizes[item])
    return np.bincount(selected, minlength=len(sizes))
