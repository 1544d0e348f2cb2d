"""Column generation solver for the cutting-stock problem on a histogram of item sizes.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem", 1961. A
*pattern* gives the number of items of each size in one bin. Runtime depends on the number of
distinct sizes and on the capacity, not on the number of items.
"""

import numpy as np

# The LP has converged once its optimality gap is within the relative or absolute (in bins) limit.
_GAP, _GAP_BINS = 1e-4, 0.25
_TOLERANCE = 1e-9

CuttingPlan = list[tuple[np.ndarray, int]]


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> CuttingPlan:
    """Return (pattern, count) pairs that exactly satisfy ``demands`` for each size.

    Usages from the LP relaxation are rounded down, then up where the fractional part is at least
    0.5 and enough demand remains. This leaves less than one bin's worth of items per size, which
    are packed greedily, largest first.
    """
    if not len(sizes):
        return []
    patterns, usages = solve_relaxation(sizes, demands, capacity)
    floored_usages = np.floor(usages + 1e-3).astype(np.int64)
    fraction_order = np.argsort(floored_usages - usages, kind="stable")
    round_up_indices = fraction_order[(usages - floored_usages)[fraction_order] >= 0.5]

    plan, remaining = [], demands.copy()
    for index, target_count in [
        *enumerate(floored_usages),
        *((index, 1) for index in round_up_indices),
    ]:
        pattern = patterns[index]
        if (
            count := min(
                target_count, (remaining[pattern > 0] // pattern[pattern > 0]).min()
            )
        ) > 0:
            plan.append((pattern, int(count)))
            remaining -= count * pattern
    while remaining.any():
        plan.append((_build_greedy_pattern(sizes, remaining, capacity), 1))
        remaining -= plan[-1][0]
    return plan


def find_wasteful_sizes(
    sizes: np.ndarray, plan: CuttingPlan, capacity: int, max_waste: float
) -> set[int]:
    """Return the sizes responsible if the plan's waste ratio, less one bin, exceeds ``max_waste``.

    Each bin's waste is attributed to its largest item. Size 1 fits any gap and is never reported.
    """
    bin_counts, filled_bins = np.zeros((2, len(sizes)))
    for pattern, count in plan:
        largest_index = np.flatnonzero(pattern)[-1]
        bin_counts[largest_index] += count
        filled_bins[largest_index] += count * (pattern @ sizes) / capacity
    if filled_bins.sum() >= (1 - max_waste) * (bin_counts.sum() - 1):
        return set()
    return set(sizes[filled_bins < (1 - max_waste) * bin_counts].tolist()) - {1}


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize bins in the LP relaxation and return patterns (one per row) and fractional usages.

    The revised simplex method keeps one basis pattern per size. Its dual prices define a knapsack
    pricing problem, and patterns with negative reduced cost (value above one bin) are pivoted in.
    """
    # Perturb the demands to break ties in the ratio test and prevent cycling.
    demands = demands + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    basis = _build_initial_basis(sizes, demands, capacity)
    inverse = np.linalg.inv(basis.T)
    usages = np.maximum(inverse @ demands, 0)
    dual_prices = inverse.sum(axis=0)
    lower_bound = demands @ sizes / capacity
    while True:
        columns = _solve_pricing_problem(sizes, dual_prices, capacity)
        column_values = columns @ dual_prices
        lower_bound = max(lower_bound, usages.sum() / column_values.max())
        if usages.sum() - lower_bound <= max(_GAP * lower_bound, _GAP_BINS):
            return basis, usages

        entering_threshold = 1 + (column_values.max() - 1) / 4
        while column_values[entering := np.argmax(column_values)] > entering_threshold:
            size_indices = np.flatnonzero(columns[entering])
            direction = inverse[:, size_indices] @ columns[entering, size_indices]
            candidate_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidate_rows[
                np.argmin(usages[candidate_rows] / direction[candidate_rows])
            ]

            pivot_row = inverse[leaving] / direction[leaving]
            usage = usages[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**1.5)
            inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
            usages = np.maximum(usages - direction * usage, 0)
            basis[leaving], inverse[leaving], usages[leaving] = (
                columns[entering],
                pivot_row,
                usage,
            )
            dual_prices = dual_prices - (column_values[entering] - 1) * pivot_row
            column_values = columns @ dual_prices


def _build_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis, using each greedy pattern until one of its sizes is exhausted."""
    basis, remaining = [], demands.copy()
    has_demand = np.ones(len(sizes), bool)
    while has_demand.any():
        basis.append(
            _build_greedy_pattern(
                sizes, remaining.astype(np.int64).clip(min=1) * has_demand, capacity
            )
        )
        size_indices = np.flatnonzero(basis[-1])
        usage_limits = remaining[size_indices] / basis[-1][size_indices]
        remaining -= usage_limits.min() * basis[-1]
        has_demand[size_indices[usage_limits.argmin()]] = False
    return np.array(basis)


def _build_greedy_pattern(
    sizes: np.ndarray, demands: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (pattern < demands))
    ):
        item = candidates[-1]
        pattern[item] = min(free_capacity // sizes[item], demands[item])
        free_capacity -= pattern[item] * sizes[item]
    return pattern


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size. ``sizes`` must be sorted ascending.

    One unbounded knapsack pass solves every capacity, including what remains after each size.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    num_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for limit in range(sizes[0], capacity + 1):
        candidate_values = (
            best_value[limit - sizes[: num_feasible[limit]]]
            + dual_prices[: num_feasible[limit]]
        )
        if candidate_values[item := candidate_values.argmax()] > 0:
            best_value[limit], last_item[limit] = candidate_values[item], item

    patterns = np.eye(len(sizes))
    free_capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_capacities] >= 0)):
        items = last_item[free_capacities[active_rows]]
        patterns[active_rows, items] += 1
        free_capacities[active_rows] -= sizes[items]
    return patterns
