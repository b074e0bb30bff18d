"""Bin-packing planner that decides how many sequences use each combination of piece lengths.

The input is the length histogram, so its size is bounded by the sequence capacity rather than the
corpus size. A configuration is a combination of lengths that fits into one sequence. The linear
program "cover the histogram with the fewest configurations" is solved by multiplicative weights,
and its fractional solution is rounded to whole sequences. See Gilmore and Gomory, "A linear
programming approach to the cutting-stock problem", and Young, "Sequential and parallel algorithms
for mixed packing and covering".
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of constraints in the linear program. Adjacent lengths share a constraint.
LENGTH_CLASSES = 64

# Each class's demand is covered in _INSTALMENTS steps; its weight decays by _DISCOUNT per step.
_INSTALMENTS = 24
_DISCOUNT = 0.02

# The piece lengths in one sequence, in offset order.
Pattern = tuple[int, ...]

# A group of identically filled sequences: (free space, pattern, sequence count).
_Run = tuple[int, Pattern, int]


class LengthClass(NamedTuple):
    """A range of adjacent lengths, represented in the linear program by their mean size."""

    size: int
    shortest: int
    longest: int


# The length classes of the pieces in one sequence, longest first.
Configuration = tuple[LengthClass, ...]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of sequences per pattern, covering the histogram exactly."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"the length of a piece must be between 1 and {capacity}")
    short_counts = {
        length: count for length, count in histogram.items() if length < capacity
    }
    unassigned = np.array(
        [short_counts.get(length, 0) for length in range(capacity + 1)]
    )
    runs = []
    for configuration, amount in sorted(
        solve_fractional_cover(short_counts, capacity).items(), reverse=True
    ):
        runs += _fill_slots(configuration, int(amount + 1e-9), unassigned)
    plan = Counter({(capacity,): histogram.get(capacity, 0)})
    for _, pattern, count in _pack_best_fit(runs, unassigned):
        plan[tuple(sorted(pattern, reverse=True))] += count
    return dict(sorted((+plan).items(), reverse=True))


def solve_fractional_cover(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional counts of configurations that together cover the histogram.

    Each length class has a weight, initially proportional to its length. Each iteration adds the
    highest-weight configuration until one of its classes has had one step of its demand covered,
    then decays the weights of its classes multiplicatively. Classes that are hard to pack thus gain
    relative weight until they are selected.
    """
    if not histogram:
        return {}
    length_counts = np.array(sorted(histogram.items()))
    groups = [
        rows.T.tolist()
        for rows in np.array_split(
            length_counts, min(LENGTH_CLASSES, len(length_counts))
        )
    ]
    classes = [
        LengthClass(round(np.average(lengths, weights=counts)), lengths[0], lengths[-1])
        for lengths, counts in groups
    ]
    sizes = np.array([length_class.size for length_class in classes])
    unmet_demand = np.array([sum(counts) for _, counts in groups], float)
    step_sizes = unmet_demand / _INSTALMENTS
    weights = sizes / capacity
    cover = Counter()
    while weights.any():
        copies = solve_knapsack(sizes, weights, capacity)
        selected = np.flatnonzero(copies)
        amount = (
            np.minimum(step_sizes, unmet_demand)[selected] / copies[selected]
        ).min()
        cover[
            tuple(classes[i] for i in np.repeat(selected, copies[selected])[::-1])
        ] += amount
        unmet_demand -= amount * copies
        weights *= (1 - _DISCOUNT) ** (amount * copies / step_sizes) * (
            unmet_demand > 1e-9 * step_sizes
        )
    return dict(cover)


def solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve unbounded knapsack by dynamic programming and return the optimal count of each item."""
    max_value = np.zeros(capacity + 1)
    for size, value in zip(sizes.tolist(), values.tolist(), strict=True):
        while value and size <= capacity:
            np.maximum(
                max_value[size:], max_value[:-size] + value, out=max_value[size:]
            )
            size, value = 2 * size, 2 * value
    copies = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(feasible := np.flatnonzero((sizes <= free_space) & (values > 0))):
        best_item = feasible[
            (max_value[free_space - sizes[feasible]] + values[feasible]).argmax()
        ]
        copies[best_item] += 1
        free_space -= sizes[best_item]
    return copies


def _fill_slots(
    configuration: Configuration, num_sequences: int, unassigned: np.ndarray
) -> list[_Run]:
    """Assign actual piece lengths to a configuration's slots in `num_sequences` sequences.

    `unassigned` holds the piece counts indexed by length and is decremented in place.
    """
    runs = [(len(unassigned) - 1, (), num_sequences)]
    for position, slot in enumerate(configuration, 1):
        pending_runs, runs = runs, []
        for free_space, pattern, remaining in pending_runs:
            while remaining and (
                length := _pick_slot_length(
                    unassigned, free_space, slot, len(configuration) - position
                )
            ):
                num_assigned = min(remaining, int(unassigned[length]))
                unassigned[length] -= num_assigned
                runs.append((free_space - length, (*pattern, length), num_assigned))
                remaining -= num_assigned
            if remaining:
                runs.append((free_space, pattern, remaining))
    return [run for run in runs if run[1]]


def _pick_slot_length(
    unassigned: np.ndarray, free_space: int, slot: LengthClass, remaining_slots: int
) -> int:
    """Return a piece length for a slot, or 0 if none fits.

    The last two slots compensate for earlier slots deviating from their class sizes.
    """
    feasible = np.flatnonzero(unassigned[: free_space + 1] > 0)
    if not remaining_slots:
        return int(feasible.max(initial=0))
    class_lengths = feasible[(feasible >= slot.shortest) & (feasible <= slot.longest)]
    candidates = class_lengths if len(class_lengths) else feasible
    cost = np.abs(candidates - slot.size)
    if remaining_slots == 1:
        last_slot_lengths = np.append(0, feasible)[
            np.searchsorted(feasible, free_space - candidates, "right")
        ]
        cost += (free_space - candidates - last_slot_lengths) * len(unassigned)
    return int(candidates[cost.argmin()]) if len(candidates) else 0


def _pack_best_fit(runs: list[_Run], unassigned: np.ndarray) -> list[_Run]:
    """Pack pieces left after rounding down by best-fit decreasing, adding sequences as needed."""
    runs = sorted([*runs, (len(unassigned) - 1, (), int(unassigned.sum()))])
    for length, remaining in reversed(list(enumerate(unassigned.tolist()))):
        while remaining:
            free_space, pattern, count = runs.pop(bisect_left(runs, (length,)))
            copies = min(free_space // length, remaining)
            num_used = min(count, remaining // copies)
            remaining -= num_used * copies
            insort(
                runs,
                (free_space - copies * length, pattern + (length,) * copies, num_used),
            )
            if num_used < count:
                insort(runs, (free_space, pattern, count - num_used))
    return [run for run in runs if run[1]]
