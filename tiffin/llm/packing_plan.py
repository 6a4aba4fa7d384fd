"""Bin packing from a histogram of chunk lengths, using linear grouping.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time"
(1981), with configurations found by Gilmore and Gomory's column generation. Sequences with the same
layout are stored as one batch with a count, so plan size depends on the capacity and the number of
groups rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_GROUP = 50


class SequenceBatch(NamedTuple):
    """``count`` sequences, each with ``room`` free tokens and the same ``runs`` of (length, consecutive chunk count)."""

    room: int
    runs: tuple[tuple[int, int], ...]
    count: int


def plan_packing(
    histogram: np.ndarray, n_groups: int, large_thresholds: Sequence[float]
) -> list[SequenceBatch]:
    """Plan how to pack ``histogram[n]`` chunks of each length n into sequences of capacity ``len(histogram) - 1``.

    A chunk is large if it exceeds a threshold fraction of the capacity. A low threshold leaves few chunks
    to the final greedy pass, while a high one gives that pass more chunks to fill gaps with, so every
    threshold is tried and the plan with the fewest sequences is returned.
    """
    capacity = len(histogram) - 1
    plans = (
        _pack_by_linear_grouping(histogram, int(threshold * capacity), n_groups)
        for threshold in large_thresholds
    )
    return min(plans, key=lambda plan: sum(batch.count for batch in plan))


def _pack_by_linear_grouping(
    histogram: np.ndarray, max_small_length: int, n_groups: int
) -> list[SequenceBatch]:
    capacity = len(histogram) - 1
    # Exclude full-length chunks: they cannot share a sequence and would only use up groups.
    large_counts = [
        (length, int(histogram[length]))
        for length in range(capacity - 1, max_small_length, -1)
    ]
    groups = split_into_equal_groups(large_counts, n_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array([sum(count for _, count in group) for group in groups], np.int64)

    batches = []
    for configuration, count in solve_configuration_lp(sizes, demands, capacity):
        batches += _assign_actual_lengths(configuration, count, groups, capacity)
    remaining = histogram.copy()
    for batch in batches:
        for length, chunks_per_sequence in batch.runs:
            remaining[length] -= chunks_per_sequence * batch.count
    return pack_best_fit(
        batches,
        ((length, int(remaining[length])) for length in range(capacity, 0, -1)),
        capacity,
    )


def split_into_equal_groups(
    length_counts: Sequence[tuple[int, int]], n_groups: int
) -> list[list[list[int]]]:
    """Split (length, count) pairs, given longest first, into groups with equal chunk counts; the last may be smaller."""
    group_size = -(-sum(count for _, count in length_counts) // n_groups)
    groups, free_slots = [], 0
    for length, count in length_counts:
        while count:
            if not free_slots:
                groups.append([])
                free_slots = group_size
            n_assigned = min(count, free_slots)
            groups[-1].append([length, n_assigned])
            count, free_slots = count - n_assigned, free_slots - n_assigned
    return groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, sequence count) pairs, where a configuration is the number of chunks of each size.

    Solves the linear program with the simplex method and rounds down, which leaves less than one
    sequence per size unplanned. Every basis is a feasible plan, so stopping early loses no chunks.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    # Equal demands would make most pivots degenerate, so perturb them to prevent stalling.
    perturbed_demands = (
        demands / demands.max() * (1 + 1e-7 * np.sqrt(np.arange(1, len(sizes) + 1)))
    )
    # Update the inverse at each pivot, since a multithreaded solver can hang in a forked process such as PySpark's.
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(_PIVOTS_PER_GROUP * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = (inverse * entering).sum(axis=1)
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(
                (inverse[eligible_rows] * perturbed_demands).sum(axis=1)
                / direction[eligible_rows]
            )
        ]
        basis[:, leaving] = entering
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving] = pivot_row
    counts = np.floor((inverse * demands).sum(axis=1) + 1e-6)
    return [
        (column.astype(np.int64), int(count))
        for column, count in zip(basis.T, counts)
        if count > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the configuration with the highest total price."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for group in np.flatnonzero(prices > _TOLERANCE):
        size = sizes[group]
        for start in range(size, capacity + 1, size):
            capacities = slice(start, min(start + size, capacity + 1))
            candidate_values = (
                best_values[start - size : capacities.stop - size] + prices[group]
            )
            last_added[capacities][candidate_values > best_values[capacities]] = group
            np.maximum(
                best_values[capacities], candidate_values, out=best_values[capacities]
            )
    configuration = np.zeros(len(sizes))
    remaining_capacity = capacity
    while (group := last_added[remaining_capacity]) >= 0:
        configuration[group] += 1
        remaining_capacity -= sizes[group]
    return configuration


def _assign_actual_lengths(
    configuration: np.ndarray, count: int, groups: list[list[list[int]]], capacity: int
) -> list[SequenceBatch]:
    """Fill each configuration slot with the next actual lengths from its group, reclaiming space lost to rounding up."""
    slots = []
    for group in np.repeat(np.arange(len(groups)), configuration):
        lengths, ends, n_filled = [], [], 0
        for entry in groups[group]:
            if n_assigned := min(entry[1], count - n_filled):
                entry[1] -= n_assigned
                n_filled += n_assigned
                lengths.append(entry[0])
                ends.append(n_filled)
        slots.append((lengths, ends))

    batches, start = [], 0
    for end in sorted({end for _, ends in slots for end in ends}):
        chunk_lengths = [
            lengths[bisect_left(ends, end)]
            for lengths, ends in slots
            if ends and end <= ends[-1]
        ]
        batches.append(
            SequenceBatch(
                capacity - sum(chunk_lengths),
                tuple((length, 1) for length in chunk_lengths),
                end - start,
            )
        )
        start = end
    return batches


def pack_best_fit(
    batches: Iterable[SequenceBatch],
    length_counts: Iterable[tuple[int, int]],
    capacity: int,
) -> list[SequenceBatch]:
    """Place each chunk in the sequence where it leaves the least free space, opening a new one if none fits.

    A sequence remains the best fit until it runs out of space, so equal-length chunks can be placed in bulk.
    """
    batches = sorted(batches)
    for length, remaining in length_counts:
        while remaining:
            index = bisect_left(batches, (length,))
            is_new = index == len(batches)
            best_fit = (
                SequenceBatch(capacity, (), remaining) if is_new else batches.pop(index)
            )
            per_sequence = min(best_fit.room // length, remaining)
            n_filled = min(best_fit.count, remaining // per_sequence)
            insort(
                batches,
                SequenceBatch(
                    best_fit.room - per_sequence * length,
                    (*best_fit.runs, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < best_fit.count and not is_new:
                insort(batches, best_fit._replace(count=best_fit.count - n_filled))
            remaining -= per_sequence * n_filled
    return batches
