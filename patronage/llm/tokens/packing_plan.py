"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Items of equal length are interchangeable, as are sequences (bins) that hold the same lengths. The plan run-length
encodes both, so its size and cost depend on the sequence capacity and are nearly independent of the item count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict, deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingPlan:
    """Mapping from an item's rank, in descending order of length, to its position in the packed sequences.

    Each row of ``placements`` assigns consecutive ranks of one length to consecutive sequences. It holds the first
    rank, the first sequence, the number of items per sequence, and the offset of the first item.
    """

    sequences: int
    placements: np.ndarray

    def locate(
        self, ranks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's sequence index and its offset within that sequence."""
        rows = np.searchsorted(self.placements[:, 0], ranks, side="right") - 1
        first_rank, first_sequence, per_sequence, offset = self.placements[rows].T
        sequence, position = np.divmod(ranks - first_rank, per_sequence)
        return first_sequence + sequence, offset + position * lengths


def plan_packing(
    counts: np.ndarray, large_fraction: float, num_groups: int
) -> PackingPlan:
    """Pack ``counts[length]`` items of each length into sequences of ``len(counts) - 1`` tokens.

    1. Sort the items longer than ``large_fraction`` of a sequence and split them into ``num_groups`` groups of equal
       count. Round each item up to its group's maximum length, which leaves few distinct sizes.
    2. Solve a linear program for the number of times to use each configuration of those sizes.
    3. Replace the rounded items with the actual ones, which frees some capacity.
    4. Use best-fit decreasing to place all small items and the few large ones left over from rounding down the
       fractional solution.
    """
    capacity = len(counts) - 1
    packer = _BestFitPacker(counts)
    groups = _group_large_pieces(counts, int(large_fraction * capacity), num_groups)
    demands = np.array(
        [sum(count for _, count in group) for group in groups.values()], np.int64
    )
    for sizes, repeats in solve_configuration_lp(
        np.array(list(groups), np.int64), demands, capacity
    ):
        packer.substitute([groups[size] for size in sizes], repeats)
    for length in range(capacity, 0, -1):
        packer.best_fit(length)
    return PackingPlan(
        packer.sequences, np.array(sorted(packer.placements), np.int64).reshape(-1, 4)
    )


def _group_large_pieces(
    counts: np.ndarray, max_small_len: int, num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Group the large items' ``(length, count)`` pairs by rounded size, merging groups that round to the same size."""
    group_size = -(-int(counts[max_small_len + 1 :].sum()) // num_groups)
    groups, free_slots = defaultdict(deque), 0
    for length in range(len(counts) - 1, max_small_len, -1):
        remaining = int(counts[length])
        while remaining:
            if not free_slots:
                rounded_size, free_slots = length, group_size
            assigned = min(remaining, free_slots)
            groups[rounded_size].append((length, assigned))
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations (lists of sizes that fit a sequence) with their LP-optimal repeat counts, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The basis has one configuration per
    size, and a knapsack over the dual prices selects the entering column.
    """
    if not len(sizes):
        return []
    # Update the inverse by pivoting: LAPACK can deadlock after a fork, and starting Spark forks the process.
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands: equal values tie in the ratio test, which can make the simplex method cycle.
    perturbed_demands = demands * (
        1 + 1e-6 * np.random.default_rng(0).random(len(sizes))
    )
    while True:
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-4:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((inverse[candidates] @ perturbed_demands) / direction[candidates])
        ]
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving], basis[:, leaving] = pivot, entering

    solution, remaining = [], demands.copy()
    for configuration, amount in zip(basis.T, inverse @ demands):
        used = configuration > 0
        repeats = min(
            int(amount + 1e-6), int((remaining[used] // configuration[used]).min())
        )
        if repeats > 0:
            solution.append((np.repeat(sizes, configuration).tolist(), repeats))
            remaining -= repeats * configuration
    return solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the count of each size that maximizes the total price."""
    candidates = np.flatnonzero(prices > _TOLERANCE)
    best = np.zeros(capacity + 1)
    for size, price in sorted(
        zip(sizes[candidates].tolist(), prices[candidates].tolist())
    ):
        if price > best[size]:
            while size <= capacity:
                np.maximum(best[size:], best[:-size] + price, out=best[size:])
                size, price = 2 * size, 2 * price
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while len(candidates := candidates[sizes[candidates] <= remaining]):
        selected = candidates[
            np.argmax(best[remaining - sizes[candidates]] + prices[candidates])
        ]
        configuration[selected] += 1
        remaining -= sizes[selected]
    return configuration


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    first: int
    sequences: int
    room: int

    def split(self, num_sequences: int) -> tuple[_SequenceRun, _SequenceRun]:
        rest = _SequenceRun(
            self.first + num_sequences, self.sequences - num_sequences, self.room
        )
        return _SequenceRun(self.first, num_sequences, self.room), rest


class _BestFitPacker:
    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.sequences = 0
        self.placements: list[tuple[int, int, int, int]] = []
        self._unplaced = counts.tolist()
        self._end_rank = np.cumsum(counts[::-1])[::-1].tolist()
        self._runs: dict[int, list[_SequenceRun]] = defaultdict(list)
        self._rooms: list[int] = []

    def substitute(self, groups: list[deque[tuple[int, int]]], repeats: int) -> None:
        """Open ``repeats`` sequences and fill each with the next unrounded item from every group."""
        runs = [self._open(repeats)]
        for group in groups:
            pending_runs, runs = runs, []
            for run in pending_runs:
                while run.sequences:
                    length, count = group.popleft()
                    head, run = run.split(min(count, run.sequences))
                    runs.append(self._place(head, length, 1))
                    if count > head.sequences:
                        group.appendleft((length, count - head.sequences))
        self._offer(*runs)

    def best_fit(self, length: int) -> None:
        """Place all items of the given length. A sequence remains the best fit until it can hold no more of them."""
        while remaining := self._unplaced[length]:
            run = self._take_tightest(length) or self._open(
                max(remaining // (self.capacity // length), 1)
            )
            per_sequence = min(run.room // length, remaining)
            head, rest = run.split(min(remaining // per_sequence, run.sequences))
            self._offer(self._place(head, length, per_sequence), rest)

    def _open(self, num_sequences: int) -> _SequenceRun:
        self.sequences += num_sequences
        return _SequenceRun(
            self.sequences - num_sequences, num_sequences, self.capacity
        )

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._end_rank[length] - self._unplaced[length]
        self.placements.append(
            (first_rank, run.first, per_sequence, self.capacity - run.room)
        )
        self._unplaced[length] -= run.sequences * per_sequence
        return _SequenceRun(run.first, run.sequences, run.room - length * per_sequence)

    def _offer(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.sequences and run.room:
                if not self._runs[run.room]:
                    insort(self._rooms, run.room)
                self._runs[run.room].append(run)

    def _take_tightest(self, length: int) -> _SequenceRun | None:
        if (index := bisect_left(self._rooms, length)) == len(self._rooms):
            return None
        run = self._runs[self._rooms[index]].pop()
        if not self._runs[run.room]:
            del self._rooms[index]
        return run
