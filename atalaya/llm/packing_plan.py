"""Plan sequence packing from a histogram of piece lengths (based on Krell et al., 2021).

The planner enumerates all combinations of a few lengths that fill a window, then uses non-negative
least squares to find the repeat counts that best match the histogram. Pieces left over after
rounding are packed greedily. The cost depends only on the window size, not on the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class SequenceLayout(NamedTuple):
    """A packing pattern: piece counts by length, and the number of sequences that use it."""

    pieces: Mapping[int, int]
    repeats: int


def iter_size_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing ``depth``-tuples of sizes 0 to ``max_size`` summing to ``capacity``."""
    if depth == 0:
        yield ()
        return
    for first in range(min(max_size, capacity), math.ceil(capacity / depth) - 1, -1):
        for rest in iter_size_combinations(capacity - first, depth - 1, first):
            yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find x >= 0 minimizing ``|matrix @ x - target|`` with the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces
    little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.intp)
    tolerance = 1e-9 * np.abs(target @ matrix).max()
    for _ in range(20 * matrix.shape[0]):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            is_negative = optimum < 0
            if not is_negative.any():
                solution[passive_set] = optimum
                break
            # Step toward the unconstrained optimum until an entry reaches zero, then remove that
            # entry from the passive set.
            steps = np.divide(
                current,
                current - optimum,
                out=np.ones(len(passive_set)),
                where=is_negative,
            )
            solution[passive_set] = np.maximum(
                current + steps.min() * (optimum - current), 0
            )
            solution[passive_set[steps.argmin()]] = 0
            passive_set = np.delete(passive_set, steps.argmin())
    return solution


def _solve_repeat_counts(
    counts: np.ndarray, depth: int
) -> Iterator[tuple[list[int], int]]:
    """Yield the selected size combinations and repeat counts, given piece counts indexed by size."""
    capacity = len(counts) - 1
    combinations = np.array(list(iter_size_combinations(capacity, depth, capacity)))
    matrix = np.zeros((capacity + 1, len(combinations)))
    for sizes in combinations.T:
        matrix[sizes, np.arange(len(combinations))] += 1
    # Down-weight residuals for short pieces, since short leftovers are easy to pack.
    weights = np.sqrt(np.arange(capacity + 1))
    repeats = np.rint(
        nonnegative_least_squares(matrix * weights[:, None], counts * weights)
    )
    for index in np.flatnonzero(repeats):
        yield [size for size in combinations[index].tolist() if size], int(
            repeats[index]
        )


class _PieceInventory:
    """Counts of unassigned pieces, indexed by length."""

    def __init__(self, histogram: Mapping[int, int], window: int) -> None:
        self.counts = np.zeros(window + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())

    def longest(self, lower: int, upper: int, reserved: Counter) -> int | None:
        """Return the largest length in ``(lower, upper]`` with unreserved pieces, or None."""
        lengths = np.flatnonzero(self.counts[lower + 1 : upper + 1])[::-1] + lower + 1
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved[length]
            ),
            None,
        )

    def take(self, pieces: Counter, max_repeats: float = math.inf) -> SequenceLayout:
        """Allocate pieces for as many repeats of this layout as possible, up to ``max_repeats``."""
        repeats = int(
            min(
                max_repeats, *(self.counts[length] // n for length, n in pieces.items())
            )
        )
        for length, n in pieces.items():
            self.counts[length] -= n * repeats
        return SequenceLayout(dict(pieces), repeats)


def _fill_combination(
    inventory: _PieceInventory, sizes: list[int], bin_width: int, repeats: int
) -> Iterator[SequenceLayout]:
    """Yield layouts with exact piece lengths for a combination of binned sizes.

    Stops after ``repeats`` sequences, or earlier if a required bin is exhausted.
    """
    while repeats:
        pieces = Counter()
        for size in sizes:
            length = inventory.longest((size - 1) * bin_width, size * bin_width, pieces)
            if length is None:
                return
            pieces[length] += 1
        layout = inventory.take(pieces, repeats)
        repeats -= layout.repeats
        yield layout


def _pack_greedily(inventory: _PieceInventory, window: int) -> Iterator[SequenceLayout]:
    """Pack the remaining pieces by filling each sequence with the longest pieces that fit."""
    while inventory.counts.any():
        pieces, free_space = Counter(), window
        while length := inventory.longest(0, free_space, pieces):
            pieces[length] = min(free_space // length, int(inventory.counts[length]))
            free_space -= length * pieces[length]
        yield inventory.take(pieces)


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int = 3, resolution: int = 256
) -> list[SequenceLayout]:
    """Return layouts that exactly cover the histogram with sequences of at most ``window`` tokens.

    The solver combines up to ``depth`` pieces per sequence, with lengths rounded up into at most
    ``resolution`` bins. The remainder is packed greedily, using exact lengths and no depth limit.
    """
    inventory = _PieceInventory(histogram, window)
    bin_width = math.ceil(window / resolution)
    bin_counts = np.bincount(-(-np.arange(window + 1) // bin_width), inventory.counts)
    layouts = []
    for sizes, repeats in _solve_repeat_counts(
        bin_counts[: window // bin_width + 1], depth
    ):
        layouts += _fill_combination(inventory, sizes, bin_width, repeats)
    return [*layouts, *_pack_greedily(inventory, window)]
