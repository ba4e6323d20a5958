"""Compute a sequence packing plan from a histogram of chunk lengths.

Each combination of up to three lengths that fills a window exactly is a column of a matrix, and
non-negative least squares finds the repeat count for each so that together they match the
histogram (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The size of
the problem and of the plan depends on the window size, not on the corpus size.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.workers import lengths_to_offsets

# The solver stops once the projected gradient's max norm is at most this fraction of the initial gradient's.
SOLVER_TOLERANCE = 4e-4

# Long runs of one pattern are split into roughly this many parts in total, which are then interleaved.
INTERLEAVED_PARTS = 20_000

# A packing pattern (the chunk lengths in one window) and the number of windows that use it.
Run = tuple[tuple[int, ...], int]


@dataclass(frozen=True)
class PackingPlan:
    """Maps a chunk's index, among all chunks sorted by length, to its output position.

    A position is ``sequence * window + offset``. Consecutive indices form segments, within which
    the position increases by a fixed stride.
    """

    first_numbers: np.ndarray
    first_positions: np.ndarray
    strides: np.ndarray
    n_pieces: int
    n_positions: int

    @classmethod
    def solve(cls, histogram: np.ndarray, max_padding: int) -> "PackingPlan":
        """Build a plan for ``histogram[length]`` chunks of each length; the last index is the window size.

        Chunks that neither the least-squares solution nor the greedy pass can pack with at most
        `max_padding` padding tokens are concatenated at the end, crossing window boundaries.
        """
        window = len(histogram) - 1
        remaining = histogram.tolist()
        combinations = exact_fit_combinations(window)
        # Exclude full-window chunks: they need no packing, and their high count would inflate the solver's tolerance.
        runs = round_repeats(
            combinations,
            solve_repeats(combinations, np.append(histogram[:-1], 0)),
            remaining,
        )
        runs += pack_greedily(remaining, max_padding)
        segments, start = [], 0
        for lengths, repeats in _interleave_runs(runs):
            position = start
            for length in lengths:
                segments.append((length, position, repeats, window))
                position += length
            start += repeats * window
        for length, count in enumerate(remaining):
            segments.append((length, start, count, length))
            start += count * length
        _, positions, counts, strides = np.array(sorted(segments), np.int64).T
        return cls(
            lengths_to_offsets(counts)[:-1],
            positions,
            strides,
            int(counts.sum()),
            start + -start % window,
        )

    @classmethod
    def in_turn(cls, plans: Sequence["PackingPlan"]) -> "PackingPlan":
        """Concatenate plans, offsetting each plan's chunk indices and positions to follow the previous plan."""
        index_offsets = lengths_to_offsets([plan.n_pieces for plan in plans])
        position_offsets = lengths_to_offsets([plan.n_positions for plan in plans])
        segments = [
            (
                plan.first_numbers + index_offsets[i],
                plan.first_positions + position_offsets[i],
                plan.strides,
            )
            for i, plan in enumerate(plans)
        ]
        return cls(
            *np.hstack(segments), int(index_offsets[-1]), int(position_offsets[-1])
        )

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the output positions for the given zero-based chunk indices."""
        segment = np.searchsorted(self.first_numbers, indices, side="right") - 1
        steps = indices - self.first_numbers[segment]
        return self.first_positions[segment] + steps * self.strides[segment]


def exact_fit_combinations(window: int) -> np.ndarray:
    """Return all descending triples of lengths that sum to the window size; 0 marks an empty slot."""
    shortest, middle = np.ogrid[: window // 3 + 1, : window // 2 + 1]
    shortest, middle = np.nonzero(
        (shortest <= middle) & (middle <= window - shortest - middle)
    )
    return np.column_stack([window - shortest - middle, middle, shortest])


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the repeat counts that best fit the histogram using non-negative least squares.

    Uses accelerated projected gradient descent, restarting the momentum whenever it opposes the descent
    direction, until the projected gradient is within tolerance. The matrix has three entries per column
    and is never materialised; each column's step size is the inverse of its row sum in the Gram matrix.
    """
    slots = np.ascontiguousarray(combinations.T)

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        residual = (
            sum(np.bincount(lengths, repeats, len(histogram)) for lengths in slots)
            - target
        )
        residual[0] = 0
        return sum(residual[lengths] for lengths in slots)

    step_size = 1 / gradient(np.ones(len(combinations)), 0)
    repeats = lookahead = np.zeros(len(combinations))
    tolerance = SOLVER_TOLERANCE * np.abs(gradient(repeats, histogram)).max()
    momentum_steps = 0
    while True:
        updated = np.maximum(lookahead - step_size * gradient(lookahead, histogram), 0)
        descent_direction = (updated - lookahead) / step_size
        if np.abs(descent_direction).max() <= tolerance:
            return updated
        momentum_steps = (
            0
            if (descent_direction * (updated - repeats)).sum() < 0
            else momentum_steps + 1
        )
        lookahead, repeats = (
            updated + momentum_steps / (momentum_steps + 3) * (updated - repeats),
            updated,
        )


def round_repeats(
    combinations: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> list[Run]:
    """Round repeat counts down, then up in order of largest remainder, consuming available `remaining` chunks."""
    floors, fractions = np.divmod(repeats, 1)
    rounded: Counter[tuple[int, ...]] = Counter()
    for priority, requested in ((floors, floors), (fractions, np.ceil(fractions))):
        indices = np.argsort(-priority, kind="stable")[: np.count_nonzero(priority)]
        for triple, count in zip(
            combinations[indices].tolist(), requested[indices].tolist(), strict=True
        ):
            lengths = tuple(filter(None, triple))
            if n_windows := _consume_pieces(remaining, lengths, int(count)):
                rounded[lengths] += n_windows
    return list(rounded.items())


def pack_greedily(remaining: list[int], max_padding: int) -> list[Run]:
    """Pack the `remaining` chunks longest first, accepting only windows with at most `max_padding` padding."""
    window, runs = len(remaining) - 1, []
    for longest in range(window, 0, -1):
        while remaining[longest]:
            lengths, free_space, length = [], window, longest
            while length:
                count = min(remaining[length], free_space // length)
                lengths += [length] * count
                free_space -= length * count
                length = min(length - 1, free_space)
            if free_space > max_padding:
                break
            runs.append(
                (
                    tuple(lengths),
                    _consume_pieces(remaining, tuple(lengths), remaining[longest]),
                )
            )
    return runs


def _consume_pieces(
    remaining: list[int], lengths: tuple[int, ...], max_windows: int
) -> int:
    """Subtract the chunks for up to `max_windows` windows from `remaining` and return the number filled."""
    n_windows = min(
        max_windows,
        *(remaining[length] // lengths.count(length) for length in set(lengths)),
    )
    for length in lengths:
        remaining[length] -= n_windows
    return n_windows


def _interleave_runs(runs: list[Run]) -> list[Run]:
    """Distribute each pattern evenly across the output, so that early chunks go to early sequences."""
    part_size = max(1, sum(repeats for _, repeats in runs) // INTERLEAVED_PARTS)
    jitters = np.random.default_rng(0).random(len(runs)).tolist()
    keyed_parts = [
        (
            (offset / part_size + jitter) / math.ceil(repeats / part_size),
            lengths,
            min(part_size, repeats - offset),
        )
        for (lengths, repeats), jitter in zip(runs, jitters, strict=True)
        for offset in range(0, repeats, part_size)
    ]
    return [(lengths, repeats) for _, lengths, repeats in sorted(keyed_parts)]
