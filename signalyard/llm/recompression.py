"""Recompression (Jeż, 2016): locally consistent parsing, so identical passages get identical interior symbols.

Each round replaces every run of a repeated symbol with a new symbol, then randomly partitions the symbols into
left and right sets and replaces every left-right pair. Symbol names and sides are content hashes, so they agree
across all tasks of a job, and the rounds need no shared dictionary and no shuffle between them.

Each symbol tracks its context: the span of words that determines it. Wherever those words recur, the symbol
recurs. Duplicate windows therefore share every symbol whose context lies inside the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from signalyard.llm.hashing import combine, permutation_multipliers, mix64

NO_ANCHOR = -1

# Minimum anchor length as a fraction of the window. Shorter anchors match by chance; longer ones are often missing.
ANCHOR_FRACTION = 0.2


class Symbols(NamedTuple):
    """Symbol ``s`` covers the words ``start[s]:end[s]`` and is determined by ``context_start[s]:context_end[s]``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Return one symbol per run that has a neighbour on both sides, along with the indexes of those neighbours."""
    boundaries = np.flatnonzero(symbols.name[1:] != symbols.name[:-1])
    prev_idx = boundaries[:-1]
    first = boundaries[:-1] + 1
    last = boundaries[1:]
    next_idx = boundaries[1:] + 1
    name = symbols.name[first]
    repeated = np.flatnonzero(last > first)
    name[repeated] = combine(name[repeated], mix64(last[repeated] - first[repeated]))
    context = symbols.context_start[prev_idx], symbols.context_end[next_idx]
    return (
        Symbols(name, symbols.start[first], symbols.end[last], *context),
        prev_idx,
        next_idx,
    )


def _compress_pairs(symbols: Symbols, multiplier: np.uint64) -> Symbols:
    """Merge left-right pairs. A left symbol depends on the next symbol, and a right symbol on the previous one.

    At either end of the input, a symbol may only be dropped if it depends on an out-of-range neighbour. Dropping
    more would make a window at the boundary lose an anchor that its duplicates elsewhere still have.
    """
    is_left = (symbols.name * multiplier).view(np.int64) < 0
    has_next = np.arange(len(is_left)) + 1 < len(is_left)
    follows_right = np.append(False, ~is_left[:-1])
    first = np.flatnonzero(is_left & has_next | ~is_left & follows_right)
    looks_ahead = is_left[first]
    is_paired = looks_ahead & ~is_left[first + looks_ahead]
    name = symbols.name[first]
    last = first + is_paired
    return Symbols(
        np.where(is_paired, combine(name, symbols.name[last]), name),
        symbols.start[first],
        symbols.end[last],
        symbols.context_start[first - ~looks_ahead],
        symbols.context_end[first + looks_ahead],
    )


def _iter_anchor_candidates(
    words: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each round, yield the names and contexts of sufficiently long symbols whose context fits in a window.

    Each symbol is hashed together with its two neighbours, which are already part of its context.
    """
    position = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, position, position + 1, position, position + 1)
    # Contexts grow in every round, so none fits in a window after ``width`` rounds.
    for multiplier in permutation_multipliers(width, seed=0):
        runs, prev_idx, next_idx = _compress_runs(symbols)
        fits_window = runs.context_end - runs.context_start <= width
        candidates = np.flatnonzero(
            fits_window
            & (
                symbols.end[next_idx] - symbols.start[prev_idx]
                >= int(ANCHOR_FRACTION * width)
            )
        )
        name = combine(
            combine(symbols.name[prev_idx[candidates]], runs.name[candidates]),
            symbols.name[next_idx[candidates]],
        )
        yield name, runs.context_start[candidates], runs.context_end[candidates]
        if not fits_window.any():
            return
        symbols = _compress_pairs(runs, multiplier)


def _min_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each of ``size`` positions, return the minimum value whose range ``first..last`` covers it, or uint64 max."""
    minima = np.full(size, np.iinfo(np.uint64).max)
    # Reverse sparse table: each range is two overlapping power-of-two blocks, and blocks push values to their halves.
    powers = np.log2(last - first + 1).astype(np.int8)
    for power in range(powers.max(initial=0), -1, -1):
        block_size = 1 << power
        minima[block_size:] = np.minimum(minima[block_size:], minima[:-block_size])
        ranges = np.flatnonzero(powers == power)
        np.minimum.at(minima, first[ranges], values[ranges])
        np.minimum.at(minima, last[ranges] - block_size + 1, values[ranges])
    return minima


def select_window_anchors(
    words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate anchor names and, for the window starting at each word, the index of its anchor.

    The selection depends only on the window's words, so identical windows select the same name at the same
    relative position, or all get ``NO_ANCHOR``. The shortest context is preferred, which lets one anchor cover
    many consecutive windows.
    """
    names, context_start, context_end = map(
        np.concatenate, zip(*_iter_anchor_candidates(words, width))
    )
    context_length = (context_end - context_start).astype(np.uint64)
    sort_keys = (
        context_length << 48
        | names >> 48 << 32
        | np.arange(len(names), dtype=np.uint64)
    )
    min_keys = _min_over_covering_ranges(
        np.maximum(context_end - width, 0), context_start, sort_keys, len(words)
    )
    return names, min_keys.astype(np.int32)
