"""Compute a sequence packing plan from the histogram of chunk lengths.

The method is non-negative least squares histogram packing (Krell et al., "Efficient Sequence
Packing without Cross-contamination", 2021). Its cost depends on sequence capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The solver needs quadratic memory and cubic time in the number of distinct lengths.
MAX_LENGTHS = 4096


class PackingLayout(NamedTuple):
    """Chunk ``lengths`` shared by ``repeats`` sequences, each with ``free`` unused tokens."""

    free: int
    lengths: tuple[int, ...]
    repeats: int


def find_exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Return all triples ``a >= b >= c`` of observed lengths that sum to the capacity.

    The capacity is the last index of ``counts``. A length of 0 means no chunk.
    """
    capacity = len(counts) - 1
    usable = (counts > 0) | (np.arange(len(counts)) == 0)
    a, b = np.meshgrid(*[np.flatnonzero(usable)] * 2, indexing="ij")
    c = capacity - a - b
    valid = (a >= b) & (b >= c) & (c >= 0) & usable[np.maximum(c, 0)]
    return np.stack([a[valid], b[valid], c[valid]], axis=1)[::-1]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for pattern repeat counts ``x >= 0`` that minimise ``|chunks used by x - counts|``.

    Uses the Lawson-Hanson active set method, which selects no more patterns than there are
    lengths and so keeps rounding loss small. The inverse Gram matrix is updated incrementally as
    patterns enter and leave the active set.
    """
    n_bins = len(counts)
    first, second, third = np.ascontiguousarray(patterns.T)
    tolerance = max(1e-3, 1e-7 * counts.max())
    max_active = np.count_nonzero(np.bincount(patterns.ravel())) + 2
    gram_inv = np.zeros((max_active, max_active))
    active = np.zeros(0, int)
    x = np.zeros(0)

    def count_used_chunks(
        pattern_indices: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        used = np.bincount(
            patterns[pattern_indices].ravel(), np.repeat(repeats, 3), n_bins
        )
        used[0] = 0
        return used

    squared_error = np.inf
    while len(patterns):
        residual = counts - count_used_chunks(active, x)
        gain = residual[first] + residual[second] + residual[third]
        gain[active] = 0
        entering, n = gain.argmax(), len(active)
        column = count_used_chunks(np.array([entering]), np.ones(1))
        gram_row = column[patterns[active]].sum(axis=1)
        nonzero = np.flatnonzero(gram_row)
        projection_coefs = gram_row[nonzero] @ gram_inv[nonzero, :n]
        schur_complement = column @ column - gram_row @ projection_coefs
        if (
            gain[entering] <= tolerance
            or schur_complement <= 1e-9
            or residual @ residual >= squared_error
        ):
            break
        squared_error = residual @ residual
        direction = np.append(-projection_coefs, 1)
        gram_inv[n, : n + 1] = gram_inv[: n + 1, n] = 0
        gram_inv[: n + 1, : n + 1] += np.outer(direction, direction / schur_complement)
        active = np.append(active, entering)
        x = np.append(x, 0)
        target = x + direction * gain[entering] / schur_complement

        while (blocking := np.flatnonzero(target < 0)).size:
            step_sizes = x[blocking] / (x[blocking] - target[blocking])
            leaving = blocking[step_sizes.argmin()]
            n = len(active)
            x = np.maximum(x + step_sizes.min() * (target - x), 0)
            row = gram_inv[leaving, :n].copy()
            target -= row * target[leaving] / row[leaving]
            gram_inv[:n, :n] -= np.outer(row, row / row[leaving])
            gram_inv[leaving, :n] = gram_inv[n - 1, :n]
            gram_inv[:n, leaving] = gram_inv[:n, n - 1]
            active[leaving], x[leaving], target[leaving] = active[-1], x[-1], target[-1]
            active = active[:-1]
            x = x[:-1]
            target = target[:-1]
        x = target

    repeats = np.zeros(len(patterns))
    repeats[active] = x
    return repeats


def _fit_layouts(remaining: Counter, capacity: int, step: int) -> list[PackingLayout]:
    """Build layouts from rounded repeat counts and subtract their chunks from ``remaining``."""
    length_bins = [
        range(k * step, max((k - 1) * step, 0), -1) for k in range(capacity // step + 1)
    ]
    counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in length_bins], float
    )
    # Exclude full-length chunks: they need no packing, and their count would dominate the fit.
    counts[-1] = 0
    if np.count_nonzero(counts) > MAX_LENGTHS:
        raise ValueError(
            f"The fit takes {MAX_LENGTHS} different lengths; raise length_step"
        )
    patterns = find_exact_patterns(counts)
    fitted = fit_repeats(patterns, counts)
    rounded = np.floor(fitted + 1e-6).astype(np.int64)

    layouts = []
    for index in np.flatnonzero(rounded):
        pending_repeats = int(rounded[index])
        while pending_repeats:
            selected = Counter()
            for k in filter(None, patterns[index]):
                selected[
                    next(
                        (n for n in length_bins[k] if remaining[n] > selected[n]), None
                    )
                ] += 1
            if None in selected:
                break
            repeats = min(
                pending_repeats,
                *(remaining[length] // count for length, count in selected.items()),
            )
            remaining.subtract(
                {length: count * repeats for length, count in selected.items()}
            )
            lengths = tuple(selected.elements())
            layouts.append(PackingLayout(capacity - sum(lengths), lengths, repeats))
            pending_repeats -= repeats
    return layouts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, initial_layouts: list[PackingLayout]
) -> list[PackingLayout]:
    """Pack chunks into ``initial_layouts`` and new sequences using best-fit decreasing.

    Chunks of equal length are assigned in bulk.
    """
    layouts = sorted(initial_layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else PackingLayout(capacity, (), count)
            )
            per_sequence = min(best_fit.free // length, count)
            n_sequences = min(best_fit.repeats, count // per_sequence)
            lengths = best_fit.lengths + (length,) * per_sequence
            insort(
                layouts,
                PackingLayout(
                    best_fit.free - per_sequence * length, lengths, n_sequences
                ),
            )
            if best_fit.lengths and n_sequences < best_fit.repeats:
                insort(
                    layouts, best_fit._replace(repeats=best_fit.repeats - n_sequences)
                )
            count -= per_sequence * n_sequences
    return layouts


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, length_step: int = 1
) -> list[PackingLayout]:
    """Return layouts that hold exactly the chunks in ``histogram``, a few per distinct length.

    Lengths are rounded up to multiples of ``length_step`` for the least squares fit only.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    remaining = Counter(histogram)
    fitted_layouts = _fit_layouts(remaining, capacity, length_step)
    return best_fit_decreasing(remaining, capacity, fitted_layouts)
