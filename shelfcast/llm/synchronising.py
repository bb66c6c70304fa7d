"""Find all runs of four or more periods in integer sequences, using string synchronising sets.

At scale ``t``, whether a position is sampled depends only on the hashes of the ``2 t`` items
starting there, so equal contexts are sampled consistently, at a density of about ``2 / t``. A run
with a period from ``t`` to ``2 t - 1`` must therefore contain two sampled positions, one period
apart, with equal contexts. Highly periodic regions are excluded from sampling; their periods are
found at smaller scales, and the smallest by direct comparison. See Kempa and Kociumaka, "String
Synchronizing Sets" (2019).
"""

import numpy as np

from shelfcast.llm.batches import lengths_to_offsets, concat_ranges, splitmix64

# Minimum number of periods that guarantees a run contains two full contexts one period apart.
MIN_REPEATS = 4
INITIAL_SCALE = 8
_EXCLUDED_HASH = np.iinfo(np.uint64).max


def _find_long_runs(
    matches: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return (start, end, period) rows for runs in ``matches`` of ``MIN_REPEATS`` periods or more."""
    first, end = (
        np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(-1, 2).T
    )
    start, period = positions[first], periods[first]
    runs = np.stack([start, start + (end - first) + period, period], axis=1)
    return runs[end - first >= (MIN_REPEATS - 1) * period]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period for each span, since its multiples yield the same span."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def find_short_period_runs(items: np.ndarray) -> np.ndarray:
    """Find runs with a period below ``INITIAL_SCALE`` by direct comparison."""
    positions, runs = np.arange(len(items)), []
    for period in range(1, INITIAL_SCALE):
        matches = items[:-period] == items[period:]
        runs.append(
            _find_long_runs(matches, positions, np.broadcast_to(period, len(items)))
        )
    return _deduplicate_runs(np.concatenate(runs))


def synchronising_set(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Return each position ``i`` whose window ``[i, i + scale]`` has its minimum hash at either end.

    ``hashes`` covers the ``scale`` items starting at each position. A hash is excluded if its items
    lie within one of the known ``runs`` and span at least four of its periods.
    """
    start, end, period = runs.T
    is_periodic = (
        (MIN_REPEATS * period <= scale) & (end - start >= scale) & (start < len(hashes))
    )
    ranks = hashes.copy()
    ranks[concat_ranges(start[is_periodic], (end - start - scale + 1)[is_periodic])] = (
        _EXCLUDED_HASH
    )
    window_min = ranks
    for level in range(scale.bit_length() - 1):
        window_min = np.minimum(window_min[: -(1 << level)], window_min[1 << level :])
    window_min = np.minimum(window_min[:-1], ranks[scale:])
    min_at_boundary = (window_min == ranks[:-scale]) | (window_min == ranks[scale:])
    return np.flatnonzero(min_at_boundary & (window_min != _EXCLUDED_HASH))


def _find_candidate_chains(
    anchors: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, ...]:
    """Return the first position, last position and period of each chain of equal-context pairs."""
    anchors = anchors[np.argsort(context_hashes[anchors], kind="stable")]
    periods = np.diff(anchors)
    is_pair = (
        (np.diff(context_hashes[anchors]) == 0)
        & (scale <= periods)
        & (periods < 2 * scale)
    )
    positions = anchors[:-1][is_pair]
    periods = periods[is_pair]
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    is_start = (np.diff(periods, prepend=0) != 0) | (
        np.diff(positions, prepend=0) > 2 * scale
    )
    return positions[is_start], positions[np.roll(is_start, -1)], periods[is_start]


def _verify_chains(
    items: np.ndarray, chains: tuple[np.ndarray, ...], scale: int
) -> np.ndarray:
    """Compare candidate chains item by item and return the confirmed runs.

    A run extends less than one period beyond its chain; otherwise the chain would have another pair.
    """
    first, last, period = chains
    starts = np.maximum(first - period, 0)
    lengths = np.minimum(last + 2 * scale + period, len(items) - period) - starts
    positions = concat_ranges(starts, lengths)
    periods = np.repeat(period, lengths)
    matches = items[positions] == items[positions + periods]
    matches[lengths_to_offsets(lengths)[:-1]] = False
    return _find_long_runs(matches, positions, periods)


def periodic_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return (start, end, smallest period) rows for runs in the sequences delimited by ``offsets``.

    ``values`` must be non-negative. Runs are sorted by start, then by period.
    """
    # Sort longest first so each scale works on a prefix. Unique sentinels separate the sequences.
    order = np.argsort(-np.diff(offsets))
    lengths = np.diff(offsets)[order]
    packed_offsets = lengths_to_offsets(lengths + 1) + 1
    items = -1 - np.arange(packed_offsets[-1], dtype=np.int32)
    items[concat_ranges(packed_offsets[:-1], lengths)] = values[
        concat_ranges(offsets[order], lengths)
    ]

    runs = find_short_period_runs(items)
    hashes = splitmix64(items.astype(np.uint64))
    scale = 1
    while n_long_enough := np.count_nonzero(
        lengths >= MIN_REPEATS * max(scale, INITIAL_SCALE)
    ):
        hashes = hashes[: packed_offsets[n_long_enough] - scale + 1]
        context_hashes = splitmix64(hashes[:-scale] + np.uint64(scale)) + hashes[scale:]
        if scale >= INITIAL_SCALE:
            chains = _find_candidate_chains(
                synchronising_set(hashes, scale, runs), context_hashes, scale
            )
            runs = np.concatenate([runs, _verify_chains(items, chains, scale)])
        hashes, scale = context_hashes, 2 * scale

    sequence_idx = np.searchsorted(packed_offsets, runs[:, 0], "right") - 1
    runs[:, :2] += (offsets[order[sequence_idx]] - packed_offsets[sequence_idx])[
        :, None
    ]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
