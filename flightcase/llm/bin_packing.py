"""Bin packing using best-fit decreasing followed by an exchange-based local search.

An exchange shifts load from an underfull bin to a fuller one, through an item move or a one-for-one
or two-for-one swap. Each exchange increases the sum of squared bin loads, which guarantees
termination and concentrates free space in a few bins until they are empty.
"""

import bisect
import itertools
import math
from collections.abc import Sequence

import numpy as np

# Stop the search after this many consecutive sweeps that fail to empty a bin.
_MAX_STALLED_SWEEPS = 4

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin it fits. Return bins of item indices."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit_idx = bisect.bisect_left(open_bins, (lengths[item], 0))
        if best_fit_idx < len(open_bins):
            slack, bin_idx = open_bins.pop(best_fit_idx)
        else:
            slack, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        if slack > lengths[item]:
            bisect.insort(open_bins, (slack - lengths[item], bin_idx))
    return bins


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Reduce the bin count by local search.

    Stops at the lower bound on the bin count, when a sweep changes nothing, or after
    ``_MAX_STALLED_SWEEPS`` consecutive sweeps that fail to empty a bin.
    """
    bins = [list(items) for items in bins]
    min_bins = math.ceil(sum(lengths) / capacity)
    stalled_sweeps = 0
    while (
        len(bins) > min_bins
        and stalled_sweeps < _MAX_STALLED_SWEEPS
        and _rebalance_bins(bins, lengths, capacity)
    ):
        stalled_sweeps = stalled_sweeps + 1 if all(bins) else 0
        bins = [items for items in bins if items]
    return bins


def _rebalance_bins(bins: list[Bin], lengths: Sequence[int], capacity: int) -> bool:
    """Move load from underfull bins to fuller ones, emptiest first. Return whether any changed."""

    def get_slack(items: Bin) -> int:
        return capacity - sum(lengths[item] for item in items)

    underfull = sorted(filter(get_slack, bins), key=get_slack, reverse=True)
    candidates = sorted(
        (size, bin_idx, combo)
        for bin_idx, items in enumerate(underfull)
        for size, combo in [(0, ()), *_combinations_by_length(items, lengths).items()]
    )
    sizes, bin_ids, combos = zip(*candidates)
    sizes, bin_ids, counts = (
        np.array(sizes),
        np.array(bin_ids),
        np.array([*map(len, combos)]),
    )
    # A modified bin's candidates are stale, so its slack is zeroed for the rest of the sweep.
    slack = np.array([get_slack(items) for items in underfull])

    def find_best_exchange(
        source_bin: Bin, max_transfer: int
    ) -> tuple[int, tuple[int, ...], int]:
        best = (0, (), 0)
        for size, combo in _combinations_by_length(source_bin, lengths).items():
            span = slice(*np.searchsorted(sizes, [size - max_transfer, size]))
            fits = (size - sizes[span] <= slack[bin_ids[span]]) & (
                counts[span] + len(combo) <= 3
            )
            if fits.any():
                candidate_idx = span.start + fits.argmax()
                best = max(best, (size - sizes[candidate_idx], combo, candidate_idx))
        return best

    has_changed = False
    for bin_idx, source_bin in enumerate(underfull):
        max_transfer, slack[bin_idx] = slack[bin_idx], 0
        while (
            max_transfer
            and (exchange := find_best_exchange(source_bin, max_transfer))[0]
        ):
            _, outgoing, candidate_idx = exchange
            target_bin, incoming = (
                underfull[bin_ids[candidate_idx]],
                combos[candidate_idx],
            )
            source_bin[:] = [
                item for item in source_bin if item not in outgoing
            ] + list(incoming)
            target_bin[:] = [
                item for item in target_bin if item not in incoming
            ] + list(outgoing)
            slack[bin_ids[candidate_idx]], has_changed = 0, True
    return has_changed


def _combinations_by_length(
    items: Bin, lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each total length reachable with one or two items to one such combination."""
    by_length: dict[int, Bin] = {}
    for item in items:
        by_length.setdefault(lengths[item], []).append(item)
    candidates = [item for group in by_length.values() for item in group[:2]]
    pairs = {
        lengths[a] + lengths[b]: (a, b)
        for a, b in itertools.combinations(candidates, 2)
    }
    return pairs | {lengths[item]: (item,) for item in candidates}
