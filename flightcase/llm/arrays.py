"""NumPy helpers for the work inside a task."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit numbers one to one. Shifts and factors are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def merge_groups(groups: np.ndarray, members: np.ndarray | list[int]) -> None:
    """Unite the groups of these members in place, under the lowest of their labels."""
    labels = groups[members]
    lowest = labels.min()
    if labels.max() > lowest:
        groups[np.isin(groups, labels, kind="sort")] = lowest
