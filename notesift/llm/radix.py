"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from notesift.llm.words import concat_ranges

DIGIT_BYTES = 8


def radix_digits(data: bytes | np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, preserving their sort order."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `starts` whose first `depth` bytes match another suffix in the same group.

    `group_ids` serves as the first digit. Each pass then sorts only the groups whose members differ
    in the next digit. Singleton groups are dropped from the sort.
    """
    digits = radix_digits(data)
    order = np.argsort(group_ids)
    suffixes = starts[order]
    is_group_start = np.diff(group_ids[order], prepend=-1) != 0
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        suffixes, is_group_start = _drop_singleton_groups(suffixes, is_group_start)
        digit = digits[offset:][suffixes]
        mismatches = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if mismatches.size:
            group_bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups_to_sort = (
                np.unique(np.searchsorted(group_bounds, mismatches, "right")) - 1
            )
            group_sizes = (
                group_bounds[groups_to_sort + 1] - group_bounds[groups_to_sort]
            )
            indices = concat_ranges(group_bounds[groups_to_sort], group_sizes)
            sorted_indices = indices[
                np.lexsort((digit[indices], np.repeat(groups_to_sort, group_sizes)))
            ]
            suffixes[indices] = suffixes[sorted_indices]
            is_group_start[indices[1:]] |= np.diff(digit[sorted_indices]) != 0
    return _drop_singleton_groups(suffixes, is_group_start)[0]


def _drop_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[keep_mask], is_group_start[keep_mask]
