"""Sort byte strings stored in one buffer, and compute the longest common prefix (LCP) of adjacent strings.

Strings are given as start offsets and lengths. The buffer must have eight bytes of padding after the last string.
"""

import numpy as np

from playtally.llm.batches import sliding_uint64_view

# A sort key packs up to seven bytes of a string followed by the byte count, so a prefix sorts before longer strings.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * size) for size in range(_KEY_BYTES + 1)], np.uint64
)


def multikey_quicksort(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings, using the three-way radix quicksort of Bentley and Sedgewick.

    Each range is partitioned into strings whose next key is less than, equal to or greater than the pivot; only the
    equal partition advances to the following key. All ranges at the same recursion depth are partitioned together.
    """
    words = sliding_uint64_view(data, ">")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    unsorted = np.arange(len(starts))
    range_ids = depths = np.zeros(len(starts), np.int64)
    while len(unsorted):
        string_ids = order[unsorted]
        key_bytes = np.minimum(lengths[string_ids] - depths, _KEY_BYTES)
        keys = words[starts[string_ids] + depths] & _KEY_MASKS[
            key_bytes
        ] | key_bytes.astype(np.uint64)

        range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        range_sizes = np.diff(range_starts, append=len(range_ids))
        pivots = keys[range_starts + rng.integers(range_sizes)].repeat(range_sizes)
        partition_ids = (
            np.arange(0, 3 * len(range_sizes), 3).repeat(range_sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[unsorted] = string_ids[permutation]

        equals_pivot = keys == pivots
        needs_sorting = (
            (np.bincount(partition_ids)[partition_ids] > 1)
            & (~equals_pivot | (key_bytes == _KEY_BYTES))
        )[permutation]
        permutation = permutation[needs_sorting]
        unsorted = unsorted[needs_sorting]
        range_ids = partition_ids[permutation]
        depths = depths[permutation] + _KEY_BYTES * equals_pivot[permutation]
    return order


def common_prefix_lengths(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length in bytes of each string's common prefix with the previous string; 0 for the first."""
    words = sliding_uint64_view(data)
    lcp = np.zeros(len(starts), np.int64)
    max_lcp = np.minimum(lengths, np.roll(lengths, 1))
    active = np.arange(1, len(starts))
    while len(active):
        diff_bits = (
            words[starts[active] + lcp[active]]
            ^ words[starts[active - 1] + lcp[active]]
        )
        lcp[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)
