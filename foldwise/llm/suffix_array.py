"""Suffix arrays by induced sorting, and permuted common prefixes, in array operations.

Suffixes are classified as smaller or larger than their right neighbour. The leftmost smaller ones are sorted
first; all others follow from them in one pass up and one pass down the buckets of first characters.
Each pass handles a whole bucket at a time, so the work is linear and stays in numpy. The string of
leftmost-smaller substrings has too many names for buckets, so equal names in it are told apart by doubling.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order (or, for a first sort, in any order)."""
    order = np.full(len(text), -1, np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    letters = text[seeds]
    seeds = seeds[np.argsort(letters, kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(letters, minlength=len(sizes)))])

    def push(batch: np.ndarray, kind: bool, next_free: np.ndarray) -> None:
        """Places the left neighbours of a batch, if of this kind, next in their buckets."""
        left = batch - 1
        left = left[left >= 0]
        left = left[smaller[left] == kind]
        if not len(left):
            return
        letters = text[left]
        by = np.argsort(letters, kind="stable")
        left, letters = left[by], letters[by]
        counts = np.bincount(letters, minlength=len(sizes))
        nth = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[next_free[letters] - 1 - nth if kind else next_free[letters] + nth] = left
        next_free += -counts if kind else counts

    free = starts.copy()
    for letter in np.flatnonzero(sizes):
        at = starts[letter]
        while at < free[letter]:
            at, batch = free[letter], order[at : free[letter]]
            push(batch, False, free)
        push(seeds[cuts[letter] : cuts[letter + 1]], False, free)
    larger_end, free = free, ends.copy()
    for letter in np.flatnonzero(sizes)[::-1]:
        at = ends[letter]
        while at > free[letter]:
            at, batch = free[letter], order[free[letter] : at][::-1]
            push(batch, True, free)
        push(order[starts[letter] : larger_end[letter]][::-1], True, free)
    order[0] = len(text) - 1  # the end mark, which no suffix induces
    return order


def _ranks(names: np.ndarray) -> np.ndarray:
    """Rank of every suffix of a string of names, by doubling."""
    step, top = 1, int(names.max(initial=0)) + 1
    while top < len(names):
        after = np.zeros(len(names), np.int64)
        after[:-step] = names[step:] + 1
        _, names = np.unique(names * (top + 1) + after, return_inverse=True)
        step, top = 2 * step, int(names.max()) + 1
    return names


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array, in order."""
    if len(data) < 2:
        return np.arange(len(data))
    text = np.concatenate([data.astype(np.int16) + 1, [0]]).astype(np.int16)
    n = len(text)
    change = np.sign(np.diff(text))
    at = np.where(change != 0, np.arange(n - 1), n - 1)
    following = np.minimum.accumulate(at[::-1])[::-1]  # the next place where neighbours differ
    smaller = np.concatenate([change[np.minimum(following, n - 2)] > 0, [True]])
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    sizes = np.bincount(text, minlength=257)
    if len(seeds) > 1:
        order = _induce(text, smaller, seeds, sizes)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        name = np.zeros(n, np.int64)
        name[order] = np.concatenate([[0], np.cumsum(~_equal_blocks(text, seeds, order))])
        seeds = seeds[np.argsort(_ranks(name[seeds]), kind="stable")]
    return _induce(text, smaller, seeds, sizes)[1:]


def _equal_blocks(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each substring from one seed to the next equals the one before it in `order`."""
    length = np.zeros(len(text), np.int64)
    length[seeds] = np.append(np.diff(seeds), 0) + 1
    one, two = order[:-1], order[1:]
    equal = length[one] == length[two]
    going, k = np.flatnonzero(equal), 0
    while len(going):
        same = text[one[going] + k] == text[two[going] + k]
        equal[going[~same]] = False
        k += 1
        going = going[same]
        going = going[length[one[going]] > k]
    return equal


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position in text order: bytes shared with the suffix before it in `order`, and that suffix (-1: none).

    Only positions that differ from that suffix in the byte to their left are compared; any other shares one
    byte less than the position to its left.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.ndarray(n + 8, "<u8", padded.tobytes(), strides=(1,))
    place = np.arange(n)
    reducible = np.zeros(n, bool)
    reducible[1:] = (before[1:] > 0) & (data[:-1] == data[np.maximum(before[1:], 1) - 1])
    heads = np.flatnonzero(~reducible & (before >= 0))
    shared = np.zeros(n, np.int64)
    going, k = heads, 0
    while len(going):
        room = n - np.maximum(going, before[going])
        differ = words[np.minimum(going + k, n + 7)] ^ words[np.minimum(before[going] + k, n + 7)]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
        shared[going] = np.minimum(k + same, room)
        going = going[(same == 8) & (k + 8 < room)]
        k += 8
    head = np.maximum.accumulate(np.where(reducible, 0, place))
    return np.maximum(shared[head] - (place - head), 0), before
