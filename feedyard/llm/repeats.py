"""Suffix arrays over many short sequences at once, and the repeats they show."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def sorted_suffixes(symbols: np.ndarray, segment: np.ndarray, end: np.ndarray, width: int = 1, most: int | None = None):
    """Suffix array of the segments laid end to end, by prefix doubling.

    ``symbols`` are 64-bit codes, each of the ``width`` elements from its place
    on; ``segment`` numbers the segments (several texts may share a number) and
    ``end`` is the position after each text. Suffixes stop at their text's end
    and never tie across segments. Each round sorts only the suffixes that
    still tie, until ``most`` elements are compared. Returns the suffixes in
    order and the ranks after 1, 2, 4, ... symbols (equal rank: equal prefix).
    """
    n = len(symbols)
    key = symbols.astype(np.uint64) ^ ((segment.astype(np.uint64) + np.uint64(1)) * MIX)
    order = np.argsort(key)
    rank = _ranks(order, key[order], np.arange(n), n)
    levels, h = [rank], width
    tied = order[_ties(rank[order])]
    while len(tied) and (most is None or h < most):
        beyond = tied + h
        second = np.where(beyond < end[tied], rank[np.minimum(beyond, n - 1)] + 1, 0)
        first = rank[tied]
        key = first * np.int64(n + 1) + second
        by = np.argsort(key)
        tied, key = tied[by], key[by]
        # a tie group keeps its first place; later members count on from it
        place = first[by]
        opens = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        offset = np.arange(len(tied)) - np.repeat(opens, np.diff(np.r_[opens, len(tied)]))
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        value = np.repeat((place + offset)[new], np.diff(np.r_[new, len(tied)]))
        rank = rank.copy()
        rank[tied] = value
        levels.append(rank)
        tied = tied[_ties(value)]
        h *= 2
    return np.argsort(rank, kind="stable"), levels


def _ranks(order: np.ndarray, key: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if n else np.empty(0, np.int64)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(places[new], np.diff(np.r_[new, n]))
    return rank


def _ties(ranks: np.ndarray) -> np.ndarray:
    if len(ranks) < 2:
        return np.zeros(len(ranks), bool)
    same = ranks[1:] == ranks[:-1]
    return np.r_[same, False] | np.r_[False, same]


def shared_bytes(suffixes: np.ndarray, levels: list[np.ndarray], end: np.ndarray, data: np.ndarray, width: int) -> np.ndarray:
    """Bytes that each suffix has in common with the one before it in order (0 for the first).

    ``levels`` compare ``width`` bytes and its doubles; the last few bytes are compared one by one.
    """
    shared = np.zeros(len(suffixes), np.int64)
    pairs = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1 if len(suffixes) > 1 else np.zeros(0, np.int64)
    first, second = suffixes[pairs - 1], suffixes[pairs]
    most = np.minimum(end[first] - first, end[second] - second)
    length, last = np.zeros(len(pairs), np.int64), len(end) - 1
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(first + length, last), np.minimum(second + length, last)
        length += np.where((length + (width << k) <= most) & (levels[k][a] == levels[k][b]), width << k, 0)
    open_ = np.ones(len(pairs), bool)
    for _ in range(width - 1):
        a, b = np.minimum(first + length, last), np.minimum(second + length, last)
        open_ &= (length < most) & (data[a] == data[b])
        length += open_
    shared[pairs] = length
    return shared


UNLIKE = -1  # what stands before the occurrences of a string differs, or is not known


def repeat_groups(shared: list[int], left: list[int], place: list[int]) -> tuple[list[list], list[int]]:
    """Scan a stretch of the suffix array for its tree of common-prefix intervals.

    ``shared`` is each suffix's common prefix with the one before (0 for the
    first), ``left`` the byte before it or ``UNLIKE``, ``place`` the order of
    the places. An interval whose occurrences all have the same byte before
    them belongs to a longer string one place earlier and is no group. Returns
    the groups as [length, parent or None, suffixes that no deeper group has],
    and for each suffix the longest prefix that an earlier place shows too.
    """
    groups, earlier, stack = [], [0] * len(shared), []
    for i in range(len(shared)):
        below = shared[i + 1] if i + 1 < len(shared) else 0
        # an interval: length, byte before, suffix at the earliest place, own suffixes, groups within, suffixes at later places
        node = [0, left[i], i, [i], [], []]
        while stack and stack[-1][0] >= below:
            top = stack[-1]
            if top[1] != node[1]:
                top[1] = UNLIKE
            first, later = sorted((top[2], node[2]), key=place.__getitem__)
            top[2] = first
            top[5].append(later)
            top[3] += node[3]
            top[4] += node[4]
            if top[0] == below:
                node = None
                break
            node = stack.pop()
            if node[1] == UNLIKE:
                for k in node[4]:
                    groups[k][1] = len(groups)
                for k in node[5]:
                    earlier[k] = max(earlier[k], node[0])
                groups.append([node[0], None, node[3]])
                node[3], node[4] = [], [len(groups) - 1]
            node[5] = []
        if node and below:
            stack.append([below, *node[1:5], []])
    return groups, earlier


def common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray], end: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in order (0 for the first)."""
    n = len(suffixes)
    lcp = np.zeros(n, np.int64)
    if n < 2:
        return lcp
    pairs = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    a, b = suffixes[pairs - 1].copy(), suffixes[pairs].copy()
    a_end, b_end = end[a], end[b]
    length = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < a_end) & (b < b_end)
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        step = same.astype(np.int64) << k
        a, b, length = a + step, b + step, length + step
    lcp[pairs] = length
    return lcp


def longest_repeats(symbols: np.ndarray, segment: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each position, how many symbols from it on occur elsewhere in its segment too.

    That is the depth of the deepest common-prefix interval that holds the
    suffix: the larger common prefix with its two neighbours in the suffix array.
    """
    if not len(symbols):
        return np.zeros(0, np.int64)
    suffixes, levels = sorted_suffixes(symbols, segment, end)
    lcp = common_prefixes(suffixes, levels, end)
    deepest = np.empty(len(symbols), np.int64)
    deepest[suffixes] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return deepest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in the union of the spans [i, i + lengths[i]) of at least ``least``."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(np.where(lengths >= least, at + lengths, 0)) > at if len(lengths) else at > 0
