"""Suffix arrays in linear grouping steps, for sequences of whole numbers."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Positions of all suffixes in ascending order; symbols are 0 or more, and a shorter suffix comes before its extensions.

    Suffixes are first grouped by their Lyndon prefix, the stretch up to the
    next smaller suffix.  Groups are taken from the highest to the lowest: each
    lengthens the prefixes of those suffixes that end where its members start
    (their previous smaller ones), which splits the groups below it.  A second
    pass then emits every group in the order of what follows the prefix.
    """
    text = [s + 1 for s in symbols] + [0]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * n  # group: where it starts in `order`; end: by start
    first = 0
    for k, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = k
        place[i], group[i], end[first] = k, first, k + 1
    before = [-1] * n  # previous smaller suffix
    top = n
    while top:
        start = group[order[top - 1]]
        hits: dict[int, int] = {}
        for s in sorted(order[start:top]):
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[s] = p
            if p >= 0:
                hits[p] = hits.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, count in hits.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for p in by_count[count]:  # to the end of its group
                g = group[p]
                last = moved[g] = moved.get(g, end[g]) - 1
                other, at = order[last], place[p]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
            for g, new in moved.items():
                if new > g:
                    end[new] = end[g]
                    for k in range(new, end[g]):
                        group[order[k]] = new
                    end[g] = new
        top = start
    free = list(range(n))  # by group start, the next place in it
    result, done = [-1] * n, [False] * n
    result[0], done[n - 1] = n - 1, True
    for k in range(n):
        j = result[k] - 1
        while j >= 0 and not done[j]:
            g = group[j]
            result[free[g]], done[j] = j, True
            free[g] += 1
            j = before[j]
    return result[1:]


def longest_repeats(symbols: list[int], barrier: int = 0) -> list[int]:
    """For every position, the length of the longest run from there that also starts somewhere else; no run holds `barrier`."""
    order = suffix_array(symbols)
    rank = [0] * len(order)
    for k, i in enumerate(order):
        rank[i] = k
    best, length, n = [0] * len(order), 0, len(order)
    for i, k in enumerate(rank):
        if k:
            j = order[k - 1]
            while i + length < n and j + length < n and symbols[i + length] == symbols[j + length] != barrier:
                length += 1
            best[i] = max(best[i], length)
            best[j] = max(best[j], length)
            length = max(0, length - 1)
        else:
            length = 0
    return best
