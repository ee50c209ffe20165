"""Suffix order of a sequence of numbers by linear grouping.

Every suffix belongs to the group of its longest Lyndon prefix. Groups are settled from the highest
down: each member of a settled group lengthens the prefix of the nearest smaller suffix before it,
which moves that suffix to a group just above its old one. Then one pass from the smallest suffix
up puts each suffix at the next free place of its group, since what follows its Lyndon prefix is a
smaller suffix, already in place. Nothing is renamed and no smaller problem is solved first.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of text, in ascending order; an end sorts before any number."""
    n = len(text)
    values, rank = np.unique(text, return_inverse=True)
    group = rank.tolist()
    starts = np.searchsorted(np.sort(rank), np.arange(len(values) + 1)).tolist()
    by_rank = np.argsort(rank, kind="stable").tolist()
    members = [by_rank[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    below = list(range(-1, len(values) - 1))
    above = list(range(1, len(values) + 1))
    if above:
        above[-1] = -1
    settled = [False] * n
    smaller = [-1] * n  # nearest suffix to the left with a lower group
    length = [1] * n
    current, highest = len(values) - 1, len(values) - 1
    while current >= 0:
        mine = [i for i in members[current] if group[i] == current]
        members[current] = mine
        if len(mine) > 1:
            mine.sort()
        added: dict[int, int] = {}
        for i in mine:
            settled[i] = True
            p = i - 1
            while p >= 0 and settled[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                added[p] = added.get(p, 0) + 1
        if added:
            size = length[mine[0]]
            moved: dict[tuple[int, int], int] = {}
            for old, count in sorted({(group[p], count) for p, count in added.items()}, key=lambda x: (x[0], -x[1])):
                new = moved[old, count] = len(members)
                members.append([])
                upper = above[old]  # more repetitions sort higher, so they are put in first
                below.append(old)
                above.append(upper)
                above[old] = new
                if upper >= 0:
                    below[upper] = new
                else:
                    highest = new
            for p, count in added.items():
                group[p] = new = moved[group[p], count]
                members[new].append(p)
                length[p] += size * count
        current = below[current]

    place, free = 0, [0] * len(members)
    current = highest
    order = []
    while current >= 0:
        order.append(current)
        current = below[current]
    for g in reversed(order):
        free[g] = place
        place += len(members[g])
    waiting, following = [-1] * (n + 1), [-1] * n  # suffixes by where their Lyndon prefix ends
    for i in range(n):
        end = i + length[i]
        following[i] = waiting[end]
        waiting[end] = i
    result = [0] * n
    for at in range(-1, n):
        i = waiting[result[at] if at >= 0 else n]
        while i >= 0:
            g = group[i]
            result[free[g]] = i
            free[g] += 1
            i = following[i]
    return np.array(result, np.int64)
