"""Suffix sorting by linear grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix that is smaller
than each of its own suffixes. Groups are handled from the greatest to the
smallest. Each suffix of a group points to the nearest earlier suffix of a smaller
group; that one's prefix grows by the group's, which moves it to a new group right
behind its old one. In the end every group is in place, and one pass in ascending
order emits the suffixes of each group in order. Nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a string of whole numbers, in ascending order."""
    n = len(text) + 1
    if n == 1:
        return np.zeros(0, dtype=np.int64)
    # An end mark below all symbols; groups are spans of `order`, named by their start.
    codes = np.append(np.unique(text, return_inverse=True)[1] + 1, 0)
    first = np.argsort(codes, kind="stable")
    order = first.tolist()
    counts = np.bincount(codes)
    group = (np.cumsum(counts) - counts)[codes].tolist()
    place = np.argsort(first).tolist()
    size = [0] * (n + 1)
    for start, many in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()):
        if many:
            size[start] = many
    before = [-1] * n
    end = n
    while end > 1:
        start = group[order[end - 1]]
        if end - start == 1:
            i = order[start]
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            layers = [[j]] if j >= 0 else []
        else:
            hits: dict[int, int] = {}
            for i in sorted(order[start:end]):
                j = i - 1
                while j >= 0 and group[j] >= start:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    hits[j] = hits.get(j, 0) + 1
            if not hits:
                layers = []
            elif (most := max(hits.values())) == 1:
                layers = [hits]
            else:
                split: list[list[int]] = [[] for _ in range(most)]
                for j, many in hits.items():
                    split[most - many].append(j)
                layers = split
        for layer in layers:  # those that grow by most repeats end up behind the others
            for j in layer:
                g = group[j]
                size[g] = left = size[g] - 1
                here, last = place[j], g + left
                if here != last:
                    other = order[last]
                    order[here], order[last] = other, j
                    place[other], place[j] = here, last
            moved = [(g := group[j]) + size[g] for j in layer]  # a whole group stays in place
            for j, g in zip(layer, moved):
                group[j] = g
                size[g] += 1
        end = start
    out = [n - 1] * n
    free = list(range(n))  # next free place of every group
    for rank in range(n):
        j = out[rank] - 1
        while j >= 0 and (g := group[j]) >= 0:
            out[free[g]] = j
            free[g] += 1
            group[j] = -1
            j = before[j]
    return np.array(out[1:], dtype=np.int64)
