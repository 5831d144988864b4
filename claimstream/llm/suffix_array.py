"""Suffix arrays of many texts at once, by linear grouping (after Baier, CPM 2016).

Suffixes are first grouped by the Lyndon word each one starts with.  Groups are
processed in descending order: every suffix of a group points to the nearest suffix
before it in a lower group, and those it points to move up within their own group, the
farther the more pointers they got.  When all groups are final, one pass in suffix order
places each suffix at the next free rank of its group, so nothing is renamed or
sorted again.

Texts are independent; each step takes the current group, or suffix, of all of them.
"""

from __future__ import annotations

import numpy as np


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...``, so many each, one after the other."""
    shift = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - shift, counts)


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions in ``data`` (texts one after another), each text's suffixes in ascending order.

    ``data`` holds numbers under 256.  Every text must end in a value that is lower
    than all others in it.
    """
    size = len(data)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    text_of = np.repeat(np.arange(len(lengths)), lengths)

    # Groups are named by their first rank.  One more entry stands for "nothing before".
    symbol = text_of * 256 + data
    order = np.argsort(symbol, kind="stable")
    first = np.flatnonzero(np.diff(symbol[order], prepend=-1))
    group = np.full(size + 1, -1)
    group[order] = np.repeat(first, np.diff(first, append=size))
    members, used = np.concatenate((order, np.empty(size, np.int64))), size
    listed, count, group_size, by_last = (np.zeros(size, np.int64) for _ in range(4))
    listed[first] = first
    count[first] = group_size[first] = np.diff(first, append=size)
    by_last[first + count[first] - 1] = first
    before = np.arange(-1, size)
    before[begins] = -1
    before[size] = -1
    pointers, stamp = np.zeros(size, np.int64), np.zeros(size, np.int64)

    top, low = ends.copy(), begins
    while len(top):
        now = by_last[top - 1]
        own = members[_spread(listed[now], count[now])]
        own = own[group[own] == np.repeat(now, count[now])]
        back, rank = before[own], group[own]
        while (high := np.flatnonzero(group[back] >= rank)).size:
            back[high] = before[back[high]]
            before[own] = back
        back = back[back >= 0]
        np.add.at(pointers, back, 1)
        stamp[back] = np.arange(len(back))
        back = back[stamp[back] == np.arange(len(back))]
        if len(back):
            back = back[np.argsort(group[back] * (size + 1) + pointers[back])]
            old, times = group[back], pointers[back]
            pointers[back] = 0
            left = np.flatnonzero(np.diff(old, prepend=-1))
            leaving = np.diff(left, append=len(back))
            part = np.flatnonzero((np.diff(old, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
            many = np.diff(part, append=len(back))
            run_end = np.repeat(left + leaving, leaving)
            new = old[part] + group_size[old[part]] - (run_end[part] - part)
            names = old[left]
            group_size[names] -= leaving
            some = names[group_size[names] > 0]
            by_last[some + group_size[some] - 1] = some
            group_size[new] = count[new] = many
            by_last[new + many - 1] = new
            listed[new] = used + part
            members[used:used + len(back)] = back
            used += len(back)
            group[back] = np.repeat(new, many)
        going = now > low
        top, low = now[going], low[going]

    ranked, free = np.full(size, -1), np.arange(size)
    placed = np.zeros(size + 1, bool)
    placed[size] = True
    starts_text = np.zeros(size, bool)
    starts_text[begins] = True
    ranked[begins] = ends - 1
    placed[ends - 1] = True
    at, last = begins.copy(), ends
    suffix = np.where(lengths > 1, ends - 2, -1)
    while len(at):
        done = placed[suffix]
        new = suffix[~done]
        ranked[free[group[new]]] = new
        free[group[new]] += 1
        placed[new] = True
        suffix[~done] = before[new]
        at[done] += 1
        if (at >= last).any():
            open_ = at < last
            at, last, suffix, done = at[open_], last[open_], suffix[open_], done[open_]
        following = ranked[at[done]]
        suffix[done] = np.where(starts_text[following], -1, following - 1)
    return ranked
