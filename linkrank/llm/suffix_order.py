"""Suffix arrays in linear time, from groups of suffixes that start with the same Lyndon word.

The longest Lyndon prefix of a suffix ends where the next smaller suffix starts. Suffixes with
smaller such prefixes are smaller themselves, so once the groups are known, only the order within
each is open, and a single pass over the growing array settles it. Nothing is renamed or sorted
again by recursion.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """For each suffix, the first place of its group in the suffix array, and the previous smaller suffix (-1: none).

    Groups start as the suffixes of one first byte. They are finished from the greatest down. The
    word of a finished group extends the words of the suffixes that its members point back to: these
    leave their old group for one just above it, the higher the more often they are extended.
    """
    letters = np.frombuffer(text, np.uint8)
    by_letter = np.argsort(letters, kind="stable")
    order = by_letter.tolist()
    place = np.argsort(by_letter).tolist()
    group = np.searchsorted(letters[by_letter], letters).tolist()
    ends = np.searchsorted(letters[by_letter], letters[by_letter], "right").tolist()  # by a group's first place
    smaller = [-1] * len(text)
    high = len(text)
    while high:
        low = group[order[high - 1]]
        extended: dict[int, int] = {}
        for i in sorted(order[low:high]) if high - low > 1 else order[low:high]:
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        high = low
        by_times: dict[int, list[int]] = {}
        for p, times in extended.items():
            by_times.setdefault(times, []).append(p)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for p in by_times[times]:  # to the end of its group
                old = group[p]
                end = ends[old] - 1
                ends[old] = end
                at, other = place[p], order[end]
                order[at], place[other] = other, at
                order[end], place[p] = p, end
                moved[old] = moved.get(old, 0) + 1
            for old, count in moved.items():
                first = ends[old]
                ends[first] = first + count
                for p in order[first:first + count]:
                    group[p] = first
    return group, smaller


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order; a prefix sorts before longer strings."""
    group, smaller = lyndon_groups(text)
    front = list(range(len(text)))
    placed = bytearray(len(text))
    array = [0] * len(text)
    # A suffix follows in its group when the next smaller suffix behind it has its place.
    for k in range(-1, len(text)):
        i = (len(text) if k < 0 else array[k]) - 1
        while i >= 0 and not placed[i]:
            first = group[i]
            array[front[first]] = i
            front[first] += 1
            placed[i] = 1
            i = smaller[i]
    return array
