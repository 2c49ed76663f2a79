"""Suffix arrays by induced sorting, and permuted common prefixes, over numpy arrays.

A suffix is S-type if it is smaller than the next one, else L-type; an S-type
suffix after an L-type one is leftmost-smaller (LMS). Once the LMS suffixes are
in order, one pass over the buckets of first symbols places the L-type suffixes
and one pass back places the S-type ones. To get them in order, the substrings
from one LMS position to the next are sorted by the same passes and named by
rank; where names repeat, the string of names is sorted in the same way.

Over bytes, each pass handles a bucket's entries together. Strings of names have
nearly as many symbols as positions, so there, and in long runs of one byte, each
entry is handled by itself.
"""

from __future__ import annotations

import numpy as np


def _types(s: np.ndarray) -> np.ndarray:
    """True for S-type positions; ``s`` ends with a unique smallest symbol."""
    last = len(s) - 1
    unequal = np.append(s[:-1] != s[1:], True)
    decisive = np.minimum.accumulate(np.where(unequal, np.arange(last + 1, dtype=np.int32), np.int32(last))[::-1])[::-1]
    smaller = np.append(s[:-1] < s[1:], True)
    return smaller[decisive]


def _induce(s: np.ndarray, is_s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes of a string of bytes in the order that follows from the order of ``lms``."""
    counts = np.bincount(s, minlength=257)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.full(len(s), -1, np.int32)

    def grouped(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes by first symbol, in given order within one; their ranks within it; symbol counts."""
        symbols = s[suffixes]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols, suffixes = symbols[by_symbol], suffixes[by_symbol]
        n = np.bincount(symbols, minlength=257)
        return suffixes, symbols, np.arange(len(suffixes)) - (np.cumsum(n) - n)[symbols], n

    suffixes, symbols, rank, tails = grouped(lms)
    order[(ends - tails)[symbols] + rank] = suffixes

    heads = starts.copy()
    for c in np.flatnonzero(counts):
        done = starts[c]
        stages = ["larger", "smaller"]
        while stages:
            if stages[0] == "larger" and done < heads[c]:
                now, done = order[done:heads[c]], heads[c]
            elif stages.pop(0) == "smaller":
                now = order[ends[c] - tails[c]:ends[c]]
            else:
                continue
            before = now[now > 0] - 1
            before = before[~is_s[before]]
            if len(before):
                suffixes, symbols, rank, n = grouped(before)
                order[heads[symbols] + rank] = suffixes
                heads += n

    feet = ends.copy()
    feet[0], order[0] = 0, len(s) - 1
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c]
        stages = ["smaller", "larger"]
        while stages:
            if stages[0] == "smaller" and feet[c] < done:
                now, done = order[feet[c]:done][::-1], feet[c]
            elif stages.pop(0) == "larger":
                now = order[starts[c]:heads[c]][::-1]
            else:
                continue
            before = now[now > 0] - 1
            before = before[is_s[before]]
            if len(before):
                suffixes, symbols, rank, n = grouped(before)
                order[feet[symbols] - 1 - rank] = suffixes
                feet -= n
    return order


def _induce_names(s: np.ndarray, is_s: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """As :func:`_induce`, for a string of many different symbols."""
    ends = np.cumsum(np.bincount(s))
    heads, feet = np.concatenate(([0], ends[:-1])).tolist(), ends.tolist()
    symbols, small, order = s.tolist(), is_s.tolist(), [-1] * len(s)
    for i in lms[::-1].tolist():
        feet[symbols[i]] -= 1
        order[feet[symbols[i]]] = i
    for i in order:  # also meets the suffixes that it places
        if i > 0 and not small[i - 1]:
            c = symbols[i - 1]
            order[heads[c]] = i - 1
            heads[c] += 1
    feet = ends.tolist()
    feet[0] = 0
    order[0] = len(s) - 1
    for at in range(len(s) - 1, -1, -1):
        i = order[at]
        if i > 0 and small[i - 1]:
            c = symbols[i - 1]
            feet[c] -= 1
            order[feet[c]] = i - 1
    return np.array(order, np.int32)


LONG_RUN = 500


def _has_long_run(text: np.ndarray) -> bool:
    changes = np.concatenate(([-1], np.flatnonzero(text[1:] != text[:-1]), [len(text) - 1]))
    return bool(np.diff(changes).max() > LONG_RUN)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes, or names from 0 on) in lexicographic order."""
    symbol = np.int16 if text.dtype == np.uint8 else np.int32
    induce = _induce_names if symbol is np.int32 or _has_long_run(text) else _induce
    s = np.append(text.astype(symbol) + symbol(1), symbol(0))
    is_s = _types(s)
    is_lms = np.append(False, is_s[1:] & ~is_s[:-1])
    lms = np.flatnonzero(is_lms).astype(np.int32)
    if len(lms) > 1:
        found = induce(s, is_s, lms)
        found = found[is_lms[found]]
        # Name the LMS substrings: equal ones, from one LMS position to the next, share a name.
        size = np.zeros(len(s), np.int32)
        size[lms] = np.append(np.diff(lms) + 1, 1)
        same = size[found[1:]] == size[found[:-1]]
        open_, at = np.flatnonzero(same), 0
        while len(open_):
            equal = s[found[1:][open_] + at] == s[found[:-1][open_] + at]
            same[open_[~equal]] = False
            at += 1
            open_ = open_[equal]
            open_ = open_[size[found[1:][open_]] > at]
        if same.any():
            names = np.empty(len(s), np.int32)
            names[found] = np.concatenate(([0], np.cumsum(~same)))
            lms = lms[suffix_array(names[lms])]
        else:
            lms = found
    return induce(s, is_s, lms)[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` (-1 for the first) and their common length.

    Where both suffixes are preceded by the same byte, the common length is one less
    than that of the position before; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.ndarray(n + 1, "<u8", padded.tobytes(), strides=(1,))
    i = np.arange(n, dtype=np.int32)
    known = (i > 0) & (before > 0) & (text[i - 1] == text[np.maximum(before, 1) - 1])
    fresh = np.flatnonzero(~known)
    length = np.zeros(n, np.int32)
    open_ = fresh[before[fresh] >= 0]
    while len(open_):
        a, b = open_ + length[open_], before[open_] + length[open_]
        room = n - np.maximum(a, b)
        differ = words[a] ^ words[b]
        equal = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8)
        length[open_] += np.minimum(equal, room).astype(np.int32)
        open_ = open_[(equal == 8) & (room > 8)]
    last = np.maximum.accumulate(np.where(known, 0, i))
    return before, length[last] - (i - last)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position on also start at another position."""
    before, common = common_prefixes(text, suffix_array(text))
    own = common >= length
    own[before[own]] = True
    return own
