"""Banded bit-parallel edit distance between byte strings."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _letters(strings: list[bytes], before: int, after: int, pad: int) -> np.ndarray:
    """One column for each string, below ``before`` rows of padding."""
    out = np.full((before + max(map(len, strings)) + after, len(strings)), pad, np.int16)
    for k, s in enumerate(strings):
        out[before:before + len(s), k] = np.frombuffer(s, np.uint8)
    return out


def banded_distances(left: list[bytes], right: list[bytes], limit: int) -> np.ndarray:
    """Levenshtein distance of each pair, or ``limit + 1`` where it exceeds ``limit`` (at most 31).

    Only the ``2 * limit + 1`` diagonals that such a distance can use are kept,
    as bits of one word for each pair (Hyyro's band of Myers' algorithm), and
    all pairs advance together by one letter.
    """
    out = np.full(len(left), limit + 1, np.int64)
    near = [i for i, (a, b) in enumerate(zip(left, right)) if abs(len(a) - len(b)) <= limit]
    if not near:
        return out
    near.sort(key=lambda i: -len(right[i]))
    # A common start changes no distance, and makes every string longer than the limit.
    start = b"\0" * (limit + 1)
    a, b = [start + left[i] for i in near], [start + right[i] for i in near]
    rows, columns = np.array([len(s) for s in a]), np.array([len(s) for s in b])
    width = 2 * limit + 1
    pattern, text = _letters(a, limit, width + limit, 256), _letters(b, 0, 0, 257)
    every = np.uint64((1 << width) - 1)
    # Bit d stands for row column - limit + d; grows and falls: the distance against the row above.
    grows = np.full(len(a), every & ~np.uint64((1 << limit) - 1))
    falls = np.zeros(len(a), np.uint64)
    score = np.full(len(a), limit, np.int64)
    for j in range(1, int(columns[0]) + 1):
        n = int(np.searchsorted(-columns, -j, "right"))  # pairs that still have letters
        same = np.zeros(n, np.uint64)
        for d in range(width):
            same |= (pattern[j - 1 + d, :n] == text[j - 1, :n]).astype(np.uint64) << np.uint64(d)
        p, m = grows[:n], falls[:n]
        equal = ((((same & p) + p) ^ p) | same | m) & every
        right_up, right_down = (m | ~(equal | p)) & every, equal & p
        last = rows[:n] - j + limit  # the bit of the pattern's last row
        at = np.clip(last, 0, width - 1).astype(np.uint64)
        along = ((right_up >> at) & _ONE).astype(np.int64) - ((right_down >> at) & _ONE).astype(np.int64)
        down = 1 - ((equal >> np.uint64(width - 1)) & _ONE).astype(np.int64)
        score[:n] += np.where(last >= width - 1, down, along)
        grows[:n] = (right_down | ~((equal >> _ONE) | right_up)) & every
        falls[:n] = (equal >> _ONE) & right_up
    out[near] = np.minimum(score, limit + 1)
    return out
