"""Words as sequences of letters: what the letter models of a corpus are made of."""

from __future__ import annotations

import numpy as np

from tillframe.llm.text import Texts, Words, lower

SPACE = 32


def distinct_words(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters, start and end of each distinct word, and which of them each word is."""
    _, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
    return lower(texts.data), found.starts[first], found.ends[first], inverse


def word_grams(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of each word, and the space after it: the letter with those before it.

    A gram holds up to ``order`` (at most 8) bytes, the latest lowest.  It
    reaches back to the space before the word, never beyond.  Returns the
    grams in order, and the number of the word each belongs to.
    """
    length = ends - starts + 2  # with a space on both sides
    bounds = np.concatenate([[0], np.cumsum(length)])
    owner = np.repeat(np.arange(len(starts)), length)
    place = np.arange(bounds[-1]) - bounds[:-1][owner]
    spelled = np.full(bounds[-1], SPACE, np.uint64)
    inner = (place > 0) & (place < length[owner] - 1)
    spelled[inner] = letters[(starts[owner] + place - 1)[inner]]
    grams = spelled.copy()
    for back in range(1, order):
        grams[back:] |= np.where(place[back:] >= back, spelled[:-back] << np.uint64(8 * back), np.uint64(0))
    keep = place > 0
    return grams[keep], owner[keep]
