"""Suffix arrays over streams of tokens, sorted by prefix doubling in numpy."""

from __future__ import annotations

import numpy as np

from roadstats.llm.words import Words


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Where each suffix of ``tokens`` begins, in the order of the suffixes; a suffix precedes longer ones that begin with it."""
    order, size, step = np.argsort(tokens, kind="stable"), len(tokens), 1
    changed = np.diff(tokens[order], prepend=tokens[order[:1]]) != 0
    while True:
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(changed)
        if not size or rank[order[-1]] == size - 1:
            return order
        # Suffixes are in order by their first `step` tokens; the rank of what follows gives as many again.
        pair = rank * (size + 1)
        pair[:max(0, size - step)] += rank[step:] + 1
        order = np.argsort(pair, kind="stable")
        changed, step = np.diff(pair[order], prepend=pair[order[:1]]) != 0, 2 * step


def repeat_intervals(words: Words, kinds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of at least ``n`` tokens, in suffix array order, and whether each opens an interval.

    The suffixes of one interval share a prefix of ``n`` or more tokens.  Texts of
    different ``kinds`` share none, and no prefix runs beyond the end of its text.
    """
    owner, texts = words.owner(), len(kinds)
    _, names = np.unique(words.hashes, return_inverse=True)
    _, names = np.unique(names * (int(kinds.max(initial=0)) + 1) + kinds[owner], return_inverse=True)
    # Each text ends with a mark of its own, which equals nothing else.
    stream = np.empty(len(names) + texts, np.int64)
    place = np.arange(len(names)) + owner
    stream[place] = names
    stream[words.first[1:] + np.arange(texts)] = len(names) + np.arange(texts)
    token = np.full(len(stream), -1)
    token[place] = np.where(np.arange(len(names)) + n <= words.first[1:][owner], np.arange(len(names)), -1)
    order = suffix_array(stream)
    order = order[token[order] >= 0]
    common = np.ones(max(0, len(order) - 1), bool)
    for step in range(n):
        common &= stream[order[1:] + step] == stream[order[:-1] + step]
    return token[order], np.concatenate([[True], ~common])[:len(order)]
