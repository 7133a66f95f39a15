"""Maximal repeats of a set of texts from an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DIVERSE = -1


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes sorted by their first ``depth`` symbols at least, and for each
    power of two up to that the rank of every substring of that length."""
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    length = 1
    while True:
        rank = ranks[-1]
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        pair = rank * (len(rank) + 2) + after
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.append(False, pair[1:] != pair[:-1]))
        ranks.append(new)
        length *= 2
        if length >= depth or length >= len(rank):
            return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """For each suffix in order, the symbols it shares with the one before."""
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    n = len(order)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        equal = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        for part in (a, b, shared):
            part[equal] += 1 << level
    return np.append(0, shared)


def repeat_intervals(texts: list[bytes], least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The sorted suffixes of ``texts``, joined with one byte between them, and
    the maximal repeats of ``least`` bytes or more as (length, first, end): the
    suffixes from ``first`` to before ``end`` in order start with the repeat.

    The intervals of common prefixes nest like a tree; a stack scans them. An
    interval is left-extensible when all its suffixes follow the same byte.
    """
    if not texts:
        return np.zeros(0, np.int64), []
    joined = np.frombuffer(b"\0".join(texts), np.uint8).astype(np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts])[:-1] - 1
    joined[ends] = 256 + np.arange(len(ends))  # no two texts share what lies between them
    order, ranks = suffix_order(joined, max(map(len, texts)))
    shared = common_prefixes(order, ranks)
    before = np.where(order > 0, joined[order - 1], 256 + len(ends))
    after = np.append(shared[1:], 0)  # what each suffix shares with the next
    after[after < least] = 0
    kept = np.flatnonzero((after > 0) | (shared >= least))
    return order, nested_repeats(kept.tolist(), after[kept].tolist(), before[kept].tolist())


def nested_repeats(places: list[int], lengths: list[int], lefts: list[int]) -> list[tuple[int, int, int]]:
    """The maximal repeats among suffixes, given their places in the order, what
    each shares with the next, and the byte before each."""
    found = []
    stack: list[list[int]] = []  # length, first suffix, byte before all of them
    for place, length, left in zip(places, lengths, lefts, strict=True):
        start = place
        while stack and stack[-1][0] > length:
            repeat, start, common = stack.pop()
            left = common if common == left else DIVERSE
            if left == DIVERSE:
                found.append((repeat, start, place + 1))
        if stack and stack[-1][0] == length:
            if stack[-1][2] != left:
                stack[-1][2] = DIVERSE
        elif length:
            stack.append([length, start, left])
    return found


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every repeat of ``least`` bytes or more within and between ``texts`` that
    cannot be extended to either side without losing an occurrence: its length
    and all places where it starts, in the texts joined with one byte between."""
    order, found = repeat_intervals(texts, least)
    for length, first, end in found:
        yield length, order[first:end]
