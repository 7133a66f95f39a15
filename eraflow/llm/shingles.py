"""Word shingles of whole texts as sorted sets of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Many texts are hashed together with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
BASE = 0x2545F4914F6CDD1D
#: Texts are hashed in groups of about so many bytes, to bound memory.
GROUP_BYTES = 1 << 21


def _letter_values() -> np.ndarray:
    """A value for each byte: 0 for white space, the same for a-z and A-Z."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] += np.uint64(32)
    values[list(WHITE_SPACE)] = 0
    return values


LETTERS = _letter_values()


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers scrambled one to one (splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, text after text, and the number of
    words up to each text's end."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    values = LETTERS[data]
    inside = values > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = ends[ends < len(data)]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    position = np.arange(len(data))
    within = position - np.maximum.accumulate(np.where(first, position, 0))
    within[~inside] = 0
    powers = np.cumprod(np.full(int(within.max()) + 1, BASE, np.uint64))
    return mixed(np.add.reduceat(values * powers[within], starts)), np.searchsorted(starts, ends)


def joined(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of words, given the words' hashes by place."""
    out = hashes[0]
    for h in hashes[1:]:
        out = mixed(out * np.uint64(BASE) + h)
    return out


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``words``
    words. A text with fewer words has one shingle of all of them; a null text
    or one without words has none."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield from _sets(group, words)
            group, size = [], 0
    yield from _sets(group, words)


def _sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    hashes, ends = word_hashes(texts)
    count = len(hashes) - words + 1
    shingles = joined([hashes[i : i + count] for i in range(words)]) if count > 0 else hashes
    start = 0
    for end in ends:
        if end - start >= words:
            found = np.sort(shingles[start : end - words + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif end > start:
            yield joined([hashes[i : i + 1] for i in range(start, end)])
        else:
            yield np.zeros(0, np.uint64)
        start = end
