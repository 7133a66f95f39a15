"""Cover trees over the parts of a batch of vectors, to find each part's nearest
codebook entry.

A node knows its centre, its radius and the run of parts that it covers. When one
entry is nearer to the centre than any other by more than twice the radius, all
parts of the node are nearest to it by the triangle inequality. Only the other nodes
are opened, down to comparisons of single parts. Distances are compared as integers,
so results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes with at most so many parts are not split further.
LEAF = 16
#: Parts are compared with all entries in groups of about so many pairs.
PAIRS = 1 << 20


@dataclass
class CoverTrees:
    """One tree for each part position of a batch. ``order`` numbers the parts
    (position * vectors + vector) so that each node covers the run from ``start`` to
    ``end``; its ``children`` are the nodes from ``child`` on."""

    vectors: int
    parts: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    children: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between integer vectors along the last axis."""
    d = np.subtract(a, b, dtype=np.int64)
    return np.einsum("...i,...i->...", d, d)


def cover_trees(vectors: np.ndarray, positions: int) -> CoverTrees:
    """Trees over the parts of integer ``vectors``, cut into ``positions`` parts.

    Children are chosen in turn: the node's own centre and then the first part that
    no child covers yet, each covering all parts within half the node's radius. The
    nodes of a level are split together.
    """
    count = len(vectors)
    parts = vectors.reshape(count, positions, -1).transpose(1, 0, 2).reshape(count * positions, -1)
    order = np.arange(len(parts))
    start = np.arange(positions) * count
    end, centre = start + count, parts[start]
    levels = []
    while len(start):
        node = np.repeat(np.arange(len(start)), end - start)
        place = _ranges(start, end)
        radius = np.zeros(len(start), np.int64)
        np.maximum.at(radius, node, squared(parts[order[place]], centre[node]))
        inside = ((end - start > LEAF) & (radius > 0))[node]
        node, place = node[inside], place[inside]
        owner, owner_centre, group = _cover(parts[order[place]], node, centre, radius)
        order[place] = order[place[np.argsort(group, kind="stable")]]
        children = np.bincount(owner, minlength=len(start))
        levels.append((centre, radius, start, end, children))
        sizes = np.bincount(group, minlength=len(owner))
        # a child's run begins where its parent's does, after those of earlier children
        before = np.cumsum(sizes) - sizes
        start = start[owner] + before - before[np.searchsorted(owner, owner)]
        end, centre = start + sizes, owner_centre
    centre, radius, start, end, children = map(np.concatenate, zip(*levels, strict=True))
    child = positions + np.cumsum(children) - children
    return CoverTrees(count, parts[order], order, centre, np.sqrt(radius), start, end, child, children)


def _cover(parts: np.ndarray, node: np.ndarray, centre: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, ...]:
    """Children for the nodes that ``parts`` lie in: the node and the centre of each
    child, ordered by node, and the child of each part."""
    group = np.zeros(len(parts), np.int64)
    owners, centres, made = [np.zeros(0, np.int64)], [parts[:0]], 0
    left = np.arange(len(parts))
    while len(left):
        owner, first, which = np.unique(node[left], return_index=True, return_inverse=True)
        chosen = parts[left[first]] if made else centre[owner]
        near = 4 * squared(parts[left], chosen[which]) <= radius[node[left]]
        group[left[near]] = made + which[near]
        owners.append(owner)
        centres.append(chosen)
        made += len(owner)
        left = left[~near]
    owner = np.concatenate(owners)
    by_node = np.argsort(owner, kind="stable")
    number = np.empty(made, np.int64)
    number[by_node] = np.arange(made)
    return owner[by_node], np.concatenate(centres)[by_node], number[group]


def nearest_runs(trees: CoverTrees, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, the end and the nearest entry (the first, if several) of runs that
    make up all parts in order. ``entries`` holds a codebook for each position."""
    found = []
    nodes = np.arange(len(entries))
    while len(nodes):
        start, end = trees.start[nodes], trees.end[nodes]
        entry, least, second = _nearest(trees.centre[nodes], start // trees.vectors, entries)
        margin = second - least - 2 * trees.radius[nodes]
        # roots are rounded; what is too close to tell is opened
        whole = (margin > 1e-9 * second) | (trees.radius[nodes] == 0)
        found.append((start[whole], end[whole], entry[whole]))
        leaf = ~whole & (trees.children[nodes] == 0)
        single = _ranges(start[leaf], end[leaf])
        found.append((single, single + 1, _nearest(trees.parts[single], single // trees.vectors, entries)[0]))
        opened = nodes[~whole & ~leaf]
        nodes = _ranges(trees.child[opened], trees.child[opened] + trees.children[opened])
    start, end, entry = map(np.concatenate, zip(*found, strict=True))
    in_order = np.argsort(start)
    return start[in_order], end[in_order], entry[in_order]


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one range after another."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _nearest(parts: np.ndarray, position: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part, its distance, and that of the second nearest."""
    entry, least, second = np.zeros(len(parts), np.int64), np.zeros(len(parts)), np.full(len(parts), np.inf)
    step = max(1, PAIRS // entries.shape[1])
    for i in range(0, len(parts), step):
        some = slice(i, i + step)
        far = squared(parts[some, None], entries[position[some]])
        entry[some] = far.argmin(axis=1)
        least[some] = np.sqrt(far.min(axis=1))
        if far.shape[1] > 1:
            second[some] = np.sqrt(np.partition(far, 1, axis=1)[:, 1])
    return entry, least, second
