"""Exact search for the largest inner products with multi-resolution segment statistics.

A vector is cut into segments, each summed up by its mean and deviation. Two
vectors' statistics bound their squared distance from below, and with the known
lengths this bounds the inner product from above. Rows are sifted from few long
segments to many short ones; only survivors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.llm.vectors import best, finite_vectors, nearest_in_blocks

SEGMENT_LENGTHS = (16, 4, 2)
EXACT_DOUBLE = 2.0**53


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of each segment, both scaled by the square root of
    the segment's length. Zeros fill up the last segment.

    With these, the squared distance of two rows is a lower bound of that of
    the whole vectors, and their inner product an upper bound.
    """
    n, dim = vectors.shape
    pieces = np.pad(vectors, ((0, 0), (0, -dim % length))).reshape(n, -1, length)
    means = pieces.mean(axis=2)
    deviations = np.sqrt(((pieces - means[:, :, None]) ** 2).mean(axis=2))
    return np.sqrt(length) * np.concatenate([means, deviations], axis=1)


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of integer-valued doubles as 64-bit integers; products
    outside that range stop at its ends."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < EXACT_DOUBLE:
        return (vectors @ query).astype(np.int64)
    wide = [int(x) for x in query]
    products = [sum(int(a) * b for a, b in zip(row, wide, strict=True)) for row in vectors]
    return np.array([min(max(p, 1 - 2**63), 2**63 - 1) for p in products], np.int64)


def largest_products(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` (same columns),
    the ``k`` rows of ``df``, other than those with its own id, with the highest
    inner product of the components floor(``scale`` * x). Ties go to the smaller
    id. The result is exact.

    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors of another length than the query's are no candidates.
    """

    def usable(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows, id_col, vector_col)

    def index(vectors: np.ndarray) -> tuple:
        whole = np.floor(vectors * scale)
        return np.linalg.norm(whole, axis=1), *(segment_statistics(whole, n) for n in SEGMENT_LENGTHS)

    def search(data: tuple, query: tuple) -> Iterator[tuple]:
        (ids, vectors, (lengths, *levels)), (query_ids, asked, (query_lengths, *query_levels)) = data, query
        vectors, asked = np.floor(vectors * scale), np.floor(asked * scale)
        for j, query_id in enumerate(query_ids):
            coarse = levels[0] @ query_levels[0][j]
            slack = 1e-9 * lengths * query_lengths[j] + 1e-6
            near = np.flatnonzero(ids != query_id)
            if len(near) > 4 * k:
                # the exact scores of the most promising rows set the mark to reach
                promising = near[np.argpartition(-coarse[near], 4 * k)[: 4 * k]]
                mark = np.sort(exact_products(vectors[promising], asked[j]))[-k]
                near = near[coarse[near] + slack[near] >= mark]
                for stats, query_stats in zip(levels[1:], query_levels[1:], strict=True):
                    near = near[stats[near] @ query_stats[j] + slack[near] >= mark]
            scores = exact_products(vectors[near], asked[j])
            top = best(ids[near], scores, k)
            yield query_id, ids[near][top], scores[top]

    return nearest_in_blocks(usable(df), usable(queries), index, index, search, k, "long")
