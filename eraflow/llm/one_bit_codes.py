"""Approximate nearest neighbours by cosine from randomly rotated one-bit codes.

Each unit vector is turned by one random rotation and kept as the signs of its
components. A rotated query is rounded to few levels and kept as bit planes, so that
its inner product with a code is a count of common bits. That, divided by the inner
product of the vector with its own code, estimates the cosine without bias; the
error shrinks with the square root of the length and has a known bound. Only
vectors whose upper bound reaches the k-th best lower bound are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.llm.vectors import best, finite_vectors, nearest_in_blocks


#: Bits for each component of a query; rounding adds little to the error of the codes.
QUERY_BITS = 5


def random_rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits in 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    filled = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    filled[..., : packed.shape[-1]] = packed
    return filled.view(np.uint64)


def encode(units: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and the inner product of
    each vector with its own code as a unit vector."""
    turned = units.astype(np.float32) @ rotation
    own = np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])
    return words(turned > 0), own


def encode_queries(units: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rotated unit queries as bit planes, lowest first (queries x planes x words),
    and for each the lowest level, the step between levels and the sum of rounded components."""
    turned = units.astype(np.float32) @ rotation
    low = turned.min(axis=1, initial=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, initial=-1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    total = (low + step * levels).sum(axis=1, keepdims=True)
    planes = words((levels[:, None, :] >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None]) & 1)
    return planes, np.hstack([low, step, total])


def estimate(
    codes: np.ndarray, own: np.ndarray, planes: np.ndarray, scale: np.ndarray, dim: int, sigmas: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors with one query, and their error bounds."""
    low, step, total = scale
    common = sum((np.bitwise_count(codes & p).sum(axis=1, dtype=np.int64) << i) for i, p in enumerate(planes))
    positive = low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64) + step * common
    cosines = (2 * positive - total) / (np.sqrt(dim) * own)
    spread = np.sqrt(np.maximum(1 - own**2, 0) / max(dim - 1, 1)) + step / np.sqrt(12)
    return cosines, sigmas * spread / own + 1e-5


def nearest_by_cosine(
    df: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sigmas: float = 3.0,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` (same columns),
    its ``k`` nearest rows of ``df`` other than those with its own id.

    ``score`` is the cosine of the original vectors in double precision; ties go
    to the smaller id. ``sigmas`` widens the error bound: a true neighbour is
    missed only where an estimate is off by more. Vectors that are null, empty,
    zero or hold null or non-finite components take no part; vectors of another
    length than the query's are no candidates.
    """

    def usable(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    def index(vectors: np.ndarray) -> tuple:
        return encode(unit(vectors), random_rotation(vectors.shape[1], seed))

    def query_index(vectors: np.ndarray) -> tuple:
        return encode_queries(unit(vectors), random_rotation(vectors.shape[1], seed))

    def search(data: tuple, query: tuple) -> Iterator[tuple]:
        (ids, vectors, (codes, own)), (query_ids, asked, (planes, scales)) = data, query
        units, asked = unit(vectors), unit(asked)
        for j, query_id in enumerate(query_ids):
            cosines, error = estimate(codes, own, planes[j], scales[j], vectors.shape[1], sigmas)
            low = np.where(ids == query_id, -np.inf, cosines - error)
            reach = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            near = np.flatnonzero((cosines + error >= reach) & (ids != query_id))
            # summed row by row, so that equal vectors get equal scores
            exact = np.clip((units[near] * asked[j]).sum(axis=1), -1.0, 1.0)
            top = best(ids[near], exact, k)
            yield query_id, ids[near][top], exact[top]

    return nearest_in_blocks(usable(df), usable(queries), index, query_index, search, k, "double")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; safe for very large and very small components."""
    part = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return part / np.sqrt((part * part).sum(axis=1, keepdims=True))
