"""Vectors compressed to one byte for each of their parts, by Lloyd's algorithm.

Components become integers. Each part position has a codebook, which starts from the
vectors with the smallest ids and moves to the means of the parts nearest to it. Cover
trees are built once for every batch of rows and stored; each round sends codebooks
out and one sum for each entry back.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eraflow.llm.cover_trees import cover_trees, nearest_runs, squared
from eraflow.session import stored

#: Scaled components beyond this size count as this size, so that sums stay exact.
LARGEST = 1 << 26


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null or empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors * float(scale)), -LARGEST, LARGEST).astype(np.int32)


def compressed(
    rows: DataFrame,
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, np.ndarray]:
    """A code for each row and the codebooks (positions x entries x components).

    The rows hold the id, the columns named by ``keep``, ``code`` (one byte for each
    part) and ``error``, the squared distance between the scaled vector and what its
    code stands for. Left out are rows whose vector is null, empty, not finite or of
    another length than that of the smallest id. With fewer vectors than ``entries``,
    codebooks are as short; without any, they are empty.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.where(is_finite(vector)).select(id_col, *keep, vector.alias("_vector"))
    first = [r[0] for r in usable.orderBy(id_col, "_vector").limit(entries).select("_vector").collect()]
    length = len(first[0]) if first else positions
    if length % positions:
        raise ValueError(f"vectors of {length} components have no {positions} equal parts")
    first = [v for v in first if len(v) == length]
    books = whole_numbers(np.array(first).reshape(-1, positions, length // positions), scale).transpose(1, 0, 2)
    usable = usable.where(F.size("_vector") == length)
    trees = stored(usable.mapInArrow(_planted(positions, scale), "rows binary, trees binary"))
    for _ in range(rounds if first else 0):
        books = _moved(trees, books)
    kept = usable.drop("_vector")
    schema = kept.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    return trees.mapInArrow(_coded(books), schema), books


def restored(codes: np.ndarray, books: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vectors that codes (rows x positions) stand for."""
    return (books[np.arange(len(books)), codes].reshape(len(codes), -1) + 0.5) / scale


def _planted(positions: int, scale: int):
    """Makes one row of each batch: its other columns, and trees over its vectors."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column(batch.num_columns - 1)
            vectors = column.flatten().to_numpy().reshape(batch.num_rows, -1)
            others = pa.Table.from_batches([batch]).drop_columns("_vector")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, others.schema) as writer:
                writer.write_table(others)
            trees = pickle.dumps(cover_trees(whole_numbers(vectors, scale), positions))
            yield pa.RecordBatch.from_pydict({"rows": [sink.getvalue().to_pybytes()], "trees": [trees]})

    return plant


def _moved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean of the parts nearest to
    it, rounded down; unused ones stay."""
    names = ["position", "entry", "component", "total"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last component counts the parts
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for cell in batch.column("trees"):
                tree = pickle.loads(cell.as_py())
                start, end, entry = nearest_runs(tree, books)
                running = np.zeros((len(tree.parts) + 1, books.shape[2]), np.int64)
                np.cumsum(tree.parts, axis=0, out=running[1:])
                sums = np.column_stack([running[end] - running[start], end - start])
                np.add.at(totals, (start // tree.vectors, entry), sums)
        place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(totals[place])], names=names)

    sums = trees.mapInArrow(add, "position long, entry long, component long, total long")
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for *place, total in sums.groupBy(*names[:3]).agg(F.sum("total")).collect():
        totals[tuple(place)] = total
    count = totals[..., -1:]
    return np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books).astype(np.int32)


def _coded(books: np.ndarray):
    """Turns stored trees back into rows, with the code and the error of each."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), batch.column("trees"), strict=True):
                tree = pickle.loads(trees.as_py())
                start, end, entry = nearest_runs(tree, books)
                entry = np.repeat(entry, end - start)
                position = np.arange(len(entry)) // tree.vectors
                codes, errors = np.empty(len(entry), np.uint8), np.empty(len(entry), np.int64)
                codes[tree.order] = entry
                errors[tree.order] = squared(tree.parts, books[position, entry])
                codes = [c.tobytes() for c in codes.reshape(-1, tree.vectors).T]
                table = pa.ipc.open_stream(rows.as_py()).read_all()
                table = table.append_column("code", pa.array(codes, pa.binary()))
                table = table.append_column("error", pa.array(errors.reshape(-1, tree.vectors).sum(axis=0)))
                yield from table.to_batches()

    return code
