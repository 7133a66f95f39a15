"""Vector codes against Lloyd's algorithm by comparison with every entry."""

import numpy as np
import pytest

from eraflow.llm.cover_trees import cover_trees, nearest_runs, squared
from eraflow.llm.vector_codes import compressed, restored
from tests.llm.test_vector_search import odd_rows, table


def by_comparison(x, entries, rounds):
    """Codes, errors and codebooks of integer vectors (rows x positions x components)."""
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        far = squared(x[:, :, None], books[None])
        codes = far.argmin(axis=2)
        if last:
            return codes, far.min(axis=2).sum(axis=1), books
        for p, e in np.ndindex(books.shape[:2]):
            own = x[codes[:, p] == e, p]
            if len(own):
                books[p, e] = own.sum(axis=0) // len(own)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 4, (6, 16))[rng.integers(0, 6, 700)] + 0.2 * rng.standard_normal((700, 16))
    rows[200:450] = rows[200]  # a group of copies
    return rows.astype(np.float32)


@pytest.mark.parametrize("rows", [1, 5, 700])
def test_trees_find_the_nearest_entry_of_every_part(vectors, rows):
    x = np.floor(vectors[:rows].astype(float) * 8).astype(np.int32)
    entries = x[:40].reshape(-1, 4, 4).transpose(1, 0, 2)
    trees = cover_trees(x, 4)
    start, end, entry = nearest_runs(trees, entries)
    assert start[0] == 0 and end[-1] == rows * 4 and (start[1:] == end[:-1]).all()
    found = np.empty(rows * 4, int)
    found[trees.order] = np.repeat(entry, end - start)
    expected = squared(x.reshape(rows, 4, 1, 4), entries[None]).argmin(axis=2)
    assert (found.reshape(4, rows).T == expected).all()


def test_a_group_of_near_parts_is_assigned_as_a_whole():
    x = np.repeat(np.array([[0, 0], [5000, 5000]], np.int32), 500, axis=0) + np.arange(1000, dtype=np.int32)[:, None] % 7
    start, _, entry = nearest_runs(cover_trees(x, 1), np.array([[[0, 0], [5000, 5000]]]))
    assert len(start) == 2 and sorted(entry) == [0, 1]


def test_codes_equal_those_of_plain_comparisons(spark, vectors):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    try:
        coded, books = compressed(table(spark, vectors), 4, 20, 2, id_col="vec_id", keep=["score"])
        got = coded.orderBy("vec_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    x = np.floor(vectors.astype(float) * 256).astype(int).reshape(-1, 4, 4)
    codes, errors, expected = by_comparison(x, 20, 2)
    assert (books == expected).all()
    assert [r.vec_id for r in got] == list(range(len(vectors))) and {r.score for r in got} == {""}
    assert [list(r.code) for r in got] == codes.tolist() and [r.error for r in got] == errors.tolist()
    near = restored(codes, books)
    assert np.abs(near - vectors).mean() < 0.5 * np.abs(vectors.mean(axis=0) - vectors).mean()


def test_codes_of_tables_without_usable_vectors(spark):
    schema = "vec_id long, embedding array<float>, score string"
    for rows in ([], [r for r in odd_rows() if r[0] != 905]):
        coded, books = compressed(spark.createDataFrame(rows, schema))
        assert coded.columns == ["vec_id", "code", "error"] and coded.count() == 0 and books.size == 0


def test_parts_must_be_equal(spark):
    with pytest.raises(ValueError):
        compressed(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>"), positions=2)
