"""Both vector searches against a comparison with every row."""

import math

import numpy as np
import pytest

from eraflow.llm.one_bit_codes import encode, encode_queries, estimate, nearest_by_cosine, random_rotation, unit
from eraflow.llm.segment_search import largest_products, segment_statistics

SCHEMA = "vec_id long, embedding array<float>, score string"


def odd_rows():
    return [
        (900, None, ""),
        (901, [], ""),
        (902, [1.0, None] + [0.0] * 14, ""),
        (903, [math.nan] * 16, ""),
        (904, [math.inf] + [0.0] * 15, ""),
        (905, [1.0, 2.0], "too short for the others"),
    ]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    rows = centres[rng.integers(0, 6, 500)] + 0.6 * rng.standard_normal((500, 16))
    rows[100:200] = rows[100]  # a group of copies, whose ties go to the smaller id
    return rows.astype(np.float32)


def table(spark, vectors):
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + odd_rows(), SCHEMA)


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


@pytest.mark.parametrize("dim", [16, 64, 100])
def test_estimates_from_bits_lie_within_their_bounds(dim):
    rng = np.random.default_rng(5)
    vectors, queries = unit(rng.standard_normal((2000, dim))), unit(rng.standard_normal((5, dim)))
    rotation = random_rotation(dim, 7)
    codes, own = encode(vectors, rotation)
    for query, planes, scale in zip(queries, *encode_queries(queries, rotation), strict=True):
        cosines, error = estimate(codes, own, planes, scale, dim, 3.0)
        off = cosines - vectors @ query
        assert abs(off.mean()) < 0.02 and (np.abs(off) <= error).mean() > 0.99


def test_nearest_by_cosine_finds_the_true_neighbours(spark, vectors):
    df = table(spark, vectors)
    got = found(nearest_by_cosine(df, df.where("vec_id % 20 = 0 or vec_id > 899"), k=5))
    assert set(got) == set(range(0, 500, 20))
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, rows in got.items():
        cosines = exact @ exact[query]
        cosines[query] = -2
        best = np.lexsort((np.arange(500), -np.round(cosines, 12)))[:5]
        hits += len(set(best) & {i for i, _ in rows})
        assert np.allclose([s for _, s in rows], [cosines[i] for i, _ in rows])
    assert hits >= 0.95 * 5 * len(got)


def test_largest_products_are_exact(spark, vectors):
    df = table(spark, vectors)
    got = found(largest_products(df, df.where("vec_id % 20 = 0"), k=10))
    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    for query, rows in got.items():
        products = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(500), -products)) if i != query][:10]
        assert rows == [(i, products[i]) for i in order]


def test_few_zero_and_huge_vectors(spark):
    rows = [(1, [3e38] * 4, ""), (2, [-3e38] * 4, ""), (3, [0.0] * 4, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(nearest_by_cosine(df, df)) == {1: [(2, pytest.approx(-1))], 2: [(1, pytest.approx(-1))]}
    got = found(largest_products(df, df))
    assert [i for i, _ in got[1]] == [3, 2] and got[1][0][1] == 0 and got[1][1][1] < -(2**62)
    empty = df.limit(0)
    assert nearest_by_cosine(empty, empty).count() == largest_products(empty, empty).count() == 0


def test_segment_statistics_bound_products():
    rng = np.random.default_rng(5)
    a, b = rng.standard_normal((40, 13)), rng.standard_normal((30, 13))
    for length in (1, 2, 4, 16):
        assert (segment_statistics(a, length) @ segment_statistics(b, length).T >= a @ b.T - 1e-9).all()


@pytest.mark.parametrize("search", [nearest_by_cosine, largest_products])
def test_searches_never_send_a_whole_table_to_one_place(spark, vectors, scratch, search):
    table(spark, vectors).write.parquet(f"{scratch}/vectors")
    df = spark.read.parquet(f"{scratch}/vectors")
    plan = search(df, df.where("vec_id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
