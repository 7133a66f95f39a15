"""Approximate reports against exact answers computed by DuckDB."""

import os

import pytest

from eraflow.plans import duckdb_sql as S
from eraflow.plans import queries as Q
from tests.oracle import duckdb_rows

LENGTHS_SQL = S._over_drug_eras(
    "SELECT drug_concept_id, date_diff('day', drug_era_start_date, drug_era_end_date) AS len FROM drug_eras"
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_have_allowed_rank(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, rows = duckdb_rows(tables, LENGTHS_SQL)
    lengths = {}
    for ing, n in rows:
        lengths.setdefault(ing, []).append(n)
    got = {r["drug_concept_id"]: r for r in Q.approx_era_length_quantiles(spark, tables).collect()}
    assert set(got) == set(lengths)
    for ing, values in lengths.items():
        values.sort()
        n = len(values)
        r = got[ing]
        assert r["eras"] == n and r["p50_days"] <= r["p90_days"]
        for q, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            # some position of v in the sorted lengths lies within 0.01 n of q n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (ing, q, v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_persons_within_tolerance(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, rows = duckdb_rows(tables, S.APPROX_PERSONS_PER_INGREDIENT_SQL)
    exact = dict(rows)
    got = {r["drug_concept_id"]: r["persons_estimate"] for r in Q.approx_persons_per_ingredient(spark, tables).collect()}
    assert set(got) == set(exact)
    for ing, n in exact.items():
        assert abs(got[ing] - n) <= 0.1 * n, (ing, got[ing], n)
