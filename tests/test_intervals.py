import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eraflow.operators.intervals import merge_intervals, interval_timelines
from tests.walker import row_order, walk, walk_keyed

BASE = dt.date(2008, 1, 1)


def _frame(spark, rows):
    data = [(k, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=e)) for k, s, e in rows]
    return spark.createDataFrame(data, "k long, start_date date, end_date date")


def _collect(df):
    out = []
    for r in df.collect():
        out.append(
            (
                r["k"],
                (r["era_start_date"] - BASE).days,
                (r["era_end_date"] - BASE).days,
                r["record_count"],
                r["gap_days_non_stockpile"],
                r["gap_days_stockpile"],
            )
        )
    return sorted(out, key=row_order)


# (input intervals, expected eras) in day offsets for one key, window 30
CASES = [
    ([(0, 0)], [(0, 0, 1, 0, 0)]),
    ([(0, 15)], [(0, 15, 1, 0, 0)]),
    ([(0, 0), (100, 100)], [(0, 0, 1, 0, 0), (100, 100, 1, 0, 0)]),
    ([(0, 0), (29, 29)], [(0, 29, 2, 29, 29)]),
    ([(0, 0), (0, 29)], [(0, 29, 2, 0, -1)]),
    ([(0, 0), (40, 40), (80, 80)], [(0, 0, 1, 0, 0), (40, 40, 1, 0, 0), (80, 80, 1, 0, 0)]),
    ([(0, 0), (40, 45), (40, 80)], [(0, 0, 1, 0, 0), (40, 80, 2, 0, -5)]),
    ([(0, 0), (20, 25), (20, 50)], [(0, 50, 3, 20, 15)]),
    ([(0, 0), (0, 20)], [(0, 20, 2, 0, -1)]),
    ([(0, 20), (0, 35), (50, 50)], [(0, 50, 3, 15, -5)]),
    # rules the tests above leave open
    ([(0, 0), (30, 30)], [(0, 0, 1, 0, 0), (30, 30, 1, 0, 0)]),
    ([(0, 100), (10, 20), (110, 115)], [(0, 115, 3, 10, 0)]),
    ([(0, 10), (10, 20)], [(0, 20, 2, 0, -1)]),
    ([(0, 10), (11, 20)], [(0, 20, 2, 1, 1)]),
    ([(0, 10), (0, 10)], [(0, 10, 2, 0, -10)]),
    ([(0, 10), (5, 5)], [(0, 10, 2, 0, 0)]),
    ([(0, 0), (5, 5), (5, 5)], [(0, 5, 3, 5, 4)]),
    ([(0, 0), (0, 0)], [(0, 0, 1, 0, 0), (0, 0, 1, 0, 0)]),
    ([(0, 0), (0, 0), (10, 10)], [(0, 0, 1, 0, 0), (0, 10, 2, 10, 10)]),
    ([(0, 50), (0, 0), (40, 45)], [(0, 50, 3, 0, -6)]),
]


@pytest.mark.parametrize("records,expected", CASES)
def test_fixture_cases(spark, records, expected):
    assert walk(records) == expected
    got = _collect(merge_intervals(_frame(spark, [(1, s, e) for s, e in records]), ["k"]))
    assert got == sorted((1, *x) for x in expected)


def test_empty_and_negative_window(spark):
    df = _frame(spark, [(1, 0, 0), (1, 5, 9)])
    assert merge_intervals(df.limit(0), ["k"]).count() == 0
    assert merge_intervals(df, ["k"], persistence_days=-1).count() == 0


def _random_rows(rng, n_keys, n_rows, span):
    rows = []
    for _ in range(n_rows):
        k = rng.randrange(n_keys)
        s = rng.randrange(span)
        length = rng.choice([0, 0, 0, 1, 3, 10, 25, 40, 90, 200])
        rows.append((k, s, s + length))
    # repeated rows, including runs of zero-length copies
    rows += rng.sample(rows, n_rows // 5)
    rows += [(0, 7, 7)] * 9 + [(0, 500, 500)] * 3
    return rows


@pytest.mark.parametrize("window,zero_split,seed", [(30, True, 1), (30, False, 2), (0, True, 3), (0, False, 4), (5, True, 5), (100, True, 6)])
def test_matches_sequential_walk(spark, window, zero_split, seed):
    rng = random.Random(seed)
    rows = _random_rows(rng, 12, 600, 1500)
    got = _collect(merge_intervals(_frame(spark, rows), ["k"], persistence_days=window, zero_split=zero_split))
    assert got == walk_keyed(rows, window, zero_split)


def test_null_keys_and_partitioning_do_not_matter(spark):
    rng = random.Random(3)
    rows = _random_rows(rng, 4, 300, 400)
    data = [(None if k == 0 else k, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=e)) for k, s, e in rows]
    df = spark.createDataFrame(data, "k long, start_date date, end_date date")
    a = _collect(merge_intervals(df, ["k"]))
    b = _collect(merge_intervals(df.repartition(13).orderBy(F.rand(5)), ["k"]))
    assert a == b
    expected = walk_keyed([(None if k == 0 else k, s, e) for k, s, e in rows])
    assert a == expected


def test_repeats_combined_totals(spark):
    rows = [(1, 0, 0)] * 5 + [(1, 3, 3)]
    df = _frame(spark, rows)
    split = _collect(merge_intervals(df, ["k"]))
    combined = _collect(merge_intervals(df, ["k"], split_repeats=False))
    assert split == [(1, 0, 0, 1, 0, 0)] * 4 + [(1, 0, 3, 2, 3, 3)]
    assert combined == [(1, 0, 0, 4, 0, 0), (1, 0, 3, 2, 3, 3)]


def test_counts_sum_to_rows(spark):
    rng = random.Random(11)
    rows = _random_rows(rng, 30, 2000, 2000)
    out = merge_intervals(_frame(spark, rows), ["k"]).agg(F.sum("record_count")).first()[0]
    assert out == len(rows)


def test_interval_timelines(spark):
    rows = [(1, 5, 6), (1, 0, 3), (1, 0, 1), (1, 0, 1), (2, 9, 9)]
    got = {r["k"]: r for r in interval_timelines(_frame(spark, rows), ["k"]).collect()}
    assert got[1]["n_intervals"] == 4
    assert [((x["start_date"] - BASE).days, (x["end_date"] - BASE).days) for x in got[1]["intervals"]] == [
        (0, 1),
        (0, 1),
        (0, 3),
        (5, 6),
    ]


def test_hot_key_with_copies(spark):
    # one key holds a third of all rows, most of them copies of a few spans
    rng = random.Random(21)
    rows = _random_rows(rng, 40, 1200, 900)
    hot = [(999, s, s + n) for s, n in [(10, 0), (10, 5), (40, 0), (300, 20)] for _ in range(150)]
    hot += [(999, rng.randrange(900), rng.randrange(900) + 900) for _ in range(30)]
    rows += hot
    df = _frame(spark, rows)
    got = _collect(merge_intervals(df, ["k"]))
    assert got == walk_keyed(rows)
    hot_rows = [r for r in got if r[0] == 999]
    assert sum(r[3] for r in hot_rows) == len(hot)


@pytest.mark.parametrize("zero_split", [True, False])
def test_rows_counted_in_parts_add_up(spark, zero_split):
    rng = random.Random(5)
    # made-up records, most of them repeated
    rows = [(rng.randrange(3), s := rng.randrange(0, 90, 10), s + rng.choice([0, 0, 5])) for _ in range(200)]
    records = _frame(spark, rows)
    counted = records.groupBy("k", "start_date", "end_date", (F.rand(1) > 0.5).alias("part")).agg(F.count("*").alias("n"))
    want = _collect(merge_intervals(records, ["k"], persistence_days=8, zero_split=zero_split))
    assert _collect(merge_intervals(counted, ["k"], persistence_days=8, zero_split=zero_split, count_col="n")) == want
