"""Laws of the interval merge on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eraflow.operators.intervals import merge_intervals
from tests.walker import walk_keyed

BASE = dt.date(2010, 1, 1)

records = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 200), st.sampled_from([0, 0, 1, 5, 29, 30, 31, 60])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, window=st.sampled_from([0, 1, 30, 45]), zero_split=st.booleans())
def test_merge_laws(spark, rows, window, zero_split):
    data = [(k, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)) for k, s, n in rows]
    df = spark.createDataFrame(data, "k long, start_date date, end_date date")
    out = merge_intervals(df, ["k"], persistence_days=window, zero_split=zero_split).collect()
    # counts add up to the input rows
    assert sum(r["record_count"] for r in out) == len(rows)
    # gap measures: non-stockpile is never negative and never below stockpile
    assert all(r["gap_days_non_stockpile"] >= 0 for r in out)
    assert all(r["gap_days_non_stockpile"] >= r["gap_days_stockpile"] for r in out)
    # every record lies inside an era of its key
    for k, s, e in data:
        assert any(r["k"] == k and r["era_start_date"] <= s and e <= r["era_end_date"] for r in out)
    # and the eras are the sequential walk's eras
    got = sorted(
        (r["k"], (r["era_start_date"] - BASE).days, (r["era_end_date"] - BASE).days, r["record_count"],
         r["gap_days_non_stockpile"], r["gap_days_stockpile"])
        for r in out
    )
    assert got == walk_keyed([(k, s, s + n) for k, s, n in rows], window, zero_split)
