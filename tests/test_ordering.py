"""Dense ids in the published order across many partitions."""

import datetime as dt
import random

from eraflow.operators.ordering import DRUG_ERA_ORDER, with_dense_ids


def test_dense_ids_follow_published_order(spark):
    rng = random.Random(5)
    base = dt.date(2009, 1, 1)
    rows = []
    for _ in range(5000):
        s = base + dt.timedelta(days=rng.randrange(900))
        rows.append((rng.randrange(300), rng.randrange(20), s, s + dt.timedelta(days=rng.randrange(60)), 1, 0))
    rows += rows[:50]  # exact repeats get ids too
    df = spark.createDataFrame(
        rows,
        "person_id long, drug_concept_id long, drug_era_start_date date, drug_era_end_date date, "
        "drug_exposure_count long, gap_days long",
    ).repartition(13)
    out = with_dense_ids(df, DRUG_ERA_ORDER, "drug_era_id").collect()
    ids = [r["drug_era_id"] for r in out]
    assert sorted(ids) == list(range(len(rows)))
    by_id = [tuple(r)[1:5] for r in sorted(out, key=lambda r: r["drug_era_id"])]
    expected = sorted(
        (r[0], r[1], r[2], r[3]) for r in rows
    )
    expected.sort(key=lambda t: (t[0], t[1], -t[2].toordinal(), t[3]))
    assert by_id == expected
