"""Streaming era stores against the batch jobs, with late records and a
restart from the checkpoint between deliveries."""

import os

import pytest
from pyspark.sql import functions as F
from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.sources import store as store_module
from eraflow.sources.delivered import classify_landing_lines
from eraflow.streaming.eras import condition_era_store, parquet_stream
from tests.test_fixtures import conditions


def _rows():
    # made-up diagnosis records for the test
    rows = []
    for i in range(60):
        person = i % 4
        day = 1 + (i * 7) % 28
        month = 1 + (i // 20)
        rows.append(
            {"condition_occurrence_id": i, "person_id": person, "condition_concept_id": 100 + (i % 2),
             "condition_start_date": f"2010{month:02d}{day:02d}", "condition_end_date": None,
             "condition_type_concept_id": 5}
        )
    # records arriving years late, a repeat and an invalid date
    rows.append(dict(rows[0], condition_occurrence_id=900, condition_start_date="20080101"))
    rows.append(dict(rows[1]))
    rows.append(dict(rows[2], condition_occurrence_id=901, condition_start_date="20100231"))
    return rows


def _deliver(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_condition_era_stream_matches_batch(spark, scratch):
    table = conditions(spark, _rows())
    incoming = os.path.join(scratch, "incoming")
    store = condition_era_store(os.path.join(scratch, "store"), person_buckets=4)
    checkpoint = os.path.join(scratch, "checkpoint")
    first = table.where(F.col("condition_occurrence_id") % 2 == 0)
    second = table.where(F.col("condition_occurrence_id") % 2 == 1)
    for part in (first, second):
        _deliver(part, incoming, 3)
        query = store.start(parquet_stream(spark, incoming, table.schema, 1), checkpoint)
        query.awaitTermination()
        query.stop()
    got = sorted(tuple(r) for r in store.eras(spark).select(*E.CONDITION_ERA_COLUMNS).collect())
    want = sorted(tuple(r) for r in E.condition_era(P.typed_conditions(table)).collect())
    assert got == want


def test_drug_and_dose_streams_match_batch(spark, scratch):
    from eraflow.streaming.eras import dose_era_store, drug_era_store
    from tests.test_fixtures import exposures_raw

    # made-up exposures for the test: two doses, repeats, a late record
    rows = []
    for i in range(40):
        rows.append(
            {"drug_exposure_id": i, "person_id": i % 3, "drug_concept_id": 10 + (i % 2),
             "drug_exposure_start_date": f"2010{1 + i // 10:02d}{1 + (i * 3) % 27:02d}", "days_supply": 5 + i % 7,
             "dose_value": "100" if i % 4 else "200", "unit_concept_id": 1}
        )
    rows.append(dict(rows[3], drug_exposure_id=900, drug_exposure_start_date="20070101"))
    rows.append(dict(rows[4]))
    table = exposures_raw(spark, rows)
    mapping = spark.createDataFrame([(10, 501), (11, 502)], "drug_concept_id long, ingredient_concept_id long")
    incoming = os.path.join(scratch, "incoming")
    drug = drug_era_store(os.path.join(scratch, "drug"), mapping, person_buckets=2)
    dose = dose_era_store(os.path.join(scratch, "dose"), mapping, person_buckets=2)
    for part in (table.where(F.col("drug_exposure_id") < 20), table.where(F.col("drug_exposure_id") >= 20)):
        _deliver(part, incoming, 2)
        for store, name in ((drug, "drug"), (dose, "dose")):
            q = store.start(parquet_stream(spark, incoming, table.schema, 1), os.path.join(scratch, f"ck_{name}"))
            q.awaitTermination()
            q.stop()
    exposures = P.ingredient_exposures(table, mapping)
    want_drug = sorted(tuple(r) for r in E.drug_era(exposures).collect())
    want_dose = sorted(tuple(r) for r in E.dose_era(exposures).collect())
    assert sorted(tuple(r) for r in drug.eras(spark).select(*E.DRUG_ERA_COLUMNS).collect()) == want_drug
    assert sorted(tuple(r) for r in dose.eras(spark).select(*E.DOSE_ERA_COLUMNS).collect()) == want_dose


def test_interrupted_and_replayed_batches_lose_and_repeat_nothing(spark, scratch, monkeypatch):
    table = conditions(spark, _rows())
    store = condition_era_store(os.path.join(scratch, "store"), person_buckets=2)
    first = table.where("condition_occurrence_id % 2 = 0")
    second = table.where("condition_occurrence_id % 2 = 1")
    store.apply_batch(first, 0)
    published = sorted(store.eras(spark).collect())
    # the new buckets are written, but the step that publishes them fails
    monkeypatch.setattr(store_module, "rename_path", lambda *_: False)
    with pytest.raises(OSError):
        store.apply_batch(second, 1)
    assert sorted(store.eras(spark).collect()) == published
    monkeypatch.undo()
    for batch, number in ((second, 1), (second, 1), (first, 0)):
        store.apply_batch(batch, number)
    got = sorted(tuple(r) for r in store.eras(spark).select(*E.CONDITION_ERA_COLUMNS).collect())
    assert got == sorted(tuple(r) for r in E.condition_era(P.typed_conditions(table)).collect())


def test_first_batch_without_a_valid_row_gives_an_empty_table(spark, scratch):
    # a made-up diagnosis on a day that does not exist
    bad = dict(_rows()[0], condition_start_date="20100231")
    store = condition_era_store(os.path.join(scratch, "store"))
    store.apply_batch(conditions(spark, [bad]), 0)
    assert store.eras(spark).columns == list(E.CONDITION_ERA_COLUMNS) and store.eras(spark).count() == 0
    store.apply_batch(conditions(spark, _rows()[:1]), 1)
    assert store.eras(spark).count() == 1
