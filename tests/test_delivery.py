"""A made-up delivery taken into small clinical tables, and the versions of the store."""

import os

from eraflow.operators.changes import replace_changed_exposures, split_by_ids
from eraflow.operators.eras import (
    dose_era_from_doses,
    dose_era_from_merge,
    drug_era_from_doses,
    drug_era_from_merge,
    eras_with_doses,
    exposure_merge,
)
from eraflow.operators.prepare import ingredient_intervals
from eraflow.plans.delivery import era_changes, era_store, rebuild_eras, take_in_delivery
from tests.test_fixtures import conditions, d, exposures_raw

CONDITION = {"condition_concept_id": 50, "condition_type_concept_id": 1}
EXPOSURE = {"drug_concept_id": 1, "drug_type_concept_id": 1}
UPDATES = (
    "change_id long, op string, drug_exposure_id long, person_id long, drug_concept_id long, drug_exposure_start_date string, "
    "drug_exposure_end_date string, days_supply int, dose_value string, unit_concept_id long, changed_at timestamp, source_batch string"
)


def tables(spark):
    diagnoses = [
        {"condition_occurrence_id": i, "person_id": i, "condition_start_date": "20100101", "condition_end_date": "20100102"}
        for i in range(1, 5)
    ]
    drugs = [
        {"drug_exposure_id": i, "person_id": i, "drug_exposure_start_date": "20100101", "drug_exposure_end_date": "20100110"}
        for i in (1, 2, 2, 3)
    ]
    lines = [
        ("CDM_CONDITION_OCCURRENCE_1.csv", 2, "1,1,50,20100101,20100109,1,,,,,"),  # a later end
        ("CDM_CONDITION_OCCURRENCE_1.csv", 3, "9,2,50,20100103,20100104,1,,,,,"),  # continues person 2's era
        ("CDM_CONDITION_OCCURRENCE_1.csv", 4, "3,3,50,2010,,1,,,,,"),
        ("CDM_CONDITION_OCCURRENCE_1.csv", 5, "too,short"),
    ]
    changes = [(1, "d ", 3, *[None] * 7, dt("20110101"), "b"), (2, "x", 1, *[None] * 7, dt("20110101"), "b")]
    return (
        conditions(spark, [r | CONDITION for r in diagnoses]),
        exposures_raw(spark, [r | EXPOSURE for r in drugs]),
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
        spark.createDataFrame(changes, UPDATES),
        spark.createDataFrame([(1, 100)], "drug_concept_id long, ingredient_concept_id long"),
    )


def dt(text):
    import datetime

    return datetime.datetime.combine(d(text), datetime.time())


def test_a_delivery_reports_the_eras_it_changes_once(spark, scratch):
    saved = {}

    def save(run):
        def write(rows, name):
            path = os.path.join(scratch, f"{run}_{name}")
            rows.write.parquet(path)
            saved[name] = spark.read.parquet(path)
            return saved[name]

        return write

    store = era_store(spark, os.path.join(scratch, "eras"), person_buckets=3)
    diagnoses, drugs, *delivery = tables(spark)
    got = take_in_delivery(store, diagnoses, drugs, *delivery, save("first")).collect()
    assert sorted((r.table_name, r.person_id, r.end_date, r.change, r.old_record_count, r.new_record_count) for r in got) == [
        ("condition_era", 1, d("20100102"), "removed", 1, None),
        ("condition_era", 1, d("20100109"), "added", None, 1),
        ("condition_era", 2, d("20100102"), "removed", 1, None),
        ("condition_era", 2, d("20100104"), "added", None, 2),
        ("dose_era", 3, d("20100110"), "removed", None, None),
        ("drug_era_non_stockpile", 3, d("20100110"), "removed", 1, None),
        ("drug_era_stockpile", 3, d("20100110"), "removed", 1, None),
    ]
    assert sorted(r.line_no for r in saved["quarantine"].collect()) == [4, 5]
    again = take_in_delivery(store, saved["condition_occurrence"], saved["drug_exposure"], *delivery, save("second"))
    assert again.count() == 0

    # the first version is still there, and only buckets of named persons were rewritten
    assert era_changes(store.as_of(0), store).count() == 7
    assert store.differing(store, "dose_era") == []
    old = store.as_of(0).read("condition_era").count()
    unused = store.unused(keep=1)
    assert old == 4 and unused and all(os.path.exists(p) for p in unused)
    assert not any(p in f for p in unused for f in store.read("condition_era").inputFiles())
    assert store.unused(keep=9) == []


def test_only_changed_exposures_are_replaced(spark):
    _, drugs, _, changes, _ = tables(spark)
    kept = replace_changed_exposures(drugs, changes)
    assert sorted(r.drug_exposure_id for r in kept.collect()) == [1, 2, 2]


def test_rows_of_other_ids_are_set_apart_without_a_shuffle(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, id) as id", "id % 7 as value")
    named = spark.range(0, 6000, 100).union(spark.sql("select cast(null as bigint) as id"))
    near, far = split_by_ids(rows, named, "id")
    assert sorted(r.value for r in near.unionByName(far).collect()) == sorted(r.value for r in rows.collect())
    assert far.join(named, "id").count() == 0 and near.join(named, "id").count() == 30
    assert near.count() < 100
    plan = far._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stored_eras_are_compared_and_derived_with_one_shuffle(spark, scratch):
    diagnoses, drugs, _, _, ingredients = tables(spark)
    store = era_store(spark, os.path.join(scratch, "compared"), person_buckets=2)
    rebuild_eras(store, [0, 1], diagnoses, drugs, ingredients)
    merged = exposure_merge(ingredient_intervals(drugs, ingredients), count_col="record_count")
    eras = eras_with_doses(merged).localCheckpoint()
    for rows, expected in (
        (dose_era_from_doses(eras), dose_era_from_merge(merged)),
        (drug_era_from_doses(eras), drug_era_from_merge(merged)),
        (drug_era_from_doses(eras, stockpile=True), drug_era_from_merge(merged, stockpile=True)),
    ):
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.columns == expected.columns and sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
    assert era_changes(store, store).count() == 0
