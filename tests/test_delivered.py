"""Delivered CSV files and landed lines: positional reads, ragged lines,
stray quotes, carriage returns, upserts and the change log."""

import os

from eraflow.operators import changes as C
from eraflow.sources import delivered as D
from tests.test_fixtures import conditions, exposures_raw

# made-up delivery for the test: one good line, ragged lines, a stray quote
CONDITION_FILE = (
    "condition_occurrence_id,person_id,condition_concept_id,condition_start_date,condition_end_date,"
    "condition_type_concept_id,stop_reason,provider_id,visit_occurrence_id,condition_source_value,"
    "condition_source_concept_id\r\n"
    "1,10,100,20100101,20100105,5,,,,abc,7\r\n"
    "2,10,100,20100101\r\n"
    "3,10,100,20100101,20100105,5,,,,abc,7,extra\r\n"
    '4,11,100,20100102,,5,,,,said "see chart,\r\n'
    "\r\n"
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_read_clinical_csv_drops_ragged_lines(spark, scratch):
    path = _write(os.path.join(scratch, "in"), "CDM_CONDITION_OCCURRENCE.csv", CONDITION_FILE)
    df = D.read_clinical_csv(spark, path, "condition")
    rows = {r["condition_occurrence_id"]: r for r in df.collect()}
    assert sorted(rows) == ["1", "4"]
    assert rows["4"]["condition_source_value"] == 'said "see chart'
    assert rows["4"]["condition_end_date"] is None
    assert rows["1"]["condition_source_concept_id"] == "7"
    # a narrow selection drops the same lines
    assert df.select("person_id").count() == 2


def test_landed_lines_match_file_read(spark):
    lines = [(i + 1, line) for i, line in enumerate(CONDITION_FILE.split("\n")[:-1])]
    landed = spark.createDataFrame(
        [("CDM_CONDITION_OCCURRENCE_1.csv", n, text) for n, text in lines], "file_name string, line_no long, line string"
    )
    loaded = D.load_landed_csv(landed, "condition")
    assert sorted(r["condition_occurrence_id"] for r in loaded.collect()) == ["1", "4"]
    report = D.malformed_line_report(landed).first()
    assert (report["data_lines"], report["kept_lines"], report["dropped_lines"]) == (5, 2, 3)
    status = {r["line_no"]: r["status"] for r in D.classify_landing_lines(landed).collect()}
    assert status == {1: "header", 2: "kept", 3: "dropped", 4: "dropped", 5: "kept", 6: "dropped"}


def test_vocabulary_round_trip(spark, scratch):
    concept = spark.createDataFrame(
        [(1, "a", "Drug", "RxNorm ", "Ingredient", None), (2, "b é", "Drug", "rxnorm", "ingredient ", "D")],
        "concept_id long, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, "
        "invalid_reason string",
    )
    path = os.path.join(scratch, "CONCEPT.csv")
    D.write_delimited(concept, path, "\t")
    back = sorted(tuple(r) for r in D.read_vocabulary_csv(spark, path).collect())
    assert back == [(1, "RxNorm ", "Ingredient"), (2, "rxnorm", "ingredient ")]


def test_upsert_replaces_by_id_and_quarantines(spark):
    # made-up stored rows and delivered lines, one with a corrupted concept id
    stored = conditions(
        spark,
        [
            {"condition_occurrence_id": 1, "person_id": 10, "condition_concept_id": 100,
             "condition_start_date": "20090101", "condition_type_concept_id": 5},
            {"condition_occurrence_id": 1, "person_id": 10, "condition_concept_id": 100,
             "condition_start_date": "20090101", "condition_type_concept_id": 5},
            {"condition_occurrence_id": 9, "person_id": 12, "condition_concept_id": 100,
             "condition_start_date": "20090101", "condition_type_concept_id": 5},
        ],
    )
    text = [
        "h",
        "1,10,100,20100101,,5,,,,x,",
        "1,10,100,20100301,,5,,,,y,",
        "2,10,1x0,20100101,,5,,,,z,",
        "3,10,100,20100230,,5,,,,w,",
    ]
    landed = spark.createDataFrame(
        [("CDM_CONDITION_OCCURRENCE_a.csv", i + 1, t) for i, t in enumerate(text)],
        "file_name string, line_no long, line string",
    )
    merged, quarantined = C.upsert_landed_records(stored, D.load_landed_csv(landed, "condition"), "condition")
    got = sorted((r["condition_occurrence_id"], r["condition_start_date"], r["condition_source_value"]) for r in merged.collect())
    assert got == [(1, "20100301", "y"), (9, "20090101", None)]
    assert sorted(r["problem"] for r in quarantined.collect()) == ["bad_integer:condition_concept_id", "invalid_start"]


def test_change_log_latest_wins(spark):
    # made-up exposures and change log for the test
    base = exposures_raw(
        spark,
        [
            {"drug_exposure_id": 1, "person_id": 10, "drug_concept_id": 5, "drug_exposure_start_date": "20100101",
             "sig": "keep"},
            {"drug_exposure_id": 2, "person_id": 11, "drug_concept_id": 5, "drug_exposure_start_date": "20100101"},
            {"drug_exposure_id": 3, "person_id": 12, "drug_concept_id": 5, "drug_exposure_start_date": "20100101"},
        ],
    )
    schema = (
        "change_id long, op string, drug_exposure_id long, person_id long, drug_concept_id long, "
        "drug_exposure_start_date string, drug_exposure_end_date string, days_supply int, dose_value string, "
        "unit_concept_id long, changed_at timestamp, source_batch string"
    )
    import datetime as dt

    t = dt.datetime(2013, 1, 2)
    updates = spark.createDataFrame(
        [
            (10, "u ", 1, 10, 6, "20100102", None, 3, None, None, t + dt.timedelta(hours=2), "b"),
            (11, "U", 1, 10, 7, "20100103", None, 3, None, None, t + dt.timedelta(hours=1), "b"),
            (12, "d", 2, None, None, None, None, None, None, None, t, "b"),
            (12, "d", 2, None, None, None, None, None, None, None, t, "b"),
            (13, "I", 4, 13, 8, "20100105", None, 1, "5", None, t, "b"),
            (14, "X", 3, 12, 9, "20100105", None, 1, None, None, t, "b"),
        ],
        schema,
    )
    out = {r["drug_exposure_id"]: r for r in C.apply_exposure_changes(base, updates).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1]["drug_concept_id"] == 6 and out[1]["sig"] == "keep"
    assert out[3]["drug_concept_id"] == 5
    assert out[4]["dose_value"] == "5" and out[4]["sig"] is None
    persons = {r["person_id"]: r["n_changes"] for r in C.changed_persons(base, updates).collect()}
    assert persons == {10: 2, 11: 1, 13: 1}
