"""Era, roll-up and export cases on small tables built here."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.operators import vocabulary as V
from eraflow.sources import sinks
from eraflow.sources.tables import (
    CONDITION_OCCURRENCE_COLUMNS,
    CONDITION_OCCURRENCE_TYPES,
    DRUG_EXPOSURE_COLUMNS,
    DRUG_EXPOSURE_TYPES,
)

X, Y = 903963, 948078


def _table(spark, columns, types, rows):
    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    full = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, schema)


def conditions(spark, rows):
    return _table(spark, CONDITION_OCCURRENCE_COLUMNS, CONDITION_OCCURRENCE_TYPES, rows)


def exposures_raw(spark, rows):
    return _table(spark, DRUG_EXPOSURE_COLUMNS, DRUG_EXPOSURE_TYPES, rows)


def d(text):
    return dt.datetime.strptime(text, "%Y%m%d").date()


def ingredient_rows(spark, rows):
    """rows: (ingredient, start, end[, unit, dose]) for person 0."""
    data = []
    for i, r in enumerate(rows):
        ing, s, e = r[:3]
        unit = r[3] if len(r) > 3 else None
        dose = r[4] if len(r) > 4 else None
        data.append((i, 0, ing, unit, dose, d(s), d(e)))
    return spark.createDataFrame(
        data,
        "drug_exposure_id long, person_id long, ingredient_concept_id long, unit_concept_id long, "
        "dose_value string, start_date date, end_date date",
    )


def csv_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        if not lines:
            lines.extend(body)
        else:
            lines.extend(body[1:])
    return lines


# the diagnosis records of FIXTURES.md, section 2.2
CONDITION_ROWS = [
    {"condition_occurrence_id": 165361, "person_id": 0, "condition_concept_id": 138525,
     "condition_start_date": "20100630", "condition_end_date": "20100630"},
    {"condition_occurrence_id": 142861, "person_id": 0, "condition_concept_id": 138525,
     "condition_start_date": "20100609", "condition_end_date": "20100609"},
    {"condition_occurrence_id": 178861, "person_id": 0, "condition_concept_id": 138525,
     "condition_start_date": "20091203", "condition_end_date": "20091203"},
    {"condition_occurrence_id": 208861, "person_id": 1, "condition_concept_id": 138525,
     "condition_start_date": "20120104", "condition_end_date": "20120201"},
]


def test_condition_eras_and_csv(spark, scratch):
    eras = E.condition_era(P.typed_conditions(conditions(spark, CONDITION_ROWS)))
    path = sinks.write_era_csv(spark, eras, "condition_era", scratch, "1")
    assert csv_lines(path) == [
        "condition_occurrence_id,person_id,condition_concept_id,condition_era_start_date,"
        "condition_era_end_date,condition_occurrence_count",
        "0,0,138525,20100609,20100630,2",
        "1,0,138525,20091203,20091203,1",
        "2,1,138525,20120104,20120201,1",
    ]


def test_empty_inputs_give_empty_results(spark):
    empty = conditions(spark, [])
    assert E.condition_era(P.typed_conditions(empty)).count() == 0
    ex = ingredient_rows(spark, [(X, "20080605", "20080605")]).limit(0)
    assert E.dose_era(ex).count() == 0
    assert E.drug_era(ex).count() == 0


def _vocabulary(spark):
    concept = spark.createDataFrame(
        [(89, "RxNorm", "Ingredient"), (103, "RxNorm", "Ingredient"), (120, "RxNorm", "Ingredient"),
         (23, "Diag", "Screening")],
        "concept_id long, vocabulary_id string, concept_class_id string",
    )
    ancestor = spark.createDataFrame([(103, 9012), (120, 890)], "ancestor_concept_id long, descendant_concept_id long")
    return concept, ancestor


# the exposure records of FIXTURES.md, section 2.3
ROLLUP_EXPOSURES = [
    {"drug_exposure_id": 1, "person_id": 10, "drug_concept_id": 9012, "drug_exposure_start_date": "20200419",
     "drug_exposure_end_date": "20200421", "dose_value": "100", "unit_concept_id": 30},
    {"drug_exposure_id": 2, "person_id": 11, "drug_concept_id": 890, "drug_exposure_start_date": "20200413",
     "days_supply": 20, "dose_value": "200", "unit_concept_id": 30},
    {"drug_exposure_id": 3, "person_id": 11, "drug_concept_id": 21, "drug_exposure_start_date": "20200413",
     "days_supply": 20, "dose_value": "200", "unit_concept_id": 30},
]


def _rolled(df):
    return sorted(
        (r["person_id"], r["ingredient_concept_id"], r["end_date"]) for r in df.collect()
    )


def test_ingredient_rollup(spark):
    concept, ancestor = _vocabulary(spark)
    mapping = V.drug_ingredient_map(concept, ancestor)
    got = _rolled(P.ingredient_exposures(exposures_raw(spark, ROLLUP_EXPOSURES), mapping))
    assert got == [(10, 103, d("20200421")), (11, 120, d("20200503"))]


def test_rollup_empty_vocabulary(spark):
    concept, ancestor = _vocabulary(spark)
    ex = exposures_raw(spark, ROLLUP_EXPOSURES)
    assert P.ingredient_exposures(ex, V.drug_ingredient_map(concept.limit(0), ancestor)).count() == 0
    assert P.ingredient_exposures(ex, V.drug_ingredient_map(concept, ancestor.limit(0))).count() == 0
    assert P.ingredient_exposures(ex.limit(0), V.drug_ingredient_map(concept, ancestor)).count() == 0


def test_saved_map_is_reused(spark, scratch):
    concept, ancestor = _vocabulary(spark)
    location = os.path.join(scratch, "map")
    V.save_ingredient_map(V.drug_ingredient_map(concept, ancestor), location)
    loaded = V.load_ingredient_map(spark, location)
    got = _rolled(P.ingredient_exposures(exposures_raw(spark, ROLLUP_EXPOSURES), loaded))
    assert got == [(10, 103, d("20200421")), (11, 120, d("20200503"))]


def test_two_ingredients_keep_largest(spark):
    concept, _ = _vocabulary(spark)
    ancestor = spark.createDataFrame([(103, 777), (120, 777)], "ancestor_concept_id long, descendant_concept_id long")
    rows = [dict(ROLLUP_EXPOSURES[0], drug_concept_id=777)]
    got = _rolled(P.ingredient_exposures(exposures_raw(spark, rows), V.drug_ingredient_map(concept, ancestor)))
    assert got == [(10, 120, d("20200421"))]


def _drug_rows(df):
    out = []
    for r in df.collect():
        span = r["drug_era_start_date"].strftime("%Y%m%d")
        if r["drug_era_end_date"] != r["drug_era_start_date"]:
            span += "-" + r["drug_era_end_date"].strftime("%Y%m%d")
        out.append((r["drug_concept_id"], span, r["drug_exposure_count"], r["gap_days"]))
    return out


DRUG_CASES = [
    ([(X, "20080605", "20080605")], False, [(X, "20080605", 1, 0)]),
    ([(X, "20080605", "20080605"), (Y, "20080331", "20080331")], False, [(X, "20080605", 1, 0), (Y, "20080331", 1, 0)]),
    (
        [(X, "20080605", "20080605"), (Y, "20080331", "20080331"), (Y, "20080331", "20080331")],
        False,
        [(X, "20080605", 1, 0), (Y, "20080331", 2, 0)],
    ),
    (
        [(X, "20080605", "20080605"), (Y, "20080331", "20080331"), (Y, "20080410", "20080410")],
        False,
        [(X, "20080605", 1, 0), (Y, "20080331-20080410", 2, 10)],
    ),
    (
        [(X, "20080605", "20080605"), (X, "20100901", "20100901"), (Y, "20080331", "20080331"),
         (Y, "20080410", "20080410")],
        False,
        [(X, "20100901", 1, 0), (X, "20080605", 1, 0), (Y, "20080331-20080410", 2, 10)],
    ),
    ([(X, "20080605", "20080605"), (X, "20080605", "20080605")], False, [(X, "20080605", 2, 0)]),
    ([(X, "20080605", "20080605"), (X, "20080605", "20080625")], False, [(X, "20080605-20080625", 2, 0)]),
    ([(X, "20080605", "20080605"), (X, "20080605", "20080625")], True, [(X, "20080605-20080625", 2, -1)]),
    (
        [(X, "20080605", "20080625"), (X, "20080605", "20080710"), (X, "20080725", "20080725")],
        False,
        [(X, "20080605-20080725", 3, 15)],
    ),
    (
        [(X, "20080605", "20080625"), (X, "20080605", "20080710"), (X, "20080725", "20080725")],
        True,
        [(X, "20080605-20080725", 3, -5)],
    ),
]


@pytest.mark.parametrize("rows,stockpile,expected", DRUG_CASES)
def test_drug_eras_in_published_order(spark, scratch, rows, stockpile, expected):
    eras = E.drug_era(ingredient_rows(spark, rows), stockpile=stockpile)
    table = "drug_era_stockpile" if stockpile else "drug_era_non_stockpile"
    ordered = sinks.era_csv_rows(eras, table).orderBy(F.col("drug_era_id").cast("long")).collect()
    got = []
    for r in ordered:
        span = r["drug_era_start_date"]
        if r["drug_era_end_date"] != span:
            span += "-" + r["drug_era_end_date"]
        got.append((int(r["drug_concept_id"]), span, int(r["drug_exposure_count"]), int(r["gap_days"])))
    assert got == expected


@pytest.mark.parametrize("rows,stockpile,expected", DRUG_CASES[:5])
def test_dose_eras_same_spans(spark, rows, stockpile, expected):
    eras = E.dose_era(ingredient_rows(spark, rows))
    got = sorted(
        (r["drug_concept_id"], r["dose_era_start_date"], r["dose_era_end_date"]) for r in eras.collect()
    )
    want = sorted(
        (ing, d(span[:8]), d(span[-8:])) for ing, span, _, _ in expected
    )
    assert got == want


def test_dose_era_csv(spark, scratch):
    rows = DRUG_CASES[4][0]
    path = sinks.write_era_csv(spark, E.dose_era(ingredient_rows(spark, rows)), "dose_era", scratch, "1")
    assert csv_lines(path) == [
        "dose_era_id,person_id,drug_concept_id,unit_concept_id,dose_value,dose_era_start_date,dose_era_end_date",
        "0,0,903963,,,20100901,20100901",
        "1,0,903963,,,20080605,20080605",
        "2,0,948078,,,20080331,20080410",
    ]
    back = sinks.read_era_csv(spark, path, "dose_era").collect()
    assert {r["unit_concept_id"] for r in back} == {""}


def test_drug_era_csv(spark, scratch):
    rows = DRUG_CASES[6][0]
    path = sinks.write_era_csv(spark, E.drug_era(ingredient_rows(spark, rows)), "drug_era_non_stockpile", scratch, "1")
    assert csv_lines(path) == [
        "drug_era_id,person_id,drug_concept_id,drug_era_start_date,drug_era_end_date,drug_exposure_count,gap_days",
        "0,0,903963,20080605,20080625,2,0",
    ]


def test_missing_condition_end_is_next_day(spark):
    rows = [dict(CONDITION_ROWS[0], condition_end_date=None)]
    typed = P.typed_conditions(conditions(spark, rows)).first()
    assert typed["end_date"] == d("20100701") and typed["end_imputed"]


def test_exposure_end_rules(spark):
    rows = [
        {"drug_exposure_id": 1, "person_id": 1, "drug_concept_id": 5, "drug_exposure_start_date": "20200413"},
        {"drug_exposure_id": 2, "person_id": 1, "drug_concept_id": 5, "drug_exposure_start_date": "20200413",
         "drug_exposure_end_date": "20200420", "days_supply": 30},
        {"drug_exposure_id": 3, "person_id": 1, "drug_concept_id": 5, "drug_exposure_start_date": "20200413",
         "days_supply": 0},
        {"drug_exposure_id": 4, "person_id": 1, "drug_concept_id": 5, "drug_exposure_start_date": "20200413",
         "days_supply": -3},
        {"drug_exposure_id": 5, "person_id": 1, "drug_concept_id": 5, "drug_exposure_start_date": "20200230"},
        {"drug_exposure_id": 6, "person_id": 1, "drug_concept_id": 5, "drug_exposure_start_date": "20200413",
         "drug_exposure_end_date": "2020-04-20"},
    ]
    ex = exposures_raw(spark, rows)
    typed = {r["drug_exposure_id"]: (r["end_date"], r["end_source"]) for r in P.typed_exposures(ex).collect()}
    assert typed == {
        1: (d("20200414"), "default"),
        2: (d("20200420"), "given"),
        3: (d("20200413"), "supply"),
    }
    reasons = {r["drug_exposure_id"]: r["reason"] for r in P.quarantine_exposures(ex).collect()}
    assert reasons == {4: "end_before_start", 5: "invalid_start", 6: "invalid_end"}


def test_two_doses_give_overlapping_drug_eras(spark):
    rows = [(X, "20080101", "20080111", 1, "100"), (X, "20080106", "20080116", 1, "200")]
    got = sorted(_drug_rows(E.drug_era(ingredient_rows(spark, rows))))
    assert got == [(X, "20080101-20080111", 1, 0), (X, "20080106-20080116", 1, 0)]
    per_ingredient = _drug_rows(E.drug_era(ingredient_rows(spark, rows), per_ingredient=True))
    assert per_ingredient == [(X, "20080101-20080116", 2, 0)]


def test_same_span_at_two_doses(spark):
    rows = [(X, "20080101", "20080111", 1, "100"), (X, "20080101", "20080111", 1, "100.0")]
    assert _drug_rows(E.drug_era(ingredient_rows(spark, rows))) == [(X, "20080101-20080111", 2, 0)]
    assert E.dose_era(ingredient_rows(spark, rows)).count() == 2
