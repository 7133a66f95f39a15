"""Eras from delivered CSV files made up for the test, in two date patterns."""

import os

import pytest

from eraflow.plans.files import build_eras_from_files
from tests.test_fixtures import d

# person, concept, start, end
CONDITIONS = [
    ("1", "50", "20100101", "20100105"),
    ("1", "50", "20100120", ""),  # ends the day after
    ("one", "50", "20100101", ""),
    ("2", "50", "20100231", ""),
    ("2", "50", "20100301", "20100201"),
]
# person, drug, start, end, days supply, dose, unit
EXPOSURES = [
    ("1", "7", "20100101", "", "10", "100", "9"),
    ("1", "7", "20100121", "20100125", "many", "100", "9"),  # the supply isn't needed
    ("1", "7", "20100201", "", "many", "100", "9"),
    ("3", "8", "20100101", "", "", "", ""),
    ("3", "6", "20100101", "", "", "", ""),  # of no ingredient
]
VOCABULARY = {
    "concept.csv": ["concept_id\tname\tdomain\tvocabulary\tclass", "100\ta\tDrug\tRxNorm\tIngredient", "101\tb\tDrug\trxnorm\tIngredient"],
    "ancestor.csv": ["ancestor\tdescendant", "100\t7", "100\t8", "101\t6"],
}


def deliver(folder, pattern):
    def date(text):
        try:
            return text and d(text).strftime(pattern)
        except ValueError:  # no real day: its digits in the same pattern
            return pattern.replace("%Y", text[:4]).replace("%m", text[4:6]).replace("%d", text[6:])

    conditions = [f"{i},{p},{c},{date(s)},{date(e)},,,,,," for i, (p, c, s, e) in enumerate(CONDITIONS)]
    exposures = [
        f"{i},{p},{c},{date(s)},{date(e)},,,,,{supply},,,{dose},{unit},,,," for i, (p, c, s, e, supply, dose, unit) in enumerate(EXPOSURES)
    ]
    files = VOCABULARY | {"conditions.csv": ["header" + "," * 10, *conditions, "1,2"], "exposures.csv": ["header" + "," * 17, *exposures]}
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    return [os.path.join(folder, name) for name in ("conditions.csv", "exposures.csv", "concept.csv", "ancestor.csv")]


@pytest.mark.parametrize("pattern,spark_pattern", [("%Y%m%d", "yyyyMMdd"), ("%Y-%m-%d", "yyyy-MM-dd")])
def test_eras_and_quarantine_of_delivered_files(spark, scratch, pattern, spark_pattern):
    out = os.path.join(scratch, "out")
    eras = build_eras_from_files(spark, *deliver(os.path.join(scratch, "in"), pattern), out, spark_pattern, suffix="x")
    got = {(r.table_name, r.person_id, r.concept_id, r.dose_value, r.start_date, r.end_date, r.record_count, r.gap_days) for r in eras.collect()}
    first, last = d("20100101"), d("20100125")
    assert got == {
        ("condition_era", 1, 50, None, first, d("20100121"), 2, None),
        ("dose_era", 1, 100, "100", first, last, None, None),
        ("dose_era", 3, 100, None, first, d("20100102"), None, None),
        *[(f"drug_era_{kind}", 1, 100, None, first, last, 2, 10) for kind in ("non_stockpile", "stockpile")],
        *[(f"drug_era_{kind}", 3, 100, None, first, d("20100102"), 1, 0) for kind in ("non_stockpile", "stockpile")],
    }
    reasons = {
        kind: sorted(r.reason for r in spark.read.parquet(os.path.join(out, f"quarantine_{kind}_x")).collect())
        for kind in ("condition", "exposure")
    }
    assert reasons == {
        "condition": ["bad_integer:person_id", "end_before_start", "invalid_start"],
        "exposure": ["bad_integer:days_supply"],
    }
