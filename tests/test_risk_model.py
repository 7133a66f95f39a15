"""The forecast of first diagnoses on made-up histories, in which one drug's users get
the condition far more often."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from eraflow.operators.risk_model import diagnosis_risks

DAY = dt.date(2011, 1, 1)


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(4)
    drugs, conditions = [], []
    for person in range(1500):
        year = rng.choice([2010, 2011])  # the year to learn from, or the one to foresee
        exposed = rng.random() < 0.3
        drugs.append((person, 7 if exposed else 8, dt.date(2009, 5, 1)))
        if rng.random() < (0.6 if exposed else 0.05):
            conditions.append((person, 50, dt.date(year, 1, 1) + dt.timedelta(rng.randrange(365))))
    people = [(p, 8507 + p % 2, 1950 + p % 40) for p in range(1400)]
    spans = [(p, dt.date(2008, 1, 1), dt.date(2011, 12, 31)) for p in range(1500)]
    return [
        spark.createDataFrame(conditions, "person_id long, condition_concept_id long, condition_era_start_date date"),
        spark.createDataFrame(drugs, "person_id long, drug_concept_id long, drug_era_start_date date"),
        spark.createDataFrame(people, "person_id long, gender_concept_id long, year_of_birth int"),
        spark.createDataFrame(spans, "person_id long, first_day date, last_day date"),
    ]


def test_forecast_beats_the_base_rate(history):
    rows = diagnosis_risks(*history).collect()
    assert {(r.condition_concept_id, r.forecast_date) for r in rows} == {(50, dt.date(2010, 12, 31))}
    assert len({r.person_id for r in rows}) == len(rows) and any(r.person_id >= 1400 for r in rows)
    share = sum(r.outcome for r in rows) / len(rows)

    def loss(risk):
        return -sum(math.log(risk(r) if r.outcome else 1 - risk(r)) for r in rows) / len(rows)

    assert loss(lambda r: r.risk) < 0.9 * loss(lambda r: share)


def test_nothing_from_the_forecast_year_is_used(history, spark):
    conditions, drugs, person, spans = history
    known = diagnosis_risks(conditions, drugs, person, spans, 50, DAY)
    later = spark.createDataFrame([(1, 7, DAY), (3, 7, dt.date(2011, 6, 1))], drugs.schema)
    before = conditions.where(F.col("condition_era_start_date") < F.lit(DAY))
    blind = diagnosis_risks(before, drugs.unionByName(later), person, spans, 50, DAY)
    risks = {r.person_id: r.risk for r in known.collect()}
    assert {r.person_id: pytest.approx(r.risk) for r in blind.collect()} == risks


def test_no_history_gives_no_forecast(history):
    assert diagnosis_risks(*[table.where("person_id < 0") for table in history]).count() == 0
