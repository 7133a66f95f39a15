"""Studies on small made-up histories, with results stated by hand."""

import datetime as dt

import pytest

from eraflow.operators import cohorts, observation, treatment
from eraflow.operators.checks import record_checks
from eraflow.plans import studies


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture
def spans(spark):
    periods = [
        (1, "20100101", "20100131"),
        (1, "20100201", "20100228"),  # follows on the next day
        (1, "20100115", "20100120"),  # inside another
        (1, "20100115", "20100120"),
        (1, "20100302", "20100302"),  # after one unobserved day
        (2, "20100110", "20100101"),
        (2, "2010-01-1", "20100131"),
        (2, " 20100101", "20100131"),
        (3, "20081231", "20091231"),
        (3, "20100101", "20101231"),
    ]
    columns = "person_id long, observation_period_start_date string, observation_period_end_date string"
    return observation.observed_spans(spark.createDataFrame(periods, columns))


def drug_eras(spark, rows):
    rows = [(p, d, day(s), day(e)) for p, d, s, e in rows]
    return spark.createDataFrame(rows, "person_id long, drug_concept_id long, drug_era_start_date date, drug_era_end_date date")


def condition_eras(spark, rows):
    rows = [(p, c, day(s), day(s)) for p, c, s in rows]
    columns = "person_id long, condition_concept_id long, condition_era_start_date date, condition_era_end_date date"
    return spark.createDataFrame(rows, columns)


def test_observed_spans_join_periods_without_a_break(spans):
    assert sorted(map(tuple, spans.collect())) == [
        (1, day("2010-01-01"), day("2010-02-28")),
        (1, day("2010-03-02"), day("2010-03-02")),
        (3, day("2008-12-31"), day("2010-12-31")),
    ]


def test_eras_are_clipped_to_each_observed_span(spark, spans):
    eras = drug_eras(spark, [(1, 7, "2009-12-01", "2010-03-05"), (1, 8, "2010-03-01", "2010-03-01"), (2, 7, "2010-01-01", "2010-01-02")])
    parts = observation.observed_parts(eras, spans, "drug_era_start_date", "drug_era_end_date")
    assert sorted((r.drug_concept_id, r.observed_start_date, r.observed_end_date) for r in parts.collect()) == [
        (7, day("2010-01-01"), day("2010-02-28")),
        (7, day("2010-03-02"), day("2010-03-02")),
    ]


def test_gaps_lie_between_treated_days(spark, spans):
    eras = [
        (1, 7, "2010-01-01", "2010-01-10"),
        (1, 7, "2010-01-05", "2010-02-26"),
        (1, 7, "2010-02-27", "2010-02-27"),  # no gap before the next day
        (1, 7, "2010-03-04", "2010-03-05"),
        (2, 7, "2010-01-01", "2010-01-01"),
        (2, 7, "2010-01-03", "2010-01-03"),
    ]
    got = observation.treatment_gaps(drug_eras(spark, eras), spans)
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (day("2010-01-02"), day("2010-01-02"), 1, 0),
        (day("2010-02-28"), day("2010-03-03"), 4, 2),
    ]


def test_new_users_need_an_observed_washout(spark, spans):
    eras = [
        (3, 7, "2010-01-01", "2010-01-01"),  # two eras from one day: the longer counts
        (3, 7, "2010-01-01", "2011-02-01"),
        (3, 8, "2009-12-30", "2010-01-01"),  # 364 days after the first observed one
        (3, 9, "2010-05-01", "2010-05-11"),
        (1, 7, "2010-02-01", "2010-02-02"),
    ]
    users = cohorts.new_users(drug_eras(spark, eras), spans).orderBy("drug_concept_id").collect()
    assert [(r.drug_concept_id, r.era_end_date, r.followed_until) for r in users] == [
        (7, day("2011-02-01"), day("2010-12-31")),
        (9, day("2010-05-11"), day("2010-05-11")),
    ]


def test_outcomes_count_first_diagnoses_while_on_the_drug(spark):
    users = [(p, 7, day("2010-01-01"), day("2010-01-11"), day("2010-06-01"), day("2010-01-11")) for p in (1, 2, 3, 4, 5)]
    names = "person_id long, drug_concept_id long, start_date date, era_end_date date, observed_until date, followed_until date"
    diagnoses = [
        (1, 50, "2010-01-04"),  # a case after three days
        (1, 50, "2010-01-06"),
        (2, 50, "2010-01-01"),  # on the day of the start: not at risk
        (3, 50, "2010-01-12"),  # after the follow-up
        (4, 51, "2010-01-11"),
        (9, 50, "2010-01-04"),
    ]
    got = cohorts.new_user_outcomes(spark.createDataFrame(users, names), condition_eras(spark, diagnoses)).collect()
    assert sorted(map(tuple, got)) == [(7, 50, 4, 1, 33), (7, 51, 5, 1, 50)]


def test_cascades_compare_orders_of_starts(spark):
    starts = [
        (1, 7, "2010-01-01"), (1, 8, "2010-01-11"),  # 7, then 8 at the edge of the window
        (2, 7, "2010-01-05"), (2, 8, "2010-01-04"),
        (3, 7, "2010-01-01"), (3, 8, "2010-01-12"),  # too far apart
        (4, 7, "2010-01-02"), (4, 9, "2010-01-02"),  # on one day
        (5, 8, "2010-01-01"), (5, 9, "2010-01-03"),
    ]
    users = spark.createDataFrame([(p, d, day(s)) for p, d, s in starts], "person_id long, drug_concept_id long, start_date date")

    def orders(a, b, anyone):
        apart = [(day(t) - day(s)).days for p, d, s in starts for q, e, t in starts if (d, e) == (a, b) and (anyone or p == q)]
        return [sum(1 <= n <= 10 for n in apart), sum(-10 <= n <= -1 for n in apart)]

    got = {tuple(r)[:2]: r for r in cohorts.prescribing_cascades(users, window_days=10).collect()}
    assert got.keys() == {(7, 8), (8, 9)}
    for (a, b), row in got.items():
        assert list(row)[2:6] == orders(a, b, False) + orders(a, b, True)
    row = got[7, 8]
    assert row.sequence_ratio == pytest.approx(row.chance_b_first / row.chance_a_first)
    assert got[8, 9].sequence_ratio is None
    assert cohorts.prescribing_cascades(users.limit(0)).count() == 0


def test_incidence_with_unknown_birth_and_person(spark, spans):
    person = spark.createDataFrame([(1, 8507, None), (3, 8532, 2010)], "person_id long, gender_concept_id long, year_of_birth int")
    diagnoses = condition_eras(spark, [(1, 50, "2010-01-02"), (3, 50, "2009-12-31"), (3, 51, "2012-01-01"), (2, 50, "2010-01-01")])
    got = cohorts.condition_incidence(diagnoses, spans, person).orderBy("year").collect()
    assert [tuple(r)[:6] for r in got] == [(50, 2009, 8532, -10, 1, 365), (50, 2010, 8507, None, 1, 2)]
    assert got[0].rate == pytest.approx(1000 * 365.25 / 365)


def test_pathways_are_whole_orders(spark):
    eras = [(p, d, s, s) for p, order in {1: "ab", 2: "ab", 3: "ba", 4: "a"}.items() for d, s in
            ((97 if c == "a" else 98, f"2010-01-0{i + 1}") for i, c in enumerate(order))]
    eras += [(5, 98, "2010-01-01", "2010-01-01"), (5, 97, "2010-01-01", "2010-01-01"), (1, 97, "2010-02-01", "2010-02-01"), (1, 3, "2010-01-01", "2010-01-01")]
    classes = spark.createDataFrame([(1000, 97), (1000, 98)], "drug_class_concept_id long, drug_concept_id long")
    got = treatment.treatment_pathways(drug_eras(spark, eras), classes).collect()
    assert {tuple(r.pathway): r.persons for r in got} == {(97, 98): 3, (98, 97): 1, (97,): 1}


def test_checks_of_conflicting_and_empty_records(spark, spans):
    columns = "id long, person_id long, concept long, start string, note string, code string"
    rows = [
        (1, 1, 5, "20100101", "x", None),
        (1, 1, 5, "20100101", None, "x"),  # the same values in other columns
        (2, 1, 0, "20100301", "x", "y"),
        (2, 1, 0, "20100301", "x", "y"),
        (3, 9, 6, "19000101", None, None),
        (4, 2, 7, "no date", None, None),
    ]
    person = spark.createDataFrame([(1, 2011), (2, None)], "person_id long, year_of_birth int")
    concept = spark.createDataFrame([(5, "Drug"), (6, "drug")], "concept_id long, domain_id string")

    def failed(records):
        got = record_checks(records, "id", "concept", "start", "Drug", person, spans, concept).collect()
        assert {r.checked_rows for r in got} == {records.count()} and len(got) == 7
        return {r.check_name: r.failed_rows for r in got}

    records = spark.createDataFrame(rows, columns)
    assert failed(records) == {
        "unknown_person": 1, "no_concept": 2, "unknown_concept": 1, "wrong_domain": 1,
        "conflicting_id": 2, "before_birth": 4, "not_observed": 3,
    }
    assert set(failed(records.where("id > 9")).values()) == {0}


@pytest.mark.parametrize("job", [studies.new_user_outcomes, studies.prescribing_cascades, studies.observed_eras])
def test_no_study_pairs_all_rows(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "PythonUDF" not in plan
