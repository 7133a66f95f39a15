"""How likely a person is to get a first diagnosis of a condition in the coming year.

A logistic regression reads what was known on one day: the conditions and drugs of the
eras begun before it, how many there were, gender and age. It learns from the year
before the day of the forecast, so nothing that the forecast is about can reach it.
Fitting runs over Spark's partitions; only coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eraflow.operators.cohorts import age_from, onsets

FEATURES = 1 << 12
YEAR_DAYS = 365


def known_facts(condition_eras: DataFrame, drug_eras: DataFrame, person: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each person before ``day``, as one list of words."""
    started = condition_eras.where(F.col("condition_era_start_date") < F.lit(day)).select(
        "person_id", F.concat(F.lit("condition "), "condition_concept_id").alias("fact")
    )
    taken = drug_eras.where(F.col("drug_era_start_date") < F.lit(day)).select(
        "person_id", F.concat(F.lit("drug "), "drug_concept_id").alias("fact")
    )
    facts = started.unionByName(taken).groupBy("person_id", "fact").count()
    history = facts.groupBy("person_id").agg(F.collect_list("fact").alias("facts"), F.sum("count").alias("eras"))
    people = person.join(history, "person_id", "full")

    def level(name: str, value: Column) -> Column:
        return F.concat_ws(" ", F.lit(name), value.cast("string"))

    eras = F.coalesce("eras", F.lit(0))
    more = F.array(
        level("gender", F.col("gender_concept_id")),
        level("age", age_from(F.lit(day.year), F.col("year_of_birth"))),
        level("eras", F.floor(F.log2(eras + 1))),
    )
    return people.select("person_id", F.concat(F.coalesce("facts", F.array().cast("array<string>")), more).alias("facts"))


def persons_at_risk(condition_eras: DataFrame, spans: DataFrame, condition: int, day: dt.date) -> DataFrame:
    """Persons observed on ``day`` and not diagnosed with ``condition`` before it, with
    the ``outcome`` of the year from that day on: 1 if they were diagnosed, 0 if not,
    null if they weren't observed to its end."""
    first = onsets(condition_eras.where(F.col("condition_concept_id") == condition)).select("person_id", "onset")
    here = spans.where(F.lit(day).between(F.col("first_day"), F.col("last_day"))).join(first, "person_id", "left")
    year_end = F.date_add(F.lit(day), YEAR_DAYS - 1)
    outcome = F.when(F.col("onset") <= F.least(year_end, "last_day"), 1).when(F.col("last_day") >= year_end, 0)
    return here.where(F.col("onset").isNull() | (F.col("onset") >= F.lit(day))).select("person_id", outcome.alias("outcome"))


def with_facts(at_risk: DataFrame, known: DataFrame) -> DataFrame:
    """Persons at risk with what is known of them, which may be nothing."""
    facts = F.coalesce("facts", F.array().cast("array<string>"))
    return at_risk.join(known, "person_id", "left").withColumn("facts", facts)


def fit(rows: DataFrame) -> PipelineModel:
    """The model of the outcomes that are known."""
    steps = [
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="facts", outputCol="features"),
        LogisticRegression(labelCol="outcome", regParam=0.05, elasticNetParam=0.0, maxIter=30, standardization=False),
    ]
    return Pipeline(stages=steps).fit(rows.where(F.col("outcome").isNotNull()))


def diagnosis_risks(
    condition_eras: DataFrame,
    drug_eras: DataFrame,
    person: DataFrame,
    spans: DataFrame,
    condition: int | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """The risk of each person at risk on ``day``: person_id, condition_concept_id,
    forecast_date, risk (0 to 1) and outcome, where the year is known already.

    Without a ``condition``, it is the one that most persons have (0, no matching
    concept, aside). Without a ``day``, it lies one year before the last observed day,
    so that the forecast can be held against what happened. Nobody at risk, or no
    outcome to learn from, gives no rows.
    """
    if condition is None:
        common = onsets(condition_eras.where(F.col("condition_concept_id") != 0)).groupBy("condition_concept_id").count()
        found = common.orderBy(F.desc("count"), "condition_concept_id").first()
        condition = found[0] if found else 0
    if day is None:
        day = (spans.agg(F.max("last_day")).first()[0] or dt.date(2000, 1, 1)) - dt.timedelta(YEAR_DAYS)
    year_before = day - dt.timedelta(YEAR_DAYS)
    learnt_from = persons_at_risk(condition_eras, spans, condition, year_before)
    now = persons_at_risk(condition_eras, spans, condition, day)
    if learnt_from.where(F.col("outcome").isNotNull()).isEmpty():
        now = now.where("false").withColumn("risk", F.lit(0.0))
    else:
        model = fit(with_facts(learnt_from, known_facts(condition_eras, drug_eras, person, year_before)))
        now = model.transform(with_facts(now, known_facts(condition_eras, drug_eras, person, day)))
        now = now.withColumn("risk", vector_to_array("probability")[1])
    return now.select(
        "person_id",
        F.lit(condition).cast("long").alias("condition_concept_id"),
        F.lit(day).alias("forecast_date"),
        "risk",
        "outcome",
    )
