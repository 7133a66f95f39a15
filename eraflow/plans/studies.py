"""Ready-to-run studies over a folder of stored tables, on top of the era jobs.

Each function takes ``(spark, tables_dir)`` like those of
:mod:`eraflow.plans.queries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.operators import cohorts as C
from eraflow.operators import observation as O
from eraflow.operators import treatment as T
from eraflow.operators.checks import record_checks
from eraflow.operators.risk_model import diagnosis_risks
from eraflow.plans import queries as Q
from eraflow.session import stored
from eraflow.sources.tables import read_table


def _spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.observed_spans(read_table(spark, tables_dir, "observation_period"))


def _classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.drug_classes(read_table(spark, tables_dir, "concept"), read_table(spark, tables_dir, "concept_ancestor"))


def _new_users(spark: SparkSession, tables_dir: str, washout_days: int) -> DataFrame:
    return C.new_users(Q.drug_era_per_ingredient(spark, tables_dir), _spans(spark, tables_dir), washout_days)


def observed_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition and drug eras clipped to the days their person was observed."""
    tables = {
        "condition_era": (Q.condition_era, "condition_concept_id", "condition_era"),
        "drug_era_non_stockpile": (Q.drug_era_non_stockpile, "drug_concept_id", "drug_era"),
    }
    eras = [
        job(spark, tables_dir).select(
            F.lit(name).alias("era_table"),
            "person_id",
            F.col(concept).alias("concept_id"),
            F.col(f"{prefix}_start_date").alias("era_start_date"),
            F.col(f"{prefix}_end_date").alias("era_end_date"),
        )
        for name, (job, concept, prefix) in tables.items()
    ]
    return O.observed_parts(eras[0].unionByName(eras[1]), _spans(spark, tables_dir), "era_start_date", "era_end_date")


def treatment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks in each person's use of an ingredient, and how much of them was observed."""
    return O.treatment_gaps(Q.drug_era_non_stockpile(spark, tables_dir), _spans(spark, tables_dir))


def clinical_data_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that fail each check against persons, vocabulary and observed time."""
    person, concept = read_table(spark, tables_dir, "person"), read_table(spark, tables_dir, "concept")
    spans = _spans(spark, tables_dir)
    tables = {
        "condition_occurrence": ("condition_occurrence_id", "condition_concept_id", "condition_start_date", "Condition"),
        "drug_exposure": ("drug_exposure_id", "drug_concept_id", "drug_exposure_start_date", "Drug"),
    }
    checks = [
        record_checks(read_table(spark, tables_dir, name), *columns, person, spans, concept).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, columns in tables.items()
    ]
    return checks[0].unionByName(checks[1])


def condition_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases of each condition per year, gender and age, over the time at risk."""
    person = read_table(spark, tables_dir, "person")
    return C.condition_incidence(Q.condition_era(spark, tables_dir), _spans(spark, tables_dir), person)


def new_user_outcomes(
    spark: SparkSession, tables_dir: str, washout_days: int = C.DEFAULT_WASHOUT_DAYS
) -> DataFrame:
    """First diagnoses of new users while on an ingredient, per condition."""
    return C.new_user_outcomes(_new_users(spark, tables_dir, washout_days), Q.condition_era(spark, tables_dir))


def class_safety_comparison(
    spark: SparkSession, tables_dir: str, washout_days: int = C.DEFAULT_WASHOUT_DAYS
) -> DataFrame:
    """First diagnoses of an ingredient's new users against those of its drug class."""
    users = _new_users(spark, tables_dir, washout_days)
    person = read_table(spark, tables_dir, "person")
    return C.class_safety_comparison(users, Q.condition_era(spark, tables_dir), _classes(spark, tables_dir), person)


def treatment_persistence(
    spark: SparkSession, tables_dir: str, washout_days: int = C.DEFAULT_WASHOUT_DAYS
) -> DataFrame:
    """The share of new users still on each ingredient after each number of days."""
    return C.treatment_persistence(_new_users(spark, tables_dir, washout_days))


def new_user_characteristics(
    spark: SparkSession, tables_dir: str, washout_days: int = C.DEFAULT_WASHOUT_DAYS
) -> DataFrame:
    """Conditions, other drugs, gender and age of the new users of each ingredient,
    against all other new users."""
    drug_eras = Q.drug_era_per_ingredient(spark, tables_dir)
    users = C.new_users(drug_eras, _spans(spark, tables_dir), washout_days)
    person = read_table(spark, tables_dir, "person")
    return C.new_user_characteristics(users, Q.condition_era(spark, tables_dir), drug_eras, person, washout_days)


def prescribing_cascades(
    spark: SparkSession, tables_dir: str, window_days: int = 365, washout_days: int = C.DEFAULT_WASHOUT_DAYS
) -> DataFrame:
    """Pairs of ingredients whose new users start them in one order more than by chance."""
    return C.prescribing_cascades(_new_users(spark, tables_dir, washout_days), window_days)


def treatment_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders in which persons take the ingredients of each drug class."""
    return T.treatment_pathways(Q.drug_era_non_stockpile(spark, tables_dir), _classes(spark, tables_dir))


def likely_drug_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first drug era with the person's last diagnoses before it."""
    return T.likely_drug_reasons(Q.first_drug_era(spark, tables_dir), Q.typed_conditions(spark, tables_dir))


def diagnosis_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's risk of a first diagnosis of the commonest condition in a year."""
    # the fit reads the eras many times
    conditions, drugs = stored(Q.condition_era(spark, tables_dir)), stored(Q.drug_era_per_ingredient(spark, tables_dir))
    spans = stored(_spans(spark, tables_dir))
    return diagnosis_risks(conditions, drugs, read_table(spark, tables_dir, "person"), spans)
