"""Typing and end-dating of delivered clinical records.

Dates arrive as text in one pattern, ``yyyyMMdd`` unless named otherwise. A
valid date is exactly how the pattern writes a real day. Rows whose start is invalid, whose given end is invalid, or whose
end falls before the start cannot be placed on a timeline; era building leaves
them out, and the quarantine functions list them with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.functions.dates import (
    DATE_FORMAT,
    blank_to_null,
    condition_end,
    exposure_end,
    exposure_end_source,
    strict_date,
)

REASON_INVALID_START = "invalid_start"
REASON_INVALID_END = "invalid_end"
REASON_END_BEFORE_START = "end_before_start"


def _reason(end_text):
    return (
        F.when(F.col("_start").isNull(), F.lit(REASON_INVALID_START))
        .when(end_text.isNotNull() & F.col("_given_end").isNull(), F.lit(REASON_INVALID_END))
        .when(F.col("_end") < F.col("_start"), F.lit(REASON_END_BEFORE_START))
    )


def _with_reason(dated: DataFrame, end_text: str) -> DataFrame:
    return dated.withColumn("_reason", _reason(F.col(end_text)))


def _counted(dated: DataFrame, end_text: str, same: list) -> DataFrame:
    """The rows without a reason against them, counted per distinct ``same``.

    They are told apart while counting: a filter before it would make Spark parse
    the dates a second time.
    """
    valid = F.when(_reason(F.col(end_text)).isNull(), 1)
    counted = dated.groupBy(*same, F.col("_start").alias("start_date"), F.col("_end").alias("end_date"))
    return counted.agg(F.count(valid).alias("record_count")).where(F.col("record_count") > 0)


def _condition_dates(conditions: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    parsed = conditions.withColumns(
        {
            "_start": strict_date("condition_start_date", date_format),
            "_given_end": strict_date("condition_end_date", date_format),
        }
    )
    return parsed.withColumn("_end", condition_end(F.col("_start"), F.col("_given_end")))


def typed_conditions(condition_occurrence: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Valid diagnosis rows typed as dates, a missing end filled as start + 1 day.

    Columns: condition_occurrence_id, person_id, condition_concept_id,
    start_date, end_date, end_imputed. Repeated rows are all kept.
    """
    d = _with_reason(_condition_dates(condition_occurrence, date_format), "condition_end_date")
    return d.where(F.col("_reason").isNull()).select(
        "condition_occurrence_id",
        "person_id",
        "condition_concept_id",
        F.col("_start").alias("start_date"),
        F.col("_end").alias("end_date"),
        F.col("condition_end_date").isNull().alias("end_imputed"),
    )


def condition_intervals(condition_occurrence: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Valid diagnosis intervals counted per (person, condition, start, end).

    Each date is parsed once, where the rows are read; repeats then collapse before
    the shuffle. Columns: person_id, condition_concept_id, start_date, end_date,
    record_count. Counts add up to the rows of :func:`typed_conditions`.
    """
    dated = _condition_dates(condition_occurrence, date_format)
    return _counted(dated, "condition_end_date", ["person_id", "condition_concept_id"])


def quarantine_conditions(condition_occurrence: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Diagnosis rows left out of era building, each with its reason."""
    d = _with_reason(_condition_dates(condition_occurrence, date_format), "condition_end_date")
    return d.where(F.col("_reason").isNotNull()).select(
        "condition_occurrence_id",
        "person_id",
        "condition_start_date",
        "condition_end_date",
        F.col("_reason").alias("reason"),
    )


def _exposure_dates(drug_exposure: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    parsed = drug_exposure.withColumns(
        {
            "_start": strict_date("drug_exposure_start_date", date_format),
            "_given_end": strict_date("drug_exposure_end_date", date_format),
        }
    )
    # a supply that leaves the calendar wraps round to an end before the start
    return parsed.withColumn("_end", exposure_end(F.col("_start"), F.col("_given_end"), F.col("days_supply")))


def typed_exposures(drug_exposure: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Valid exposure rows typed and end-dated, before any ingredient mapping.

    The end is the given end ('given'), else start + days supply ('supply'),
    else start + 1 day ('default'). A blank dose text becomes NULL; other dose
    text is kept exactly, so '100' and '100.0' stay different.
    """
    d = _with_reason(_exposure_dates(drug_exposure, date_format), "drug_exposure_end_date")
    return d.where(F.col("_reason").isNull()).select(
        "drug_exposure_id",
        "person_id",
        "drug_concept_id",
        F.col("_start").alias("start_date"),
        F.col("_end").alias("end_date"),
        exposure_end_source(F.col("drug_exposure_end_date"), F.col("days_supply")).alias("end_source"),
        "unit_concept_id",
        blank_to_null(F.col("dose_value")).alias("dose_value"),
    )


def quarantine_exposures(drug_exposure: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Exposure rows left out of era building, each with its reason."""
    d = _with_reason(_exposure_dates(drug_exposure, date_format), "drug_exposure_end_date")
    return d.where(F.col("_reason").isNotNull()).select(
        "drug_exposure_id",
        "person_id",
        "drug_exposure_start_date",
        "drug_exposure_end_date",
        "days_supply",
        F.col("_reason").alias("reason"),
    )


def ingredient_exposures(
    drug_exposure: DataFrame, ingredient_map: DataFrame, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Typed exposures rolled up to their ingredient; unmapped drugs drop out.

    ``ingredient_map`` has one row per drug: drug_concept_id,
    ingredient_concept_id (see :func:`eraflow.operators.vocabulary.drug_ingredient_map`).
    The map is sized by the vocabulary, not by the exposures, so Spark
    broadcasts it when its measured size allows and shuffles otherwise; a
    drug holding a large share of exposures is then split by adaptive skew
    handling instead of landing in one task.
    """
    typed = typed_exposures(drug_exposure, date_format)
    return typed.join(ingredient_map, "drug_concept_id", "inner").select(
        "drug_exposure_id",
        "person_id",
        "ingredient_concept_id",
        "unit_concept_id",
        "dose_value",
        "start_date",
        "end_date",
    )


def ingredient_intervals(
    drug_exposure: DataFrame, ingredient_map: DataFrame, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Valid ingredient exposures counted per distinct (person, ingredient,
    unit, dose, start, end), the input of dose and drug eras.

    Each date is parsed and each drug mapped once, where the rows are read, so
    unmapped exposures never reach the shuffle and repeats collapse before it. Counts
    add up to the rows of :func:`ingredient_exposures`.
    """
    dated = _exposure_dates(drug_exposure, date_format).join(ingredient_map, "drug_concept_id")
    dose = blank_to_null(F.col("dose_value")).alias("dose_value")
    return _counted(dated, "drug_exposure_end_date", ["person_id", "ingredient_concept_id", "unit_concept_id", dose])
