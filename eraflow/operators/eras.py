"""Condition, dose and drug eras built on the keyed interval merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.operators.intervals import DEFAULT_PERSISTENCE_DAYS, merge_intervals

CONDITION_ERA_COLUMNS = (
    "person_id",
    "condition_concept_id",
    "condition_era_start_date",
    "condition_era_end_date",
    "condition_occurrence_count",
)
DOSE_ERA_COLUMNS = (
    "person_id",
    "drug_concept_id",
    "unit_concept_id",
    "dose_value",
    "dose_era_start_date",
    "dose_era_end_date",
)
DRUG_ERA_COLUMNS = (
    "person_id",
    "drug_concept_id",
    "drug_era_start_date",
    "drug_era_end_date",
    "drug_exposure_count",
    "gap_days",
)

CONDITION_KEYS = ("person_id", "condition_concept_id")
DOSE_KEYS = ("person_id", "ingredient_concept_id", "unit_concept_id", "dose_value")


def condition_interval_merge(
    typed: DataFrame,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    zero_split: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """Every chained diagnosis era before identical spans are combined."""
    return merge_intervals(
        typed,
        CONDITION_KEYS,
        persistence_days=persistence_days,
        zero_split=zero_split,
        count_col=count_col,
    )


def condition_era(
    typed: DataFrame,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    zero_split: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """Condition eras from typed diagnoses (see
    :func:`eraflow.operators.prepare.typed_conditions`, or pre-counted
    :func:`eraflow.operators.prepare.condition_intervals` with
    ``count_col="record_count"``): chained per person and condition, then
    identical spans combined with their counts added."""
    merged = merge_intervals(
        typed,
        CONDITION_KEYS,
        persistence_days=persistence_days,
        zero_split=zero_split,
        split_repeats=False,
        count_col=count_col,
    )
    combined = merged.groupBy("person_id", "condition_concept_id", "era_start_date", "era_end_date").agg(
        F.sum("record_count").alias("condition_occurrence_count")
    )
    return combined.select(
        "person_id",
        "condition_concept_id",
        F.col("era_start_date").alias("condition_era_start_date"),
        F.col("era_end_date").alias("condition_era_end_date"),
        "condition_occurrence_count",
    )


def condition_group_era(
    typed: DataFrame,
    concept_ancestor: DataFrame,
    min_levels: int = 1,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
) -> DataFrame:
    """Condition eras per person and condition group: each diagnosis counts
    toward every ancestor of its condition at least ``min_levels`` levels up
    (a condition with several groups counts toward each; one without a group
    is left out), then records are chained and identical spans combined as in
    :func:`condition_era`.

    The hierarchy is sized by the vocabulary, so the join is broadcast when
    its measured size allows; each record fans out to at most the number of
    its condition's ancestors.
    """
    groups = concept_ancestor.where(F.col("min_levels_of_separation") >= min_levels).select(
        F.col("descendant_concept_id").alias("condition_concept_id"),
        F.col("ancestor_concept_id").alias("condition_group_concept_id"),
    ).distinct()
    records = typed.join(groups, "condition_concept_id").select(
        "person_id", "condition_group_concept_id", "start_date", "end_date"
    )
    merged = merge_intervals(
        records,
        ("person_id", "condition_group_concept_id"),
        persistence_days=persistence_days,
        split_repeats=False,
    )
    combined = merged.groupBy("person_id", "condition_group_concept_id", "era_start_date", "era_end_date").agg(
        F.sum("record_count").alias("condition_occurrence_count")
    )
    return combined.select(
        "person_id",
        "condition_group_concept_id",
        F.col("era_start_date").alias("condition_era_start_date"),
        F.col("era_end_date").alias("condition_era_end_date"),
        "condition_occurrence_count",
    )


def exposure_merge(
    exposures: DataFrame,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    zero_split: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """The chained eras per person, ingredient, unit and dose text that dose
    eras and both drug era tables are derived from, clustered by (person,
    ingredient) so every derivation runs without a further shuffle. Compute
    it once and derive several tables from it with :func:`dose_era_from_merge`
    and :func:`drug_era_from_merge`."""
    return merge_intervals(
        exposures,
        DOSE_KEYS,
        persistence_days=persistence_days,
        zero_split=zero_split,
        split_repeats=False,
        cluster_by=("person_id", "ingredient_concept_id"),
        count_col=count_col,
    )


def dose_era_from_merge(merged: DataFrame) -> DataFrame:
    """Dose eras from :func:`exposure_merge`: identical eras appear once."""
    distinct = merged.select(*DOSE_KEYS, "era_start_date", "era_end_date").distinct()
    return distinct.select(
        "person_id",
        F.col("ingredient_concept_id").alias("drug_concept_id"),
        "unit_concept_id",
        "dose_value",
        F.col("era_start_date").alias("dose_era_start_date"),
        F.col("era_end_date").alias("dose_era_end_date"),
    )


def drug_era_from_merge(merged: DataFrame, stockpile: bool = False) -> DataFrame:
    """Drug eras from a merge: eras equal in person, ingredient, start and end
    (from any unit or dose) combined, adding counts and the chosen gaps."""
    gap = "gap_days_stockpile" if stockpile else "gap_days_non_stockpile"
    return _combine_drug_eras(merged, F.sum("record_count").alias("drug_exposure_count"), F.sum(gap).alias("gap_days"))


def eras_with_doses(merged: DataFrame) -> DataFrame:
    """The eras of :func:`exposure_merge` combined per person, ingredient, start and end,
    with both gap measures and the units and doses they had. Once stored, it gives dose
    and drug eras row by row (:func:`dose_era_from_doses`, :func:`drug_era_from_doses`)."""
    return _combine_drug_eras(
        merged,
        F.sum("record_count").alias("drug_exposure_count"),
        F.sum("gap_days_non_stockpile").alias("gap_days_non_stockpile"),
        F.sum("gap_days_stockpile").alias("gap_days_stockpile"),
        F.collect_set(F.struct("unit_concept_id", "dose_value")).alias("doses"),
    )


def dose_era_from_doses(eras: DataFrame) -> DataFrame:
    """Dose eras from :func:`eras_with_doses`."""
    each = eras.withColumn("_dose", F.explode("doses"))
    return each.select(
        "person_id",
        "drug_concept_id",
        "_dose.unit_concept_id",
        "_dose.dose_value",
        F.col("drug_era_start_date").alias("dose_era_start_date"),
        F.col("drug_era_end_date").alias("dose_era_end_date"),
    )


def drug_era_from_doses(eras: DataFrame, stockpile: bool = False) -> DataFrame:
    """Drug eras from :func:`eras_with_doses`."""
    gap = "gap_days_stockpile" if stockpile else "gap_days_non_stockpile"
    return eras.select(*DRUG_ERA_COLUMNS[:5], F.col(gap).alias("gap_days"))


def dose_era(
    exposures: DataFrame,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    zero_split: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """Dose eras from ingredient exposures: chained per person, ingredient,
    unit and dose text (NULL equal to NULL); identical eras appear once."""
    return dose_era_from_merge(exposure_merge(exposures, persistence_days, zero_split, count_col))


def drug_era(
    exposures: DataFrame,
    stockpile: bool = False,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    per_ingredient: bool = False,
    zero_split: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """Drug eras from ingredient exposures.

    Exposures are chained per person, ingredient, unit and dose text, so two
    doses of one ingredient give separate, possibly overlapping eras; eras with
    equal person, ingredient, start and end are then combined, adding counts
    and gap days. ``per_ingredient=True`` chains per person and ingredient
    only. ``stockpile=True`` nets early refills against gaps.
    """
    if not per_ingredient:
        return drug_era_from_merge(exposure_merge(exposures, persistence_days, zero_split, count_col), stockpile)
    merged = merge_intervals(
        exposures,
        ("person_id", "ingredient_concept_id"),
        persistence_days=persistence_days,
        zero_split=zero_split,
        split_repeats=False,
        count_col=count_col,
    )
    return drug_era_from_merge(merged, stockpile)


def _combine_drug_eras(merged: DataFrame, *aggs) -> DataFrame:
    """Combine eras equal in person, ingredient, start and end. The merge
    clusters rows by (person, ingredient), so this needs no new shuffle."""
    combined = merged.groupBy("person_id", "ingredient_concept_id", "era_start_date", "era_end_date").agg(*aggs)
    names = [c for c in combined.columns if c not in ("person_id", "ingredient_concept_id", "era_start_date", "era_end_date")]
    return combined.select(
        "person_id",
        F.col("ingredient_concept_id").alias("drug_concept_id"),
        F.col("era_start_date").alias("drug_era_start_date"),
        F.col("era_end_date").alias("drug_era_end_date"),
        *names,
    )


def drug_era_both_gaps(
    exposures: DataFrame,
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    count_col: str | None = None,
) -> DataFrame:
    """Drug eras with both gap measures side by side, from one merge."""
    merged = exposure_merge(exposures, persistence_days, count_col=count_col)
    return _combine_drug_eras(
        merged,
        F.sum("record_count").alias("drug_exposure_count"),
        F.sum("gap_days_non_stockpile").alias("gap_days_non_stockpile"),
        F.sum("gap_days_stockpile").alias("gap_days_stockpile"),
    )
