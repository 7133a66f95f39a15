"""How persons move through the drugs of a class, and why they may have started one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRUG_CLASS_VOCABULARY = "ATC"


def drug_classes(concept: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """The classes of each concept below one: drug_class_concept_id, drug_concept_id."""
    classes = concept.where(F.col("vocabulary_id") == DRUG_CLASS_VOCABULARY).select(
        F.col("concept_id").alias("ancestor_concept_id")
    )
    return concept_ancestor.join(classes, "ancestor_concept_id", "left_semi").select(
        F.col("ancestor_concept_id").alias("drug_class_concept_id"), F.col("descendant_concept_id").alias("drug_concept_id")
    ).distinct()


def treatment_pathways(drug_eras: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class, the orders in which persons first take its ingredients (``pathway``)
    and how many persons follow exactly that one. Ingredients first taken on one day
    stand in the order of their ids; those without a class give nothing."""
    first = drug_eras.groupBy("person_id", "drug_concept_id").agg(F.min("drug_era_start_date").alias("start"))
    taken = first.join(classes, "drug_concept_id").groupBy("drug_class_concept_id", "person_id")
    steps = taken.agg(F.array_sort(F.collect_list(F.struct("start", "drug_concept_id"))).alias("steps"))
    pathway = F.col("steps.drug_concept_id").alias("pathway")
    return steps.groupBy("drug_class_concept_id", pathway).agg(F.count(F.lit(1)).alias("persons"))


def likely_drug_reasons(first_eras: DataFrame, typed_conditions: DataFrame) -> DataFrame:
    """For each first drug era, the person's latest diagnoses up to its start.

    ``diagnosis_date`` is the last day on or before the start on which a diagnosis other
    than 0 begins, ``condition_concept_ids`` lists that day's conditions, and
    ``days_before`` tells how long ago it was; null without such a day.

    Diagnosis days and drug starts are put in one order per person, in which each start
    looks back to the last diagnosis day, so no start meets all of them.
    """
    diagnoses = typed_conditions.where(F.col("condition_concept_id") != 0)
    days = diagnoses.groupBy("person_id", F.col("start_date").alias("day")).agg(
        F.array_sort(F.collect_set("condition_concept_id")).alias("conditions")
    )
    days = days.withColumn("diagnosis_day", F.col("day"))
    starts = first_eras.select("person_id", "drug_concept_id", F.col("first_start_date").alias("day"))
    so_far = Window.partitionBy("person_id").orderBy("day", F.col("drug_concept_id").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    together = starts.unionByName(days, allowMissingColumns=True)
    last = together.select(
        "person_id",
        "drug_concept_id",
        F.col("day").alias("first_start_date"),
        F.last("diagnosis_day", ignorenulls=True).over(so_far).alias("diagnosis_date"),
        F.last("conditions", ignorenulls=True).over(so_far).alias("condition_concept_ids"),
    )
    return last.where(F.col("drug_concept_id").isNotNull()).withColumn(
        "days_before", F.datediff("first_start_date", "diagnosis_date")
    )
