"""Drug vocabulary: ingredients, the hierarchy pairs above drugs, and the
drug-to-ingredient map with its save and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Vocabulary and class that mark an ingredient concept; compared exactly.
INGREDIENT_VOCABULARY = "RxNorm"
INGREDIENT_CLASS = "Ingredient"


def rxnorm_ingredients(concept: DataFrame) -> DataFrame:
    """Concepts that drug roll-up may map to: vocabulary exactly 'RxNorm' and
    class exactly 'Ingredient' (case and white space count)."""
    return concept.where(
        (F.col("vocabulary_id") == F.lit(INGREDIENT_VOCABULARY))
        & (F.col("concept_class_id") == F.lit(INGREDIENT_CLASS))
    )


def ingredient_descendants(concept: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Hierarchy pairs whose ancestor is an ingredient (semi join)."""
    ingredients = rxnorm_ingredients(concept).select(F.col("concept_id").alias("ancestor_concept_id"))
    return concept_ancestor.join(ingredients, "ancestor_concept_id", "left_semi")


def drug_ingredient_map(concept: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """One ingredient per drug concept: the largest ingredient id among its
    ancestors. An ingredient maps to itself only if the hierarchy holds the
    pair (it, it)."""
    return (
        ingredient_descendants(concept, concept_ancestor)
        .groupBy(F.col("descendant_concept_id").alias("drug_concept_id"))
        .agg(F.max("ancestor_concept_id").alias("ingredient_concept_id"))
    )


def drug_all_ingredients_map(concept: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Every (drug, ingredient) pair, for counting a combination product toward
    each of its ingredients."""
    return (
        ingredient_descendants(concept, concept_ancestor)
        .select(
            F.col("descendant_concept_id").alias("drug_concept_id"),
            F.col("ancestor_concept_id").alias("ingredient_concept_id"),
        )
        .distinct()
    )


def multi_ingredient_drugs(
    concept: DataFrame, concept_ancestor: DataFrame, drug_exposure: DataFrame
) -> DataFrame:
    """Drugs with two or more ingredient ancestors, the kept (largest) one, and
    how many exposure rows name the drug."""
    drugs = (
        ingredient_descendants(concept, concept_ancestor)
        .groupBy(F.col("descendant_concept_id").alias("drug_concept_id"))
        .agg(
            F.count_distinct("ancestor_concept_id").alias("n_ingredients"),
            F.max("ancestor_concept_id").alias("kept_ingredient_id"),
        )
        .where(F.col("n_ingredients") >= 2)
    )
    volume = drug_exposure.groupBy("drug_concept_id").agg(F.count(F.lit(1)).alias("exposure_rows"))
    return drugs.join(volume, "drug_concept_id", "left").select(
        "drug_concept_id",
        "n_ingredients",
        "kept_ingredient_id",
        F.coalesce(F.col("exposure_rows"), F.lit(0)).cast("long").alias("exposure_rows"),
    )


def unmapped_drug_report(drug_exposure: DataFrame, concept: DataFrame, ingredient_map: DataFrame) -> DataFrame:
    """Drug concepts in exposures that reach no ingredient, with their volume."""
    volume = drug_exposure.groupBy("drug_concept_id").agg(
        F.count(F.lit(1)).alias("exposure_rows"),
        F.count_distinct("person_id").alias("persons"),
    )
    unmapped = volume.join(ingredient_map.select("drug_concept_id"), "drug_concept_id", "left_anti")
    known = concept.select(F.col("concept_id").alias("drug_concept_id"), F.lit(True).alias("_known"))
    return unmapped.join(known, "drug_concept_id", "left").select(
        "drug_concept_id",
        "exposure_rows",
        "persons",
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_concept"),
    )


def save_ingredient_map(ingredient_map: DataFrame, location: str) -> None:
    """Write the map as Parquet so later runs can skip the vocabulary.

    A map saved earlier is never written over; a new one needs a new location.
    """
    ingredient_map.select("drug_concept_id", "ingredient_concept_id").write.mode("errorifexists").parquet(location)


def load_ingredient_map(spark: SparkSession, location: str) -> DataFrame:
    """Read a map written by :func:`save_ingredient_map`."""
    return spark.read.parquet(location).select(
        F.col("drug_concept_id").cast("long"), F.col("ingredient_concept_id").cast("long")
    )
