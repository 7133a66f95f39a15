"""Predict days supply for exposures that have neither an end date nor a
supply, so they can be end-dated by their likely supply instead of one day.

The model is a back-off table of conditional medians learned from exposures
that do record a supply: the median supply of the same drug at the same
dose, quantity and refills, else of the same drug and quantity, else of the
same drug, else of the same ingredient,
else of everything. A level answers only when it has seen enough rows. Each
level is one grouped aggregate (approximate median, partial aggregation),
and prediction is a chain of equi-joins against tables sized by the
vocabulary, so both fit and apply run distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.functions.dates import strict_date

# Fewest training rows a level needs before its median is used.
DEFAULT_MIN_SUPPORT = 5
# Levels of the back-off, most specific first: (name, key columns).
LEVELS = (
    ("drug_dose_quantity_refills", ("drug_concept_id", "dose_number", "quantity", "refills")),
    ("drug_quantity", ("drug_concept_id", "quantity")),
    ("drug", ("drug_concept_id",)),
    ("ingredient", ("ingredient_concept_id",)),
)


def supply_features(drug_exposure: DataFrame, ingredient_map: DataFrame) -> DataFrame:
    """Exposure rows with a valid start and the model's inputs: drug,
    quantity, refills, dose text as a number where it is one, ingredient."""
    start = strict_date(F.col("drug_exposure_start_date"))
    dose = F.trim(F.col("dose_value"))
    return (
        drug_exposure.where(start.isNotNull())
        .select(
            "drug_exposure_id",
            "person_id",
            "drug_concept_id",
            "quantity",
            "refills",
            "days_supply",
            "drug_exposure_end_date",
            start.alias("start_date"),
            F.when(dose.rlike("^[0-9]+([.][0-9]+)?$"), dose.try_cast("double")).alias("dose_number"),
        )
        .join(ingredient_map, "drug_concept_id", "left")
    )


def fit_supply_model(features: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> dict:
    """Learn the median supply of each level from rows with a positive supply.

    Returns a table per level and, under "overall", the overall median as a
    number (one aggregate value fetched to the driver).
    """
    train = features.where(F.col("days_supply") > 0)
    model = {}
    for name, keys in LEVELS:
        model[name] = (
            train.where(F.col(keys[0]).isNotNull())
            .groupBy(*keys)
            .agg(
                F.percentile_approx("days_supply", 0.5).alias(f"_{name}"),
                F.count(F.lit(1)).alias("_n"),
            )
            .where(F.col("_n") >= min_support)
            .drop("_n")
        )
    model["overall"] = train.agg(F.percentile_approx("days_supply", 0.5)).first()[0]
    return model


def predict_supply(model: dict, features: DataFrame) -> DataFrame:
    """Add predicted_days_supply and the level (basis) that gave it."""
    out = features
    for name, keys in LEVELS:
        out = out.join(model[name], list(keys), "left")
    out = out.withColumn("_overall", F.lit(model["overall"]).cast("int"))
    names = [n for n, _ in LEVELS] + ["overall"]
    prediction = F.coalesce(*[F.col(f"_{n}") for n in names])
    basis = F.coalesce(*[F.when(F.col(f"_{n}").isNotNull(), F.lit(n)) for n in names])
    return out.withColumn("predicted_days_supply", prediction.cast("int")).withColumn("basis", basis).drop(
        *[f"_{n}" for n in names]
    )


def held_out_error(features: DataFrame, test_share: float = 0.2, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Mean absolute error of the model and of the overall median on exposures
    held out by a hash of their id (the same split on every run)."""
    labelled = features.where(F.col("days_supply") > 0)
    held = F.pmod(F.xxhash64("drug_exposure_id"), F.lit(1000)) < int(test_share * 1000)
    model = fit_supply_model(labelled.where(~held), min_support)
    scored = predict_supply(model, labelled.where(held))
    overall = F.lit(model["overall"]).cast("int")
    return scored.agg(
        F.avg(F.abs(F.col("predicted_days_supply") - F.col("days_supply"))).alias("model_mae"),
        F.avg(F.abs(overall - F.col("days_supply"))).alias("overall_median_mae"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )


def fill_missing_supply(drug_exposure: DataFrame, ingredient_map: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Exposures lacking both an end date and a supply, with the predicted
    supply, the level it came from, and the end date it implies."""
    features = supply_features(drug_exposure, ingredient_map)
    model = fit_supply_model(features, min_support)
    missing = features.where(F.col("drug_exposure_end_date").isNull() & F.col("days_supply").isNull())
    return predict_supply(model, missing).select(
        "drug_exposure_id",
        "person_id",
        "drug_concept_id",
        "ingredient_concept_id",
        "start_date",
        "predicted_days_supply",
        "basis",
        F.date_add("start_date", F.col("predicted_days_supply")).alias("predicted_end_date"),
    )
