"""Reports over era tables: summaries, distributions, overlaps and per-person views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eraflow.operators.intervals import merge_intervals

# Width in days of the time buckets used to join overlapping eras.
OVERLAP_BUCKET_DAYS = 90


def _era_days(start: str, end: str):
    return F.datediff(F.col(end), F.col(start))


def _per_group_and_person(df: DataFrame, group: list, person_aggs: list, group_aggs: list) -> DataFrame:
    """Aggregate per (group, person) first, then per group with ``persons``
    as the number of person rows: distinct persons without Spark's expanded
    distinct plan, and map-side combining on (group, person) at both steps."""
    per_person = df.groupBy(*group, "person_id").agg(*person_aggs)
    return per_person.groupBy(*group).agg(F.count(F.lit(1)).alias("persons"), *group_aggs)


def ingredient_era_summary(drug_eras: DataFrame) -> DataFrame:
    """Per ingredient: persons, eras, exposure records, era days, gap days."""
    days = _era_days("drug_era_start_date", "drug_era_end_date")
    out = _per_group_and_person(
        drug_eras,
        ["drug_concept_id"],
        [
            F.count(F.lit(1)).alias("_eras"),
            F.sum("drug_exposure_count").alias("_exposures"),
            F.sum(days).alias("_days"),
            F.sum("gap_days").alias("_gaps"),
        ],
        [
            F.sum("_eras").cast("long").alias("eras"),
            F.sum("_exposures").cast("long").alias("exposures"),
            F.sum("_days").cast("long").alias("era_days"),
            F.sum("_gaps").cast("long").alias("gap_days"),
        ],
    )
    return out.withColumn("mean_era_days", F.col("era_days") / F.col("eras"))


def condition_era_summary(condition_eras: DataFrame) -> DataFrame:
    """Per condition: persons, eras, records and era days."""
    days = _era_days("condition_era_start_date", "condition_era_end_date")
    out = _per_group_and_person(
        condition_eras,
        ["condition_concept_id"],
        [
            F.count(F.lit(1)).alias("_eras"),
            F.sum("condition_occurrence_count").alias("_records"),
            F.sum(days).alias("_days"),
        ],
        [
            F.sum("_eras").cast("long").alias("eras"),
            F.sum("_records").cast("long").alias("records"),
            F.sum("_days").cast("long").alias("era_days"),
        ],
    )
    return out.withColumn("mean_era_days", F.col("era_days") / F.col("eras"))


def drug_era_length_histogram(drug_eras: DataFrame, bucket_days: int = 30, last_bucket: int = 360) -> DataFrame:
    """Era lengths per ingredient in ``bucket_days`` buckets; lengths of
    ``last_bucket`` days or more share the last bucket."""
    length = _era_days("drug_era_start_date", "drug_era_end_date")
    bucket = F.least(F.floor(length / bucket_days) * bucket_days, F.lit(last_bucket)).cast("int")
    out = _per_group_and_person(
        drug_eras.withColumn("bucket_start_days", bucket),
        ["drug_concept_id", "bucket_start_days"],
        [F.count(F.lit(1)).alias("_eras")],
        [F.sum("_eras").cast("long").alias("eras")],
    )
    return out.select("drug_concept_id", "bucket_start_days", "eras", "persons")


def concurrent_ingredients(drug_eras: DataFrame) -> DataFrame:
    """Per person, the most different ingredients in use on one day and the
    first day that many are reached.

    Eras of one ingredient are first united (merge with a one-day window), so
    overlaps count once. Each united span becomes +1 on its first day and -1
    on the day after it; the deltas are summed per (person, day) before the
    running sum, so one person's work is bounded by the number of distinct
    days, whatever the number of records.
    """
    united = merge_intervals(
        drug_eras.select(
            "person_id",
            "drug_concept_id",
            F.col("drug_era_start_date").alias("start_date"),
            F.col("drug_era_end_date").alias("end_date"),
        ),
        ["person_id", "drug_concept_id"],
        persistence_days=1,
        zero_split=False,
        split_repeats=False,
        cluster_by=["person_id"],
    )
    deltas = united.select(
        "person_id",
        F.explode(
            F.array(
                F.struct(F.col("era_start_date").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("era_end_date", 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("ev"),
    ).select("person_id", "ev.day", "ev.delta")
    per_day = deltas.groupBy("person_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.withColumn("active", F.sum("delta").over(w))
    best = running.groupBy("person_id").agg(
        F.max(F.struct(F.col("active"), (-F.unix_date("day")).alias("neg_day"))).alias("best")
    )
    return best.select(
        "person_id",
        F.col("best.active").cast("long").alias("max_ingredients"),
        F.date_from_unix_date(-F.col("best.neg_day")).alias("first_day"),
    )


def drug_era_coverage(drug_eras: DataFrame) -> DataFrame:
    """Proportion of days covered per person and ingredient: days inside any
    drug era of the ingredient over the days from its first era start to its
    last era end (both included), an adherence measure.

    Overlapping eras of one ingredient (different doses) are united first
    with a one-day merge, so a day counts once.
    """
    united = merge_intervals(
        drug_eras.select(
            "person_id",
            "drug_concept_id",
            F.col("drug_era_start_date").alias("start_date"),
            F.col("drug_era_end_date").alias("end_date"),
        ),
        ["person_id", "drug_concept_id"],
        persistence_days=1,
        zero_split=False,
        split_repeats=False,
    )
    out = united.groupBy("person_id", "drug_concept_id").agg(
        F.min("era_start_date").alias("first_start_date"),
        F.max("era_end_date").alias("last_end_date"),
        F.sum(F.datediff("era_end_date", "era_start_date") + 1).cast("long").alias("covered_days"),
    )
    span = (F.datediff("last_end_date", "first_start_date") + 1).cast("long")
    return out.select(
        "person_id",
        "drug_concept_id",
        "first_start_date",
        "last_end_date",
        span.alias("span_days"),
        "covered_days",
        (F.col("covered_days") / span).alias("coverage"),
    )


def _bucketed(df: DataFrame, start: str, end: str, bucket_days: int) -> DataFrame:
    first = F.floor(F.unix_date(F.col(start)) / bucket_days)
    last = F.floor(F.unix_date(F.col(end)) / bucket_days)
    return df.withColumn("_bucket", F.explode(F.sequence(first, last)))


def drug_condition_overlap(
    drug_eras: DataFrame, condition_eras: DataFrame, bucket_days: int = OVERLAP_BUCKET_DAYS
) -> DataFrame:
    """Per (ingredient, condition): persons with a drug era and a condition era
    sharing a day, and the number of such era pairs.

    A range join done as an equi-join: every era is listed under each time
    bucket it touches, eras meet only within one person and bucket, and a
    pair is counted in the bucket where its shared days begin, so each pair
    is counted once and eras far apart in time are never paired.
    """
    d = _bucketed(
        drug_eras.select(
            "person_id", "drug_concept_id", F.col("drug_era_start_date").alias("ds"), F.col("drug_era_end_date").alias("de")
        ),
        "ds",
        "de",
        bucket_days,
    )
    c = _bucketed(
        condition_eras.select(
            "person_id",
            "condition_concept_id",
            F.col("condition_era_start_date").alias("cs"),
            F.col("condition_era_end_date").alias("ce"),
        ),
        "cs",
        "ce",
        bucket_days,
    )
    pairs = d.join(c, ["person_id", "_bucket"], "inner").where(
        (F.col("ds") <= F.col("ce"))
        & (F.col("cs") <= F.col("de"))
        & (F.floor(F.unix_date(F.greatest("ds", "cs")) / bucket_days) == F.col("_bucket"))
    )
    return _per_group_and_person(
        pairs,
        ["drug_concept_id", "condition_concept_id"],
        [F.count(F.lit(1)).alias("_pairs")],
        [F.sum("_pairs").cast("long").alias("pairs")],
    )


def monthly_ingredient_prevalence(drug_eras: DataFrame) -> DataFrame:
    """Per ingredient and calendar month: persons and eras active in it."""
    months = F.explode(
        F.sequence(
            F.trunc("drug_era_start_date", "month"),
            F.trunc("drug_era_end_date", "month"),
            F.expr("interval 1 month"),
        )
    )
    return _per_group_and_person(
        drug_eras.select("person_id", "drug_concept_id", months.alias("month")),
        ["drug_concept_id", "month"],
        [F.count(F.lit(1)).alias("_eras")],
        [F.sum("_eras").cast("long").alias("eras")],
    )


def first_drug_era(drug_eras: DataFrame) -> DataFrame:
    """Each person's first era of each ingredient and how many eras it has."""
    first = F.min(F.struct("drug_era_start_date", "drug_era_end_date", "drug_exposure_count"))
    out = drug_eras.groupBy("person_id", "drug_concept_id").agg(
        first.alias("f"), F.count(F.lit(1)).alias("eras")
    )
    return out.select(
        "person_id",
        "drug_concept_id",
        F.col("f.drug_era_start_date").alias("first_start_date"),
        F.col("f.drug_era_end_date").alias("first_end_date"),
        F.col("f.drug_exposure_count").cast("long").alias("first_exposures"),
        "eras",
    )


def dose_changes(dose_eras: DataFrame) -> DataFrame:
    """Moments where consecutive dose eras of one person and ingredient change
    unit or dose text (NULL equal to NULL)."""
    w = Window.partitionBy("person_id", "drug_concept_id").orderBy(
        F.col("dose_era_start_date").asc(),
        F.col("dose_era_end_date").asc(),
        F.col("unit_concept_id").asc_nulls_first(),
        F.col("dose_value").asc_nulls_first(),
    )
    prev = dose_eras.select(
        "*",
        F.lag("unit_concept_id").over(w).alias("from_unit"),
        F.lag("dose_value").over(w).alias("from_dose"),
        F.row_number().over(w).alias("_pos"),
    )
    changed = (F.col("_pos") > 1) & ~(
        F.col("from_unit").eqNullSafe(F.col("unit_concept_id")) & F.col("from_dose").eqNullSafe(F.col("dose_value"))
    )
    return prev.where(changed).select(
        "person_id",
        "drug_concept_id",
        F.col("dose_era_start_date").alias("change_date"),
        F.col("dose_era_end_date").alias("to_end_date"),
        "from_unit",
        "from_dose",
        F.col("unit_concept_id").alias("to_unit"),
        F.col("dose_value").alias("to_dose"),
    )


def person_era_counts(condition_eras: DataFrame, dose_eras: DataFrame, drug_eras: DataFrame) -> DataFrame:
    """Per person, the number of condition, dose and drug eras (0 where none)."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    parts = (
        condition_eras.select("person_id", one.alias("c"), zero.alias("d"), zero.alias("g"))
        .unionByName(dose_eras.select("person_id", zero.alias("c"), one.alias("d"), zero.alias("g")))
        .unionByName(drug_eras.select("person_id", zero.alias("c"), zero.alias("d"), one.alias("g")))
    )
    return parts.groupBy("person_id").agg(
        F.sum("c").alias("condition_eras"), F.sum("d").alias("dose_eras"), F.sum("g").alias("drug_eras")
    )


def top_ingredients_by_persons(exposures: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` ingredients taken by the most persons (ties: smaller id)."""
    per = _per_group_and_person(
        exposures,
        ["ingredient_concept_id"],
        [F.count(F.lit(1)).alias("_rows")],
        [F.sum("_rows").cast("long").alias("exposures")],
    )
    order = [F.col("persons").desc(), F.col("ingredient_concept_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ingredient_concept_id",
        "persons",
        "exposures",
    )


def approx_persons_per_ingredient(drug_eras: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct persons per ingredient estimated with HyperLogLog++."""
    return drug_eras.groupBy("drug_concept_id").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("persons_estimate")
    )


def approx_era_length_quantiles(drug_eras: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of era length per ingredient."""
    length = _era_days("drug_era_start_date", "drug_era_end_date")
    q = F.percentile_approx(length, [0.5, 0.9], accuracy)
    out = drug_eras.groupBy("drug_concept_id").agg(F.count(F.lit(1)).alias("eras"), q.alias("q"))
    return out.select(
        "drug_concept_id",
        "eras",
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def approx_frequent_conditions(condition_occurrence: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Conditions holding at least ``min_share`` of all diagnosis rows.

    One scan: rows are counted per concept with map-side partial counts, and
    the total comes from the per-concept table (one row per concept, sized by
    the vocabulary), so no second pass over the records is needed.
    """
    per = condition_occurrence.groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        per.withColumn("_total", total)
        .where(F.col("n") >= F.lit(min_share) * F.col("_total"))
        .select("condition_concept_id", F.col("n").cast("double").alias("rows_estimate"))
    )


def active_drug_eras_on_date(drug_eras: DataFrame, as_of: str) -> DataFrame:
    """Eras covering the day ``as_of`` (yyyy-MM-dd), with days on the drug."""
    d = F.to_date(F.lit(as_of))
    return drug_eras.where((F.col("drug_era_start_date") <= d) & (F.col("drug_era_end_date") >= d)).select(
        "person_id",
        "drug_concept_id",
        "drug_era_start_date",
        "drug_era_end_date",
        F.datediff(d, F.col("drug_era_start_date")).alias("days_on"),
    )


def person_drug_timeline(drug_eras: DataFrame) -> DataFrame:
    """One list of drug eras per person, ordered by start, end, ingredient.

    The list is the product: one person's eras sit in one row.
    """
    item = F.struct(
        F.col("drug_era_start_date").alias("start_date"),
        F.col("drug_era_end_date").alias("end_date"),
        F.col("drug_concept_id").alias("drug_concept_id"),
        F.col("drug_exposure_count").cast("long").alias("exposures"),
        F.col("gap_days").cast("long").alias("gap_days"),
    )
    grouped = drug_eras.groupBy("person_id").agg(
        F.array_sort(F.collect_list(item)).alias("_eras"), F.count(F.lit(1)).alias("n_eras")
    )
    reordered = F.transform(
        "_eras",
        lambda x: F.struct(
            x["drug_concept_id"].alias("drug_concept_id"),
            x["start_date"].alias("start_date"),
            x["end_date"].alias("end_date"),
            x["exposures"].alias("exposures"),
            x["gap_days"].alias("gap_days"),
        ),
    )
    return grouped.select("person_id", reordered.alias("eras"), "n_eras")


def exposure_end_sources(typed: DataFrame) -> DataFrame:
    """How exposure end dates were obtained, with zero-length counts."""
    return typed.groupBy("end_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("end_date") == F.col("start_date"), 1).otherwise(0)).cast("long").alias("zero_length_rows"),
    )


def dose_unit_profile(exposures: DataFrame) -> DataFrame:
    """Distinct unit and dose texts per ingredient with rows and persons."""
    out = _per_group_and_person(
        exposures,
        ["ingredient_concept_id", "unit_concept_id", "dose_value"],
        [F.count(F.lit(1)).alias("_rows")],
        [F.sum("_rows").cast("long").alias("rows")],
    )
    return out.select("ingredient_concept_id", "unit_concept_id", "dose_value", "rows", "persons")


def stockpile_gap_comparison(eras_both_gaps: DataFrame) -> DataFrame:
    """Both gap measures of each drug era side by side."""
    return eras_both_gaps.select(
        "person_id",
        "drug_concept_id",
        "drug_era_start_date",
        "drug_era_end_date",
        "drug_exposure_count",
        "gap_days_non_stockpile",
        "gap_days_stockpile",
    )


def era_reconciliation(
    typed_conds: DataFrame,
    exposures: DataFrame,
    condition_eras: DataFrame,
    dose_eras: DataFrame,
    drug_eras_ns: DataFrame,
    drug_eras_sp: DataFrame,
) -> DataFrame:
    """Inputs against summed era counts, per era table.

    Every table contributes tagged rows to one union that a single grouped
    aggregate sums, so each input is scanned once and nothing is joined.
    """
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")

    def inputs(name, df):
        return df.select(F.lit(name).alias("table_name"), F.lit(1).cast("long").alias("i"), none.alias("c"), zero.alias("e"))

    def eras(name, df, count_col):
        counted = F.col(count_col).cast("long") if count_col else none
        return df.select(F.lit(name).alias("table_name"), zero.alias("i"), counted.alias("c"), F.lit(1).cast("long").alias("e"))

    parts = (
        inputs("condition_era", typed_conds)
        .unionByName(eras("condition_era", condition_eras, "condition_occurrence_count"))
        .unionByName(inputs("dose_era", exposures))
        .unionByName(eras("dose_era", dose_eras, None))
        .unionByName(inputs("drug_era_non_stockpile", exposures))
        .unionByName(eras("drug_era_non_stockpile", drug_eras_ns, "drug_exposure_count"))
        .unionByName(inputs("drug_era_stockpile", exposures))
        .unionByName(eras("drug_era_stockpile", drug_eras_sp, "drug_exposure_count"))
    )
    return parts.groupBy("table_name").agg(
        F.sum("i").alias("input_records"), F.sum("c").alias("counted_records"), F.sum("e").alias("eras")
    )
