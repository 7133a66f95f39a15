"""Checks of the clinical tables before eras are built from them.

Each check counts the records that fail it, repeats included, so that a delivery can
be held back or its losses explained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eraflow.functions.dates import DATE_FORMAT, strict_date
from eraflow.operators.observation import is_observed, observed_time

def _fingerprint(columns: list[str]) -> Column:
    """128 bits that tell rows apart; a null differs from any value."""
    nulls = [F.col(c).isNull() for c in columns]
    return F.struct(*[F.xxhash64(F.lit(seed), *nulls, *columns) for seed in (1, 2)])


def record_checks(
    records: DataFrame,
    id_col: str,
    concept_col: str,
    start_col: str,
    domain: str,
    person: DataFrame,
    spans: DataFrame,
    concept: DataFrame,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """One row for each check: check_name, checked_rows (all of ``records``) and
    failed_rows.

    A record fails if its person is unknown; its concept is 0, unknown or of another
    domain than ``domain``; another record with its id differs from it; it starts in a
    year before its person's birth, or on a day on which they weren't observed. The
    last two pass where the start or the year of birth isn't known.

    Records are counted before they meet other tables, and per id by fingerprints, so
    neither repeats nor long texts are moved.
    """
    fingerprint = _fingerprint(records.columns)
    same_id = records.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("count"), (F.min(fingerprint) != F.max(fingerprint)).alias("conflicting_id")
    )
    counted = records.groupBy("person_id", F.col(concept_col).alias("concept"), F.col(start_col).alias("start")).count()
    people = person.select("person_id", "year_of_birth", F.lit(True).alias("known_person"))
    people = people.join(observed_time(spans), "person_id", "full")
    concepts = concept.select(F.col("concept_id").alias("concept"), "domain_id", F.lit(True).alias("known_concept"))
    met = counted.join(people, "person_id", "left").join(concepts, "concept", "left")
    start = F.col("start_date")
    given = F.col("concept") != 0
    checked = met.withColumn("start_date", strict_date("start", date_format)).select(
        "count",
        F.col("known_person").isNull().alias("unknown_person"),
        (~given).alias("no_concept"),
        (given & F.col("known_concept").isNull()).alias("unknown_concept"),
        (given & F.col("known_concept") & ~F.col("domain_id").eqNullSafe(domain)).alias("wrong_domain"),
        (F.year(start) < F.col("year_of_birth")).alias("before_birth"),
        (start.isNotNull() & ~is_observed(F.col("observed"), start)).alias("not_observed"),
    )
    return _failures(checked).unionByName(_failures(same_id.drop(id_col)))


def _failures(checked: DataFrame) -> DataFrame:
    """One row for each column of ``checked`` but ``count``: how many records it stands
    for in all, and where the column is true."""
    checks = [c for c in checked.columns if c != "count"]
    total = checked.agg(F.sum("count").alias("count"), *[F.sum(F.when(F.col(c), F.col("count"))).alias(c) for c in checks])
    by_check = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failed")) for c in checks])
    return total.select("count", F.inline(by_check)).select(
        "check_name",
        F.coalesce("count", F.lit(0)).alias("checked_rows"),
        F.coalesce("failed", F.lit(0)).alias("failed_rows"),
    )
