"""The time each person was under observation, and what of their eras it covers.

A record outside it may be there by chance, and a missing record there means
nothing, so studies count only observed days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eraflow.functions.dates import DATE_FORMAT, strict_date
from eraflow.operators.intervals import merge_intervals


def day_runs(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The unbroken runs of days that any of a key's intervals covers, first and last
    day included: keys, first_day, last_day. Intervals that follow each other on the
    next day form one run."""
    merged = merge_intervals(df, keys, start, end, persistence_days=2, zero_split=False, split_repeats=False)
    return merged.select(*keys, F.col("era_start_date").alias("first_day"), F.col("era_end_date").alias("last_day"))


def observed_spans(observation_period: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Each person's unbroken runs of observed days: person_id, first_day, last_day.
    Periods with an invalid date or an end before the start are left out."""
    periods = observation_period.select(
        "person_id",
        strict_date("observation_period_start_date", date_format).alias("start"),
        strict_date("observation_period_end_date", date_format).alias("end"),
    )
    return day_runs(periods.where(F.col("start") <= F.col("end")), ["person_id"], "start", "end")


def observed_time(spans: DataFrame) -> DataFrame:
    """One row for each person, with their spans in one short list (``observed``)."""
    return spans.groupBy("person_id").agg(F.collect_list(F.struct("first_day", "last_day")).alias("observed"))


def days_within(observed: Column, first: Column, last: Column) -> Column:
    """How many days from ``first`` to ``last`` lie in a list of spans; 0 for null."""

    def add(total: Column, span: Column) -> Column:
        shared = F.datediff(F.least(span["last_day"], last), F.greatest(span["first_day"], first)) + 1
        return total + F.greatest(shared, F.lit(0))

    return F.coalesce(F.aggregate(observed, F.lit(0), add), F.lit(0)).cast("long")


def is_observed(observed: Column, day: Column) -> Column:
    """Whether ``day`` lies in a list of spans; false for a null list."""
    return F.coalesce(F.exists(observed, lambda span: day.between(span["first_day"], span["last_day"])), F.lit(False))


def observed_parts(eras: DataFrame, spans: DataFrame, start: str, end: str) -> DataFrame:
    """``eras`` clipped to the days on which their person was observed: one row for
    each era and span that share a day, with the first and last of these days as
    observed_start_date and observed_end_date. Eras without an observed day go."""
    shared = eras.join(spans, "person_id").where((F.col(start) <= F.col("last_day")) & (F.col("first_day") <= F.col(end)))
    return shared.select(
        *eras.columns,
        F.greatest(start, "first_day").alias("observed_start_date"),
        F.least(end, "last_day").alias("observed_end_date"),
    )


def treatment_gaps(drug_eras: DataFrame, spans: DataFrame) -> DataFrame:
    """The breaks in each person's use of an ingredient, between days that any of its
    eras covers, with their length and how many of their days were observed.

    A break that is observed throughout is a stop of the treatment; one without an
    observed day may only be a lack of records.
    """
    keys = ["person_id", "drug_concept_id"]
    treated = day_runs(drug_eras, keys, "drug_era_start_date", "drug_era_end_date")
    following = F.lead("first_day").over(Window.partitionBy(*keys).orderBy("first_day"))
    gaps = treated.select(
        *keys, F.date_add("last_day", 1).alias("gap_start_date"), F.date_sub(following, 1).alias("gap_end_date")
    ).where(F.col("gap_end_date").isNotNull())
    return gaps.join(observed_time(spans), "person_id", "left").select(
        *keys,
        "gap_start_date",
        "gap_end_date",
        (F.datediff("gap_end_date", "gap_start_date") + 1).cast("long").alias("gap_days"),
        days_within(F.col("observed"), F.col("gap_start_date"), F.col("gap_end_date")).alias("observed_days"),
    )
