"""Published order and dense row ids for era exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eraflow.session import ensure_checkpoint_dir

# Published order of each era table: person, concept, start date descending,
# then the remaining columns ascending with NULLs first.
CONDITION_ERA_ORDER = (
    ("person_id", "asc"),
    ("condition_concept_id", "asc"),
    ("condition_era_start_date", "desc"),
    ("condition_era_end_date", "asc"),
)
DOSE_ERA_ORDER = (
    ("person_id", "asc"),
    ("drug_concept_id", "asc"),
    ("dose_era_start_date", "desc"),
    ("dose_era_end_date", "asc"),
    ("unit_concept_id", "asc"),
    ("dose_value", "asc"),
)
DRUG_ERA_ORDER = (
    ("person_id", "asc"),
    ("drug_concept_id", "asc"),
    ("drug_era_start_date", "desc"),
    ("drug_era_end_date", "asc"),
)


def sort_columns(order: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort expressions for (column, 'asc' | 'desc') pairs; ascending puts
    NULLs first, descending puts them last."""
    return [F.col(c).asc_nulls_first() if d == "asc" else F.col(c).desc_nulls_last() for c, d in order]


def with_dense_ids(df: DataFrame, order: Sequence[tuple[str, str]], id_col: str) -> DataFrame:
    """Sort globally by ``order`` and number the rows 0..n-1 in that order.

    The global sort range-partitions by sampled boundaries, so a heavy key
    range is split over tasks. The sorted rows are checkpointed to the
    session's checkpoint folder, which fixes their partitioning for both the
    per-partition row counts and the numbering, and survives lost executors.
    Within a partition, ``monotonically_increasing_id`` counts rows in order;
    adding the running total of the earlier partitions' sizes (a table with
    one row per partition) gives dense ids. The result keeps the sorted
    partitioning and order, so writing it writes the published order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*sort_columns(order)).checkpoint(eager=True)
    numbered = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # one row per partition: a bounded table, safe to broadcast
    ided = numbered.join(F.broadcast(offsets), "_pid").withColumn(id_col, F.col("_offset") + F.col("_local"))
    return ided.select(id_col, *df.columns)
