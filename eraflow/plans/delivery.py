"""Take in a delivery of record files and exposure changes, and tell what it did to
the eras.

Condition, dose and drug eras are kept in one bucket store by person. A delivery is
merged into the clinical tables; only the buckets of persons whose records it names are
rebuilt, and only these are compared with what they held before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.functions.csvtext import typed_integer
from eraflow.operators import changes as C
from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.session import stored
from eraflow.sources import delivered as D
from eraflow.sources.store import DEFAULT_BUCKETS, BucketStore

COUNT = "record_count"
ERA_KEY = ("table_name", "person_id", "concept_id", "unit_concept_id", "dose_value", "start_date", "end_date")
# The columns of each stored table that hold the values named in ERA_KEY and its measures.
ERA_TABLES = {
    "condition_era": {
        "concept_id": "condition_concept_id",
        "start_date": "condition_era_start_date",
        "end_date": "condition_era_end_date",
        "record_count": "condition_occurrence_count",
    },
    "dose_era": {
        "concept_id": "drug_concept_id",
        "unit_concept_id": "unit_concept_id",
        "dose_value": "dose_value",
        "start_date": "dose_era_start_date",
        "end_date": "dose_era_end_date",
    },
    **{
        table: {
            "concept_id": "drug_concept_id",
            "start_date": "drug_era_start_date",
            "end_date": "drug_era_end_date",
            "record_count": "drug_exposure_count",
            "gap_days": "gap_days",
        }
        for table in ("drug_era_non_stockpile", "drug_era_stockpile")
    },
}


def era_store(spark: SparkSession, folder: str, person_buckets: int = DEFAULT_BUCKETS) -> BucketStore:
    """The store of all era tables in ``folder``."""
    return BucketStore(spark, folder, "person_id", person_buckets)


def rebuild_eras(
    store: BucketStore, buckets: list[int], conditions: DataFrame, exposures: DataFrame, ingredient_map: DataFrame
) -> None:
    """Builds the eras of the persons in ``buckets`` anew and publishes all four tables
    at once."""
    here = store.bucket().isin(buckets)
    update = store.update(buckets)
    update.write("condition_era", E.condition_era(P.condition_intervals(conditions.where(here)), count_col=COUNT))
    merged = E.exposure_merge(P.ingredient_intervals(exposures.where(here), ingredient_map), count_col=COUNT)
    merged = stored(E.eras_with_doses(merged))  # three tables derive from it, without a shuffle
    update.write("dose_era", E.dose_era_from_doses(merged))
    update.write("drug_era_non_stockpile", E.drug_era_from_doses(merged))
    update.write("drug_era_stockpile", E.drug_era_from_doses(merged, stockpile=True))
    update.publish()


def era_changes(old: BucketStore, new: BucketStore) -> DataFrame:
    """The eras that differ between two versions of a store.

    One row for each era that only the new version has (``change`` = 'added'), that
    only the old one has ('removed'), or whose record count or gap days differ
    ('changed'), with both versions' values. Only buckets written in between are read.
    """
    changes = []
    for table, names in ERA_TABLES.items():
        buckets = new.differing(old, table)
        sides = [
            store.read(table, buckets).select(*[F.col(c) for c in ("person_id", *names.values())], F.lit(is_new).alias("is_new"))
            for is_new, store in ((False, old), (True, new))
            if store.has(table)
        ]
        if sides:
            changes.append(_table_changes(reduce(DataFrame.unionByName, sides), table, names))
    return reduce(DataFrame.unionByName, changes)


def _table_changes(both: DataFrame, table: str, names: dict[str, str]) -> DataFrame:
    """The changes of one table, from the eras of both versions. They are shuffled with
    their own columns only, and in stored order, in which neighbours compress well."""
    keys = ["person_id", *[names[c] for c in ERA_KEY if c in names]]

    def of(is_new: bool, value: Column) -> Column:
        return F.max(F.when(F.col("is_new") == is_new, value))

    measures = {
        f"{side}_{m}": of(is_new, F.col(names[m])) if m in names else F.max(F.lit(None).cast("bigint"))
        for m in ("record_count", "gap_days")
        for side, is_new in (("old", False), ("new", True))
    }
    met = both.repartition("person_id", names["concept_id"]).groupBy(*keys).agg(
        of(False, F.lit(1)).alias("in_old"), of(True, F.lit(1)).alias("in_new"), *[v.alias(m) for m, v in measures.items()]
    )
    same = F.col("old_record_count").eqNullSafe(F.col("new_record_count")) & F.col("old_gap_days").eqNullSafe(F.col("new_gap_days"))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(~same, "changed")
    absent = {"unit_concept_id": "bigint", "dose_value": "string"}
    shared = [(F.col(names[c]) if c in names else F.lit(None).cast(absent[c])).alias(c) for c in ERA_KEY[2:]]
    rows = met.select(F.lit(table).alias("table_name"), "person_id", *shared, change.alias("change"), *measures)
    return rows.where(F.col("change").isNotNull())


def take_in_delivery(
    store: BucketStore,
    condition_occurrence: DataFrame,
    drug_exposure: DataFrame,
    landing_lines: DataFrame,
    exposure_updates: DataFrame,
    ingredient_map: DataFrame,
    save: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Merges delivered lines, then exposure changes, into the clinical tables, brings
    the stored eras up to date and returns :func:`era_changes`.

    ``save`` stores a table under a name and returns it as read back: the merged tables
    and the lines that don't load (``quarantine``). A new store is first filled from the
    clinical tables as they were. The same delivery taken in again changes nothing.
    """
    if not store.has("condition_era"):
        rebuild_eras(store, list(range(store.state["buckets"])), condition_occurrence, drug_exposure, ingredient_map)
    before = store.as_of(store.number)
    tables, quarantined, persons = {}, [], []
    for kind, table, old in (
        ("condition", "condition_occurrence", condition_occurrence),
        ("exposure", "drug_exposure", drug_exposure),
    ):
        id_col = f"{table}_id"
        landed = D.load_landed_csv(landing_lines, kind)
        named = landed.select(typed_integer(F.col(id_col), "bigint").alias(id_col))
        if kind == "exposure":
            named = named.unionByName(C.counted_changes(exposure_updates).select(id_col))
        # most rows are named by no delivery and needn't be shuffled to meet it
        near, far = C.split_by_ids(old, named, id_col)
        merged, untyped = C.upsert_landed_records(near, landed, kind)
        malformed = D.malformed_lines(landing_lines, kind).withColumn("problem", F.lit("wrong_field_count"))
        quarantined += [lines.select("file_name", "line_no", "problem") for lines in (untyped, malformed)]
        if kind == "exposure":
            merged = C.replace_changed_exposures(merged, exposure_updates)
        tables[table] = save(far.select(*merged.columns).unionByName(merged), table)
        now, _ = C.split_by_ids(tables[table], named, id_col)
        persons += [rows.join(named, id_col, "left_semi").select("person_id") for rows in (near, now)]
    save(reduce(DataFrame.unionByName, quarantined), "quarantine")
    touched = store.touched(reduce(DataFrame.unionByName, persons))
    rebuild_eras(store, touched, tables["condition_occurrence"], tables["drug_exposure"], ingredient_map)
    return era_changes(before, store)
