"""End-to-end era builds: all four tables in one job, resumable by run suffix,
and an incremental refresh of a stored drug era table after exposure changes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.functions.dates import DATE_FORMAT
from eraflow.operators import changes as C
from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.operators import vocabulary as V
from eraflow.session import ensure_checkpoint_dir
from eraflow.sources.sinks import export_path, is_complete, read_era_csv, run_suffix, write_era_csv
from eraflow.sources.store import DEFAULT_BUCKETS, BucketStore

ERA_TABLES = ("condition_era", "dose_era", "drug_era_non_stockpile", "drug_era_stockpile")


def resolve_ingredient_map(
    spark: SparkSession,
    concept: DataFrame | None,
    concept_ancestor: DataFrame | None,
    map_location: str | None = None,
    save_map: bool = False,
) -> DataFrame:
    """The drug-to-ingredient map: loaded from ``map_location`` when a map is
    saved there (the vocabulary is then not read), else derived from the
    vocabulary and, if ``save_map``, saved there for later runs."""
    if map_location and not save_map and is_complete(spark, map_location):
        return V.load_ingredient_map(spark, map_location)
    mapping = V.drug_ingredient_map(concept, concept_ancestor)
    if map_location and save_map:
        V.save_ingredient_map(mapping, map_location)
        return V.load_ingredient_map(spark, map_location)
    return mapping


def build_all_eras(
    spark: SparkSession,
    condition_occurrence: DataFrame,
    drug_exposure: DataFrame,
    concept: DataFrame | None,
    concept_ancestor: DataFrame | None,
    output_dir: str,
    suffix: str | None = None,
    map_location: str | None = None,
    save_map: bool = False,
    resume: bool = False,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """Derive condition, dose and both drug era tables and write each as a
    headed CSV directory ``<output_dir>/<table>_<suffix>``.

    The three drug tables derive from one merge of the counted ingredient
    exposures, computed once and kept (memory, spilling to disk; era-sized,
    far smaller than the exposures) for the duration of the build.
    With ``resume=True`` a table already completely written under the same
    suffix is left as it is and only the missing ones are written; every
    table becomes visible only once complete. Dates are read and written in
    ``date_format``. Returns one row per table: table_name, row_count (data rows
    written).
    """
    suffix = suffix or run_suffix()
    todo = [t for t in ERA_TABLES if not (resume and is_complete(spark, export_path(output_dir, t, suffix)))]
    merged = None
    if todo:
        conditions = P.condition_intervals(condition_occurrence, date_format)
        if any(t != "condition_era" for t in todo):
            mapping = resolve_ingredient_map(spark, concept, concept_ancestor, map_location, save_map)
            exposures = P.ingredient_intervals(drug_exposure, mapping, date_format)
            merged = E.exposure_merge(exposures, count_col="record_count").persist(StorageLevel.MEMORY_AND_DISK)
        builders = {
            "condition_era": lambda: E.condition_era(conditions, count_col="record_count"),
            "dose_era": lambda: E.dose_era_from_merge(merged),
            "drug_era_non_stockpile": lambda: E.drug_era_from_merge(merged, stockpile=False),
            "drug_era_stockpile": lambda: E.drug_era_from_merge(merged, stockpile=True),
        }
        try:
            for table in todo:
                write_era_csv(spark, builders[table](), table, output_dir, suffix, date_format, replace_partial=resume)
        finally:
            if merged is not None:
                merged.unpersist()
    counts = [
        (t, read_era_csv(spark, export_path(output_dir, t, suffix), t).count()) for t in ERA_TABLES
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ------------------------------------------------------------ stored drug eras


def drug_era_store(spark: SparkSession, store_path: str, person_buckets: int = DEFAULT_BUCKETS) -> BucketStore:
    """The store of non-stockpile drug eras at ``store_path``, by person."""
    return BucketStore(spark, store_path, "person_id", person_buckets)


def write_drug_era_store(eras: DataFrame, store_path: str, person_buckets: int = DEFAULT_BUCKETS) -> None:
    """Fill a new store with drug eras."""
    store = drug_era_store(eras.sparkSession, store_path, person_buckets)
    if store.has("eras"):
        raise FileExistsError(f"{store_path} already holds drug eras")
    update = store.update(list(range(person_buckets)))
    update.write("eras", eras)
    update.publish()


def read_drug_era_store(spark: SparkSession, store_path: str) -> DataFrame:
    return drug_era_store(spark, store_path).read("eras")


def refresh_drug_era_store(
    spark: SparkSession,
    store_path: str,
    drug_exposure: DataFrame,
    exposure_updates: DataFrame,
    ingredient_map: DataFrame,
) -> DataFrame:
    """Bring stored non-stockpile drug eras up to date after the change log.

    Only persons the change log touches are recomputed, from the exposure
    table with the changes merged in. Only the person buckets holding them are
    read and replaced, all in one atomic step; other persons' eras in them stay
    as they are. Returns the changed persons.
    """
    ensure_checkpoint_dir(spark)
    store = drug_era_store(spark, store_path)
    changed = C.changed_persons(drug_exposure, exposure_updates).select("person_id")
    # a change whose row image lacks a person puts eras under a NULL person,
    # which is recomputed with the changed persons
    changed = changed.unionByName(spark.createDataFrame([(None,)], "person_id bigint")).checkpoint()
    touched = changed.select(F.col("person_id").alias("_touched"))
    # every counted change names an exposure stored under a touched person (or
    # none), so merging changes into all rows of the ids stored under touched
    # persons, plus the changed ids, is exact; whole ids keep the choice among
    # rows repeating an id the same as in the full table
    under_touched = drug_exposure.join(
        touched, drug_exposure["person_id"].eqNullSafe(touched["_touched"]), "left_semi"
    ).select("drug_exposure_id")
    ids = under_touched.unionByName(C.counted_changes(exposure_updates).select("drug_exposure_id")).distinct()
    base = drug_exposure.join(ids, "drug_exposure_id", "left_semi")
    merged = C.apply_exposure_changes(base, exposure_updates)
    scope = merged.join(touched, merged["person_id"].eqNullSafe(touched["_touched"]), "left_semi")
    fresh = E.drug_era(P.ingredient_exposures(scope, ingredient_map), stockpile=False)
    update = store.update(store.touched(changed))
    stored = store.read("eras", update.buckets)
    kept = stored.join(touched, stored["person_id"].eqNullSafe(touched["_touched"]), "left_anti")
    update.write("eras", kept.unionByName(fresh))
    update.publish()
    return changed
