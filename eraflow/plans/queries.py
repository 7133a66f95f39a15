"""Ready-to-run jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` (``<name>.parquet``) and returns a lazy DataFrame; nothing
runs until the caller acts on it. Jobs with parameters expose them as keyword
arguments with the defaults used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.operators import changes as C
from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.operators import reports as R
from eraflow.operators import supply_model as M
from eraflow.operators import vocabulary as V
from eraflow.operators.intervals import interval_timelines as _timelines
from eraflow.plans import build as B
from eraflow.plans import delivery as Y
from eraflow.session import default_output_dir, work_path
from eraflow.sources import delivered as D
from eraflow.sources import sinks as K
from eraflow.sources.tables import DRUG_EXPOSURE_COLUMNS, read_table

# Day used by the point-in-time view when no other day is given.
DEFAULT_AS_OF = "2010-07-01"
# Window used by the custom-window jobs when no other is given.
DEFAULT_CUSTOM_WINDOW = 60
# Session setting naming a saved drug-to-ingredient map for the drug jobs.
MAP_LOCATION_SETTING = "eraflow.ingredient_map.location"
# Column of the pre-counted era inputs holding how many records a row stands for.
COUNT = "record_count"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- preparation


def typed_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid diagnoses typed as dates, missing ends filled as start + 1 day."""
    return P.typed_conditions(_t(spark, tables_dir, "condition_occurrence"))


def typed_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid exposures typed and end-dated, before ingredient mapping."""
    return P.typed_exposures(_t(spark, tables_dir, "drug_exposure"))


def _stored(spark: SparkSession, rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """``rows`` written to ``target`` (default: a fresh folder under the
    checkpoint folder) and read back."""
    target = target or work_path(spark, name)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def quarantine_conditions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Diagnosis rows era building leaves out, with the reason, stored apart."""
    rows = P.quarantine_conditions(_t(spark, tables_dir, "condition_occurrence"))
    return _stored(spark, rows, target, "quarantine_conditions")


def quarantine_exposures(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Exposure rows era building leaves out, with the reason, stored apart."""
    rows = P.quarantine_exposures(_t(spark, tables_dir, "drug_exposure"))
    return _stored(spark, rows, target, "quarantine_exposures")


def rxnorm_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient concepts, by exact vocabulary and class."""
    return V.rxnorm_ingredients(_t(spark, tables_dir, "concept")).select(
        "concept_id", "concept_name", "invalid_reason"
    )


def ingredient_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy pairs whose ancestor is an ingredient."""
    return V.ingredient_descendants(
        _t(spark, tables_dir, "concept"), _t(spark, tables_dir, "concept_ancestor")
    ).select("ancestor_concept_id", "descendant_concept_id", "min_levels_of_separation")


def drug_ingredient_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingredient (the largest id) per drug concept."""
    return V.drug_ingredient_map(_t(spark, tables_dir, "concept"), _t(spark, tables_dir, "concept_ancestor"))


def _ingredient_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drug-to-ingredient map the drug jobs use: the map saved at the
    session setting ``eraflow.ingredient_map.location`` when one is there
    (the vocabulary tables are then not read), else derived from them."""
    location = spark.conf.get(MAP_LOCATION_SETTING, None)
    if location and K.is_complete(spark, location):
        return V.load_ingredient_map(spark, location)
    return V.drug_ingredient_map(_t(spark, tables_dir, "concept"), _t(spark, tables_dir, "concept_ancestor"))


def _condition_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.condition_intervals(_t(spark, tables_dir, "condition_occurrence"))


def _ingredient_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingredient_intervals(_t(spark, tables_dir, "drug_exposure"), _ingredient_map(spark, tables_dir))


def ingredient_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed exposures rolled up to one ingredient each."""
    return P.ingredient_exposures(_t(spark, tables_dir, "drug_exposure"), _ingredient_map(spark, tables_dir))


def multi_ingredient_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs with several ingredients, the kept one and their exposure rows."""
    return V.multi_ingredient_drugs(
        _t(spark, tables_dir, "concept"),
        _t(spark, tables_dir, "concept_ancestor"),
        _t(spark, tables_dir, "drug_exposure"),
    )


def unmapped_drug_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs in exposures that reach no ingredient, with their volume."""
    return V.unmapped_drug_report(
        _t(spark, tables_dir, "drug_exposure"), _t(spark, tables_dir, "concept"), _ingredient_map(spark, tables_dir)
    )


def interval_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's diagnosis intervals per condition, in start order."""
    return _timelines(typed_conditions(spark, tables_dir), ["person_id", "condition_concept_id"])


def exposure_end_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How exposure end dates were obtained."""
    return R.exposure_end_sources(typed_exposures(spark, tables_dir))


def dose_unit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit and dose spellings per ingredient with their volume."""
    return R.dose_unit_profile(ingredient_exposures(spark, tables_dir))


def dedupe_condition_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """condition_occurrence with exactly repeated rows kept once."""
    return _t(spark, tables_dir, "condition_occurrence").distinct()


def dedupe_drug_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """drug_exposure with exactly repeated rows kept once."""
    return _t(spark, tables_dir, "drug_exposure").distinct()


# ----------------------------------------------------------------------- eras


def condition_interval_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chained diagnosis era, before identical spans are combined."""
    return E.condition_interval_merge(_condition_intervals(spark, tables_dir), count_col=COUNT)


def condition_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition eras with the default 30-day persistence window."""
    return E.condition_era(_condition_intervals(spark, tables_dir), count_col=COUNT)


def condition_era_no_zero_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition eras where a zero-length first-day record joins its era."""
    return E.condition_era(_condition_intervals(spark, tables_dir), zero_split=False, count_col=COUNT)


def condition_era_custom_window(
    spark: SparkSession, tables_dir: str, persistence_days: int = DEFAULT_CUSTOM_WINDOW
) -> DataFrame:
    """Condition eras with a chosen persistence window."""
    return E.condition_era(_condition_intervals(spark, tables_dir), persistence_days=persistence_days, count_col=COUNT)


def condition_group_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition eras per person and condition group (proper ancestor)."""
    return E.condition_group_era(typed_conditions(spark, tables_dir), _t(spark, tables_dir, "concept_ancestor"))


def dose_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose eras per person, ingredient, unit and dose text."""
    return E.dose_era(_ingredient_intervals(spark, tables_dir), count_col=COUNT)


def dose_era_no_zero_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose eras where a zero-length first-day exposure joins its era."""
    return E.dose_era(_ingredient_intervals(spark, tables_dir), zero_split=False, count_col=COUNT)


def drug_era_non_stockpile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug eras with uncovered gap days."""
    return E.drug_era(_ingredient_intervals(spark, tables_dir), stockpile=False, count_col=COUNT)


def drug_era_stockpile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug eras with gap days net of early refills."""
    return E.drug_era(_ingredient_intervals(spark, tables_dir), stockpile=True, count_col=COUNT)


def drug_era_custom_window(
    spark: SparkSession, tables_dir: str, persistence_days: int = DEFAULT_CUSTOM_WINDOW
) -> DataFrame:
    """Non-stockpile drug eras with a chosen persistence window."""
    return E.drug_era(_ingredient_intervals(spark, tables_dir), persistence_days=persistence_days, count_col=COUNT)


def drug_era_per_ingredient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug eras chained per person and ingredient, ignoring unit and dose."""
    return E.drug_era(_ingredient_intervals(spark, tables_dir), per_ingredient=True, count_col=COUNT)


def drug_era_all_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug eras where a combination product counts toward each ingredient."""
    pairs = V.drug_all_ingredients_map(_t(spark, tables_dir, "concept"), _t(spark, tables_dir, "concept_ancestor"))
    return E.drug_era(P.ingredient_intervals(_t(spark, tables_dir, "drug_exposure"), pairs), count_col=COUNT)


def stockpile_gap_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both gap measures of each drug era side by side."""
    return R.stockpile_gap_comparison(E.drug_era_both_gaps(_ingredient_intervals(spark, tables_dir), count_col=COUNT))


# -------------------------------------------------------------------- reports


def ingredient_era_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingredient: persons, eras, exposures, era days and gap days of the drug eras."""
    return R.ingredient_era_summary(drug_era_non_stockpile(spark, tables_dir))


def condition_era_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per condition: persons, eras, records and era days of the condition eras."""
    return R.condition_era_summary(condition_era(spark, tables_dir))


def drug_era_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug era lengths per ingredient in 30-day buckets (360 and more together)."""
    return R.drug_era_length_histogram(drug_era_non_stockpile(spark, tables_dir))


def concurrent_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the most ingredients in use on one day and the first such day."""
    return R.concurrent_ingredients(drug_era_non_stockpile(spark, tables_dir))


def drug_condition_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingredient and condition, persons and era pairs sharing a day."""
    return R.drug_condition_overlap(drug_era_non_stockpile(spark, tables_dir), condition_era(spark, tables_dir))


def drug_era_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proportion of days covered by drug eras per person and ingredient."""
    return R.drug_era_coverage(drug_era_non_stockpile(spark, tables_dir))


def monthly_ingredient_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingredient and calendar month, persons and eras active in it."""
    return R.monthly_ingredient_prevalence(drug_era_non_stockpile(spark, tables_dir))


def first_drug_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's first era per ingredient, with the number of eras."""
    return R.first_drug_era(drug_era_non_stockpile(spark, tables_dir))


def dose_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of unit or dose between consecutive dose eras of a person and ingredient."""
    return R.dose_changes(dose_era(spark, tables_dir))


def person_era_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the number of condition, dose and drug eras."""
    merged = E.exposure_merge(_ingredient_intervals(spark, tables_dir), count_col=COUNT)
    return R.person_era_counts(
        condition_era(spark, tables_dir), E.dose_era_from_merge(merged), E.drug_era_from_merge(merged)
    )


def top_ingredients_by_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 ingredients taken by the most persons, with exposure rows."""
    return R.top_ingredients_by_persons(ingredient_exposures(spark, tables_dir))


def approx_persons_per_ingredient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct persons per ingredient (HyperLogLog++)."""
    return R.approx_persons_per_ingredient(drug_era_non_stockpile(spark, tables_dir))


def approx_era_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile era length per ingredient."""
    return R.approx_era_length_quantiles(drug_era_non_stockpile(spark, tables_dir))


def approx_frequent_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions holding at least 1% of diagnosis rows, with their row counts."""
    return R.approx_frequent_conditions(_t(spark, tables_dir, "condition_occurrence"))


def active_drug_eras_on_date(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Drug eras covering the day ``as_of``, with days on the drug."""
    return R.active_drug_eras_on_date(drug_era_non_stockpile(spark, tables_dir), as_of)


def person_drug_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered list of drug eras per person."""
    return R.person_drug_timeline(drug_era_non_stockpile(spark, tables_dir))


def era_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input records against summed era counts, per era table."""
    exposures = ingredient_exposures(spark, tables_dir)
    both = E.drug_era_both_gaps(exposures)
    ns = both.select(*E.DRUG_ERA_COLUMNS[:5], F.col("gap_days_non_stockpile").alias("gap_days"))
    sp = both.select(*E.DRUG_ERA_COLUMNS[:5], F.col("gap_days_stockpile").alias("gap_days"))
    return R.era_reconciliation(
        typed_conditions(spark, tables_dir),
        exposures,
        condition_era(spark, tables_dir),
        E.dose_era(exposures),
        ns,
        sp,
    )


# ------------------------------------------------------------ delivered data


def load_condition_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered condition lines read by position, ragged lines dropped."""
    return D.load_landed_csv(_t(spark, tables_dir, "landing_lines"), "condition")


def load_exposure_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered exposure lines read by position, ragged lines dropped."""
    return D.load_landed_csv(_t(spark, tables_dir, "landing_lines"), "exposure")


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: data lines kept and dropped by a positional read."""
    return D.malformed_line_report(_t(spark, tables_dir, "landing_lines"))


def _upsert(spark: SparkSession, tables_dir: str, kind: str, target: str | None) -> DataFrame:
    table = "condition_occurrence" if kind == "condition" else "drug_exposure"
    lines = _t(spark, tables_dir, "landing_lines")
    merged, untyped = C.upsert_landed_records(_t(spark, tables_dir, table), D.load_landed_csv(lines, kind), kind)
    malformed = D.malformed_lines(lines, kind).withColumn("problem", F.lit("wrong_field_count"))
    quarantined = untyped.unionByName(malformed, allowMissingColumns=True)
    target = target or work_path(spark, f"{table}_upserted")
    quarantined.write.mode("errorifexists").parquet(f"{target}_quarantine")
    return _stored(spark, merged, target, table)


def upsert_landing_conditions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Delivered condition records merged into condition_occurrence by id.

    Lines that are malformed or do not type are written to
    ``<target>_quarantine``, each with its problem; the merged
    table is written to ``target`` (default: a fresh folder under the
    checkpoint folder) and returned as read back.
    """
    return _upsert(spark, tables_dir, "condition", target)


def upsert_landing_exposures(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Delivered exposure records merged into drug_exposure by id."""
    return _upsert(spark, tables_dir, "exposure", target)


def apply_exposure_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The exposure table with the change log merged in, written to ``target``
    (default: a fresh folder under the checkpoint folder) and read back."""
    merged = C.apply_exposure_changes(_t(spark, tables_dir, "drug_exposure"), _t(spark, tables_dir, "exposure_updates"))
    return _stored(spark, merged, target, "drug_exposure_changed")


def take_in_delivery(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every era that the delivered records and exposure changes added, removed or
    changed; the merged tables, the quarantined lines and the store of all eras go to
    ``target`` (default: a fresh folder under the checkpoint folder)."""
    target = target or work_path(spark, "delivery")
    tables = [_t(spark, tables_dir, n) for n in ("condition_occurrence", "drug_exposure", "landing_lines", "exposure_updates")]
    return Y.take_in_delivery(
        Y.era_store(spark, f"{target}/eras"),
        *tables,
        _ingredient_map(spark, tables_dir),
        lambda rows, name: _stored(spark, rows, f"{target}/{name}", name),
    )


def changed_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons the change log touches, with their number of changes."""
    return C.changed_persons(_t(spark, tables_dir, "drug_exposure"), _t(spark, tables_dir, "exposure_updates"))


# ---------------------------------------------------------------- exports


def _export(spark: SparkSession, eras: DataFrame, table: str, output_dir: str | None, suffix: str | None) -> DataFrame:
    output_dir = output_dir or default_output_dir(spark)
    path = K.write_era_csv(spark, eras, table, output_dir, suffix or K.run_suffix())
    return K.read_era_csv(spark, path, table)


def export_condition_era_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, suffix: str | None = None
) -> DataFrame:
    """Condition eras written as CSV with dense ids; returns the written rows."""
    return _export(spark, condition_era(spark, tables_dir), "condition_era", output_dir, suffix)


def export_dose_era_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, suffix: str | None = None
) -> DataFrame:
    """Dose eras written as CSV with dense ids; returns the written rows."""
    return _export(spark, dose_era(spark, tables_dir), "dose_era", output_dir, suffix)


def export_drug_era_non_stockpile_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, suffix: str | None = None
) -> DataFrame:
    """Non-stockpile drug eras written as CSV; returns the written rows."""
    return _export(spark, drug_era_non_stockpile(spark, tables_dir), "drug_era_non_stockpile", output_dir, suffix)


def export_drug_era_stockpile_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, suffix: str | None = None
) -> DataFrame:
    """Stockpile drug eras written as CSV; returns the written rows."""
    return _export(spark, drug_era_stockpile(spark, tables_dir), "drug_era_stockpile", output_dir, suffix)


def build_all_eras(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    suffix: str | None = None,
    map_location: str | None = None,
    save_map: bool = False,
    resume: bool = False,
) -> DataFrame:
    """All four era tables from the raw tables, each written as CSV."""
    return B.build_all_eras(
        spark,
        _t(spark, tables_dir, "condition_occurrence"),
        _t(spark, tables_dir, "drug_exposure"),
        _t(spark, tables_dir, "concept"),
        _t(spark, tables_dir, "concept_ancestor"),
        output_dir or default_output_dir(spark),
        suffix,
        map_location=map_location,
        save_map=save_map,
        resume=resume,
    )


def ingredient_map_reuse(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Save the drug-to-ingredient map at ``location`` and return it as read
    back; era jobs given the location then skip the vocabulary."""
    location = location or work_path(spark, "ingredient_map")
    return B.resolve_ingredient_map(
        spark, _t(spark, tables_dir, "concept"), _t(spark, tables_dir, "concept_ancestor"), location, save_map=True
    )


def incremental_drug_era_refresh(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Store non-stockpile drug eras, then refresh them after the change log
    for the touched persons only; returns the refreshed store."""
    store_path = store_path or work_path(spark, "drug_era_store")
    exposure = _t(spark, tables_dir, "drug_exposure")
    mapping = _ingredient_map(spark, tables_dir)
    if not B.drug_era_store(spark, store_path).has("eras"):
        # the store of record holds one exposure per id, as merging changes does
        by_id = C.one_row_per_id(exposure, "drug_exposure_id", DRUG_EXPOSURE_COLUMNS)
        B.write_drug_era_store(E.drug_era(P.ingredient_exposures(by_id, mapping)), store_path)
    B.refresh_drug_era_store(spark, store_path, exposure, _t(spark, tables_dir, "exposure_updates"), mapping)
    return B.read_drug_era_store(spark, store_path).select(*E.DRUG_ERA_COLUMNS)


def days_supply_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days supply, and the end date it implies, for exposures that
    have neither an end date nor a supply."""
    return M.fill_missing_supply(_t(spark, tables_dir, "drug_exposure"), _ingredient_map(spark, tables_dir))
