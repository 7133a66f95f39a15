"""Every job with a SQL statement of its result, checked against DuckDB."""

import os

import pytest

from eraflow.plans import duckdb_sql as S
from eraflow.plans import queries as Q
from tests.oracle import assert_same_rows

CASES = [
    ("typed_conditions", Q.typed_conditions, S.TYPED_CONDITIONS_SQL),
    ("typed_exposures", Q.typed_exposures, S.TYPED_EXPOSURES_SQL),
    ("quarantine_conditions", Q.quarantine_conditions, S.QUARANTINE_CONDITIONS_SQL),
    ("quarantine_exposures", Q.quarantine_exposures, S.QUARANTINE_EXPOSURES_SQL),
    ("rxnorm_ingredients", Q.rxnorm_ingredients, S.RXNORM_INGREDIENTS_SQL),
    ("ingredient_descendants", Q.ingredient_descendants, S.INGREDIENT_DESCENDANTS_SQL),
    ("drug_ingredient_map", Q.drug_ingredient_map, S.DRUG_INGREDIENT_MAP_SQL),
    ("ingredient_exposures", Q.ingredient_exposures, S.INGREDIENT_EXPOSURES_SQL),
    ("multi_ingredient_drugs", Q.multi_ingredient_drugs, S.MULTI_INGREDIENT_DRUGS_SQL),
    ("unmapped_drug_report", Q.unmapped_drug_report, S.UNMAPPED_DRUG_REPORT_SQL),
    ("exposure_end_sources", Q.exposure_end_sources, S.EXPOSURE_END_SOURCES_SQL),
    ("dose_unit_profile", Q.dose_unit_profile, S.DOSE_UNIT_PROFILE_SQL),
    ("dedupe_condition_occurrence", Q.dedupe_condition_occurrence, S.DEDUPE_CONDITION_OCCURRENCE_SQL),
    ("dedupe_drug_exposure", Q.dedupe_drug_exposure, S.DEDUPE_DRUG_EXPOSURE_SQL),
    ("condition_interval_merge", Q.condition_interval_merge, S.CONDITION_INTERVAL_MERGE_SQL),
    ("condition_era", Q.condition_era, S.CONDITION_ERA_SQL),
    ("condition_era_no_zero_split", Q.condition_era_no_zero_split, S.CONDITION_ERA_NO_ZERO_SPLIT_SQL),
    (
        "condition_era_custom_window",
        Q.condition_era_custom_window,
        S.condition_era_custom_window_sql(Q.DEFAULT_CUSTOM_WINDOW),
    ),
    ("condition_group_era", Q.condition_group_era, S.CONDITION_GROUP_ERA_SQL),
    ("dose_era", Q.dose_era, S.DOSE_ERA_SQL),
    ("dose_era_no_zero_split", Q.dose_era_no_zero_split, S.DOSE_ERA_NO_ZERO_SPLIT_SQL),
    ("drug_era_non_stockpile", Q.drug_era_non_stockpile, S.DRUG_ERA_NON_STOCKPILE_SQL),
    ("drug_era_stockpile", Q.drug_era_stockpile, S.DRUG_ERA_STOCKPILE_SQL),
    ("drug_era_custom_window", Q.drug_era_custom_window, S.drug_era_custom_window_sql(Q.DEFAULT_CUSTOM_WINDOW)),
    ("drug_era_per_ingredient", Q.drug_era_per_ingredient, S.DRUG_ERA_PER_INGREDIENT_SQL),
    ("drug_era_all_ingredients", Q.drug_era_all_ingredients, S.DRUG_ERA_ALL_INGREDIENTS_SQL),
    ("stockpile_gap_comparison", Q.stockpile_gap_comparison, S.STOCKPILE_GAP_COMPARISON_SQL),
    ("ingredient_era_summary", Q.ingredient_era_summary, S.INGREDIENT_ERA_SUMMARY_SQL),
    ("condition_era_summary", Q.condition_era_summary, S.CONDITION_ERA_SUMMARY_SQL),
    ("drug_era_length_histogram", Q.drug_era_length_histogram, S.DRUG_ERA_LENGTH_HISTOGRAM_SQL),
    ("concurrent_ingredients", Q.concurrent_ingredients, S.CONCURRENT_INGREDIENTS_SQL),
    ("drug_condition_overlap", Q.drug_condition_overlap, S.DRUG_CONDITION_OVERLAP_SQL),
    ("drug_era_coverage", Q.drug_era_coverage, S.DRUG_ERA_COVERAGE_SQL),
    ("monthly_ingredient_prevalence", Q.monthly_ingredient_prevalence, S.MONTHLY_INGREDIENT_PREVALENCE_SQL),
    ("first_drug_era", Q.first_drug_era, S.FIRST_DRUG_ERA_SQL),
    ("dose_changes", Q.dose_changes, S.DOSE_CHANGES_SQL),
    ("person_era_counts", Q.person_era_counts, S.PERSON_ERA_COUNTS_SQL),
    ("top_ingredients_by_persons", Q.top_ingredients_by_persons, S.TOP_INGREDIENTS_BY_PERSONS_SQL),
    ("approx_frequent_conditions", Q.approx_frequent_conditions, S.APPROX_FREQUENT_CONDITIONS_SQL),
    ("active_drug_eras_on_date", Q.active_drug_eras_on_date, S.active_drug_eras_on_date_sql(Q.DEFAULT_AS_OF)),
    ("interval_timelines", Q.interval_timelines, S.INTERVAL_TIMELINES_SQL),
    ("person_drug_timeline", Q.person_drug_timeline, S.PERSON_DRUG_TIMELINE_SQL),
    ("era_reconciliation", Q.era_reconciliation, S.ERA_RECONCILIATION_SQL),
    ("load_condition_csv", Q.load_condition_csv, S.LOAD_CONDITION_CSV_SQL),
    ("load_exposure_csv", Q.load_exposure_csv, S.LOAD_EXPOSURE_CSV_SQL),
    ("malformed_line_report", Q.malformed_line_report, S.MALFORMED_LINE_REPORT_SQL),
    ("upsert_landing_conditions", Q.upsert_landing_conditions, S.UPSERT_LANDING_CONDITIONS_SQL),
    ("upsert_landing_exposures", Q.upsert_landing_exposures, S.UPSERT_LANDING_EXPOSURES_SQL),
    ("apply_exposure_changes", Q.apply_exposure_changes, S.APPLY_EXPOSURE_CHANGES_SQL),
    ("take_in_delivery", Q.take_in_delivery, S.TAKE_IN_DELIVERY_SQL),
    ("changed_persons", Q.changed_persons, S.CHANGED_PERSONS_SQL),
    ("incremental_drug_era_refresh", Q.incremental_drug_era_refresh, S.INCREMENTAL_DRUG_ERA_REFRESH_SQL),
    ("ingredient_map_reuse", Q.ingredient_map_reuse, S.INGREDIENT_MAP_REUSE_SQL),
    ("export_condition_era_csv", Q.export_condition_era_csv, S.EXPORT_CONDITION_ERA_CSV_SQL),
    ("export_dose_era_csv", Q.export_dose_era_csv, S.EXPORT_DOSE_ERA_CSV_SQL),
    (
        "export_drug_era_non_stockpile_csv",
        Q.export_drug_era_non_stockpile_csv,
        S.EXPORT_DRUG_ERA_NON_STOCKPILE_CSV_SQL,
    ),
    ("export_drug_era_stockpile_csv", Q.export_drug_era_stockpile_csv, S.EXPORT_DRUG_ERA_STOCKPILE_CSV_SQL),
    ("build_all_eras", Q.build_all_eras, S.BUILD_ALL_ERAS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
