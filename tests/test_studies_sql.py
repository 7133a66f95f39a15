"""Every study with a SQL statement of its result, checked against DuckDB."""

import os

import pytest

from eraflow.plans import studies as J
from eraflow.plans import studies_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (J.observed_eras, S.OBSERVED_ERAS_SQL),
    (J.treatment_gaps, S.TREATMENT_GAPS_SQL),
    (J.clinical_data_checks, S.CLINICAL_DATA_CHECKS_SQL),
    (J.condition_incidence, S.CONDITION_INCIDENCE_SQL),
    (J.new_user_outcomes, S.NEW_USER_OUTCOMES_SQL),
    (J.treatment_persistence, S.TREATMENT_PERSISTENCE_SQL),
    (J.new_user_characteristics, S.NEW_USER_CHARACTERISTICS_SQL),
    (J.class_safety_comparison, S.CLASS_SAFETY_COMPARISON_SQL),
    (J.prescribing_cascades, S.PRESCRIBING_CASCADES_SQL),
    (J.treatment_pathways, S.TREATMENT_PATHWAYS_SQL),
    (J.likely_drug_reasons, S.LIKELY_DRUG_REASONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_study_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
