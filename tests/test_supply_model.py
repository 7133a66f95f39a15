"""Days supply model: held-out accuracy on rows built here and on the tables."""

import os
import random

from eraflow.operators import supply_model as M
from eraflow.operators import vocabulary as V
from eraflow.sources.tables import read_table
from tests.test_fixtures import exposures_raw


def test_model_beats_overall_median_on_built_rows(spark):
    # made-up exposures for the test: supply depends on the drug
    rng = random.Random(7)
    supply_by_drug = {1: 7, 2: 30, 3: 90}
    rows = []
    for i in range(3000):
        drug = rng.choice([1, 2, 3])
        rows.append(
            {
                "drug_exposure_id": i,
                "person_id": i % 50,
                "drug_concept_id": drug,
                "drug_exposure_start_date": "20100101",
                "quantity": float(drug * 10),
                "refills": rng.choice([0, 1]),
                "days_supply": supply_by_drug[drug] + rng.choice([-1, 0, 1]),
            }
        )
    # odd rows: no supply, a blank dose, an unknown drug
    rows.append({"drug_exposure_id": 9001, "person_id": 1, "drug_concept_id": 2, "drug_exposure_start_date": "20100101"})
    rows.append({"drug_exposure_id": 9002, "person_id": 1, "drug_concept_id": 99, "drug_exposure_start_date": "20100101",
                 "dose_value": ""})
    ex = exposures_raw(spark, rows)
    mapping = spark.createDataFrame([(1, 101), (2, 102), (3, 103)], "drug_concept_id long, ingredient_concept_id long")
    err = M.held_out_error(M.supply_features(ex, mapping)).first()
    assert err["held_out_rows"] > 300
    assert err["model_mae"] < 1.0 < err["overall_median_mae"]
    filled = {r["drug_exposure_id"]: r for r in M.fill_missing_supply(ex, mapping).collect()}
    assert set(filled) == {9001, 9002}
    assert abs(filled[9001]["predicted_days_supply"] - 30) <= 1
    assert filled[9002]["basis"] == "overall"


def test_model_on_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    ex = read_table(spark, tables, "drug_exposure")
    mapping = V.drug_ingredient_map(read_table(spark, tables, "concept"), read_table(spark, tables, "concept_ancestor"))
    err = M.held_out_error(M.supply_features(ex, mapping)).first()
    assert err["model_mae"] <= err["overall_median_mae"]
