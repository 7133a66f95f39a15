"""eraflow: clinical era building on Apache Spark.

Turns dated clinical records in a common-data-model layout (diagnoses, drug
exposures and the drug vocabulary) into era tables: continuous spans during
which a person has a condition, takes a drug ingredient, or stays on one dose.
Every step is a DataFrame transformation, so Catalyst plans it and Spark runs
it partitioned across a cluster.
"""

from eraflow.operators.intervals import merge_intervals
from eraflow.operators.prepare import (
    condition_intervals,
    ingredient_exposures,
    ingredient_intervals,
    typed_conditions,
    typed_exposures,
)
from eraflow.operators.vocabulary import (
    drug_ingredient_map,
    ingredient_descendants,
    rxnorm_ingredients,
)
from eraflow.operators.eras import (
    condition_era,
    condition_group_era,
    dose_era,
    dose_era_from_merge,
    drug_era,
    drug_era_from_merge,
    exposure_merge,
)

__all__ = [
    "merge_intervals",
    "typed_conditions",
    "typed_exposures",
    "ingredient_exposures",
    "condition_intervals",
    "ingredient_intervals",
    "rxnorm_ingredients",
    "ingredient_descendants",
    "drug_ingredient_map",
    "condition_era",
    "condition_group_era",
    "dose_era",
    "drug_era",
    "exposure_merge",
    "dose_era_from_merge",
    "drug_era_from_merge",
]
