"""Stored clinical and vocabulary tables, read as Parquet.

Only the columns a job selects are read from storage (column pruning) and
filters on them reach the scan (predicate pushdown), because everything is
expressed on the DataFrame Catalyst plans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CONDITION_OCCURRENCE_COLUMNS = (
    "condition_occurrence_id",
    "person_id",
    "condition_concept_id",
    "condition_start_date",
    "condition_end_date",
    "condition_type_concept_id",
    "stop_reason",
    "provider_id",
    "visit_occurrence_id",
    "condition_source_value",
    "condition_source_concept_id",
)

DRUG_EXPOSURE_COLUMNS = (
    "drug_exposure_id",
    "person_id",
    "drug_concept_id",
    "drug_exposure_start_date",
    "drug_exposure_end_date",
    "drug_type_concept_id",
    "stop_reason",
    "refills",
    "quantity",
    "days_supply",
    "sig",
    "route_concept_id",
    "dose_value",
    "unit_concept_id",
    "provider_id",
    "visit_occurrence_id",
    "drug_source_value",
    "dose_unit_source_value",
)

# Spark SQL types of the stored tables, by column, as delivered.
CONDITION_OCCURRENCE_TYPES = {
    "condition_occurrence_id": "bigint",
    "person_id": "bigint",
    "condition_concept_id": "bigint",
    "condition_start_date": "string",
    "condition_end_date": "string",
    "condition_type_concept_id": "bigint",
    "stop_reason": "string",
    "provider_id": "bigint",
    "visit_occurrence_id": "bigint",
    "condition_source_value": "string",
    "condition_source_concept_id": "bigint",
}

DRUG_EXPOSURE_TYPES = {
    "drug_exposure_id": "bigint",
    "person_id": "bigint",
    "drug_concept_id": "bigint",
    "drug_exposure_start_date": "string",
    "drug_exposure_end_date": "string",
    "drug_type_concept_id": "bigint",
    "stop_reason": "string",
    "refills": "int",
    "quantity": "double",
    "days_supply": "int",
    "sig": "string",
    "route_concept_id": "bigint",
    "dose_value": "string",
    "unit_concept_id": "bigint",
    "provider_id": "bigint",
    "visit_occurrence_id": "bigint",
    "drug_source_value": "string",
    "dose_unit_source_value": "string",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


class ClinicalTables:
    """The tables of one data delivery, read lazily from one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
