"""Era exports: headed CSV directories in the published order with dense ids.

A table is written into a staging folder beside its final name and renamed
into place only after the write committed, so the final directory is never
visible while partly written. Completion is also marked by Spark's
``_SUCCESS`` file, which :func:`is_complete` checks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eraflow.functions.dates import DATE_FORMAT, format_date
from eraflow.operators.ordering import (
    CONDITION_ERA_ORDER,
    DOSE_ERA_ORDER,
    DRUG_ERA_ORDER,
    with_dense_ids,
)
from eraflow.session import path_exists, rename_path

# Header names and order of each export; the condition era id column keeps
# the published (historical) name condition_occurrence_id.
CONDITION_ERA_CSV_COLUMNS = (
    "condition_occurrence_id",
    "person_id",
    "condition_concept_id",
    "condition_era_start_date",
    "condition_era_end_date",
    "condition_occurrence_count",
)
DOSE_ERA_CSV_COLUMNS = (
    "dose_era_id",
    "person_id",
    "drug_concept_id",
    "unit_concept_id",
    "dose_value",
    "dose_era_start_date",
    "dose_era_end_date",
)
DRUG_ERA_CSV_COLUMNS = (
    "drug_era_id",
    "person_id",
    "drug_concept_id",
    "drug_era_start_date",
    "drug_era_end_date",
    "drug_exposure_count",
    "gap_days",
)

_EXPORTS = {
    "condition_era": (CONDITION_ERA_ORDER, CONDITION_ERA_CSV_COLUMNS),
    "dose_era": (DOSE_ERA_ORDER, DOSE_ERA_CSV_COLUMNS),
    "drug_era_non_stockpile": (DRUG_ERA_ORDER, DRUG_ERA_CSV_COLUMNS),
    "drug_era_stockpile": (DRUG_ERA_ORDER, DRUG_ERA_CSV_COLUMNS),
}


def run_suffix() -> str:
    """Default run suffix: the current time in epoch milliseconds."""
    return str(int(time.time() * 1000))


def export_path(output_dir: str, table: str, suffix: str) -> str:
    return f"{output_dir.rstrip('/')}/{table}_{suffix}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a fully committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def move_partial(spark: SparkSession, path: str) -> None:
    """Move a write that was never completed aside, to ``<path>_partial_<id>``."""
    if path_exists(spark, path) and not is_complete(spark, path):
        rename_path(spark, path, f"{path}_partial_{uuid.uuid4().hex}")


def era_csv_rows(eras: DataFrame, table: str, date_format: str = DATE_FORMAT) -> DataFrame:
    """Era rows as the export's text columns, with ids, in the published order."""
    order, names = _EXPORTS[table]
    ided = with_dense_ids(eras, order, names[0])
    out = []
    for c in names:
        col = F.col(c)
        if c.endswith("_date"):
            col = format_date(col, date_format)
        out.append(col.cast("string").alias(c))
    return ided.select(*out)


def _csv_writer(rows: DataFrame, mode: str):
    # text exactly as it is: no trimming; NULL and '' both as an empty field
    return (
        rows.write.mode(mode)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def write_era_csv(
    spark: SparkSession,
    eras: DataFrame,
    table: str,
    output_dir: str,
    suffix: str,
    date_format: str = DATE_FORMAT,
    replace_partial: bool = False,
) -> str:
    """Write one era table to ``<output_dir>/<table>_<suffix>`` and return the path.

    The rows go to a fresh staging folder first and are renamed into place
    once committed, so an interrupted write leaves only its own staging
    folder and a later run writes the table again from scratch. Writing over an
    existing final folder is an error. With ``replace_partial``, one that was
    never completed is moved aside and written anew.
    """
    final = export_path(output_dir, table, suffix)
    if replace_partial:
        move_partial(spark, final)
    if path_exists(spark, final):
        state = "complete" if is_complete(spark, final) else "incomplete"
        raise FileExistsError(f"{final} exists ({state}); choose another suffix or remove it")
    rows = era_csv_rows(eras, table, date_format)
    staging = f"{output_dir.rstrip('/')}/_staging_{table}_{suffix}_{uuid.uuid4().hex}"
    _csv_writer(rows, "errorifexists").csv(staging)
    if not rename_path(spark, staging, final):
        raise OSError(f"could not move {staging} to {final}")
    return final


def read_era_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an export back as text; empty fields come back as ''. Text with line
    breaks is quoted and stays one field."""
    names = _EXPORTS[table][1]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])
