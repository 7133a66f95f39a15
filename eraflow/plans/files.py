"""Eras from delivered files: clinical CSV and vocabulary files in, era tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.functions.csvtext import typed_integer
from eraflow.functions.dates import DATE_FORMAT
from eraflow.operators import prepare as P
from eraflow.plans.build import ERA_TABLES, build_all_eras
from eraflow.sources.delivered import CONCEPT_ANCESTOR_POSITIONS, CONCEPT_POSITIONS, read_clinical_csv, read_vocabulary_csv
from eraflow.sources.sinks import export_path, is_complete, move_partial, read_era_csv, run_suffix

# Numbers that place a delivered record on a timeline.
REQUIRED = {
    "condition": ("person_id", "condition_concept_id"),
    "exposure": ("person_id", "drug_concept_id"),
}


def numbered_records(records: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Delivered records with the numbers that eras need typed, and those whose
    numbers are no decimal integers, with the ``reason``.

    A days supply counts only where no end is given. Units and doses stay text.
    """
    numbers = {name: typed_integer(F.col(name)) for name in REQUIRED[kind]}
    reason = F.lit(None).cast("string")
    for name, number in numbers.items():
        reason = F.when(number.isNull(), F.lit(f"bad_integer:{name}")).otherwise(reason)
    if kind == "exposure":
        supply = F.when(F.col("drug_exposure_end_date").isNull(), F.col("days_supply"))
        numbers["days_supply"] = typed_integer(supply, "int")
        wrong = supply.isNotNull() & numbers["days_supply"].isNull()
        reason = F.coalesce(reason, F.when(wrong, F.lit("bad_integer:days_supply")))
    judged = records.withColumn("reason", reason)
    good = judged.where("reason is null").drop("reason").withColumns(numbers)
    return good, judged.where("reason is not null")


def build_eras_from_files(
    spark: SparkSession,
    condition_files: str,
    exposure_files: str,
    concept_file: str,
    concept_ancestor_file: str,
    output_dir: str,
    date_format: str = DATE_FORMAT,
    suffix: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Derive the four era tables from delivered files and write each as CSV.

    Clinical files are read by position, without ragged lines; dates are read and
    written in ``date_format``. Records that cannot be placed on a timeline are
    stored with their reason as ``<output_dir>/quarantine_<kind>_<suffix>``.
    Returns all eras as read back from the written tables: table_name, person_id,
    concept_id, unit_concept_id, dose_value, start_date, end_date, record_count
    and gap_days, with NULL where a table has no such column.
    """
    suffix = suffix or run_suffix()
    conditions, bad_conditions = numbered_records(read_clinical_csv(spark, condition_files, "condition"), "condition")
    exposures, bad_exposures = numbered_records(read_clinical_csv(spark, exposure_files, "exposure"), "exposure")
    invalid = {
        "condition": (bad_conditions, P.quarantine_conditions(conditions, date_format)),
        "exposure": (bad_exposures, P.quarantine_exposures(exposures, date_format)),
    }
    for kind, (unnumbered, undated) in invalid.items():
        rows = unnumbered.select(*undated.columns).unionByName(undated.select(*(F.col(c).cast("string") for c in undated.columns)))
        path = export_path(output_dir, f"quarantine_{kind}", suffix)
        if resume:
            move_partial(spark, path)
        if not (resume and is_complete(spark, path)):
            rows.write.mode("errorifexists").parquet(path)
    build_all_eras(
        spark,
        conditions,
        exposures,
        read_vocabulary_csv(spark, concept_file, CONCEPT_POSITIONS),
        read_vocabulary_csv(spark, concept_ancestor_file, CONCEPT_ANCESTOR_POSITIONS),
        output_dir,
        suffix,
        resume=resume,
        date_format=date_format,
    )
    tables = [era_rows(spark, export_path(output_dir, t, suffix), t, date_format) for t in ERA_TABLES]
    eras = tables[0]
    for table in tables[1:]:
        eras = eras.unionByName(table)
    return eras


def era_rows(spark: SparkSession, path: str, table: str, date_format: str) -> DataFrame:
    """A written era table in the columns that all four share."""
    rows = read_era_csv(spark, path, table)
    era = table.split("_non_")[0].removesuffix("_stockpile")

    def of(name: str, sql_type: str):
        text = F.col(name) if name in rows.columns else F.lit("")
        return F.when(text != "", text).cast(sql_type)

    return rows.select(
        F.lit(table).alias("table_name"),
        of("person_id", "bigint").alias("person_id"),
        of("condition_concept_id" if era == "condition_era" else "drug_concept_id", "bigint").alias("concept_id"),
        of("unit_concept_id", "string").alias("unit_concept_id"),
        of("dose_value", "string").alias("dose_value"),
        F.to_date(F.col(f"{era}_start_date"), date_format).alias("start_date"),
        F.to_date(F.col(f"{era}_end_date"), date_format).alias("end_date"),
        F.coalesce(of("condition_occurrence_count", "bigint"), of("drug_exposure_count", "bigint")).alias("record_count"),
        of("gap_days", "bigint").alias("gap_days"),
    )
