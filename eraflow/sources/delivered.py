"""Delivered CSV data: files on storage, or lines already landed in a table.

Delivered files are unquoted, comma-separated text read by position; the
header line is skipped and its names never matter. A line whose field count
is wrong is malformed and dropped. Every field stays text so that the typing
step decides, and reports, what does not parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eraflow.functions.csvtext import (
    CONDITION_FIELDS,
    CONDITION_FILE_PREFIX,
    EXPOSURE_FIELDS,
    EXPOSURE_FILE_PREFIX,
    expected_fields,
    field_or_null,
    file_kind,
    split_fields,
)
from eraflow.sources.tables import CONDITION_OCCURRENCE_COLUMNS, DRUG_EXPOSURE_COLUMNS

# Positions of the vocabulary fields the era jobs use.
CONCEPT_POSITIONS = {"concept_id": 0, "vocabulary_id": 3, "concept_class_id": 4}
CONCEPT_ANCESTOR_POSITIONS = {"ancestor_concept_id": 0, "descendant_concept_id": 1}

_KINDS = {
    "condition": (CONDITION_FILE_PREFIX, CONDITION_FIELDS, CONDITION_OCCURRENCE_COLUMNS),
    "exposure": (EXPOSURE_FILE_PREFIX, EXPOSURE_FIELDS, DRUG_EXPOSURE_COLUMNS),
}


# ------------------------------------------------------------ landed lines


def classify_landing_lines(lines: DataFrame) -> DataFrame:
    """Label every landed line: header, kept record or dropped as malformed.

    ``lines`` has file_name, line_no (from 1) and line. Returns file_name,
    line_no, kind ('condition' / 'exposure' by file name), status ('header'
    for line 1, else 'kept' or 'dropped' by field count) and fields (the
    fields of kept lines, empty ones NULL; NULL otherwise). Each line is
    judged on its own, so lines may arrive in any order or batch.
    """
    fields = split_fields(F.col("line"))
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.size(fields) == expected_fields(F.col("file_name")), F.lit("kept"))
        .otherwise(F.lit("dropped"))
    )
    nulled = F.transform(fields, lambda v: F.when(v != F.lit(""), v))
    return lines.select(
        "file_name",
        "line_no",
        file_kind(F.col("file_name")).alias("kind"),
        status.alias("status"),
        F.when(status == F.lit("kept"), nulled).alias("fields"),
    )


def load_landed_csv(lines: DataFrame, kind: str) -> DataFrame:
    """Kept data lines of one file kind, fields by position, all text.

    Returns file_name, line_no and the fields named as the columns of the
    clinical table (condition_occurrence or drug_exposure).
    """
    prefix, n_fields, names = _KINDS[kind]
    fields = split_fields(F.col("line"))
    kept = lines.where(
        F.col("file_name").startswith(prefix) & (F.col("line_no") > 1) & (F.size(fields) == n_fields)
    ).select("file_name", "line_no", fields.alias("_f"))
    return kept.select(
        "file_name", "line_no", *[field_or_null(F.col("_f"), i).alias(n) for i, n in enumerate(names)]
    )


def malformed_lines(lines: DataFrame, kind: str) -> DataFrame:
    """The data lines of one file kind that have the wrong number of fields:
    file_name, line_no and line, as delivered."""
    prefix, n_fields, _ = _KINDS[kind]
    wrong = F.coalesce(F.size(split_fields(F.col("line"))) != n_fields, F.lit(True))
    return lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1) & wrong).select(
        "file_name", "line_no", "line"
    )


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: data lines, kept lines and dropped lines. A file with
    only its header has none of them."""
    data = F.col("line_no") > 1
    kept = data & (F.size(split_fields(F.col("line"))) == expected_fields(F.col("file_name")))
    counts = lines.groupBy("file_name").agg(F.count_if(data).alias("data_lines"), F.count_if(kept).alias("kept_lines"))
    return counts.withColumn("dropped_lines", F.col("data_lines") - F.col("kept_lines"))


# ------------------------------------------------------------ files on storage


def _positional_reader(spark: SparkSession, sep: str):
    # header consumed, quoting off, every field text, ragged lines dropped;
    # ragged lines are dropped consistently only with column pruning off
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", "")
        .option("inferSchema", "false")
        .option("mode", "DROPMALFORMED")
        .option("columnPruning", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_clinical_csv(spark: SparkSession, path: str | Sequence[str], kind: str) -> DataFrame:
    """Read delivered condition ('condition') or exposure ('exposure') CSV
    files by position: every field text, empty fields NULL, lines with the
    wrong number of fields dropped."""
    _, n_fields, names = _KINDS[kind]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return _positional_reader(spark, ",").schema(schema).csv(path)


def read_vocabulary_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    positions: dict[str, int] | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Read a delivered vocabulary file (default: tab-separated, header line)
    and keep fields by position; ids become bigint, text stays exact.

    The column count comes from the header line; lines with another field
    count are dropped.
    """
    positions = positions or CONCEPT_POSITIONS
    raw = _positional_reader(spark, delimiter).csv(path)
    cols = raw.columns
    out = []
    for name, pos in positions.items():
        c = F.col(f"`{cols[pos]}`")
        out.append((c.cast("long") if name.endswith("concept_id") else c).alias(name))
    return raw.select(*out)


def write_delimited(df: DataFrame, path: str, delimiter: str = "\t") -> None:
    """Write ``df`` as headed, unquoted delimited text with NULL as an empty
    field and values exactly as they are (white space kept)."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("sep", delimiter)
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
