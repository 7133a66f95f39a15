"""Change data: the exposure change log and delivered CSV records merged into
the stored clinical tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eraflow.functions.csvtext import typed_decimal, typed_integer
from eraflow.functions.dates import strict_date
from eraflow.sources.tables import (
    CONDITION_OCCURRENCE_COLUMNS,
    CONDITION_OCCURRENCE_TYPES,
    DRUG_EXPOSURE_COLUMNS,
    DRUG_EXPOSURE_TYPES,
)

# Change-log operations that count, after trimming and upper-casing.
CHANGE_OPS = ("I", "U", "D")
# Largest number of 64-bit words in the filter that finds rows by id.
FILTER_WORDS = 1 << 20
# Exposure columns a change carries; the others come from the stored row.
CHANGE_IMAGE_COLUMNS = (
    "person_id",
    "drug_concept_id",
    "drug_exposure_start_date",
    "drug_exposure_end_date",
    "days_supply",
    "dose_value",
    "unit_concept_id",
)


def counted_changes(exposure_updates: DataFrame) -> DataFrame:
    """Changes whose op, trimmed and upper-cased, is I, U or D, with the op
    normalised. Copies of one change_id are identical, so no dedupe is needed
    where only the latest change per exposure matters."""
    op = F.upper(F.trim(F.col("op")))
    return exposure_updates.withColumn("op", op).where(op.isin(*CHANGE_OPS))


def latest_changes(exposure_updates: DataFrame) -> DataFrame:
    """The winning change per drug_exposure_id: latest changed_at, then the
    larger change_id. A partial + final aggregate of a struct maximum, so an
    exposure changed very often still combines map-side."""
    ordered = F.struct(
        F.col("changed_at"),
        F.col("change_id"),
        F.col("op"),
        *[F.col(c) for c in CHANGE_IMAGE_COLUMNS],
    )
    win = counted_changes(exposure_updates).groupBy("drug_exposure_id").agg(F.max(ordered).alias("_w"))
    return win.select("drug_exposure_id", "_w.*")


def split_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have one of ``ids``, and those that surely
    have none.

    Each id sets one bit of a filter of at most ``FILTER_WORDS`` words, small enough to
    broadcast whatever the number of ids. With very many ids more rows of other ids fall
    into the first part; an exact join there tells them apart.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(FILTER_WORDS * 64))
    word = F.floor(place / 64)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    words = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    may = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)


def one_row_per_id(df: DataFrame, id_col: str, columns) -> DataFrame:
    """One whole row per id (any one of the rows sharing it)."""
    others = [c for c in columns if c != id_col]
    picked = df.groupBy(id_col).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("_r"))
    return picked.select(id_col, *[F.col(f"_r.{c}").alias(c) for c in others])


def apply_exposure_changes(drug_exposure: DataFrame, exposure_updates: DataFrame) -> DataFrame:
    """Merge the change log into the exposure table by drug_exposure_id.

    The latest counted change wins; 'D' removes the exposure, 'I' and 'U'
    take the changed columns from the change and the rest from the stored
    row (NULL if there is none). Exposures without a change stay as stored;
    the result has one row per surviving id.
    """
    base = one_row_per_id(drug_exposure, "drug_exposure_id", DRUG_EXPOSURE_COLUMNS).alias("b")
    win = latest_changes(exposure_updates).alias("w")
    joined = base.join(win, F.col("b.drug_exposure_id") == F.col("w.drug_exposure_id"), "full_outer")
    joined = joined.where(F.col("w.op").isNull() | (F.col("w.op") != F.lit("D")))
    changed = F.col("w.op").isNotNull()
    out = []
    for c in DRUG_EXPOSURE_COLUMNS:
        if c == "drug_exposure_id":
            v = F.coalesce(F.col("b.drug_exposure_id"), F.col("w.drug_exposure_id"))
        elif c in CHANGE_IMAGE_COLUMNS:
            v = F.when(changed, F.col(f"w.{c}")).otherwise(F.col(f"b.{c}"))
        else:
            v = F.col(f"b.{c}")
        out.append(v.cast(DRUG_EXPOSURE_TYPES[c]).alias(c))
    return joined.select(*out)


def replace_changed_exposures(drug_exposure: DataFrame, exposure_updates: DataFrame) -> DataFrame:
    """The exposure table with only the ids that have a counted change merged as in
    :func:`apply_exposure_changes`; all other rows stay, repeats included."""
    changed = counted_changes(exposure_updates).select("drug_exposure_id").distinct()
    kept = drug_exposure.join(changed, "drug_exposure_id", "left_anti").select(*DRUG_EXPOSURE_COLUMNS)
    before = drug_exposure.join(changed, "drug_exposure_id", "left_semi")
    return kept.unionByName(apply_exposure_changes(before, exposure_updates))


def changed_persons(drug_exposure: DataFrame, exposure_updates: DataFrame) -> DataFrame:
    """Persons a counted change touches: the person in the change's own row
    and every person stored under its drug_exposure_id; n_changes counts
    distinct change ids per person."""
    changes = counted_changes(exposure_updates).select("change_id", "drug_exposure_id", "person_id")
    own = changes.where(F.col("person_id").isNotNull()).select("person_id", "change_id")
    # narrow the stored table to changed ids before removing repeats
    changed_ids = changes.select("drug_exposure_id").distinct()
    stored = (
        drug_exposure.select("drug_exposure_id", "person_id")
        .join(changed_ids, "drug_exposure_id", "left_semi")
        .distinct()
    )
    via_stored = changes.select("change_id", "drug_exposure_id").join(stored, "drug_exposure_id").select(
        "person_id", "change_id"
    )
    return (
        own.unionByName(via_stored)
        .groupBy("person_id")
        .agg(F.count_distinct("change_id").alias("n_changes"))
    )


# ------------------------------------------------------- delivered CSV records


def _integer_fields(types: dict[str, str]) -> list[str]:
    return [c for c, t in types.items() if t in ("bigint", "int")]


def _typing_problem(kind: str) -> Column:
    if kind == "condition":
        types, id_col, concept, type_concept = (
            CONDITION_OCCURRENCE_TYPES,
            "condition_occurrence_id",
            "condition_concept_id",
            "condition_type_concept_id",
        )
        start, end = "condition_start_date", "condition_end_date"
    else:
        types, id_col, concept, type_concept = (
            DRUG_EXPOSURE_TYPES,
            "drug_exposure_id",
            "drug_concept_id",
            "drug_type_concept_id",
        )
        start, end = "drug_exposure_start_date", "drug_exposure_end_date"
    problem = F.when(
        F.col(id_col).isNull() | F.col("person_id").isNull() | F.col(concept).isNull() | F.col(type_concept).isNull(),
        F.lit("missing_required"),
    )
    for c in _integer_fields(types):
        problem = problem.when(
            F.col(c).isNotNull() & typed_integer(F.col(c), types[c]).isNull(), F.lit(f"bad_integer:{c}")
        )
    if "quantity" in types:
        problem = problem.when(
            F.col("quantity").isNotNull() & typed_decimal(F.col("quantity")).isNull(), F.lit("bad_decimal:quantity")
        )
    problem = problem.when(strict_date(F.col(start)).isNull(), F.lit("invalid_start"))
    problem = problem.when(F.col(end).isNotNull() & strict_date(F.col(end)).isNull(), F.lit("invalid_end"))
    return problem


def _typed_record(kind: str) -> list[Column]:
    types, names = (
        (CONDITION_OCCURRENCE_TYPES, CONDITION_OCCURRENCE_COLUMNS)
        if kind == "condition"
        else (DRUG_EXPOSURE_TYPES, DRUG_EXPOSURE_COLUMNS)
    )
    out = []
    for c in names:
        t = types[c]
        if t in ("bigint", "int"):
            v = typed_integer(F.col(c), t)
        elif t == "double":
            v = typed_decimal(F.col(c))
        else:
            v = F.col(c)
        out.append(v.cast(t).alias(c))
    return out


def landed_record_problems(landed: DataFrame, kind: str) -> DataFrame:
    """Kept delivered lines (see :func:`eraflow.sources.delivered.load_landed_csv`)
    with a ``problem`` column: NULL when the line loads, else why it does not."""
    return landed.withColumn("problem", _typing_problem(kind))


def upsert_landed_records(stored: DataFrame, landed: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Merge delivered records into a stored clinical table by record id.

    Returns ``(merged, quarantined)``. A loadable line replaces every stored
    row with its id; among loadable lines of one id, the largest file_name,
    then line_no, wins. Stored rows whose id has no loadable line are kept
    unchanged, repeats included. ``quarantined`` lists the kept lines that do
    not type, with the problem.
    """
    id_col = "condition_occurrence_id" if kind == "condition" else "drug_exposure_id"
    names = CONDITION_OCCURRENCE_COLUMNS if kind == "condition" else DRUG_EXPOSURE_COLUMNS
    checked = landed_record_problems(landed, kind)
    quarantined = checked.where(F.col("problem").isNotNull())
    loadable = checked.where(F.col("problem").isNull()).select("file_name", "line_no", *_typed_record(kind))
    others = [c for c in names if c != id_col]
    winners = loadable.groupBy(id_col).agg(
        F.max(F.struct("file_name", "line_no", *others)).alias("_w")
    ).select(id_col, *[F.col(f"_w.{c}").alias(c) for c in others])
    kept = stored.join(winners.select(id_col), id_col, "left_anti")
    merged = kept.select(*names).unionByName(winners.select(*names))
    return merged, quarantined
