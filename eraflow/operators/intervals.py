"""Keyed interval merge: the operator every era table rests on.

Within each key, records ``(s, e)`` are taken in order of ``(s, e)``. With
``(S, E)`` the era built so far and ``W`` the persistence window, the next
record joins the era when ``s < E + W`` and ``S < e`` (the second clause
makes a zero-length record on the era's first day open a new era); joining
sets ``E = max(E, e)``. Otherwise the record opens a new era. A negative
window gives no rows. Each joining record adds, measured against ``E``
before it joins:

======================  ==============  ==================
position of the record  non-stockpile   stockpile
======================  ==============  ==================
after a gap, ``s > E``  ``s - E``       ``s - E``
touching, ``s = E``     0               -1
overlapping, ``s < E``  0               ``s - min(e, E)``
======================  ==============  ==================

How it runs on Spark
--------------------
The sequential walk becomes a gaps-and-islands query:

1. Identical ``(key, s, e)`` records are counted in a partial + final hash
   aggregate. Copies collapse map-side, so a block of repeated rows never
   lands in one task, and the rows a key brings to the next step are bounded
   by its distinct ``(s, e)`` pairs, which the calendar bounds, not the
   data volume. Inputs already counted upstream (``count_col``) are
   clustered by key, and equal rows are added up in the sort that the next
   step needs, so that no hash table holds a task's rows beside it.
2. One window per key, ordered by ``(s, e)``: the running maximum of ``e``
   over earlier rows says whether a row follows a gap; the multiplicity of
   a row gives what its copies add (closed forms, no per-copy rows); a
   running count of era openings numbers the eras. Both window steps share
   one sort.
3. A grouped aggregate per ``(key, era number)`` yields bounds, counts and
   gap sums; it needs no new shuffle, because the rows are already clustered
   by key.

Zero-length copies that each open an era on one start day are carried as one
bundle row through the aggregate and expanded only if the caller wants every
era as its own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PERSISTENCE_DAYS = 30
# Largest number of repeated zero-length eras expanded from one array.
_REPEAT_BLOCK = 4096

MERGE_COLUMNS = (
    "era_start_date",
    "era_end_date",
    "record_count",
    "gap_days_non_stockpile",
    "gap_days_stockpile",
)


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "start_date",
    end: str = "end_date",
    persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
    zero_split: bool = True,
    split_repeats: bool = True,
    cluster_by: Sequence[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Chain each key's dated records into eras.

    ``df`` holds one row per record with non-null ``start <= end`` dates; key
    columns may be NULL and NULL matches NULL. Returns one row per chained era
    (identical eras may repeat) with the key columns and
    ``era_start_date, era_end_date, record_count, gap_days_non_stockpile,
    gap_days_stockpile``.

    ``zero_split=False`` drops the ``S < e`` clause, so a zero-length record on
    an era's first day joins it. ``split_repeats=False`` returns the repeated
    zero-length eras split off at one era start as a single row whose count
    covers them all; callers that combine identical spans get the same totals
    with fewer rows. ``cluster_by`` (a prefix of ``keys``) clusters the rows
    by fewer columns before the window, so a later aggregate on those columns
    reuses the partitioning instead of shuffling again. ``count_col`` names a
    column holding how many records each input row stands for (input already
    counted per distinct row, as :func:`eraflow.operators.prepare.condition_intervals`
    gives); the rows are then clustered first and added up within partitions.
    """
    keys = list(keys)
    w_days = int(persistence_days)
    s, e, n, p = F.col("_s"), F.col("_e"), F.col("_n"), F.col("_p")

    cluster = list(cluster_by) if cluster_by else keys
    weight = [F.col(count_col).cast("long").alias("_w")] if count_col else []
    base = df.select(*[F.col(k) for k in keys], F.col(start).alias("_s"), F.col(end).alias("_e"), *weight)
    base = base.where(F.lit(w_days >= 0))
    ordered = Window.partitionBy(*keys).orderBy("_s", "_e")
    before = F.max(e).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    if count_col:
        # already counted map-side: cluster, then add equal rows up on the first of them
        total = F.sum("_w").over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
        first = F.row_number().over(ordered) == F.rank().over(ordered)
        g = base.repartition(*cluster).withColumns({"_n": total, "_p": before, "_first": first}).where("_first")
    else:
        grouped = base.groupBy(*keys, "_s", "_e").agg(F.count(F.lit(1)).alias("_n"))
        g = grouped.repartition(*cluster).withColumn("_p", before)

    # which copies of a (s, e) row open eras, and what the joining ones add
    gap_break = p.isNull() | (F.datediff(s, p) >= F.lit(w_days))
    every_copy_opens = (s == e) & F.lit(zero_split or w_days == 0)
    multi = gap_break & every_copy_opens & (n > 1)
    end_after = F.greatest(p, e)
    opens = F.when(gap_break, F.when(every_copy_opens, n).otherwise(F.lit(1))).otherwise(F.lit(0))
    count_main = F.when(multi, F.lit(1)).otherwise(n)
    gap_ns = F.when(gap_break, F.lit(0)).otherwise(F.greatest(F.datediff(s, p), F.lit(0)))
    gap_st = F.when(gap_break, F.lit(0)).when(s > p, F.datediff(s, p)).when(s == p, F.lit(-1)).otherwise(
        F.datediff(s, F.least(e, p))
    ) + F.when(multi, F.lit(0)).otherwise((n - 1) * F.when(s == end_after, F.lit(-1)).otherwise(F.datediff(s, e)))
    g = g.select(
        *keys,
        "_s",
        "_e",
        opens.cast("long").alias("_opens"),
        multi.alias("_multi"),
        count_main.cast("long").alias("_count"),
        gap_ns.cast("long").alias("_gap_ns"),
        gap_st.cast("long").alias("_gap_st"),
        n,
    )
    g = g.withColumn("_era", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    # the copies of a multi-opening row other than the last form one bundle
    # under an era number the row used up and no other row takes
    part = "_part"
    main = F.struct(
        F.col("_era").alias("era"),
        F.col("_count").alias("cnt"),
        F.col("_gap_ns").alias("ns"),
        F.col("_gap_st").alias("st"),
        F.lit(False).alias("bundle"),
    )
    bundle = F.struct(
        (F.col("_era") - 1).alias("era"),
        (n - 1).cast("long").alias("cnt"),
        F.lit(0).cast("long").alias("ns"),
        F.lit(0).cast("long").alias("st"),
        F.lit(True).alias("bundle"),
    )
    parts = F.when(F.col("_multi"), F.array(main, bundle)).otherwise(F.array(main))
    rows = g.select(*keys, "_s", "_e", F.explode(parts).alias(part))
    eras = rows.groupBy(*keys, F.col(f"{part}.era").alias("_era")).agg(
        F.min("_s").alias("era_start_date"),
        F.max(F.when(F.col(f"{part}.bundle"), F.col("_s")).otherwise(F.col("_e"))).alias("era_end_date"),
        F.sum(f"{part}.cnt").alias("record_count"),
        F.sum(f"{part}.ns").alias("gap_days_non_stockpile"),
        F.sum(f"{part}.st").alias("gap_days_stockpile"),
        F.max(f"{part}.bundle").alias("_bundle"),
    )
    if split_repeats:
        # one row per zero-length era of a bundle, expanded in bounded blocks
        repeats = F.when(F.col("_bundle"), F.col("record_count")).otherwise(F.lit(1).cast("long"))
        blocks = F.sequence(F.lit(0).cast("long"), F.floor((repeats - 1) / _REPEAT_BLOCK))
        eras = eras.withColumn("_reps", repeats).withColumn("_block", F.explode(blocks))
        size = F.least(F.lit(_REPEAT_BLOCK).cast("long"), F.col("_reps") - F.col("_block") * _REPEAT_BLOCK)
        eras = eras.withColumn("_one", F.explode(F.array_repeat(F.lit(1), size.cast("int"))))
        eras = eras.withColumn(
            "record_count", F.when(F.col("_bundle"), F.lit(1).cast("long")).otherwise(F.col("record_count"))
        )
    return eras.select(*keys, *MERGE_COLUMNS)


def interval_timelines(
    df: DataFrame, keys: Sequence[str], start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """Gather each key's intervals into one list sorted by start, then end.

    The list is the result itself, so one key's whole timeline sits in one
    row; use it for per-key views, not as a step of the era merge.
    """
    pair = F.struct(F.col(start).alias("start_date"), F.col(end).alias("end_date"))
    return df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(pair)).alias("intervals"),
        F.count(F.lit(1)).alias("n_intervals"),
    )
