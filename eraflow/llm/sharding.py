"""Rows in weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for every key, larger for heavier shards, and the
highest draw takes the row. A draw depends on its own key and shard alone, so a
new shard takes rows only into itself, and a removed one gives away only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered in so many groups over all shards, so that none is large.
GROUPS = 1 << 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that takes ``key``, from 0. Shard i receives a share
    of the keys in proportion to ``weights[i]``; a null is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.ln(uniform) / weight).alias("draw"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(float(w)) for w in weights]), draw))["shard"]


def sharded(rows: DataFrame, weights: Sequence[float], key: str = "doc_id", within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the columns ``shard`` and ``slot``, their place in the shard
    without gaps from 0. Own columns of these names are replaced.

    Slots follow a hash of the key, whatever way the input is split. Where many rows
    may share a key, ``within`` names columns that tell them apart; rows equal in all
    of these take neighbouring slots in any order. An empty table stays empty.
    """
    order = [key, *within]
    shard = shard_of(F.col(key), weights)
    groups = max(1, GROUPS // len(weights))
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        shard.alias("shard"),
        F.pmod(F.xxhash64(*order), F.lit(groups)).alias("group"),
    )
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "group").count()
    starts = sizes.select("shard", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    in_group = Window.partitionBy("shard", "group").orderBy(*[F.col("row")[c] for c in order])
    numbered = placed.withColumn("number", F.row_number().over(in_group)).join(F.broadcast(starts), ["shard", "group"])
    return numbered.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")],
        "shard",
        (F.col("first") + F.col("number") - 1).alias("slot"),
    )


def write_shards(rows: DataFrame, folder: str) -> None:
    """Writes the result of :func:`sharded` as one Parquet folder for each shard,
    each file a run of slots in order. ``folder`` must not exist yet."""
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
