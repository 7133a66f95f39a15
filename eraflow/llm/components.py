"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (two columns of ids) with the
    smallest id that it reaches. Null ends and links of a node to itself say
    nothing and are dropped.

    Each round moves every node to the smallest of its neighbours and contracts
    the links accordingly, which ends a star at once. From the second round on,
    nodes also follow where their neighbour has moved, twice as far with each
    round, so that long chains end soon as well. Each round's tables are
    stored, so that plans stay short; nothing is collected.
    """
    a, b = links.columns
    links = stored(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct())
    labels, jumps = None, 0
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        for _ in range(jumps):
            moved = stored(moved)
            moved = moved.join(moved.toDF("to", "next"), "to").select("a", F.col("next").alias("to"))
        moved, jumps = stored(moved), jumps + 1
        if labels is None:
            labels = moved.toDF("node", "component")
        else:
            on = moved.toDF("component", "to")
            labels = labels.join(on, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            labels = stored(labels)
        ends = links.join(moved.toDF("a", "low"), "a").join(moved.toDF("b", "high"), "b")
        links = ends.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b"))
        links = stored(links.where("a < b").distinct())
    return labels
