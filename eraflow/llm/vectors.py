"""Embedding tables as blocks of rows, for searches that take many queries at once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "part int, dim int, ids binary, vectors binary"


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id long, vector array<double>) of the rows whose vector is not null or
    empty and holds finite numbers only."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & ~F.coalesce(bad, F.lit(True))).select(
        F.col(id_col).cast("long").alias("id"), v.alias("vector")
    )


def vector_blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``vectors`` packed into one row for each block of about ``rows`` vectors
    of one length, and the number of parts the blocks lie in.

    Part numbers run from 0 and name partitions dealt out evenly, so that no id
    or value can fill one of them. A block holds its ids as 64-bit integers and
    its vectors as doubles, row after row.
    """
    parts = max(1, math.ceil(vectors.count() / rows))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pd.concat(held, ignore_index=True)
        dims = table["vector"].map(len)
        for dim, same in table.groupby(dims):
            matrix = np.stack(same["vector"].to_numpy()).astype("<f8")
            ids = same["id"].to_numpy("<i8")
            yield pd.DataFrame({"part": [part], "dim": [dim], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()]})

    return vectors.repartition(parts).mapInPandas(pack, BLOCK_SCHEMA), parts


def unpack(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors of a block, given as a table of one row."""
    row = block.iloc[0]
    return np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"], "<f8").reshape(-1, row["dim"])


def nearest_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    index: Callable[[np.ndarray], tuple[np.ndarray, ...]],
    query_index: Callable[[np.ndarray], tuple[np.ndarray, ...]],
    search: Callable[[tuple, tuple], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    k: int,
    score_type: str,
    rows_per_block: int = 8192,
    queries_per_block: int = 16384,
) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``.

    Every block of queries meets every block of vectors of the same length in a
    group of its own, so that a task holds two blocks at a time and neither table
    is ever sent whole to one place. There ``index`` and ``query_index`` make the
    arrays by which a search sifts them; ``search`` gets both as (ids, vectors,
    index) and yields, for each query, its id and the ids and scores of its best
    rows in that block. Only those few rows leave a task. Ties go to the smaller id.
    """
    blocks, parts = vector_blocks(vectors, rows_per_block)
    asked, query_parts = vector_blocks(queries, queries_per_block)
    blocks = blocks.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    asked = asked.withColumnRenamed("part", "query_part")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def run(block: pd.DataFrame, query_block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(query_block):
            (ids, rows), (query_ids, query_rows) = unpack(block), unpack(query_block)
            found = list(search((ids, rows, index(rows)), (query_ids, query_rows, query_index(query_rows))))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids, scores = zip(*found, strict=True)
        of_query = np.repeat(query_ids, [len(x) for x in ids])
        return pd.DataFrame({"query_id": of_query, "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    together = ["part", "query_part", "dim"]
    found = blocks.groupBy(*together).cogroup(asked.groupBy(*together))
    found = found.applyInPandas(run, f"query_id long, vec_id long, score {score_type}")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
