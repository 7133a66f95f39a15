"""Groups of near-duplicate documents by MinHash.

One-permutation hashing takes the smallest shingle hash in each of many ranges;
empty ranges borrow from others by a fixed random walk (optimal densification).
Bands of these values put similar documents into common buckets. Each bucket is
a star: its members are tied to its smallest id, so candidates grow with the
number of documents, not of pairs. Within each cluster of candidates the full
shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.llm.components import connected_components
from eraflow.llm.shingles import joined, mixed, shingle_sets
from eraflow.session import ensure_checkpoint_dir

# At a similarity of 0.8, all bands miss a pair with probability 5e-6.
BANDS, BAND_ROWS = 40, 6
#: Clusters are compared in chunks of so many documents and shingles at most.
CHUNK_DOCUMENTS, CHUNK_SHINGLES = 2000, 2_000_000


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` minimum hashes for each non-empty sorted set of hashes."""
    bounds = (np.arange(size, dtype=object) * (2**64 // size)).astype(np.uint64)
    out, full = np.zeros((len(sets), size), np.uint64), np.zeros((len(sets), size), bool)
    for i, found in enumerate(sets):
        first = np.append(np.searchsorted(found, bounds), len(found))
        full[i] = first[:-1] < first[1:]
        out[i, full[i]] = found[first[:-1][full[i]]]
    row, column = np.nonzero(~full)
    attempt = 0
    while len(row):
        attempt += 1
        other = (mixed((column + (attempt << 20)).astype(np.uint64)) % np.uint64(size)).astype(np.int64)
        hit = full[row, other]
        out[row[hit], column[hit]] = out[row[hit], other[hit]]
        row, column = row[~hit], column[~hit]
    return out


def buckets(sets: list[np.ndarray]) -> np.ndarray:
    """The bucket of each set in each band, as 64-bit integers."""
    values = signatures(sets, BANDS * BAND_ROWS).reshape(len(sets), BANDS, BAND_ROWS)
    keys = joined([values[:, :, i] for i in range(BAND_ROWS)])
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def fingerprint(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def similar(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set of its group; sets are in a group when links
    of ``percent`` similarity or more join them. All pairs that share a member
    are counted, by lists of the sets that hold each member."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_member = owner[np.argsort(member, kind="stable")]
    starts = np.cumsum(holders) - holders
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, own in enumerate(np.split(member, np.cumsum(sizes)[:-1])):
        own = own[holders[own] > 1]
        lengths = holders[own]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(by_member[np.repeat(starts[own], lengths) + steps], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared)):
            low, high = sorted((root(i), root(int(j))))
            group[high] = low
    return [root(i) for i in range(len(sets))]


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles`` (distinct
    shingles of ``words`` words), ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is its own).

    Two documents are linked when the intersection of their shingle sets is at
    least ``percent`` of the union. A text with fewer words is one shingle. A
    null text, or one without words, is linked with nothing. Rows without an id
    take part in no link but to equal texts; they are kept unless such a text
    has an id. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for part in range(0, batch.num_rows, 512):
                sets = list(shingle_sets(batch.column("text")[part : part + 512].to_pylist(), words))
                sizes += map(len, sets)
                prints += map(fingerprint, sets)
                filled = iter(buckets([s for s in sets if len(s)]))
                keys += [next(filled) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "print", "buckets"],
            )

    described = texts.mapInArrow(describe, "id long, n_shingles long, print binary, buckets array<long>").checkpoint()

    # equal sets are one class, named by its smallest id
    classes = described.where("id is not null and print is not null").groupBy("print").agg(
        F.min("id").alias("id"), F.first("buckets").alias("buckets")
    )
    members = classes.select("id", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    candidates = members.join(centres, "bucket").where("id != centre").select("id", "centre")
    clusters = connected_components(candidates).checkpoint()

    same = linked_in_clusters(texts, clusters.join(classes.select("id", "print"), clusters.node == F.col("id")), words, percent)
    groups = connected_components(same).toDF("id", "component")
    of_print = classes.select("print", "id").join(groups, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    found = described.drop("buckets").join(of_print, "print", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )


def linked_in_clusters(texts: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, first) that join the linked documents of each cluster.

    ``clusters`` has (id, component, print). Clusters beyond the chunk limits
    are compared chunk with chunk, each pair of chunks in a task of its own.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text").to_pylist(), words))
            right = [fingerprint(s) == p for s, p in zip(found, batch.column("print").to_pylist(), strict=True)]
            kept = pa.RecordBatch.from_arrays(
                [
                    batch.column("component"),
                    batch.column("id"),
                    pa.array([s.tobytes() for s in found], pa.binary()),
                    pa.array(map(len, found), pa.int64()),
                ],
                names=["component", "id", "shingles", "n"],
            )
            yield kept.filter(pa.array(right))

    chosen = texts.join(clusters.select("id", "component", "print"), "id").select("component", "id", "print", "text")
    members = chosen.mapInArrow(sets, "component long, id long, shingles binary, n long").checkpoint()
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / CHUNK_DOCUMENTS, F.sum("n") / CHUNK_SHINGLES)).alias("chunks")
    )
    chunked = (
        members.join(sizes, "component")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        first = similar([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "first": ids[first]})

    columns = chunked.select("component", "low", "high", "id", "shingles")
    return columns.groupBy("component", "low", "high").applyInPandas(compare, "id long, first long").where("id != first")
