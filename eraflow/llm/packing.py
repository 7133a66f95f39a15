"""Packing of tokenized documents into training sequences of fixed capacity.

Harmonic packing: a piece whose length lies in (C/(k+1), C/k] belongs to class
k, and a sequence of class k takes exactly k such pieces. So sequences fill
independently of each other, by counting alone. Pieces that would leave much
room are cut first, to lengths that fill the next class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eraflow.llm.tokens import encoder
from eraflow.session import stored


def cuts(n: int, capacity: int, waste: float = 1 / 32) -> list[int]:
    """Lengths that a document of ``n`` tokens is cut into: full sequences, then
    pieces of which as many as fit leave at most ``waste`` of a sequence empty."""
    pieces = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        fit = capacity // rest
        piece = rest if fit * rest >= capacity * (1 - waste) else capacity // (fit + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as token ids, cut for :func:`harmonic_sequences`: (doc_id,
    start, length, ids, doc_tokens).

    A document's ids are those of its whole text and then ``end_id``, so a null
    or empty text gives that one id. ``ids`` is little-endian, 32 bits each;
    ``start`` counts the document's ids before the piece.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.append(encode.ids(text), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in cuts(len(tokens), capacity):
                    rows.append(i)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(tokens[start : start + length].tobytes())
                    totals.append(len(tokens))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(totals, pa.int64()),
                ],
                names=["id", "start", "length", "ids", "doc_tokens"],
            )

    schema = f"id {id_type}, start long, length long, ids binary, doc_tokens long"
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """A bin for each piece: the longest pieces first, each into the first bin
    that still has room."""
    room: list[int] = []
    bins = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        b = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        if b == len(room):
            room.append(capacity)
        room[b] -= lengths[i]
        bins[i] = b
    return bins


def harmonic_sequences(pieces: DataFrame, order: list[str], capacity: int = 1024, shards: int | None = None) -> DataFrame:
    """``pieces`` (``length`` from 1 to ``capacity``) with the sequence each one
    goes to (``sequence_id``) and its ``offset`` there, without gaps.

    Pieces are dealt to ``shards`` by a hash of the columns ``order``, which also
    sort them, and each shard fills sequences of each class by count. What is
    left, less than one sequence for each class and shard, is filled by class
    over all shards. Then less than one sequence for each class remains,
    however many pieces there are; these go first-fit. ``pieces`` is computed
    once, into the checkpoint folder.
    """
    spark = pieces.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fit = F.floor(F.lit(capacity) / F.col("length")).cast("long")
    shard = F.pmod(F.xxhash64(*order), F.lit(shards))
    pieces = stored(pieces.withColumns({"_fit": fit, "_shard": shard}))

    def laid_out(rows: DataFrame) -> DataFrame:
        """Each piece's offset in its sequence; rows that lie by class stay where they are."""
        before = Window.partitionBy("_shard", "_fit", "_bin").orderBy(*order, "length").rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))

    def by_count(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        same = Window.partitionBy("_shard", "_fit")
        rows = rows.withColumns(
            {"_place": F.row_number().over(same.orderBy(*order, "length")) - 1, "_rows": F.count("*").over(same)}
        )
        full = F.col("_place") < F.col("_rows") - F.col("_rows") % F.col("_fit")
        filled = rows.where(full).withColumn("_bin", F.floor(F.col("_place") / F.col("_fit")))
        return laid_out(filled.drop("_place", "_rows")), rows.where(~full).drop("_place", "_rows")

    filled, left = by_count(pieces)
    filled_later, rest = by_count(left.withColumn("_shard", F.lit(shards).cast("long")))

    rest = rest.withColumn("_place", F.row_number().over(Window.partitionBy("_shard").orderBy(*order, "length")))
    bins = rest.select("_shard", "_place", "length").groupBy("_shard").applyInPandas(
        lambda rows: rows.assign(_bin=first_fit(rows["length"].tolist(), capacity))[["_place", "_bin"]],
        "_place long, _bin long",
    )
    mixed = rest.join(bins, "_place").withColumns({"_shard": F.lit(shards + 1).cast("long"), "_fit": F.lit(0).cast("long")})
    return (
        filled.unionByName(filled_later)
        .unionByName(laid_out(mixed.drop("_place")))
        .withColumn("sequence_id", F.shiftleft(F.col("_shard") * (capacity + 1) + F.col("_fit"), 32) + F.col("_bin"))
        .drop("_shard", "_fit", "_bin")
    )
