"""Documents drawn by how much they resemble a target corpus.

Words are counted in hashed buckets over both corpora. A document's weight is the
mean gain of its words, the log ratio of their shares in the target and in all
documents. Adding Gumbel noise to the weights and keeping the highest sums draws
without replacement in proportion to them.

The sums are ranked by a radix sort over blocks of rows: each pass counts the
digits of every block, adds the counts up to global offsets, and moves each row to
its offset, from the lowest digit of the id to the highest of the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eraflow.session import stored

#: Every byte that is no digit, letter or part of a longer character is a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Texts are split into words in pieces of about so many bytes, to bound memory.
PIECE_BYTES = 1 << 20
KEPT_WORDS = 300_000
#: A pass of the sort reads at most so many bits, in blocks of 2^BLOCK_BITS rows.
DIGIT_BITS, BLOCK_BITS = 12, 20


class OfWords(dict):
    """A number for each word, computed once for the words it holds."""

    def __init__(self, number: Callable[[bytes], int]):
        super().__init__()
        self.number = number

    def __missing__(self, word: bytes) -> int:
        value = self.number(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded length."""
    text = (text or b"").translate(WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def runs(words: Iterator[list[bytes]], length: int) -> Iterator[list[bytes]]:
    """All runs of 1 to ``length`` consecutive words, joined by one space."""
    before: list[bytes] = []
    for piece in words:
        yield piece
        joined = before + piece
        for n in range(2, length + 1):
            fresh = joined[max(0, len(before) - n + 1) :]
            yield [b" ".join(run) for run in zip(*(islice(fresh, i, None) for i in range(n)))]
        before = joined[-(length - 1) :] if length > 1 else []


def bucket_counts(docs: DataFrame, buckets: int, length: int = 1, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one
    number for each bucket; null texts have no features."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = OfWords(lambda feature: crc32(feature) % buckets)
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in runs(words_of(text.as_py()), length):
                    total += np.bincount(np.fromiter(map(bucket.__getitem__, found), np.int64, len(found)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """For each bucket, a thousand times the log ratio of its smoothed shares in the
    target and in the source, rounded down."""
    s_total, t_total = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return [
        math.floor(1000 * math.log(float(t + 1) * s_total / (float(s + 1) * t_total)))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]


def weights(
    docs: DataFrame, gain: list[int], length: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_features, n_words, weight) of each document: the number of its features
    and words, and the mean gain of the features, rounded down (0 without any)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = shared.value
        gain_of = OfWords(lambda feature: values[crc32(feature) % len(values)])
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = features = total = 0
                for i, found in enumerate(runs(words_of(text.as_py()), length)):
                    words += len(found) if i % length == 0 else 0
                    features += len(found)
                    total += sum(map(gain_of.__getitem__, found))
                rows.append((features, words, total // features if features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["id", "n_features", "n_words", "weight"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(weigh, "id long, n_features long, n_words long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, fixed by key and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def radix_sorted(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in the order of ``keys``, 64-bit integers
    without nulls, the most important first. Rows equal in all keys take neighbouring
    places in any order.

    The keys are read as one long number and sorted digit by digit from its end. Each
    pass is stable: a row's place is the number of rows with a smaller digit, plus
    those with its digit in earlier blocks, plus those before it in its own block.
    Every pass is stored, so that a lost executor repeats only one.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    rows = stored(rows.withColumns(dict(zip(names, keys, strict=True))).withColumn("place", F.monotonically_increasing_id()))
    ends = rows.agg(*[F.struct(F.min(n), F.max(n)) for n in names]).first()
    for name, (low, high) in reversed(list(zip(names, ends, strict=True))):
        low, high, shift = low or 0, high or 0, 0
        while (high >> shift) - (low >> shift) >> DIGIT_BITS:
            rows = stored(_moved(rows, F.shiftright(name, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))))
            shift += DIGIT_BITS
        rows = stored(_moved(rows, F.shiftright(name, shift)))  # the sign stays with the first digit
    return rows.drop(*names)


def _moved(rows: DataFrame, digit: Column) -> DataFrame:
    """One counting pass: ``rows`` with their places by digit, then by old place."""
    rows = rows.withColumns({"_digit": digit, "_block": F.shiftright("place", BLOCK_BITS)})
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
    smaller = totals.select("_digit", _sum_before(Window.orderBy("_digit")).alias("_smaller"))
    earlier = counts.select("_digit", "_block", _sum_before(Window.partitionBy("_digit").orderBy("_block")).alias("_earlier"))
    in_block = Window.partitionBy("_digit", "_block").orderBy("place")
    return (
        rows.withColumn("_within", F.row_number().over(in_block) - 1)
        .join(earlier.join(F.broadcast(smaller), "_digit"), ["_digit", "_block"])
        .withColumn("place", F.col("_smaller") + F.col("_earlier") + F.col("_within"))
        .drop("_digit", "_block", "_within", "_smaller", "_earlier")
    )


def _sum_before(order: Window) -> Column:
    return F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    least_words: int = 20,
    buckets: int = 10_000,
    length: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``. ``percent`` of
    those with at least ``least_words`` words are drawn and ranked from 1 by falling
    score, ties by id; the others have no rank.

    Features are runs of up to ``length`` words. A null text has none. A row without
    an id has no score and is never drawn. An empty ``target`` leaves the draw to
    how rare the features are. Ids are whole numbers, each given once.
    """
    gain = gains(bucket_counts(docs, buckets, length, text_col), bucket_counts(target, buckets, length, text_col))
    weighed = weights(docs, gain, length, id_col, text_col)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))
    takes_part = F.col("id").isNotNull() & (F.col("n_words") >= least_words)
    ranked = radix_sorted(scored.where(takes_part), [-F.col("score"), F.col("id")])
    drawn = ranked.count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    everyone = ranked.unionByName(scored.where(~takes_part), allowMissingColumns=True)
    return everyone.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resampled(docs: DataFrame, ranks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The drawn rows of ``docs``, given :func:`importance_ranks`, with their rank in
    place of an own column of that name."""
    return docs.drop("rank").join(ranks.where(F.col("rank").isNotNull()).select(id_col, "rank"), id_col)
