"""Mixing of sources to target weights.

Each source's documents lie end to end as one stream of words, cut into blocks
of fixed length. Every output shard gets a multinomial number of blocks from
each source. A source's draws walk through its blocks in a pseudorandom order,
every block once before any is repeated, and meet the documents by block number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eraflow.llm.permutation import permute
from eraflow.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's number ``rank`` and
    ``target``, one row for each source.

    Sources by code point, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    is cut off goes to the others by weight. Over sources sorted by how soon
    they fill up, running sums give the level at which all others stop.
    """
    in_turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    full = F.col("source_size") * F.lit(most)
    soonest = Window.partitionBy(F.lit(0)).orderBy("fills_at", "rank")
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(
        F.sum(full).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    return (
        sizes.withColumn("rank", in_turn.cast("long"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("fills_at", full / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least(full, F.col("weight") * F.coalesce("level", "fills_at")).cast("double"))
        .select("source", "source_size", "rank", "target")
    )


def source_streams(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (with id, source and size) with the columns of ``sources`` and
    ``start``, the words before each document in its source's stream.

    The stream is summed up in parts, so that a source may hold any share of all
    documents.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(parts)))
    docs = docs.join(sources, docs.source.eqNullSafe(sources.source)).drop(sources.source)
    before = Window.partitionBy("rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = (
        docs.groupBy("rank", "part").agg(F.sum("size").alias("words")).withColumn("part_start", F.sum("words").over(before))
    )
    within = Window.partitionBy("rank", "part").orderBy("id", "size", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(part_starts.select("rank", "part", "part_start"), ["rank", "part"])
        .withColumn("start", F.col("start") + F.coalesce("part_start", F.lit(0)))
        .drop("part", "part_start")
    )


def drawn_blocks(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The mix as (rank, block, words, turn, shard): which block of which source
    goes to which shard, how many of its words, and in which pass through the
    source. A source's words add up to its target, rounded down."""

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples(index=False):
                draws = np.random.default_rng([seed, s.rank]).multinomial(s.draws, np.full(s.shards, 1 / s.shards))
                yield pd.DataFrame({"rank": s.rank, "shard": np.arange(s.shards), "first": np.cumsum(draws) - draws, "n": draws})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (rank, turn), drawn in batch.groupby(["rank", "turn"]):
                # the last, shorter block comes last in every pass
                whole = int(drawn["source_size"].iloc[0]) // block_words
                place = drawn["place"].to_numpy()
                block = place.copy()
                block[place < whole] = permute(place[place < whole], whole, seed + 1_000_003 * int(rank) + int(turn))
                yield drawn.assign(block=block)[["rank", "block", "words", "turn", "shard"]]

    size, target = F.col("source_size"), F.floor("target")
    in_pass = F.ceil(size / block_words)
    sources = sources.where(size > 0).withColumn(
        "draws", F.floor(target / size) * in_pass + F.ceil(target % size / block_words)
    )
    total = F.sum("draws").over(Window.partitionBy(F.lit(0)))
    counts = sources.select("rank", "draws", F.ceil(total / shard_blocks).alias("shards")).mapInPandas(
        shards, "rank long, shard long, first long, n long"
    )
    slots = (
        counts.where("n > 0")
        .join(sources, "rank")
        .withColumn("draw", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
        .withColumns({"turn": F.floor(F.col("draw") / in_pass), "place": F.col("draw") % in_pass})
        .withColumn("words", F.least(F.lit(block_words), target - F.col("turn") * size - F.col("place") * block_words))
    )
    return slots.select("rank", "source_size", "turn", "place", "words", "shard").mapInPandas(
        blocks, "rank long, block long, words long, turn long, shard long"
    )


def mixture(
    docs: DataFrame,
    share: float = 1.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = 256,
    shard_blocks: int = 4096,
    seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the pieces of the mix.

    The first has one row for each row of ``docs``: id, size (words; a null text
    has none), digest (of the text), source, source_size, rank (of the source),
    target and start (in the source's stream). The second has (rank, start,
    skipped, words, turn, shard): the pieces taken from those documents, each
    with the words skipped before it. No word is taken more than twice; without
    words there are no pieces. Equal seeds and rows give equal mixes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        F.xxhash64(text_col).alias("digest"),
    ).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share).checkpoint()
    placed = source_streams(sized, sources).checkpoint()
    end = F.col("start") + F.col("size")
    parts = placed.where("size > 0").select(
        "rank",
        "start",
        end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", F.col("block") * block_words + F.col("words"))
    drawn = drawn_blocks(sources, block_words, shard_blocks, seed)
    pieces = (
        parts.join(drawn, ["rank", "block"])
        .select("rank", "start", (first - F.col("start")).alias("skipped"), (last - first).alias("words"), "turn", "shard")
        .where("words > 0")
    )
    return placed, pieces


def taken_words(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """One row for each row of ``docs``: id, size, source_size, target and
    ``taken``, the words that the mix takes from it, repeats counted."""
    placed, pieces = mixture(docs, id_col=id_col, **settings)
    taken = pieces.groupBy("rank", "start").agg(F.sum("words").alias("taken")).withColumn("any", F.lit(True))
    # a document without words shares its start with the next one
    found = placed.withColumn("any", F.col("size") > 0).join(taken, ["rank", "start", "any"], "left")
    return found.select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The mix as documents: for each document and pass, a row with the columns
    of ``docs`` and the text taken. Where all words are taken, that is the whole
    text; else it is the taken runs of words, each as it stands in the text,
    joined by line breaks. Documents of which nothing is taken have no row."""
    placed, pieces = mixture(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    copies = Window.partitionBy("id", "source", "digest").orderBy("start")
    runs = (
        pieces.groupBy("rank", "start", "turn")
        .agg(F.sort_array(F.collect_list(F.struct("skipped", "words"))).alias("runs"))
        .join(placed.where("size > 0").withColumn("copy", F.row_number().over(copies)), ["rank", "start"])
        .select("id", "source", "digest", "copy", "size", "runs")
    )
    own = Window.partitionBy(id_col, source_col, "_digest").orderBy(id_col)
    texts = docs.withColumn("_digest", F.xxhash64(text_col)).withColumn("_copy", F.row_number().over(own))
    same = (
        texts[id_col].eqNullSafe(runs.id)
        & texts[source_col].eqNullSafe(runs.source)
        & (texts["_digest"] == runs.digest)
        & (texts["_copy"] == runs.copy)
    )
    chosen = texts.join(runs.withColumnsRenamed({"size": "_size", "runs": "_runs"}), same)
    chosen = chosen.select(*(texts[c] for c in docs.columns), "_size", "_runs")
    names = docs.columns
    place = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(place).to_pylist(), batch.column("_size").to_pylist(), batch.column("_runs").to_pylist(), strict=True)
            columns = list(batch.columns[: len(names)])
            columns[place] = pa.array([words_of(text, size, runs) for text, size, runs in rows], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return chosen.mapInArrow(cut, docs.schema)


def words_of(text: str, size: int, runs: list[dict]) -> str:
    """The text from the first to the last word of each run; runs that meet are
    one."""
    if sum(r["words"] for r in runs) == size:
        return text
    spans = [m.span() for m in re.finditer(WORD, text)]
    joined: list[list[int]] = []
    for run in runs:
        if joined and joined[-1][1] == run["skipped"]:
            joined[-1][1] += run["words"]
        else:
            joined.append([run["skipped"], run["skipped"] + run["words"]])
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in joined)
