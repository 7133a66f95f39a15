"""Removal of byte strings that repeat across and within documents.

Every string of the least length has one anchor, its smallest 24-byte gram, so
equal strings share it wherever they stand. Neighbouring strings with the same
anchor form one context. Contexts with equal text are copies as a whole and need
no further look. Where an anchor has several contexts, their texts meet in one
suffix array, whose interval tree gives the maximal repeats with all places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eraflow.llm.shingles import mixed
from eraflow.llm.suffix_array import repeat_intervals
from eraflow.session import stored

GRAM = 24
BASE = 0x5851F42D4C957F2D
#: Texts are hashed in pieces of so many bytes; longer texts continue in the next.
PIECE = 1 << 20
#: Contexts go into one suffix array up to about so many bytes.
ARRAY_BYTES = 1 << 20
#: A task looks for copies among so many of its contexts at once, before they are shuffled.
TASK_CONTEXTS = 1 << 20


class PrefixHashes:
    """Hashes of any substrings of a byte array, from running sums."""

    powers = np.zeros(0, np.uint64)
    inverses = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) < len(data) + 1:
            size = len(data) + 1 if len(data) > 2 * PIECE else 2 * PIECE
            start = np.ones(1, np.uint64)
            step, back = np.full(size - 1, BASE, np.uint64), np.full(size - 1, pow(BASE, -1, 2**64), np.uint64)
            PrefixHashes.powers = np.cumprod(np.concatenate([start, step]))
            PrefixHashes.inverses = np.cumprod(np.concatenate([start, back]))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of one length."""
        sums = self.sums[length:] - self.sums[:-length]
        return mixed(sums * self.inverses[: len(sums)])


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by doubling."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """The contexts in texts that lie end to end in ``data``: (text, first and
    last string start, anchor, hash of the gram, hash of the context)."""
    hashes = PrefixHashes(data)
    grams = hashes.windows(GRAM)
    # the place in the low bits lets the leftmost of equal grams win
    bits = np.uint64(max(1, len(data)).bit_length())
    low = smallest_ahead((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), least - GRAM + 1)
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    valid = np.zeros(len(data) + 1, np.int64)
    long = ends - starts >= least
    np.add.at(valid, starts[long], 1)
    np.add.at(valid, ends[long] - least + 1, -1)
    place = np.flatnonzero(np.cumsum(valid)[: len(anchor)])
    anchor = anchor[place]
    new = np.ones(len(place), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    begin, finish, anchor = place[first], place[last], anchor[first]
    context = hashes.of(begin, finish + least) + mixed((anchor - begin).astype(np.uint64))
    return np.searchsorted(ends, begin, side="right"), begin, finish, anchor, grams[anchor], context


def pieces(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``texts`` in groups of about ``PIECE`` bytes: the joined bytes, each
    part's number of text and place in it, and where it starts and ends. Long
    texts are cut so that every string of ``least`` bytes is whole in one part."""
    group: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - least + 1), PIECE):
            group.append((i, at, text[at : at + PIECE + least - 1]))
            size += len(group[-1][2])
            if size >= PIECE:
                yield _joined(group)
                group, size = [], 0
    if size:
        yield _joined(group)


def _joined(group: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    ends = np.cumsum([len(part) for _, _, part in group])
    starts = np.append(0, ends[:-1])
    data = np.frombuffer(b"".join(part for _, _, part in group), np.uint8)
    return data, np.array([i for i, _, _ in group]), np.array([at for _, at, _ in group]), starts, ends


def later_copies(context: np.ndarray, ids: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which contexts are equal to one of a smaller id, or before in the same text."""
    order = np.argsort(context)
    equal = context[order][1:] == context[order][:-1]
    rows = order[np.append(equal, False) | np.append(False, equal)]
    rows = rows[np.lexsort((anchor[rows], ids[rows], context[rows]))]
    new = np.ones(len(rows), bool)
    new[1:] = context[rows][1:] != context[rows][:-1]
    first = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
    later = np.zeros(len(context), bool)
    later[rows] = (ids[rows] != ids[first]) | (anchor[rows] != anchor[first])
    return later


def combined(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Contexts of one task, given as arrays (gram, context, id, anchor, start, end).

    Copies of others among them need no comparison with those of other tasks: they are
    ``known``, made one where they overlap, and spread by a random gram. So a gram that
    very many texts hold, or that one text repeats without end, leaves each task as a
    few rows."""
    gram, context, ids, anchor, start, end = (np.concatenate(columns) for columns in zip(*held, strict=True))
    known = later_copies(context, ids, anchor)
    rows = np.flatnonzero(known)
    rows = rows[np.lexsort((start[rows], ids[rows]))]
    apart = np.ones(len(rows), bool)
    apart[1:] = (ids[rows][1:] != ids[rows][:-1]) | (start[rows][1:] > end[rows][:-1])
    runs = np.flatnonzero(apart)
    if len(runs):
        end[rows[runs]] = np.maximum.reduceat(end[rows], runs)
    rows = rows[runs]
    gram[rows] = mixed(ids[rows].view(np.uint64) + mixed(start[rows].view(np.uint64)))
    rows = np.append(np.flatnonzero(~known), rows)
    for part in np.array_split(rows, len(rows) // (1 << 16) + 1):
        arrays = [x[part].view(np.int64) for x in (gram, context, ids, anchor, start)]
        arrays += [(end - start)[part].astype(np.int32), known[part]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["gram", "context", "id", "anchor", "start", "more", "known"])


def repeated_spans(
    docs: DataFrame, least: int = 100, id_col: str = "doc_id", text_col: str = "text", most_contexts: int = 4096
) -> DataFrame:
    """(id, start, end) of byte spans of the UTF-8 texts that are covered by
    strings of ``least`` bytes which also start earlier: in a row with a smaller
    id, or before in the same text. Spans may overlap.

    Rows with the same id count as one text in several copies, none earlier than
    the other. Null texts and ids have no spans. Anchors with more than
    ``most_contexts`` contexts, such as those at the edges of a passage that very
    many texts hold, compare their strings one by one over all tasks.
    """
    texts = docs.where(F.octet_length(text_col) >= least).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    texts = texts.where("id is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for data, text, at, starts, ends in pieces(batch.column("text").to_pylist(), least):
                if len(data) < least:
                    continue
                part, begin, finish, anchor, gram, context = anchors(data, starts, ends, least)
                shift = at[part] - starts[part]
                held.append((gram, context, ids[text[part]], anchor + shift, begin + shift, finish + shift + least))
                if sum(len(columns[0]) for columns in held) >= TASK_CONTEXTS:
                    yield from combined(held)
                    held = []
        if held:
            yield from combined(held)

    found = texts.mapInArrow(find, "gram long, context long, id long, anchor long, start long, more int, known boolean")
    # one shuffle by gram serves both windows
    same = Window.partitionBy("gram", "context").orderBy("id", "anchor")
    judged = stored(
        found.repartition("gram")
        .withColumn("copy", F.col("known") | (F.rank().over(same) > 1))
        .withColumn("contexts", F.count(F.when(~F.col("copy"), 1)).over(Window.partitionBy("gram")))
        .where("copy or contexts > 1")
        .select("gram", "id", "start", (F.col("start") + F.col("more")).alias("end"), "copy", "contexts")
    )
    whole = judged.where("copy").select("id", "start", "end")
    return whole.unionByName(spans_by_text(texts, judged.where("not copy"), least, most_contexts))


def spans_by_text(texts: DataFrame, contexts: DataFrame, least: int, most_contexts: int) -> DataFrame:
    """Repeated spans between different contexts of the same anchor."""
    wanted = contexts.groupBy("id").agg(F.collect_list(F.struct("gram", "start", "end", "contexts")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, rows = row["text"], row["wanted"]
                cut = [text[w["start"] : w["end"]] for w in rows]
                many = [w["contexts"] > most_contexts for w in rows]
                windows = [
                    PrefixHashes(np.frombuffer(c, np.uint8)).windows(least).view(np.int64) if m else None
                    for c, m in zip(cut, many, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([w["gram"] for w in rows], pa.int64()),
                        pa.array([row["id"]] * len(rows), pa.int64()),
                        pa.array([w["start"] for w in rows], pa.int64()),
                        pa.array([None if m else c for c, m in zip(cut, many, strict=True)], pa.binary()),
                        pa.array(windows, pa.list_(pa.int64())),
                    ],
                    names=["gram", "id", "start", "text", "windows"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("gram", "id", "start", "text"))
            for gram, row_id, start, text in zip(*columns, strict=True):
                if gram != last and size >= ARRAY_BYTES:
                    yield covered(held, least)
                    held, size = [], 0
                held.append((row_id, start, text))
                size += len(text)
                last = gram
        if held:
            yield covered(held, least)

    fetched = stored(
        texts.join(wanted, "id").mapInArrow(fetch, "gram long, id long, start long, text binary, windows array<long>")
    )
    spans = "id long, start long, end long"
    few = fetched.where("text is not null").select("gram", "id", "start", "text")
    few = few.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, spans)
    many = fetched.where("text is null").select("id", "start", F.posexplode("windows").alias("place", "window"))
    many = many.withColumn("start", F.col("start") + F.col("place"))
    earliest = many.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"))
    many = many.join(earliest, "window").where(F.struct("id", "start") != F.col("first"))
    return few.unionByName(many.select("id", "start", (F.col("start") + least).alias("end")))


def covered(contexts: list[tuple[int, int, bytes]], least: int) -> pa.RecordBatch:
    """For each context that holds a later place of a maximal repeat, the span of
    all such places in it. A context is shorter than two strings of ``least``
    bytes, so these places always overlap."""
    lengths = np.array([len(text) + 1 for _, _, text in contexts])
    begins = np.cumsum(lengths) - lengths
    ids, starts = np.array([c[0] for c in contexts]), np.array([c[1] for c in contexts])
    first_byte, end_byte = lengths.copy(), np.zeros(len(contexts), np.int64)
    order, repeats = repeat_intervals([text for _, _, text in contexts], least)
    if repeats:
        length, first, end = np.array(repeats).T
        sizes = end - first
        at = np.cumsum(sizes) - sizes
        places = order[np.arange(sizes.sum()) + np.repeat(first - at, sizes)]
        context = np.searchsorted(begins, places, side="right") - 1
        offset = places - begins[context]
        # one number sorts places by id, then by start
        start = starts[context] + offset
        place = np.unique(ids, return_inverse=True)[1][context] * (start.max() + 1) + start
        later = place != np.repeat(np.minimum.reduceat(place, at), sizes)
        np.minimum.at(first_byte, context[later], offset[later])
        np.maximum.at(end_byte, context[later], (offset + np.repeat(length, sizes))[later])
    found = end_byte > 0
    arrays = [pa.array(x[found]) for x in (ids, starts + first_byte, starts + end_byte)]
    return pa.RecordBatch.from_arrays(arrays, names=["id", "start", "end"])


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_texts(docs: DataFrame, least: int, id_col: str, text_col: str, as_text: bool, settings: dict) -> DataFrame:
    """(row, kept, n_bytes, n_removed, n_spans): the other columns of each row of
    ``docs`` as a struct, and what the spans of :func:`repeated_spans` leave of
    its text, as bytes or as text."""
    spans = repeated_spans(docs, least, id_col, text_col, **settings)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c != text_col)).alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    rows = rows.join(spans, "id", "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                gone = merged(spans or [])
                begins, ends = [start for start, _ in gone], [end for _, end in gone]
                left = b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)], strict=True))
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                sizes.append(len(text))
                removed.append(len(text) - len(left))
                runs.append(len(gone))
            columns = [pa.array(kept, pa.string() if as_text else pa.binary())]
            columns += [pa.array(x, pa.int64()) for x in (sizes, removed, runs)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=schema.names)

    schema = rows.select("row", F.lit("" if as_text else b"").alias("kept"), *(F.lit(0).cast("long").alias(n) for n in COUNTS)).schema
    return rows.mapInArrow(cut, schema)


COUNTS = ("n_bytes", "n_removed", "n_spans")


def without_repeats(
    docs: DataFrame, least: int = 100, id_col: str = "doc_id", text_col: str = "text", **settings: int
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``kept`` (the UTF-8 bytes of the
    text without the spans of :func:`repeated_spans`), ``n_bytes`` (of the whole
    text), ``n_removed`` and ``n_spans`` (removed runs). A null text counts as
    empty."""
    left = cut_texts(docs, least, id_col, text_col, False, settings)
    return left.select(F.col("row").getField(id_col).alias(id_col), "kept", *COUNTS)


def documents_cut(
    docs: DataFrame, least: int = 100, id_col: str = "doc_id", text_col: str = "text", **settings: int
) -> DataFrame:
    """``docs`` with the spans of :func:`repeated_spans` removed from the texts.
    A character that a cut splits goes as a whole. A null text becomes empty."""
    left = cut_texts(docs, least, id_col, text_col, True, settings)
    return left.select(*(F.col("kept" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns))
