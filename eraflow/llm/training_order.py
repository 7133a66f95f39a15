"""Token sequences in training order, as binary shards.

Documents are tokenized and cut into sequences of one length. A keyed Feistel
permutation, walking on until it lands inside the range, gives each sequence a
slot of its own; training reads them by slot. Every shard holds one range of
slots as a file of fixed stride, so that a reader can start or go on anywhere
with one seek, and the same key always gives the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eraflow.llm.permutation import permute
from eraflow.llm.tokens import encoder

#: Slots kept for the sequences of one input partition; far more than one can hold.
PARTITION_SLOTS = 1 << 32


def shard_path(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    """The file of a shard, on any file system that pyarrow can open."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    system, root = fs.FileSystem.from_uri(folder)
    return system, f"{root}/shard-{shard:06d}.bin"


def id_type(vocabulary: int) -> np.dtype:
    """Little-endian unsigned integers of 16 bits where they suffice, else 32."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def read_sequences(folder: str, shard: int, first: int, count: int, length: int, dtype: np.dtype) -> np.ndarray:
    """``count`` sequences of a shard from position ``first`` on, by one seek."""
    system, path = shard_path(folder, shard)
    with system.open_input_file(path) as file:
        file.seek(first * length * dtype.itemsize)
        data = file.read(count * length * dtype.itemsize)
    return np.frombuffer(data, dtype).reshape(-1, length)


def sequences(
    documents: Iterator[tuple[int | None, np.ndarray]], length: int, end_id: int, dtype: np.dtype
) -> Iterator[tuple[list[int | None], int, bytes]]:
    """Documents laid end to end, each closed by ``end_id``, in sequences of
    ``length`` tokens: the documents inside, the tokens without filling, and the
    ids. ``end_id`` also fills up the last sequence."""
    row, filled, inside = np.full(length, end_id, dtype), 0, []
    for doc, ids in documents:
        ids, at = np.append(ids, end_id), 0
        while at < len(ids):
            more = min(length - filled, len(ids) - at)
            row[filled : filled + more] = ids[at : at + more]
            inside.append(doc)
            filled, at = filled + more, at + more
            if filled == length:
                yield inside, length, row.tobytes()
                filled, inside = 0, []
    if filled:
        row[filled:] = end_id
        yield inside, filled, row.tobytes()


def token_sequences(
    docs: DataFrame, tokenizer_path: str, length: int, end_id: int, key: int, id_col: str, text_col: str
) -> tuple[DataFrame, int]:
    """(slot, doc_ids, n_tokens, ids) for the :func:`sequences` of each partition,
    and the number of slots, most of which stay empty: so no sequence has to be
    counted before it gets its slot."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    slots = max(1, texts.rdd.getNumPartitions()) * PARTITION_SLOTS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer_path)
        documents = (
            (doc, encode.ids(text))
            for batch in batches
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True)
        )
        first = TaskContext.get().partitionId() * PARTITION_SLOTS
        cuts = sequences(documents, length, end_id, id_type(encode.vocabulary))
        while some := list(islice(cuts, 1000)):
            inside, n_tokens, ids = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(permute(first + np.arange(len(some)), slots, key)),
                    pa.array(inside, pa.list_(pa.int64())),
                    pa.array(n_tokens, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["slot", "doc_ids", "n_tokens", "ids"],
            )
            first += len(some)

    return texts.mapInArrow(cut, "slot long, doc_ids array<long>, n_tokens long, ids binary"), slots


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    key: int = 1,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Writes the shards into ``folder``, a new one that all executors share, when
    the result is computed: one row for each sequence with its ``slot``, its
    ``shard`` and ``position`` there, the ``doc_ids`` it holds, ``n_tokens``
    without filling, and ``crc32`` of its bytes in the file.

    A null or empty text is one ``end_id``; repeated rows stay; without documents
    there are no shards. A shard appears under its name only when it is whole,
    so lost tasks can run again.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sequences, slots = token_sequences(docs, tokenizer_path, length, end_id, key, id_col, text_col)
    shard = F.floor(F.col("slot") / F.lit(-(-slots // shards))).cast("int")
    ordered = sequences.withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        attempt = TaskContext.get().taskAttemptId()
        current, position, out, path, system = None, 0, None, "", None

        def close() -> None:
            if out:
                out.close()
                system.move(f"{path}.{attempt}", path)

        for batch in batches:
            positions, sums = [], []
            for number, ids in zip(batch.column("shard").to_pylist(), batch.column("ids"), strict=True):
                if number != current:
                    close()
                    current, position = number, 0
                    system, path = shard_path(folder, number)
                    system.create_dir(path.rpartition("/")[0])
                    out = system.open_output_stream(f"{path}.{attempt}")
                data = ids.as_buffer()
                out.write(data)
                positions.append(position)
                sums.append(zlib.crc32(data))
                position += 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("slot", "shard")),
                    pa.array(positions, pa.int64()),
                    *(batch.column(name) for name in ("doc_ids", "n_tokens")),
                    pa.array(sums, pa.int64()),
                ],
                names=["slot", "shard", "position", "doc_ids", "n_tokens", "crc32"],
            )
        close()

    schema = "slot long, shard int, position long, doc_ids array<long>, n_tokens long, crc32 long"
    return ordered.mapInArrow(write, schema)
