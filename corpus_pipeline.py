"""A training corpus from raw documents: toxic texts and near-duplicates go,
repeated passages are cut, sources are mixed to their weights, and the rest is
packed into sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eraflow.llm.mixing import mixed_documents
from eraflow.llm.near_duplicates import near_duplicates
from eraflow.llm.packing import harmonic_sequences, token_pieces
from eraflow.llm.queries import tokenizer_path
from eraflow.llm.repeats import documents_cut
from eraflow.llm.toxicity import held_out, train_on, without_toxic
from eraflow.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learnt from the table of labels finds clean."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id"))
    return without_toxic(docs, train_on(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    kept = near_duplicates(docs, words=5, percent=80).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that an earlier one holds."""
    return with_lengths(documents_cut(docs, least=100))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words of one and a half times the corpus, drawn from its sources by
    weight. A document drawn in both passes has two rows."""
    return with_lengths(mixed_documents(docs, share=1.5))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each piece of each document (little-endian, 32 bits each), and
    where it lies in sequences of 1024. Rows in order of sequence_id and offset, their
    ids end to end, are the training sequences."""
    pieces = token_pieces(docs, tokenizer_path(), capacity=1024, end_id=0)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return harmonic_sequences(pieces, ["doc_id", "start", "ids_crc32"], capacity=1024)


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each result is stored in the
    session's checkpoint folder and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
