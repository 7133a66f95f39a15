"""Keep era tables current while records arrive as a stream.

Eras depend on every record of a key, and a record may arrive years late, so
no watermark can close a key. Each micro-batch therefore:

1. adds its typed records, counted, to the records of the person buckets it
   touches, so equal records stay one row however many batches bring them;
2. rebuilds the eras of those buckets from these records, with the same
   operators as the batch jobs;
3. publishes both tables in one atomic step, with the batch's number. A batch
   that is interrupted leaves the store as it was, and a batch that is replayed
   after it was published is skipped.

The stream's checkpoint records which input files each batch read. After the
stream is drained the store equals the batch job over all records, whatever the
batch sizes or arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eraflow.operators import eras as E
from eraflow.operators import prepare as P
from eraflow.session import ensure_checkpoint_dir
from eraflow.sources.store import DEFAULT_BUCKETS, BucketStore

COUNT = "record_count"


def parquet_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class EraStore:
    """Counted records and the eras built from them, kept in step in one
    :class:`~eraflow.sources.store.BucketStore`.

    ``prepare`` turns raw batch rows into typed records counted in
    ``record_count``; ``build`` turns these into eras.
    """

    def __init__(
        self,
        folder: str,
        prepare: Callable[[DataFrame], DataFrame],
        build: Callable[[DataFrame], DataFrame],
        person_buckets: int = DEFAULT_BUCKETS,
    ):
        self.folder = folder
        self.prepare = prepare
        self.build = build
        self.person_buckets = person_buckets

    def store(self, spark: SparkSession) -> BucketStore:
        return BucketStore(spark, self.folder, "person_id", self.person_buckets)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        store = self.store(spark)
        if store.batch is not None and batch_id <= store.batch:
            return
        records = self.prepare(batch).checkpoint()
        update = store.update(store.touched(records))
        if store.has("records"):
            records = records.unionByName(store.read("records", update.buckets))
        same = [c for c in records.columns if c != COUNT]
        records = update.write("records", records.groupBy(*same).agg(F.sum(COUNT).alias(COUNT)))
        update.write("eras", self.build(records))
        update.publish(batch_id)

    def start(self, stream: DataFrame, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint_location)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def eras(self, spark: SparkSession) -> DataFrame:
        return self.store(spark).read("eras")


def condition_era_store(folder: str, person_buckets: int = DEFAULT_BUCKETS) -> EraStore:
    """Condition eras per person and condition from streamed diagnoses."""
    return EraStore(folder, P.condition_intervals, lambda records: E.condition_era(records, count_col=COUNT), person_buckets)


def drug_era_store(
    folder: str, ingredient_map: DataFrame, stockpile: bool = False, person_buckets: int = DEFAULT_BUCKETS
) -> EraStore:
    """Drug eras per person and ingredient from streamed exposures, rolled up
    against a fixed ingredient map."""
    return EraStore(
        folder,
        lambda batch: P.ingredient_intervals(batch, ingredient_map),
        lambda records: E.drug_era(records, stockpile=stockpile, count_col=COUNT),
        person_buckets,
    )


def dose_era_store(folder: str, ingredient_map: DataFrame, person_buckets: int = DEFAULT_BUCKETS) -> EraStore:
    """Dose eras per person and ingredient from streamed exposures."""
    return EraStore(
        folder,
        lambda batch: P.ingredient_intervals(batch, ingredient_map),
        lambda records: E.dose_era(records, count_col=COUNT),
        person_buckets,
    )
