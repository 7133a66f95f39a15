"""Alerts on lapsed treatment while exposure records arrive as a stream.

A person's supply of an ingredient lasts until the latest end of any exposure to it. If
no refill starts within the persistence window after that, the treatment has lapsed. Time
is that of the records: today is the latest start of any exposure so far.

Only the supply dates are kept, in buckets by person. An alert isn't stored but read from
them, so it opens as soon as today passes its date, and a refill withdraws or postpones
it, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eraflow.operators import prepare as P
from eraflow.operators.intervals import DEFAULT_PERSISTENCE_DAYS
from eraflow.session import ensure_checkpoint_dir
from eraflow.sources.store import DEFAULT_BUCKETS, BucketStore

SUPPLY_KEY = ("person_id", "drug_concept_id")


class LapseAlerts:
    """The supply dates of all persons and ingredients, and the alerts open by them.

    ``notify`` is called after each batch with the alerts open then and the batch's
    number. A batch that is replayed after a stop changes nothing, but is told again
    with the same number, in case the first call was lost.
    """

    def __init__(
        self,
        folder: str,
        ingredient_map: DataFrame,
        persistence_days: int = DEFAULT_PERSISTENCE_DAYS,
        person_buckets: int = DEFAULT_BUCKETS,
        notify: Callable[[DataFrame, int], None] | None = None,
    ):
        self.folder = folder
        self.ingredient_map = ingredient_map
        self.persistence_days = persistence_days
        self.person_buckets = person_buckets
        self.notify = notify

    def store(self, spark: SparkSession) -> BucketStore:
        return BucketStore(spark, self.folder, "person_id", self.person_buckets)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        store = self.store(spark)
        if store.batch is None or batch_id > store.batch:
            exposures = P.ingredient_intervals(batch, self.ingredient_map)
            exposures = exposures.withColumnRenamed("ingredient_concept_id", "drug_concept_id")
            supplies = _latest(exposures, "end_date", "start_date").checkpoint()
            update = store.update(store.touched(supplies))
            if store.has("supplies"):
                supplies = supplies.unionByName(store.read("supplies", update.buckets))
            update.write("supplies", _latest(supplies, "supplied_until", "last_start"))
            update.publish(batch_id)
        if self.notify:
            self.notify(self.alerts(spark), batch_id)

    def start(self, stream: DataFrame, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint_location)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def alerts(self, spark: SparkSession) -> DataFrame:
        """The alerts open now, also while the stream runs: person_id, drug_concept_id,
        supplied_until, alert_date (the first day on which a refill no longer continues
        the era) and days_overdue."""
        supplies = self.store(spark).read("supplies")
        today = F.lit(supplies.agg(F.max("last_start")).first()[0]).cast("date")
        alert_date = F.date_add("supplied_until", self.persistence_days)
        return supplies.where(alert_date <= today).select(
            *SUPPLY_KEY,
            "supplied_until",
            alert_date.alias("alert_date"),
            F.datediff(today, alert_date).alias("days_overdue"),
        )


def _latest(rows: DataFrame, end: str, start: str) -> DataFrame:
    latest = (F.max(end).alias("supplied_until"), F.max(start).alias("last_start"))
    return rows.groupBy(*SUPPLY_KEY).agg(*latest)
