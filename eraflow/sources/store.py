"""Stored tables that jobs update bucket by bucket.

Rows lie in buckets by a hash of one id. An update writes new versions of the
buckets it touches beside the old ones and then publishes them all by renaming
one small manifest into place. A reader sees the last published manifest, so an
interrupted update changes nothing and can simply run again. Earlier versions stay
readable, to compare them with later ones, until the folder's owner removes what
``unused`` lists.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eraflow.session import list_names, path_exists, rename_path

DEFAULT_BUCKETS = 64


class BucketStore:
    """Tables under ``folder`` that share the buckets of ``key``.

    The number of buckets is chosen when the store is created and kept with it;
    one bucket should hold a few hundred MB. One writer at a time may update a
    store. ``number`` counts the updates from 0; naming one opens the store as it
    was then.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, buckets: int = DEFAULT_BUCKETS, number: int | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.number = max(self._numbers(), default=-1) if number is None else number
        self.state = {"buckets": buckets, "batch": None, "schemas": {}, "versions": {}}
        if self.number >= 0:
            self.state = self._state(self.number)

    def _numbers(self) -> list[int]:
        return sorted(map(int, list_names(self.spark, f"{self.folder}/manifests")))

    def _state(self, number: int) -> dict:
        return json.loads(self.spark.read.text(f"{self.folder}/manifests/{number}", wholetext=True).first()[0])

    def as_of(self, number: int) -> BucketStore:
        """The store as it was after an earlier update."""
        return BucketStore(self.spark, self.folder, self.key, number=number)

    def differing(self, other: BucketStore, table: str) -> list[int]:
        """The buckets of ``table`` that were written anew between two updates."""
        ours, theirs = self.state["versions"].get(table, {}), other.state["versions"].get(table, {})
        return sorted(int(b) for b in ours.keys() | theirs.keys() if ours.get(b) != theirs.get(b))

    def unused(self, keep: int = 3) -> list[str]:
        """The folders that none of the last ``keep`` updates needs. Ask while no update
        runs: one that isn't published yet is unknown here."""
        numbers = self._numbers()
        used = {
            f"{self.folder}/data/{version}/{table}/bucket={bucket}"
            for number in numbers[-keep:]
            for table, versions in self._state(number)["versions"].items()
            for bucket, version in versions.items()
        }
        return [
            path
            for version in list_names(self.spark, f"{self.folder}/data")
            for table in list_names(self.spark, f"{self.folder}/data/{version}")
            for bucket in list_names(self.spark, f"{self.folder}/data/{version}/{table}")
            if bucket.startswith("bucket=") and (path := f"{self.folder}/data/{version}/{table}/{bucket}") not in used
        ] + [f"{self.folder}/manifests/{number}" for number in numbers[:-keep]]

    @property
    def batch(self) -> int | None:
        """The last batch that was published, if updates name theirs."""
        return self.state["batch"]

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.state["buckets"])).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of ``rows``; at most as many as the store has."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def has(self, table: str) -> bool:
        return table in self.state["schemas"]

    def read(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """A table, or only the files of some buckets of it."""
        versions = self.state["versions"][table]
        chosen = versions if buckets is None else {str(b): versions[str(b)] for b in buckets if str(b) in versions}
        return self._read(table, chosen, T.StructType.fromJson(self.state["schemas"][table]))

    def _read(self, table: str, versions: dict[str, str], schema: T.StructType) -> DataFrame:
        paths = [f"{self.folder}/data/{version}/{table}/bucket={b}" for b, version in versions.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update(self, buckets: list[int]) -> Update:
        """Starts an update that replaces ``buckets``."""
        return Update(self, buckets)


class Update:
    """New versions of some buckets, unseen until they are published."""

    def __init__(self, store: BucketStore, buckets: list[int]):
        self.store = store
        self.buckets = buckets
        self.version = uuid.uuid4().hex
        self.state = json.loads(json.dumps(store.state))

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Writes the rows that the touched buckets of ``table`` hold from now on,
        and returns them as read back."""
        path = f"{self.store.folder}/data/{self.version}/{table}"
        rows.withColumn("bucket", self.store.bucket()).write.partitionBy("bucket").parquet(path)
        written = {n.removeprefix("bucket="): self.version for n in list_names(self.store.spark, path) if n.startswith("bucket=")}
        kept = {b: v for b, v in self.state["versions"].get(table, {}).items() if int(b) not in self.buckets}
        self.state["versions"][table] = kept | written
        self.state["schemas"][table] = rows.schema.jsonValue()
        return self.store._read(table, written, rows.schema)

    def publish(self, batch: int | None = None) -> None:
        """Makes all tables written in this update visible at once."""
        store, self.state["batch"] = self.store, batch
        staging = f"{store.folder}/data/{self.version}/manifest"
        target = f"{store.folder}/manifests/{store.number + 1}"
        text = store.spark.createDataFrame([(json.dumps(self.state),)], "value string")
        text.coalesce(1).write.text(staging)
        if path_exists(store.spark, target) or not rename_path(store.spark, staging, target):
            raise OSError(f"another writer has published {target}")
        store.number, store.state = store.number + 1, self.state
