"""Alerts on lapsed treatment over made-up exposures that arrive in parts."""

import os

import pytest

from eraflow.streaming.eras import parquet_stream
from eraflow.streaming.lapses import LapseAlerts
from tests.test_fixtures import d, exposures_raw


def exposures(spark, rows):
    names = ("person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date")
    return exposures_raw(spark, [dict(zip(names, r, strict=True)) | {"drug_exposure_id": i} for i, r in enumerate(rows)])


@pytest.fixture
def mapping(spark):
    return spark.createDataFrame([(1, 100), (2, 100), (3, 300)], "drug_concept_id long, ingredient_concept_id long")


FIRST = [
    (7, 1, "20100101", "20100110"),
    (7, 2, "20100105", "20100120"),  # the same ingredient, supplied longer
    (8, 3, "20100101", "20100130"),
    (9, 9, "20991231", "20991231"),  # of no ingredient, so no sign of what day it is
    (7, 1, "20100231", None),
    (8, 1, "20100219", "20100228"),  # today
]
# the last day of person 7's supply is 30 days before the first day without it
OPEN = [(7, 100, d("20100120"), d("20100219"), 0)]


def test_alerts_open_with_time_and_close_with_late_refills(spark, scratch, mapping):
    told = []
    lapses = LapseAlerts(
        os.path.join(scratch, "store"), mapping, person_buckets=3,
        notify=lambda alerts, batch: told.append((batch, sorted(map(tuple, alerts.collect())))),
    )
    first = exposures(spark, FIRST)
    lapses.apply_batch(first, 0)
    lapses.apply_batch(first, 0)  # replayed after a stop
    lapses.apply_batch(exposures(spark, [(7, 2, "20100121", "20100122"), (5, 3, "20100303", "20100303")]), 1)
    assert told[:2] == [(0, OPEN)] * 2
    postponed = (7, 100, d("20100122"), d("20100221"), 10)
    assert told[2] == (1, [postponed, (8, 300, d("20100130"), d("20100301"), 2)])
    lapses.apply_batch(exposures(spark, [(7, 2, "20100125", "20100401")]), 2)
    assert told[3][1] == told[2][1][1:]


def test_a_stream_goes_on_from_its_checkpoint(spark, scratch, mapping):
    lapses = LapseAlerts(os.path.join(scratch, "store"), mapping, person_buckets=2)
    incoming, checkpoint = os.path.join(scratch, "incoming"), os.path.join(scratch, "checkpoint")
    for part in (FIRST[3:], FIRST[:3]):
        table = exposures(spark, part)
        table.coalesce(1).write.mode("append").parquet(incoming)
        lapses.start(parquet_stream(spark, incoming, table.schema, 1), checkpoint).awaitTermination()
    assert sorted(map(tuple, lapses.alerts(spark).collect())) == OPEN
