"""The history of device owners: any cut into micro-batches, late logins, returns, ties and repeats."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from loginpulse.schemas import ENVELOPE
from loginpulse.sources.workspace import job_folder
from loginpulse.streaming.owners import OwnerTables, merge_owners
from tests.helpers import clean_value

START = datetime(2026, 2, 9, tzinfo=timezone.utc)


def message(offset, device, user, event, arrival=None):
    """A message with its event and arrival in seconds after the start."""
    value = clean_value(user=user, device=device, epoch=int(START.timestamp()) + event).encode()
    return None, value, "logins.history", 0, offset, START + timedelta(seconds=event if arrival is None else arrival), 0


MESSAGES = [
    message(0, "d", "a", 10), message(1, "d", "a", 30), message(2, "d", "b", 20, 900),  # the late login splits a's stay
    message(3, "d", "a", 10, 950),  # a repeat
    message(4, "e", "y", 5), message(5, "e", "x", 5), message(6, "e", "y", 6),  # two users at one moment
    message(7, "d", "c", 9_000, 40),  # a clock that is far ahead
    message(8, None, "a", 1), message(9, "f", None, 1), message(10, "", "", 7),
]
EXPECTED = {
    ("d", "a", 10, 20, 1), ("d", "b", 20, 30, 1), ("d", "a", 30, None, 1),
    ("e", "x", 5, 5, 1), ("e", "y", 5, None, 2), ("", "", 7, None, 1),
}


def stays(rows):
    start = int(START.timestamp())
    found = rows.select("device_id", "user_id", *[F.unix_seconds(c) - start for c in ("valid_from", "valid_to")], "logins").collect()
    assert len(found) == len(set(found))
    return {tuple(row) for row in found}


@pytest.mark.parametrize("cuts", [[range(11)], [[0, 1, 4, 7], [8, 9], [2, 3, 5, 6, 10]]])
def test_every_cut_gives_the_same_history(spark, cuts):
    tables = OwnerTables(job_folder(spark, "test-owners"), buckets=3)
    for epoch, batch in enumerate(cuts):
        rows = spark.createDataFrame([MESSAGES[i] for i in batch], ENVELOPE)
        merge_owners(rows, tables, epoch)
        merge_owners(rows, tables, epoch)  # a replay after a failure changes nothing
    assert stays(tables.stays.read(spark)) == EXPECTED
