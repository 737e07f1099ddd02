"""The daily rollup stream: any cut into micro-batches, late logins, repeats and replays."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from loginpulse.schemas import ENVELOPE
from loginpulse.sources.workspace import job_folder
from loginpulse.streaming import jobs
from loginpulse.streaming.daily import DailyTables, merge_logins
from loginpulse.streaming.jobs import DashboardTables
from tests.helpers import clean_value, stats_value

START = datetime(2026, 2, 9, tzinfo=timezone.utc)
DAY = 86_400


def message(offset, user, locale, event, arrival, key=None):
    """A message with its event and arrival in seconds after the start."""
    value = clean_value(user=user, locale=locale, epoch=int(START.timestamp()) + event, device="d" + user).encode()
    return key, value, "logins.history", 0, offset, START + timedelta(seconds=arrival), 0


MESSAGES = [
    message(0, "a", "CA", 10, 11), message(1, "b", "CA", 20, DAY + 5),  # the second arrives a day late
    message(2, "a", "CA", 10, DAY + 9),  # a repeat a day later
    message(3, "a", "CA", DAY + 1, DAY + 2), message(4, "c", None, DAY + 3, DAY + 3),
    message(5, "d", "TX", DAY + 700, DAY + 10), message(6, "d", "TX", DAY + 700, DAY + 800),  # ahead at first arrival
    message(7, "e", "TX", 60_000 * DAY, 20),  # a clock that is far ahead
    message(8, "a", "CA", 10, 12, key=b"k"),  # another key, so another login
]
EXPECTED = {("2026-02-09", "CA", 3, 2, 2, 1), ("2026-02-10", "CA", 1, 1, 1, 0), ("2026-02-10", None, 1, 1, 1, 0)}


def counts(spark, tables):
    return {(str(r.event_date), r.locale, r.logins, r.users, r.devices, r.late_logins) for r in tables.counts.read(spark).collect()}


@pytest.mark.parametrize("cuts", [[range(9)], [[6, 3, 8], [5, 2], [0, 1, 4, 7]], [[2], [0, 6], [1, 5, 7], [3, 4, 8]]])
def test_every_cut_gives_the_same_table(spark, cuts):
    tables = DailyTables(job_folder(spark, "test-daily"))
    for epoch, batch in enumerate(cuts):
        rows = spark.createDataFrame([MESSAGES[i] for i in batch], ENVELOPE)
        merge_logins(rows, tables, epoch)
        merge_logins(rows, tables, epoch)  # a replay after a failure changes nothing
    assert counts(spark, tables) == EXPECTED


def test_days_without_new_logins_stay_untouched(spark):
    tables = DailyTables(job_folder(spark, "test-daily"))
    merge_logins(spark.createDataFrame(MESSAGES[:5], ENVELOPE), tables, 0)
    before = {name for name in tables.counts.read(spark).inputFiles() if "2026-02-09" in name}
    merge_logins(spark.createDataFrame([message(9, "z", "CA", DAY + 9, DAY + 9)], ENVELOPE), tables, 1)
    after = tables.counts.read(spark).inputFiles()
    assert before and before <= set(after) and any("2026-02-10" in name and "batch=1-" in name for name in after)
    merge_logins(spark.createDataFrame([], ENVELOPE), tables, 2)
    assert sorted(tables.counts.read(spark).inputFiles()) == sorted(after)


def test_dashboard_counts_once_when_a_batch_fails_between_its_tables(spark, monkeypatch):
    """The first attempt at the second micro-batch breaks after two of its four tables."""
    from tests.test_streaming import FileTopic

    work = job_folder(spark, "test-dashboard")
    topic, tables = FileTopic(os.path.join(work, "in")), DashboardTables(f"{work}/tables")
    for start in (0, 30, 60):
        topic.deliver([stats_value(start, "CA", 2, 3), stats_value(start, "ca", 1, 1)], topic="logins.stats")
    states = spark.createDataFrame([("CA", "California")], "locale string, state_name string")
    source = jobs.TopicSource.from_folder(topic.folder, max_files_per_trigger=1)
    write, calls = jobs.write_snapshot, []

    def breaks_once(rows, root, epoch_id):
        calls.append(epoch_id)
        if calls.count(1) == 3:
            calls.append(1)
            raise OSError("storage is away")
        write(rows, root, epoch_id)

    monkeypatch.setattr(jobs, "write_snapshot", breaks_once)
    with pytest.raises(Exception, match="storage is away"):
        jobs.start_dashboard_feed(spark, source, states, tables, f"{work}/ck").awaitTermination()
    jobs.start_dashboard_feed(spark, source, states, tables, f"{work}/ck").awaitTermination()
    assert tuple(tables.read(spark, "totals").first()) == (9, 12, 6)
    assert {(r.locale, r.mapped, r.visits) for r in tables.feed(spark).collect()} == {("CA", True, 6), ("ca", False, 3)}
