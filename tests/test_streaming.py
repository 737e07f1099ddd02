import os
import time
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loginpulse.plans import streams
from loginpulse.sources.landing import land_topic
from loginpulse.sources.workspace import job_folder
from loginpulse.streaming import jobs
from loginpulse.streaming.snapshots import read_snapshot, upsert_snapshot
from tests.helpers import stats_value

ARROW_ENVELOPE = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
     ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
)


class FileTopic:
    """A folder that receives one Parquet file per delivered batch, in order."""

    def __init__(self, folder):
        self.folder = folder
        os.makedirs(folder)
        self.offset = 0
        self.files = 0

    def deliver(self, values, topic="logins.clean"):
        now = datetime(2026, 3, 2, 15, 0, tzinfo=timezone.utc)
        rows = []
        for v in values:
            rows.append({"key": None, "value": v.encode(), "topic": topic, "partition": 0, "offset": self.offset,
                         "timestamp": now, "timestampType": 0})
            self.offset += 1
        path = os.path.join(self.folder, f"batch-{self.files:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_ENVELOPE), path)
        mtime = time.time() - 1000 + self.files * 10
        os.utime(path, (mtime, mtime))
        self.files += 1


BATCHES = [
    [("A", "u1", 1005), ("A", "u1", 1006), ("A", "u2", 1012), ("B", "u3", 1080)],
    [("A", "u4", 1007)],
    [("A", "u5", 1008), ("A", "u6", 985)],
    [("B", "u7", 1100)],
]
EXPECTED = {(980, "A", 2), (990, "A", 3), (1000, "A", 4), (1010, "A", 1)}


def _emitted(spark, sink):
    rows = streams.published_stats(spark, sink).select(
        (F.unix_micros("window_start") / 1_000_000).cast("long").alias("s"), "locale", "unique_users"
    )
    return sorted((r.s, r.locale, r.unique_users) for r in rows.collect())


def _work(spark, name):
    return job_folder(spark, name)


def test_upsert_snapshot_is_idempotent_under_replay(spark):
    root = f"{_work(spark, 'test-upsert')}/table"
    schema = "locale string, visits long"
    upsert_snapshot(spark.createDataFrame([("CA", 2), ("TX", 1)], schema), 0, root, key="locale")
    batch = spark.createDataFrame([("CA", 5), ("UNK", 3)], schema)
    upsert_snapshot(batch, 1, root, key="locale")
    upsert_snapshot(batch, 1, root, key="locale")
    assert sorted(map(tuple, read_snapshot(spark, root).collect())) == [("CA", 5), ("TX", 1), ("UNK", 3)]
    upsert_snapshot(spark.createDataFrame([("CA", 1)], schema), 2, root, key="locale", add=("visits",))
    upsert_snapshot(spark.createDataFrame([("CA", 1)], schema), 2, root, key="locale", add=("visits",))
    assert sorted(map(tuple, read_snapshot(spark, root).collect())) == [("CA", 6), ("TX", 1), ("UNK", 3)]


def test_restarted_cleaning_publishes_each_message_once(spark, sf0001):
    once = streams.clean_logins(spark, sf0001)
    restarted = streams.clean_logins_restart(spark, sf0001, batch_size=200)
    assert once.count() == spark.read.parquet(f"{sf0001}/login_topic.parquet").count()
    assert once.exceptAll(restarted).count() == 0 and restarted.exceptAll(once).count() == 0


def test_long_topic_is_cleaned_side_by_side_and_every_instance_restarted(spark, sf0001, monkeypatch):
    starts = Counter()
    start = jobs.start_clean_logins

    def counted(spark, source, sink, checkpoint, **kw):
        starts[checkpoint] += 1
        return start(spark, source, sink, checkpoint, **kw)

    once = streams.clean_logins(spark, sf0001)
    monkeypatch.setattr(jobs, "start_clean_logins", counted)
    restarted = streams.clean_logins_restart(spark, sf0001, batch_size=25)
    assert list(starts.values()) == [2] * spark.sparkContext.defaultParallelism
    assert once.exceptAll(restarted).count() == 0 and restarted.exceptAll(once).count() == 0


def test_shares_of_a_landed_topic_hold_each_message_once_in_short_files(spark):
    folder = f"{_work(spark, 'test-shares')}/landed"
    # All but 100 messages are copies of one, so most parts stay empty.
    topic = spark.range(1000).select(F.lit(0).alias("partition"), F.greatest(F.col("id"), F.lit(900)).alias("offset"), "id")
    shares = land_topic(topic, folder, 20, max_shares=5)
    assert 1 < len(shares) <= 5
    landed = [spark.read.parquet(share).withColumn("file", F.input_file_name()) for share in shares]
    assert sorted(r.id for share in landed for r in share.collect()) == list(range(1000))
    assert max(r["count"] for share in landed for r in share.groupBy("file").count().collect()) <= 20


def test_state_totals_upsert_equals_batch_totals(spark, sf001):
    from loginpulse.plans.dashboard import visits_by_locale

    table = streams.state_totals_upsert(spark, sf001).select("locale", "visits", "devices", "messages")
    batch = visits_by_locale(spark, sf001)
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0


def _tables_of_several_files(spark, name, values):
    """A tables folder whose topic ``name`` is a folder with one file for each value."""
    tables = _work(spark, "test-tables")
    topic = FileTopic(f"{tables}/{name}.parquet")
    for value in values:
        topic.deliver([value])
    states = spark.createDataFrame([("CA", "California"), ("TX", "Texas")], "locale string, state_name string")
    states.write.parquet(f"{tables}/us_states.parquet")
    return tables


def test_dashboard_feed_reads_a_table_of_several_files(spark):
    tables = _tables_of_several_files(spark, "stats_topic", [stats_value(0, "CA", 2, 3), stats_value(10, "CA", 1, 1), stats_value(10, "ca", 4, 5)])
    assert sorted(map(tuple, streams.dashboard_feed(spark, tables).collect())) == [("CA", True, 3, 4), ("TX", True, 0, 0), ("ca", False, 4, 5)]


def test_end_to_end_reads_a_table_of_several_files(spark):
    logins = [f'{{"user_id":"{user}","locale":"{locale}","device_id":"d-{user}","timestamp":{epoch}}}'
              for user, locale, epoch in (("u1", "CA", 1772463600), ("u2", "CA", 1772463600), ("u3", "ca", 1772463600), ("u4", "TX", 1772463800))]
    tables = _tables_of_several_files(spark, "login_topic", logins)
    assert sorted(map(tuple, streams.end_to_end(spark, tables).collect())) == [("CA", True, 6, 6), ("TX", True, 0, 0), ("ca", False, 3, 3)]
