import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginpulse.operators.records import (
    check_payload_schema,
    clean_login_decode,
    envelope_decode,
    raw_login_decode,
    stats_decode,
    stats_defaults,
)
from loginpulse.schemas import raw_login_schema
from loginpulse.streaming.jobs import cleaned_stream
from tests.helpers import envelope_df, stats_value

# Cleaning cases: raw value in, published clean value out (messages have no key).
CLEANING_CASES = [
    (
        '{"user_id":"u1","app_version":"2.3.0","device_type":" Android ","ip":"10.0.0.1","locale":"CA","device_id":"d1","timestamp":1704067205}',
        '{"user_id":"u1","app_version":"2.3.0","device_type":"android","ip":"10.0.0.1","locale":"CA","device_id":"d1","timestamp":"2024-01-01T00:00:05.000Z"}',
    ),
    ('{"user_id":"u2","timestamp":1704067205}', '{"user_id":"u2","locale":"UNK","timestamp":"2024-01-01T00:00:05.000Z"}'),
    ('{"locale":""}', '{"locale":""}'),
    ('{"locale":"ca","device_type":"\\tiOS"}', '{"device_type":"\\tios","locale":"ca"}'),
    ('{"user_id":7,"extra":1}', '{"user_id":"7","locale":"UNK"}'),
    ('{"locale":"CA","timestamp":"1704067205"}', '{"locale":"CA"}'),
    ('{"USER_ID":"u3"}', '{"locale":"UNK"}'),
    ("{bad", '{"locale":"UNK"}'),
    ('{"timestamp":1704067205000}', '{"locale":"UNK","timestamp":"+55969-09-28T01:23:20.000Z"}'),
    (None, '{"locale":"UNK"}'),
    ("", '{"locale":"UNK"}'),
    ('[{"user_id":"u9"}]', '{"locale":"UNK"}'),
    ('{"locale":"CA"} and more', '{"locale":"UNK"}'),
    ('{"locale":"CA"}{"locale":"TX"}', '{"locale":"UNK"}'),
    ('{"locale":"CA"}]', '{"locale":"UNK"}'),
    ("{'locale':'CA'}", '{"locale":"UNK"}'),
    (' {"locale":"CA"}\r\n', '{"locale":"CA"}'),
]


def test_cleaning_wire_format(spark, new_york):
    raw = envelope_df(spark, [v for v, _ in CLEANING_CASES])
    out = cleaned_stream(raw).collect()
    assert [r.value for r in out] == [expected for _, expected in CLEANING_CASES]
    assert all(r.key is None for r in out)


def test_message_key_is_first_field_of_clean_value(spark):
    raw = envelope_df(spark, ['{"user_id":"u1","timestamp":5}'], keys=["evt-1"])
    row = cleaned_stream(raw).first()
    assert row.key == "evt-1"
    assert row.value == '{"key":"evt-1","user_id":"u1","locale":"UNK","timestamp":"1970-01-01T00:00:05.000Z"}'


def test_raw_decode_rules(spark):
    values = [
        '{"user_id": true, "locale": {"a": [1, 2]}, "timestamp": -5}',
        '{"user_id": "u", "timestamp": 1704067205.5}',
        '{"user_id": "u", "timestamp": 99999999999999999999}',
        '{"user_id": "u", "ip": null, "Timestamp": 3}',
        "plain text",
    ]
    rows = raw_login_decode(envelope_df(spark, values)).collect()
    assert (rows[0].user_id, rows[0].locale, rows[0].timestamp) == ("true", '{"a":[1,2]}', -5)
    assert (rows[1].user_id, rows[1].timestamp) == ("u", None)
    assert (rows[2].user_id, rows[2].timestamp) == ("u", None)
    assert (rows[3].ip, rows[3].timestamp) == (None, None)
    assert all(rows[4][f] is None for f in ("user_id", "locale", "timestamp"))
    assert [r.offset for r in rows] == list(range(5))


def test_invalid_utf8_value_still_decodes(spark):
    # a value with a deliberately corrupted byte, made up for the test
    value = b'{"user_id": "a\xffb", "locale": "TX", "timestamp": 7}'
    row = raw_login_decode(envelope_df(spark, [value])).first()
    assert (row.user_id, row.locale, row.timestamp) == ("a�b", "TX", 7)


def test_payload_field_named_key_is_rejected():
    schema = raw_login_schema().add("key", T.StringType())
    with pytest.raises(ValueError, match="key"):
        check_payload_schema(schema)


def test_clean_decode_reads_far_future_iso_times(spark, new_york):
    values = ['{"key":"k","timestamp":"+58000-01-01T00:00:00.000Z","locale":"CA"}', '{"timestamp":"2026-03-02T14:00:05.000Z"}', '{"timestamp":"x"}']
    rows = clean_login_decode(envelope_df(spark, values)).select("locale", F.unix_micros("timestamp").alias("us")).collect()
    assert rows[0].locale == "CA" and rows[0].us > 1_700_000_000_000_000_000
    assert rows[1].us == 1772460005 * 1_000_000
    assert rows[2].us is None
    assert "key" in clean_login_decode(envelope_df(spark, values)).columns


def test_envelope_decode_keeps_empty_and_null(spark):
    rows = envelope_decode(envelope_df(spark, [b"", None, "x"], keys=[None, "", "k"])).collect()
    assert [(r.key, r.value) for r in rows] == [(None, ""), ("", None), ("k", "x")]


def test_stats_decode_and_defaults(spark):
    values = [stats_value(0, "CA", 2, 3, key=11), stats_value(10, None, None, None), '{"window":"x","locale":5}', "[]"]
    rows = stats_decode(envelope_df(spark, values, keys=["11", None, None, None]), payload_key=True).collect()
    assert (rows[0].locale, rows[0].unique_users, rows[0].distinct_devices, rows[0].payload_key, rows[0].message_key) == ("CA", 2, 3, 11, "11")
    assert rows[1].locale is None and rows[1].window_start is not None
    assert (rows[2].window_start, rows[2].locale) == (None, "5")
    assert all(rows[3][c] is None for c in ("window_start", "locale", "unique_users"))
    d = stats_defaults(stats_decode(envelope_df(spark, values))).collect()
    assert [(r.locale, r.unique_users, r.distinct_devices) for r in d][1:] == [("UNK", 0, 0), ("5", 0, 0), ("UNK", 0, 0)]
