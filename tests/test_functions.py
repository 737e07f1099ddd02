from pyspark.sql import functions as F

from loginpulse.functions import epoch_to_timestamp, utc_date, utc_floor, utc_hour, utf8_text


def test_epoch_to_timestamp_is_exact_across_daylight_saving(spark, new_york):
    df = spark.createDataFrame([(1730611800,), (1730615400,), (None,), (1704067205000,), (2**62,), (-(2**62),)], "t long")
    out = df.select(F.unix_micros(epoch_to_timestamp("t")).alias("us")).collect()
    us = [r.us for r in out]
    assert us[1] - us[0] == 3_600_000_000
    assert us[0] == 1730611800 * 1_000_000
    assert us[2] is None
    # a millisecond epoch is not guessed at; it lands tens of thousands of years ahead
    assert us[3] == 1704067205000 * 1_000_000
    # out of the microsecond range: null instead of an error
    assert us[4] is None and us[5] is None


def test_utc_calendar_fields_ignore_session_zone(spark, new_york):
    df = spark.createDataFrame([(1772463599,), (1772460005,)], "t long").select(F.timestamp_seconds("t").alias("ts"))
    rows = df.select(
        F.unix_micros(utc_floor("ts", 60)).alias("m"), utc_date("ts").cast("string").alias("d"), utc_hour("ts").alias("h")
    ).collect()
    assert rows[0].m == (1772463599 // 60) * 60 * 1_000_000
    assert (rows[0].d, rows[0].h) == ("2026-03-02", 14)
    assert (rows[1].d, rows[1].h) == ("2026-03-02", 14)


def test_utf8_text_replaces_invalid_sequences_like_python(spark):
    # byte strings made up for the test, several deliberately invalid UTF-8
    samples = [b"plain", b"ab\xff\xfecd\xe2\x82", b"\xf0\x9f\x98\x80ok", b"\xed\xa0\x80x", b"", b"\xc3", b"a\x80b\xc0\xafc"]
    df = spark.createDataFrame([(bytearray(s),) for s in samples] + [(None,)], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples] + [None]
