from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loginpulse.llm.revisits import canonical_url, resolve

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>"
NOON = datetime(2026, 1, 1, 12)


def response(i, url, minutes, status=200, **headers):
    return i, url, NOON + timedelta(minutes=minutes), "response", status, headers


def revisit(i, url, minutes, **headers):
    return i, url, None if minutes is None else NOON + timedelta(minutes=minutes), "revisit", 304, headers


def outcomes(spark, rows):
    found = resolve(spark.createDataFrame(rows, SCHEMA)).collect()
    return {row.record_id: (row.outcome, row.refers_to, row.headers) for row in found}


def test_latest_earlier_full_response_counts(spark):
    a = "http://a.com/x"
    rows = [
        response(1, a, 0, ETag="1"), response(2, a, 200, ETag="2"), response(3, a, 210, status=404), response(4, a, 400, ETag="4"),
        revisit(10, "https://A.com:443/x/?utm_source=f#top", 300), revisit(11, a, 200), revisit(12, a, 201, etag='W/2'), revisit(13, a, 0),
        revisit(14, "http://a.com/y", 300), revisit(15, None, 300), revisit(16, a, None), revisit(17, a, 300, ETag="1"),
    ]
    got = outcomes(spark, rows)
    assert {i: answer[:2] for i, answer in got.items()} == {
        10: ("resolved", 2), 11: ("resolved", 1), 12: ("resolved", 2), 13: ("missing", None), 14: ("missing", None),
        15: ("missing", None), 16: ("missing", None), 17: ("changed", None),
    }


def test_fresh_headers_replace_stored_ones_but_for_the_body(spark):
    stored = {"Content-Length": "9", "Age": "0", "Server": "s"}
    rows = [response(1, "http://a.com/", 0, **stored), revisit(2, "http://a.com", 1, **{"content-length": "0", "AGE": "5", "Date": "d"})]
    assert outcomes(spark, rows)[2][2] == [("age", "5"), ("content-length", "9"), ("date", "d"), ("server", "s")]


def test_results_can_be_compared_and_deduplicated(spark):
    rows = [response(1, "http://a.com/", 0, Server="s"), revisit(2, "http://a.com", 1), revisit(2, "http://a.com", 1)]
    assert resolve(spark.createDataFrame(rows, SCHEMA)).distinct().count() == 1


def test_a_page_captured_very_often(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("record_id"), F.lit("http://a.com/").alias("url"), F.timestamp_seconds(F.col("id") * 60).alias("captured_at"),
        F.when(F.col("id") % 100 == 0, "response").otherwise("revisit").alias("kind"), F.when(F.col("id") % 100 == 0, 200).otherwise(304).alias("status"),
        F.lit(None).cast("map<string,string>").alias("headers"), F.lit(1).alias("slice"),
    )
    found = resolve(rows)
    assert found.count() == found.where("refers_to = record_id - record_id % 100").count() == 19_800
    assert resolve(rows.limit(0)).count() == 0


@pytest.mark.parametrize(
    "url, page",
    [
        ("http://A.com:80/x/?utm_source=f&b=2#t", "a.com/x?b=2"), ("https://a.com/x?b=2&ref=z", "a.com/x?b=2"), ("https://a.com", "a.com"),
        ("http://a.com/?preference=1", "a.com?preference=1"), ("http://a.com/?fbclid=1", "a.com"), ("", ""),
    ],
)
def test_canonical_urls(spark, url, page):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == page
