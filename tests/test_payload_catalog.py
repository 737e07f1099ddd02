"""The catalog of payload fields: types, nesting, odd names and unreadable payloads."""

from datetime import timedelta

from loginpulse.operators.catalog import payload_catalog, payload_fields
from tests.helpers import BROKER_TIME, envelope_df


def test_fields_of_one_payload():
    payload = b'{"a": 1, "a": 1.0, "b/c~": [true, null, {"x": -2e3}, [[]]], "Locale": "CA", "e": {}, "n": 12345678901234567890123}'
    assert payload_fields(payload) == {
        ("/a", "decimal"), ("/b~1c~0", "array"), ("/b~1c~0/*", "boolean"), ("/b~1c~0/*", "null"), ("/b~1c~0/*", "object"),
        ("/b~1c~0/*", "array"), ("/b~1c~0/*/*", "array"), ("/b~1c~0/*/x", "decimal"), ("/Locale", "string"), ("/e", "object"),
        ("/n", "integer"),
    }
    assert payload_fields(b'{"\\ud800": "integer"}') == {("/?", "string")}
    assert payload_fields(b'{"n": ' + b"9" * 10_000 + b"}") == {("/n", "integer")}


def test_unreadable_payloads_have_no_fields():
    deep = b'{"a":' * 200_000 + b"1" + b"}" * 200_000
    for payload in (None, b"", b"{}", b"[1]", b'"a"', b'{"a": 1} x', b'{"a": 1}{"b": 2}', b"{'a': 1}", b'{"a": NaN}', b'{"a": "\xff"}', deep):
        assert payload_fields(payload) == set()


def test_messages_are_counted_once_per_field(spark):
    times = [BROKER_TIME + timedelta(seconds=s) for s in (5, 1, 9, 3)]
    first = envelope_df(spark, ['{"a": [1, 2]}', '{"a": [3]}', '{"a": "x"}', "broken"], topic="one", broker_times=times)
    rows = payload_catalog(first.unionByName(envelope_df(spark, ['{"a": null}'], topic="two")).repartition(3))
    found = {(r.topic, r.path, r.type, r.messages, r.first_time.second, r.last_time.second) for r in rows.collect()}
    assert found == {
        ("one", "/a", "array", 2, 1, 5), ("one", "/a/*", "integer", 2, 1, 5), ("one", "/a", "string", 1, 9, 9), ("two", "/a", "null", 1, 0, 0),
    }
    assert payload_catalog(first.limit(0)).count() == 0
