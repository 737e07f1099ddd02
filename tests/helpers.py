"""Builders for small envelope and payload rows used across tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from loginpulse.schemas import ENVELOPE

BROKER_TIME = datetime(2026, 3, 2, 15, 0, 0, tzinfo=timezone.utc)


def envelope_rows(values, topic="logins.raw", keys=None, partition=0, broker_times=None):
    """Envelope tuples for ``values`` (str, bytes or None) with rising offsets."""
    rows = []
    for i, v in enumerate(values):
        value = v.encode("utf-8") if isinstance(v, str) else v
        key = None
        if keys is not None and keys[i] is not None:
            key = keys[i].encode("utf-8") if isinstance(keys[i], str) else keys[i]
        bt = broker_times[i] if broker_times is not None else BROKER_TIME
        rows.append((key, value, topic, partition, i, bt, 0))
    return rows


def envelope_df(spark, values, **kw):
    return spark.createDataFrame(envelope_rows(values, **kw), ENVELOPE)


def clean_value(user=None, locale=None, epoch=None, device=None):
    """A compact clean-topic JSON value with an ISO event time."""
    doc = {}
    if user is not None:
        doc["user_id"] = user
    if locale is not None:
        doc["locale"] = locale
    if device is not None:
        doc["device_id"] = device
    if epoch is not None:
        doc["timestamp"] = datetime.fromtimestamp(epoch, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return json.dumps(doc, separators=(",", ":"))


def stats_value(start, locale, users, devices, key=0, end=None):
    end = start + 30 if end is None else end

    def iso(t):
        return datetime.fromtimestamp(t, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")

    doc = {"window": {"start": iso(start), "end": iso(end)}}
    if locale is not None:
        doc["locale"] = locale
    if users is not None:
        doc["unique_users"] = users
    if devices is not None:
        doc["distinct_devices"] = devices
    doc["key"] = key
    return json.dumps(doc, separators=(",", ":"))
