"""Declared schemas of the login topics.

The payload schemas are stored as Spark ``StructType`` JSON files next to this
module and loaded at job start, so a deployment can swap a schema file without
touching code.  Schemas are never inferred.
"""

from __future__ import annotations

import json
from importlib import resources
from pathlib import Path

from pyspark.sql import types as T

#: The row every Kafka source yields and every topic folder stores.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RAW_LOGIN_FILE = "raw_login.json"
CLEAN_LOGIN_FILE = "clean_login.json"
WINDOW_STATS_FILE = "window_stats.json"

#: Payload fields of a login, in published order (the event time comes last).
LOGIN_FIELDS = ("user_id", "app_version", "device_type", "ip", "locale", "device_id", "timestamp")


def load_schema(location: str | Path) -> T.StructType:
    """Load a ``StructType`` from a schema file.

    ``location`` is either the name of a file shipped with this package
    (``raw_login.json``, ``clean_login.json``, ``window_stats.json``) or a path
    to any Spark schema JSON file.
    """
    path = Path(location)
    if path.is_file():
        text = path.read_text(encoding="utf-8")
    else:
        text = resources.files(__name__).joinpath(str(location)).read_text(encoding="utf-8")
    return T.StructType.fromJson(json.loads(text))


def without_fields(schema: T.StructType, *names: str) -> T.StructType:
    """Return ``schema`` less the named top-level fields."""
    return T.StructType([f for f in schema.fields if f.name not in names])


def only_fields(schema: T.StructType, names) -> T.StructType:
    """Return ``schema`` narrowed to ``names`` (kept in schema order).

    Narrowing the schema handed to ``from_json`` keeps the parser from building
    columns the query never reads.
    """
    wanted = set(names)
    missing = wanted - set(schema.fieldNames())
    if missing:
        raise ValueError(f"fields not in schema: {sorted(missing)}")
    return T.StructType([f for f in schema.fields if f.name in wanted])


def raw_login_schema() -> T.StructType:
    return load_schema(RAW_LOGIN_FILE)


def clean_login_schema() -> T.StructType:
    return load_schema(CLEAN_LOGIN_FILE)


def window_stats_schema() -> T.StructType:
    return load_schema(WINDOW_STATS_FILE)
