"""Message envelopes and JSON payloads.

Decoding is permissive, as Spark's ``from_json`` is by default: a value that
is not one readable JSON object yields null fields instead of failing the job,
a mistyped field is nulled alone, names are case-sensitive and extra fields are
ignored.  A string field given a number, boolean, object or array keeps that
JSON text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginpulse.functions.text import utf8_text
from loginpulse.schemas import (
    clean_login_schema,
    only_fields,
    raw_login_schema,
    window_stats_schema,
    without_fields,
)

#: Standard JSON only, with timestamps in UTC whatever the session time zone.
JSON_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false"}


def message_id() -> dict[str, Column]:
    """Columns kept beside a decoded payload to identify the message."""
    return {"partition": F.col("partition"), "offset": F.col("offset")}


def envelope_decode(df: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text; broker metadata dropped."""
    return df.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def check_payload_schema(schema: T.StructType) -> None:
    """Reject a payload field named ``key``: it would clash with the message key."""
    if "key" in schema.fieldNames():
        raise ValueError(
            "payload schema has a field named 'key', which clashes with the message "
            "key column; rename the field or drop it from the schema"
        )


def one_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object, else null.

    JSON readers stop after the first value.  Between brackets, whatever follows
    it would have to make a readable list of one.
    """
    closed = F.when(F.rtrim(text, F.lit(" \t\r\n")).endswith("}"), text)
    listed = F.from_json(F.concat(F.lit("["), closed, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    # The list is bound to a name, so that it is parsed once.
    only = F.transform(F.array(listed), lambda objects: F.when(F.size(objects) == 1, F.get(objects, F.lit(0))))
    return F.get(only, F.lit(0))


def parsed_fields(text: Column, schema: T.StructType) -> Column:
    """A generator yielding the payload's fields as columns, one row per message.

    ``from_json`` sits inside a one-element ``inline``, so later filters on
    payload fields (``user_id IS NOT NULL``, ``timestamp IS NOT NULL``) stay
    above it: pushed below a plain projection they would repeat the JSON
    parse, the most expensive step of every job.  A null or unreadable value
    still yields one row, with null fields.
    """
    return F.inline(F.array(one_object(text, schema)))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns`` so that later filters on them do not recompute them.

    Spark pushes a filter on a derived column below the projection that
    derives it, evaluating the expression twice; computing the columns inside
    a one-row ``inline`` generator keeps such filters above it.  Spark shares
    no common subexpressions inside a generator, so pass each expensive
    expression once and derive further columns from the new ones.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def decode_payload(
    df: DataFrame,
    schema: T.StructType,
    *,
    keep: Mapping[str, Column] | None = None,
    fields=None,
) -> DataFrame:
    """Parse ``value`` as JSON against ``schema`` and lift its fields.

    Output columns: those of ``keep`` (name -> expression over the envelope),
    ``key`` as text, then the payload fields.  ``fields`` narrows the schema to
    what the caller reads, so the parser skips the rest.
    """
    check_payload_schema(schema)
    if fields is not None:
        schema = only_fields(schema, fields)
    keep = dict(message_id() if keep is None else keep)
    head = [c.alias(n) for n, c in keep.items()] + [utf8_text("key").alias("key")]
    return df.select(*head, parsed_fields(utf8_text("value"), schema))


def raw_login_decode(df: DataFrame, *, keep=None, fields=None, schema: T.StructType | None = None) -> DataFrame:
    """Raw login messages against the declared raw schema (epoch-second event time)."""
    return decode_payload(df, schema or raw_login_schema(), keep=keep, fields=fields)


def clean_login_decode(df: DataFrame, *, keep=None, fields=None, schema: T.StructType | None = None) -> DataFrame:
    """Clean login messages; the ISO-8601 event time is read as a UTC timestamp.

    The payload repeats the message key; that field is not decoded.
    """
    schema = without_fields(schema or clean_login_schema(), "key")
    return decode_payload(df, schema, keep=keep, fields=fields)


def stats_decode(df: DataFrame, *, keep=None, payload_key: bool = False) -> DataFrame:
    """Window statistics messages as flat typed columns.

    Columns: ``keep``, ``message_key`` (the message key as text),
    ``window_start``, ``window_end``, ``locale``, ``unique_users``,
    ``distinct_devices`` and, with ``payload_key``, the payload's own 32-bit
    key field.
    """
    schema = window_stats_schema()
    if not payload_key:
        schema = without_fields(schema, "key")
    keep = dict(message_id() if keep is None else keep)
    head = [c.alias(n) for n, c in keep.items()] + [utf8_text("key").alias("message_key")]
    parsed = df.select(*head, parsed_fields(utf8_text("value"), schema))
    cols = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "locale",
        "unique_users",
        "distinct_devices",
    ]
    if payload_key:
        cols.append(F.col("key").alias("payload_key"))
    return parsed.select(*keep.keys(), "message_key", *cols)


def stats_defaults(df: DataFrame) -> DataFrame:
    """The dashboard's defaults: missing locale 'UNK', missing counts 0."""
    return df.withColumns(
        {
            "locale": F.coalesce("locale", F.lit("UNK")),
            "unique_users": F.coalesce("unique_users", F.lit(0).cast("long")),
            "distinct_devices": F.coalesce("distinct_devices", F.lit(0).cast("long")),
        }
    )


def json_encode(df: DataFrame, key: str = "key") -> DataFrame:
    """Publishable rows: ``key`` as text and every column as compact JSON.

    The value holds all columns in their DataFrame order, the key column
    included.  Null fields are omitted and timestamps are ISO-8601 UTC with
    milliseconds and 'Z' (years past 9999 with a leading '+').
    """
    value = F.to_json(F.struct(*df.columns), JSON_OPTIONS)
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))
