"""Which fields the JSON payloads of topics hold, and of which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task passes its counts on when it holds so many, as names can be made from data.
_HELD_FIELDS = 100_000


class _Number(str):
    """The type of a number, which stands in for it."""


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=lambda _: _Number("integer"), parse_float=lambda _: _Number("decimal"), parse_constant=_not_json
)


def _type(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    return "null" if value is None else "object" if isinstance(value, dict) else "array"


def payload_fields(payload: bytes | None) -> set[tuple[str, str]]:
    """Path and type of every value inside a payload; none if it isn't one JSON object in UTF-8.

    A path has ``/`` and the name for each field and ``/*`` for any element of an
    array.  In names, ``~`` is written ``~0`` and ``/`` is written ``~1``; half of a
    surrogate pair becomes ``?``.  Of fields with equal names in one object, the last counts.
    Objects nested deeper than Python reads (thousands of levels) count as unreadable.
    """
    try:
        outermost = _DECODER.decode((payload or b"").decode("utf-8"))
    except (ValueError, RecursionError):
        return set()
    found: set[tuple[str, str]] = set()
    open_ = [("", outermost)] if isinstance(outermost, dict) else []
    while open_:
        path, holder = open_.pop()
        if isinstance(holder, dict):
            inside = [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", value) for name, value in holder.items()]
        else:
            inside = [(f"{path}/*", value) for value in holder]
        for place, value in inside:
            found.add((place.encode("utf-8", "replace").decode("utf-8"), _type(value)))
            if isinstance(value, (dict, list)):
                open_.append((place, value))
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages, earliest and latest time of each field among a task's messages."""
    held: dict[tuple, list] = {}

    def counts() -> pa.RecordBatch:
        rows = [(*field, *numbers) for field, numbers in held.items()]
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(arrays, ["topic", "path", "type", "messages", "first", "last"])

    for batch in batches:
        for topic, value, time in zip(*(batch.column(name) for name in ("topic", "value", "time"))):
            topic, time = topic.as_py(), time.as_py()
            for path, type_ in payload_fields(value.as_py()):
                numbers = held.setdefault((topic, path, type_), [0, time, time])
                numbers[0] += 1
                if time is not None:
                    numbers[1] = time if numbers[1] is None else min(numbers[1], time)
                    numbers[2] = time if numbers[2] is None else max(numbers[2], time)
            if len(held) >= _HELD_FIELDS:
                yield counts()
                held.clear()
    if held:
        yield counts()


def payload_catalog(topics: DataFrame) -> DataFrame:
    """Every field in the payloads of ``topics`` with each of its types, as :func:`payload_fields` finds them.

    Per ``topic``, ``path`` and ``type``: ``messages`` with such a value, and their
    earliest and latest broker time as ``first_time`` and ``last_time``.

    Each task sends only its counts on, so the shuffle grows with the number of
    fields and tasks and not with the messages.
    """
    messages = topics.select("topic", "value", F.unix_micros("timestamp").alias("time"))
    fields = messages.mapInArrow(_count_fields, "topic string, path string, type string, messages bigint, first bigint, last bigint")
    return fields.groupBy("topic", "path", "type").agg(
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first")).alias("first_time"),
        F.timestamp_micros(F.max("last")).alias("last_time"),
    )
