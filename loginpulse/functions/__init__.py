"""Column functions: text decoding, time conversion, cleaning and routing keys.

All of them return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage code generation on the executors.
"""
from loginpulse.functions.text import utf8_text
from loginpulse.functions.times import (
    epoch_to_timestamp,
    seconds_between,
    utc_date,
    utc_floor,
    utc_hour,
)

__all__ = [
    "seconds_between",
    "utc_date",
    "utc_floor",
    "utc_hour",
    "utf8_text",
]
