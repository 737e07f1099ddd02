"""Compare Spark results with DuckDB results as multisets of rows.

Timestamps compare as microseconds since the epoch and dates as days, so
values far outside Python's datetime range (year 58,000 event times) still
compare exactly; doubles compare with a small relative tolerance.
"""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("login_topic", "clean_topic", "clean_history", "stats_topic", "us_states", "events")


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = '"' + n.replace('"', '""') + '"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"date_diff('day', DATE '1970-01-01', {q}) AS {q}")
        else:
            exprs.append(q)
    body = sql.strip().rstrip(";")
    return names, con.sql(f"SELECT {', '.join(exprs)} FROM ({body}) AS t").fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v).__name__), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def diff(spark_df: DataFrame, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows, else a short description."""
    names, expected = duckdb_rows(con, sql)
    if list(names) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    a, b = normalise(spark_rows(spark_df)), normalise(expected)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_sql = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only spark {only_spark}; only sql {only_sql}"
