"""Allow and block rules for URLs, matched by one sorted sweep.

A rule names a host and the start of a path; it fits URLs on that host and its
subdomains whose path starts so, and the longest fitting rule decides.  With the
labels of a host reversed, all URLs that a rule fits on one host level lie in
one interval of the sorted keys, and the intervals of a level nest.  URLs and
the ends of the rules' intervals are therefore sorted together once.  A running
count of open intervals is the height of the stack of active rules, and the last
rule opened at that height is its top.

Rules are copied to every share of the URLs; a share holds a random part of
them, so that a host with a third of all pages is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if nothing does."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and a query or fragment; empty if nothing does."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a host level and path.  ``/`` is in no host, so it ends the labels."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def rule_table(spark, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a table of ``verdict``, ``host`` and ``path``."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    *,
    default: str = "allow",
    shares: int | None = None,
) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the deciding
    ``rule`` (host and path; null if none fits) and the ``verdict``.

    URLs that no rule fits get ``default``, and so do null URLs and those
    without ``://``, whose host and path are empty.  Rows with equal id and URL
    each get their answer.  Of rules with the same host and path, ``block``
    wins; rules with a null in any column are ignored.  ``shares`` is the number
    of parts in which URLs are swept, by default that of shuffle partitions.
    """
    shares = shares or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    labels = F.reverse(F.split("host", r"\."))
    levels = urls.select(
        "*",
        F.pmod(F.xxhash64("id", "host", "path"), F.lit(shares)).alias("share"),
        labels.alias("labels"),
        F.explode(F.sequence(F.lit(1), F.size(labels))).alias("level"),
    ).select("share", _key(F.slice("labels", 1, F.col("level")), F.col("path")).alias("key"), "id", "host", "path", "level")

    single = rules.dropna(subset=["verdict", "host", "path"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    opened = single.select(
        _key(F.reverse(F.split(F.translate("host", UPPER, LOWER), r"\.")), F.col("path")).alias("start"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("name"),
            "verdict",
        ).alias("rule"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share"),
    )
    # No UTF-8 text holds the byte FF, so it closes the interval after all keys that start alike.
    ends = opened.select(
        "share",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("key"), F.lit(1).alias("step"), F.col("rule").alias("rule")),
                F.struct(
                    F.concat("start", F.unhex(F.lit("FF"))).alias("key"), F.lit(-1).alias("step"), F.lit(None).alias("rule")
                ),
            )
        ).alias("end"),
    ).select("share", "end.*")
    events = levels.withColumn("step", F.lit(0)).unionByName(ends, allowMissingColumns=True)

    sweep = Window.partitionBy("share").orderBy("key", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    same_height = Window.partitionBy("share", "height").orderBy("key", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("height", F.sum("step").over(sweep)).withColumn(
        "top", F.when(F.col("height") > 0, F.last("rule", ignorenulls=True).over(same_height))
    )
    answers = (
        swept.where(F.col("level").isNotNull())
        .groupBy("share", "id", "host", "path")
        .agg(F.max("top").alias("top"), F.count(F.when(F.col("level") == 1, 1)).cast("int").alias("rows"))
    )
    return answers.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("top.name").alias("rule"),
        F.coalesce("top.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("row"),
    ).drop("row")
