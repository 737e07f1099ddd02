"""Resolve "not modified" records of web archives.

A crawler that asks for a page again may be told that nothing has changed.  The
archive then holds a revisit record without a body.  Its body is that of the
latest earlier full response for the same canonical URL, provided that the
validators of both agree.  Headers of the revisit replace the stored ones, except
those that describe the stored body.

The latest earlier response is looked up in two steps, so that a page captured
millions of times is spread over many tasks: among the captures of the same URL
and time slice, and else among the last responses of earlier slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginpulse.llm.url_rules import url_host, url_path

#: Headers that belong to the stored body or to one connection, in lower case.
STORED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-location", "content-md5", "content-range",
    "content-type", "keep-alive", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)

#: Query parameters that name a visit and not a page.
TRACKING = r"(?:utm_[^=&]*|fbclid|gclid|ref)(?:=[^&]*)?(?:&|$)"

SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Host and path of a URL, with the query but for tracking parameters.

    Scheme, default port, fragment and a slash at the end make no difference.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), f"(?<=^|&){TRACKING}", "")
    query = F.regexp_replace(query, "&$", "")
    page = F.concat(F.regexp_replace(url_host(url), ":(80|443)$", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that then are equal, the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(
        entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"])
    )
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Find the response behind every revisit record.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``), ``status`` and ``headers`` (map).
    Full responses are those with status 200.  Returns for each revisit its id
    and URLs, ``outcome`` (``resolved``, ``changed`` if a validator differs, or
    ``missing`` without an earlier response), ``refers_to`` (the response's id)
    and the merged ``headers`` as (name, value) pairs sorted by name; the last two
    are null unless resolved.

    A revisit without validators trusts the server's word.  Revisits without URL
    or time are missing a response.  Of responses at the same moment, the one
    with the largest id counts.
    """
    rows = captures.select(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical_url"),
        F.unix_micros("captured_at").alias("at"),
        "kind",
        _lower_names(F.col("headers")).alias("headers"),
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"),
    ).withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    response = F.when(F.col("full") & F.col("at").isNotNull(), F.struct("at", "record_id", F.map_entries("headers").alias("headers")))

    group = ["canonical_url", "slice"]
    earlier_slices = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.where("url is not null").groupBy(*group).agg(F.max(response).alias("last"))
    carried = slices.select(*group, F.max("last").over(earlier_slices).alias("carried"))
    earlier = Window.partitionBy(*group).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("near", F.when(F.col("url").isNotNull(), F.max(response).over(earlier)))
        .where("kind = 'revisit'")
        .join(carried, group, "left")
        .withColumn("found", F.coalesce("near", "carried"))
    )

    stored = F.map_from_entries("found.headers")

    def agrees(name: str) -> Column:
        ours, theirs = (F.regexp_replace(_header(h, name), "^W/", "") for h in (F.col("headers"), stored))
        return F.coalesce(ours == theirs, F.lit(True))

    resolved = F.col("found").isNotNull() & agrees("etag") & agrees("last-modified")
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(*STORED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(fresh, name))
    merged = F.transform(
        F.map_entries(F.map_concat(kept, fresh)), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))
    )
    return found.select(
        "record_id",
        "url",
        "canonical_url",
        F.when(F.col("found").isNull(), "missing").when(resolved, "resolved").otherwise("changed").alias("outcome"),
        F.when(resolved, F.col("found.record_id")).alias("refers_to"),
        F.when(resolved, F.array_sort(merged)).alias("headers"),
    )
