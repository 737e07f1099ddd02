"""Small hand-counted examples of the reports over the login history."""

import random

from pyspark.sql import functions as F

from loginpulse.operators import rings

STATES = [("CA", "California"), ("TX", "Texas")]
HOUR = 3600
DAY = 24 * HOUR


def logins(spark, rows):
    """Rows of (user, device, locale, event second, arrival second or None for the event's)."""
    data = [(i % 3, i, f"m{i}".encode(), u, d, loc, t, t if a is None else a) for i, (u, d, loc, t, a) in enumerate(rows)]
    schema = "partition int, offset long, message binary, user_id string, device_id string, locale string, t long, a long"
    return spark.createDataFrame(data, schema).select(
        "partition", "offset", "message", "user_id", "device_id", "locale",
        F.timestamp_seconds("t").alias("event_time"), F.timestamp_seconds("a").alias("arrival"),
    )


def states(spark):
    return spark.createDataFrame(STATES, "locale string, state_name string")


def test_rings_over_long_chains_public_devices_and_scripted_accounts(spark):
    chain = [(f"c{i:04d}", f"chain{i + step}") for i in range(600) for step in (0, 1)]
    public = [(f"p{i:04d}", "kiosk") for i in range(900)]
    scripted = [("robot", f"pool{i}") for i in range(800)]
    others = [("alone", "own"), (None, "kiosk"), ("p0000", None), ("", "blank"), ("x", "blank")]
    rows = (chain + public + scripted + others) * 2
    random.Random(1).shuffle(rows)
    found = rings.account_rings(spark.createDataFrame(rows, "user_id string, device_id string")).collect()
    assert len({r.user_id for r in found}) == len(found)
    groups = {}
    for r in found:
        groups.setdefault((r.ring, r.ring_users, r.ring_devices), set()).add(r.user_id)
    assert groups == {
        ("c0000", 600, 601): {user for user, _ in chain}, ("p0000", 900, 1): {user for user, _ in public}, ("", 2, 1): {"", "x"},
    }


def test_random_links_give_the_components_of_a_union_find(spark):
    rnd = random.Random(4)
    links = [(rnd.randint(0, 400), rnd.randint(0, 400)) for _ in range(300)]
    root = {node: node for link in links for node in link}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    expected = {node: find(node) for a, b in links if a != b for node in (a, b)}
    found = rings.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)
