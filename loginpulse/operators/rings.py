"""Groups of accounts connected through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginpulse.operators.skew import join_to_one
from loginpulse.sources.workspace import saved

#: A device's users are linked in so many parts at first, so that no task gets all users of a public device.
PARTS = 256


def connected(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a`` and ``b``) the smallest node it is connected to.

    Returns ``node`` and ``root``, also for roots.  In each round every node's
    larger neighbours move to its smallest neighbour, then its smaller ones do.
    That leaves a star for each component after a number of rounds that grows
    with the logarithm of the component's size, also for long chains.  Links from
    a node to itself count for nothing, and nulls connect nothing.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = saved(links.distinct())
    last = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
        smallest = stars.groupBy("a").agg(F.min("b").alias("low"))
        # (a, b) with a > b: a's larger neighbours are found under b, so look up the smallest neighbour of b.
        moved = join_to_one(stars, smallest.withColumnRenamed("a", "b"), "b", "left")
        moved = saved(moved.select("a", F.coalesce("low", "b").alias("b")).distinct())
        smallest = moved.groupBy("a").agg(F.min("b").alias("low"))
        merged = join_to_one(moved, smallest, "a")
        stars = saved(
            merged.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .where("a != b")
            .distinct()
        )
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def account_rings(logins: DataFrame) -> DataFrame:
    """Rings of accounts that share devices, directly or through other accounts.

    ``logins`` has ``user_id`` and ``device_id``; rows without either are left
    out.  Returns a row for each user in a ring of two or more: ``user_id``,
    ``ring`` (its smallest user), ``ring_users`` and ``ring_devices``, all
    devices that its users logged in from.

    A device links its users to the smallest of them in two steps: within
    ``PARTS`` parts, then part to part.  So neither a public device with very many
    users nor a scripted account with very many devices makes one large task.
    """
    uses = saved(logins.where("user_id is not null and device_id is not null").select("user_id", "device_id").distinct())
    parted = uses.withColumn("part", F.pmod(F.hash("user_id"), F.lit(PARTS)))
    parts = parted.groupBy("device_id", "part").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    devices = parts.groupBy("device_id").agg(F.min("low").alias("lowest"), F.max("high").alias("highest"))
    within = parted.join(parts.where("low != high"), ["device_id", "part"]).select(F.col("user_id").alias("a"), F.col("low").alias("b"))
    between = parts.join(devices.where("lowest != highest"), "device_id").select(F.col("low").alias("a"), F.col("lowest").alias("b"))
    members = saved(connected(within.unionByName(between)).select(F.col("node").alias("user_id"), F.col("root").alias("ring")))

    used = join_to_one(uses, members, "user_id").groupBy("ring").agg(F.count_distinct("device_id").alias("ring_devices"))
    sizes = members.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_users")).join(used, "ring")
    return join_to_one(members, sizes, "ring").select("user_id", "ring", "ring_users", "ring_devices")
