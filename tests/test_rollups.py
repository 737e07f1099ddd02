import random
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loginpulse.operators import rollups
from loginpulse.operators.running import ordered_slices, running_aggregate, with_previous

STATES = ["AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD",
          "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH", "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC",
          "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY"]

def _states(spark):
    return spark.createDataFrame([(s, f"State {s}") for s in STATES], "locale string, state_name string")


def _stats(spark, rows):
    """rows: (window start seconds, locale, users, devices); missing fields as None."""
    data = [(0, i, None, s, s + 30, loc, u, d) for i, (s, loc, u, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "partition int, offset long, broker_time long, s long, e long, locale string, unique_users long, distinct_devices long")
    df = df.select(
        "partition", "offset", F.timestamp_seconds(F.lit(5000) + F.col("offset")).alias("broker_time"),
        F.timestamp_seconds("s").alias("window_start"), F.timestamp_seconds("e").alias("window_end"),
        "locale", "unique_users", "distinct_devices",
    )
    return df.withColumns({
        "locale": F.coalesce("locale", F.lit("UNK")),
        "unique_users": F.coalesce("unique_users", F.lit(0).cast("long")),
        "distinct_devices": F.coalesce("distinct_devices", F.lit(0).cast("long")),
    })


WORKED = [(0, "CA", 2, 3), (10, "CA", 2, 2), (10, "TX", 1, 1), (20, None, 4, 4), (20, "WA", None, None)]


def test_worked_dashboard_example(spark):
    stats, states = _stats(spark, WORKED), _states(spark)
    totals = rollups.visits_by_locale(stats)
    m = {r.locale: (r.visits, r.devices) for r in rollups.state_map(totals, states).collect()}
    assert len(m) == 50 and m["CA"] == (4, 5) and m["TX"] == (1, 1) and m["WA"] == (0, 0) and m["NY"] == (0, 0)
    assert [(r.locale, r.visits) for r in rollups.unmapped_locales(totals, states).collect()] == [("UNK", 4)]
    t = rollups.visit_totals(stats).first()
    assert (t.total_visits, t.total_devices, t.messages) == (9, 10, 5)
    latest = rollups.latest_record(stats).first()
    assert (latest.locale, latest.window_start.timestamp()) == ("WA", 20)
    feed = {r.locale: (r.mapped, r.visits) for r in rollups.visit_map(stats, states).collect()}
    assert len(feed) == 51 and feed["UNK"] == (False, 4) and feed["CA"] == (True, 4) and feed["WY"] == (True, 0)
    running = {r.offset: (r.locale_visits, r.total_visits) for r in rollups.running_visits(stats).collect()}
    assert running == {0: (2, 2), 1: (4, 4), 2: (1, 5), 3: (4, 9), 4: (0, 9)}


def test_empty_input(spark):
    stats, states = _stats(spark, []), _states(spark)
    t = rollups.visit_totals(stats).first()
    assert (t.total_visits, t.total_devices, t.messages) == (0, 0, 0)
    assert rollups.latest_record(stats).count() == 0
    m = rollups.state_map(rollups.visits_by_locale(stats), states).collect()
    assert len(m) == 50 and all(r.visits == 0 for r in m)
    assert rollups.state_window_series(stats, states).count() == 0


def test_running_aggregate_matches_single_window(spark):
    rnd = random.Random(7)
    n = 3000
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None] + list(range(40))), i, rnd.randint(-5, 20)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k int, tie int, v int")
    order = ("k", "tie")
    got = running_aggregate(
        ordered_slices(df, *order, slices=7), order, {"s": ("v", "sum"), "m": ("v", "max")}, partition_by=["g"]
    ).toPandas()
    prior = running_aggregate(ordered_slices(df, *order, slices=5), order, {"p": ("v", "max")}, include_current=False).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "tie", "v"])
    pdf["k_sort"] = pdf["k"].fillna(-(10**9))
    pdf = pdf.sort_values(["k_sort", "tie"])
    pdf["s"] = pdf.groupby(pdf["g"].fillna("<null>"))["v"].cumsum()
    pdf["m"] = pdf.groupby(pdf["g"].fillna("<null>"))["v"].cummax()
    pdf["p"] = pdf["v"].cummax().shift(1)
    exp = pdf.set_index("tie")
    g = got.set_index("tie").sort_index()
    assert (g["s"] == exp.loc[g.index, "s"]).all() and (g["m"] == exp.loc[g.index, "m"]).all()
    p = prior.set_index("tie").sort_index()["p"]
    e = exp.loc[p.index, "p"]
    assert ((p == e) | (p.isna() & e.isna())).all()


def test_row_before_in_the_same_group(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", "a", "b", "", None]), rnd.choice([None, 1, 2, 3]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, tie int")
    found = with_previous(ordered_slices(df, "g", "k", "tie", slices=9), "g", ("k", "tie"), ["tie"]).collect()
    before, last = {}, {}
    for group, _, tie in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        before[tie], last[group] = last.get(group) if group is not None else None, tie
    assert {r.tie: r.previous and r.previous.tie for r in found} == before
    assert with_previous(ordered_slices(df.limit(0), "g", "k"), "g", ("k",), ["tie"]).count() == 0


def test_first_arrivals_keeps_earliest_copy(spark):
    rows = [(0, 0, 300, 10, "CA", 5), (1, 0, 100, 10, "CA", 7), (0, 1, 100, 10, "CA", 9), (0, 2, 50, 20, None, 1), (0, 3, 60, 20, None, 2)]
    df = spark.createDataFrame(rows, "partition int, offset long, bt long, s long, locale string, unique_users long").select(
        "partition", "offset", F.timestamp_seconds("bt").alias("broker_time"), F.timestamp_seconds("s").alias("window_start"),
        F.timestamp_seconds(F.col("s") + 30).alias("window_end"), "locale", "unique_users",
    )
    got = sorted((r.partition, r.offset, r.unique_users) for r in rollups.first_arrivals(df).collect())
    assert got == [(0, 1, 9), (0, 2, 1)]


def test_state_window_series_is_dense(spark):
    stats = _stats(spark, [(0, "CA", 2, 2), (40, "TX", 1, 1), (100, "UNK", 5, 5)])
    rows = rollups.state_window_series(stats, _states(spark)).collect()
    assert len(rows) == 50 * 5
    got = {(r.locale, int(r.window_start.timestamp())): r.visits for r in rows if r.visits}
    assert got == {("CA", 0): 2, ("TX", 40): 1}


def test_state_window_series_with_a_window_in_the_far_future(spark):
    stats = _stats(spark, [(0, "CA", 2, 2), (40, "TX", 1, 1), (1_773_000_000_000, "CA", 5, 5)])
    with pytest.raises(Exception, match="too many steps"):
        rollups.state_window_series(stats, _states(spark)).collect()
    until = datetime(2030, 1, 1, tzinfo=timezone.utc)
    assert rollups.state_window_series(stats, _states(spark), until=until).count() == 50 * 5
