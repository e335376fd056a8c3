"""Equivalences with brute force on small made-up inputs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import events, msg, zones
from geomarts.functions.geo import haversine_km
from geomarts.operators import activity, events as ev, mobility, social


def _crowd(n=400, seed=3):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i % 3 == 0:
            # A dense made-up crowd: many users inside a few hundred metres.
            lat, lon = -33.86 + rnd.uniform(-0.004, 0.004), 151.20 + rnd.uniform(-0.004, 0.004)
        else:
            lat, lon = rnd.uniform(-34.0, -33.7), rnd.uniform(151.0, 151.4)
        pts.append((str(rnd.randint(1, 10**9)), lat, lon, 1 + (i % 2)))
    return pts


def _brute(spark, pts, radius, same_zone):
    df = spark.createDataFrame(pts, "user_id string, lat double, lon double, zone_id int")
    a, b = df.alias("a"), df.alias("b")
    cond = F.col("a.user_id") < F.col("b.user_id")
    if same_zone:
        cond = cond & (F.col("a.zone_id") == F.col("b.zone_id"))
    d = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    out = a.join(b, cond).where(d <= radius).select(F.col("a.user_id"), F.col("b.user_id"))
    return {(r[0], r[1]) for r in out.collect()}


def test_grid_join_equals_brute_force_with_and_without_salting(spark):
    pts = _crowd()
    loc = spark.createDataFrame(pts, "user_id string, lat double, lon double, zone_id int")
    for same_zone in (True, False):
        want = _brute(spark, pts, 1.0, same_zone)
        plain = {(r.user_left, r.user_right) for r in social.nearby_pairs(loc, 1.0, same_zone).collect()}
        salted = {(r.user_left, r.user_right) for r in social.nearby_pairs(loc, 1.0, same_zone, hot_cell_users=5).collect()}
        assert plain == want == salted and len(want) > 100


def test_two_level_stays_equal_one_window(spark):
    rnd = random.Random(11)
    z = zones(spark, [(1, "Alpha", 0.0, 0.0, None), (2, "Bravo", 0.0, 2.0, None), (3, "Alpha", 2.0, 0.0, None)])
    rows = []
    for i in range(1500):
        user = 777 if i % 2 else rnd.randint(1, 20)
        place = rnd.choice([(0.0, 0.0), (0.0, 2.0), (2.0, 0.0)])
        d = f"2024-0{rnd.randint(1, 3)}-{rnd.randint(10, 28)}"
        t = None if i % 17 == 0 else f"{d} {rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:00"
        mid = None if i % 29 == 0 else i
        rows.append(msg(mid, user, *place, d, t))
    m = ev.geotagged_messages(events(spark, rows, 4), z)
    got = {(r.user_id, r.message_id, r.date, r.event_time, r.zone_id, r.trip_id) for r in mobility.segment_stays(m).collect()}
    w = Window.partitionBy("user_id").orderBy("date", "event_time", "message_id", "zone_id", "lat", "lon")
    prev = F.lag("city").over(w)
    naive = m.withColumn("f", F.when(prev.isNotNull() & (prev != F.col("city")), 1).otherwise(0)).withColumn(
        "trip_id", F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    want = {(r.user_id, r.message_id, r.date, r.event_time, r.zone_id, r.trip_id) for r in naive.collect()}
    assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_equal_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 300), rnd.randint(1, 300)) for _ in range(250)] + [(i, i + 1) for i in range(400, 460)] + [(999, 999)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.user_id: (r.component_id, r.component_size) for r in social.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_rolling_reach_equals_brute_force(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(1, 3), str(rnd.randint(1, 25)), f"2024-01-{rnd.randint(1, 31):02d}") for _ in range(600)]
    df = spark.createDataFrame(rows, "zone_id int, user_id string, d string").select(
        "zone_id", "user_id", F.col("user_id").cast("long").alias("message_from"), F.to_date("d").alias("date")
    )
    got = {(r.date, r.zone_id): (r.active_users, r.messages_in_window) for r in activity.rolling_active_users(df, 7).collect()}
    import datetime as dt

    want = {}
    for z, _, d in rows:
        day = dt.date.fromisoformat(d)
        window = [(u, dd) for zz, u, dd in rows if zz == z and 0 <= (day - dt.date.fromisoformat(dd)).days <= 6]
        want[(day, z)] = (len({u for u, _ in window}), len(window))
    assert got == want


def test_approximate_counts_stay_within_their_bounds(spark, data_root):
    from geomarts.plans import user_jobs, zone_jobs

    d = f"{data_root}/sf0.01"
    exact = {(r.week, r.zone_id): r.week_user for r in zone_jobs.weekly_active_users(spark, d).collect()}
    approx = {(r.week, r.zone_id): r.approx_week_user for r in zone_jobs.approx_weekly_active_users(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        a = approx[k]
        assert (a == 0) == (n == 0)
        assert abs(a - n) <= (2 if n < 40 else 0.05 * n)
    stays = user_jobs.stay_summary(spark, d).groupBy("city").agg(F.collect_list("trip_duration_days").alias("L")).collect()
    q = {r.city: r for r in user_jobs.approx_stay_duration_quantiles(spark, d).collect()}
    for r in stays:
        lengths, n = r.L, len(r.L)
        for frac, v in ((0.5, q[r.city].p50_days), (0.9, q[r.city].p90_days)):
            assert v in lengths
            assert sum(x <= v for x in lengths) >= frac * n - 0.01 * n - 1
            assert sum(x >= v for x in lengths) >= (1 - frac) * n - 0.01 * n - 1
