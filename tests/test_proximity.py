"""Crossed paths, gathering spots, last known positions and the recommendation backtest on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest

import builders as b
from geomarts.operators import social
from geomarts.operators.events import geotagged_messages, unlocated_events
from geomarts.operators.last_known import with_last_positions
from geomarts.operators.social import connected_components
from geomarts.plans.social_jobs import backtest, recommend

ZONES = [(1, "A", 0.0, 0.0, "UTC"), (2, "B", 0.0, 1.0, None)]


def km(p, q):
    (a, b), (c, d) = (tuple(map(math.radians, x)) for x in (p, q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def random_points(rng, n):
    """Crowds and single points around a city, a pole and the date line, with repeats."""
    out = []
    for _ in range(n):
        lat, lon = [(55.0, 37.0), (89.995, 10.0), (-17.0, 179.999)][rng.integers(3)]
        spread = rng.choice([0.0, 0.001, 0.02])
        lat, lon = lat + spread * rng.standard_normal(), lon + spread * rng.standard_normal()
        out.append((float(max(-90.0, min(90.0, lat))), float((lon + 180) % 360 - 180)))
    return out


def spots(users, radius, least):
    """Expected gathering spots, from all pairs of ``users`` (id: position)."""
    near = {u: {v for v in users if km(users[u], users[v]) <= radius} for u in users}
    core = {u for u in users if len(near[u]) >= least}
    found, left = [], set(core)
    while left:
        spot, new = set(), {min(left)}
        while new:
            spot |= new
            new = {v for u in new for v in near[u] & core} - spot
        left -= spot
        mean = tuple(round(sum(users[u][i] for u in spot) / len(spot), 6) for i in (0, 1))
        found.append((min(spot), len(spot), len(set().union(*(near[u] for u in spot))), *mean))
    return sorted(found)


def test_estimated_sizes_do_not_grow_with_the_rounds(spark):
    """Else planning a long chain of places takes longer than the work on it."""
    places = np.random.default_rng(4).permutation(200)
    chain = spark.createDataFrame([(int(a), int(b)) for a, b in zip(places, places[1:])], "src long, dst long")
    found = connected_components(chain)
    assert {(r.component_id, r.component_size) for r in found.collect()} == {(0, 200)}
    found.createOrReplaceTempView("chained_places")
    sizes = re.findall(r"sizeInBytes=([^,)]+)", spark.sql("EXPLAIN COST SELECT * FROM chained_places").first()[0])
    assert sizes and not any("E+" in size for size in sizes)


def test_last_positions_are_handed_on_and_never_come_from_later(spark):
    rows = [
        b.msg(1, 7, 0.0, 0.1, "2024-01-01", "2024-01-01 10:00:00"), b.msg(2, 7, 0.0, 0.9, "2024-01-03", "2024-01-03 10:00:00"),
        b.msg(None, 7, 0.0, 0.2, "2024-01-03", "2024-01-03 10:00:00"),
        b.msg(3, 7, 5.0, None, "2024-01-01", "2024-01-01 09:59:59"), b.msg(4, 7, None, 5.0, "2024-01-01", "2024-01-01 10:00:00"),
        b.reaction(7, None, None, "2024-01-02", "2024-01-03 09:00:00"), b.subscription(7, 1, None, None, "2024-03-01", "2024-03-01 00:00:00"),
        b.reaction(None, None, None, "2024-03-01", "2024-03-01 00:00:00"), b.reaction(7, None, None, "2024-03-01", "soon"), b.reaction(8, None, None, "2024-03-01"),
    ]
    log = b.events(spark, rows)
    messages = geotagged_messages(log, b.zones(spark, ZONES), require_sender=False)
    found = with_last_positions(unlocated_events(log), messages).collect()
    places = sorted((str(r.event_time), r.event_type, r.user_id, r.lon, r.zone_id, str(r.position_time)[:10]) for r in found)
    assert places == sorted([
        ("2024-01-01 09:59:59", "message", "7", None, None, "None"), ("2024-01-01 10:00:00", "message", "7", 0.1, 1, "2024-01-01"),
        ("2024-01-03 09:00:00", "reaction", "7", 0.1, 1, "2024-01-01"), ("2024-03-01 00:00:00", "subscription", "7", 0.9, 2, "2024-01-03"),
        ("2024-03-01 00:00:00", "reaction", None, None, None, "None"), ("None", "reaction", "7", None, None, "None"),
        ("2024-01-01 00:00:00", "reaction", "8", None, None, "None"),
    ])


def test_later_rows_never_change_who_is_recommended(spark):
    at = lambda user, date, to=None, lon=0.0: b.msg(None, user, 0.0, lon, date, f"{date} 10:00:00", to=to)
    past = [at(u, "2024-01-01") for u in (1, 2, 3, 4)] + [b.subscription(u, 5, None, None, "2024-01-01") for u in (1, 2, 3)]
    past += [at(1, "2024-01-02", to=3)]
    later = [at(2, "2024-02-01", to=1), at(4, "2024-02-01", to=1), at(4, "2024-02-02", lon=0.9), b.subscription(4, 5, None, None, "2024-02-01")]
    zones, cutoff = b.zones(spark, ZONES), dt.date(2024, 1, 31)
    before = backtest(b.events(spark, past), zones, cutoff).collect()
    after = backtest(b.events(spark, past + later), zones, cutoff).collect()
    # Pairs 1-2 and 2-3 share a channel; 1-4, 2-4 and 3-4 don't; 1-3 already wrote to each other.
    assert [tuple(r) for r in before] == [(1, 2, 0, 3, 0)] and [tuple(r) for r in after] == [(1, 2, 1, 3, 1)]


def test_nearby_cubes_are_left_out_only_if_out_of_reach(spark):
    rng = np.random.default_rng(2)
    users = {str(i): (55 + 0.03 * rng.random(), 37 + 0.05 * rng.random()) for i in range(300)}
    cells = social._cells(spark.createDataFrame([(u, *p) for u, p in users.items()], "user_id string, lat double, lon double"), 1.0).collect()
    cube = {r.user_id: (r._cx, r._cy, r._cz) for r in cells}
    steps = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    probes = [(r.user_id, r._at, *(n + d for n, d in zip(cube[r.user_id], step))) for r in cells for step in steps]
    frame = spark.createDataFrame(probes, "user_id string, _at array<double>, _kx long, _ky long, _kz long")
    kept = {(r.user_id, (r._kx, r._ky, r._kz)) for r in frame.where(social._in_reach(1.0)).collect()}
    assert {(u, cube[v]) for u in users for v in users if km(users[u], users[v]) <= 1.0} <= kept
    assert len(kept) == 4086 and len(probes) == 8100


def test_recommended_pairs_are_not_moved_to_find_contacts(spark):
    rows = [b.msg(None, u, 0.0, 0.0, "2024-01-01", "2024-01-01 10:00:00", to=v) for u, v in ((1, 2), (2, None), (3, None))]
    rows += [b.subscription(u, 5, None, None, "2024-01-01") for u in (1, 2, 3)]
    pairs = recommend(b.events(spark, rows), b.zones(spark, ZONES))
    assert {(r.user_left, r.user_right) for r in pairs.collect()} == {("1", "3"), ("2", "3")}
    pairs.createOrReplaceTempView("recommended")
    plan = spark.sql("EXPLAIN SELECT * FROM recommended").first()[0]
    assert re.search("BroadcastHashJoin .*LeftAnti", plan)


def test_contacts_near_each_other(spark):
    users = {str(i): p for i, p in enumerate(random_points(np.random.default_rng(6), 60))}
    places = spark.createDataFrame([(u, *p) for u, p in users.items()], "user_id string, lat double, lon double")
    edges = [(u, v) for u in users for v in users if (int(u) + int(v)) % 3 == 0] + [("1", "unknown")]
    found = social.nearby_contacts(spark.createDataFrame(edges, "u1 string, u2 string"), places, 1.0).collect()
    assert {tuple(r) for r in found} == {(u, v) for u, v in edges if u < v and v in users and km(users[u], users[v]) <= 1.0}
