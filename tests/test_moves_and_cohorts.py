"""Implausible moves, retention cohorts and channel recommendations on small made-up logs."""

from __future__ import annotations

import random

from builders import events, msg, subscription, zones
from geomarts.operators import activity, events as ev, mobility, social

# Two made-up cities 222 km apart.
CITIES = [(1, "Alpha", 0.0, 0.0, None), (2, "Bravo", 0.0, 2.0, None)]


def tagged(spark, rows):
    return ev.geotagged_messages(events(spark, rows), zones(spark, CITIES))


def test_moves_faster_than_the_limit(spark):
    rows = [
        msg(1, 7, 0.0, 0.0, "2024-01-01", "2024-01-01 10:00:00"),
        msg(2, 7, 0.0, 2.0, "2024-01-01", "2024-01-01 10:05:00"),  # 222 km in five minutes
        msg(3, 7, 0.0, 0.0, "2024-01-01", "2024-01-01 12:00:00"),  # and back in two hours
        msg(4, 7, 0.0, 2.0, "2024-01-01", "2024-01-01 12:00:00"),  # at the same time elsewhere
        msg(5, 7, 0.0, 2.001, "2024-01-01", "2024-01-01 12:00:00"),  # 111 m away
        msg(6, 7, 0.0, 0.0, "2024-01-01", None),  # no time
        msg(7, 8, 0.0, 0.0, "2024-01-01", "2024-01-01 12:00:01"),  # another user
    ]
    got = mobility.implausible_moves(tagged(spark, rows)).collect()
    assert sorted((r.user_id, r.from_message_id, r.to_message_id, r.from_zone_id, r.to_zone_id) for r in got) == [
        ("7", 1, 2, 1, 2), ("7", 3, 4, 1, 2),
    ]


def test_moves_equal_one_ordering_per_user(spark):
    rng = random.Random(3)
    rows = [
        msg(rng.choice([None, i]), rng.choice([1, 1, 1, 2]), 0.0, rng.choice([0.0, 0.5, 2.0]), "2024-01-01",
            f"2024-01-0{rng.randint(1, 3)} {rng.randint(0, 23):02}:{rng.choice([0, 30, 59]):02}:00")
        for i in range(300)
    ]
    msgs = tagged(spark, rows + rows[:40])
    order = lambda r: (r.event_time, r.message_id is not None, r.message_id or 0, r.lat, r.lon)
    expected = []
    for user in ("1", "2"):
        mine = sorted((r for r in msgs.collect() if r.user_id == user), key=order)
        for a, b in zip(mine, mine[1:]):
            km, hours = abs(a.lon - b.lon) * 111.194927, (b.event_time - a.event_time).total_seconds() / 3600
            if km > 1 and km > 100 * hours:
                expected.append((user, a.event_time, b.event_time, a.message_id or 0, b.message_id or 0, round(km, 3)))
    got = mobility.implausible_moves(msgs, max_speed=100).collect()
    assert expected and sorted(expected) == sorted(
        (r.user_id, r.from_time, r.to_time, r.from_message_id or 0, r.to_message_id or 0, round(r.distance_km, 3)) for r in got
    )


def test_cohorts_keep_their_first_zone_and_show_silent_months(spark):
    rows = [
        msg(1, 1, 0.0, 0.0, "2023-12-05"), msg(2, 1, 0.0, 2.0, "2023-12-06"), msg(3, 1, 0.0, 2.0, "2024-02-01"),
        msg(4, 2, 0.0, 0.0, "2023-12-31"),
        msg(5, 3, 0.0, 2.0, "2024-02-10"),
    ]
    got = activity.retention_cohorts(tagged(spark, rows), "2024-03").collect()
    assert sorted(map(tuple, got)) == [
        (1, "2023-12", 0, 2, 2), (1, "2023-12", 1, 2, 0), (1, "2023-12", 2, 2, 1), (1, "2023-12", 3, 2, 0),
        (2, "2024-02", 0, 1, 1), (2, "2024-02", 1, 1, 0),
    ]
    assert activity.retention_cohorts(tagged(spark, rows).where("false"), "0001-01").count() == 0


def test_channels_of_contacts(spark):
    rows = [
        msg(1, 1, None, None, "2024-01-01", to=2), msg(2, 3, None, None, "2024-01-01", to=1), msg(3, 3, None, None, "2024-01-01", to=1),
        msg(4, 1, None, None, "2024-01-01", to=1),
        *[subscription(u, c, None, None, "2024-01-01") for u, c in [(1, 50), (2, 50), (2, 9), (3, 9), (3, 8), (2, 7), (2, 7), (4, 1), (2, None)]],
    ]
    got = social.channel_recommendations(events(spark, rows), k=2).collect()
    assert sorted(map(tuple, got)) == [("1", 1, 9, 2), ("1", 2, 7, 1), ("3", 1, 50, 1)]
