"""Hand-written edge cases of the marts' rules, on tiny made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import day, events, msg, reaction, subscription, zones
from geomarts.functions.geo import haversine_km
from geomarts.functions.periods import week_label
from geomarts.functions.timeparse import parse_utc_time
from geomarts.operators import activity, events as ev, mobility, social
from geomarts.operators.geotag import nearest_two_zones, nearest_zone

# Three made-up cities around (0, 0), far enough apart for clean assignment.
A, B, C = (1, "Alpha", 0.0, 0.0, "Australia/Adelaide"), (2, "Bravo", 0.0, 2.0, None), (3, "Charlie", 2.0, 0.0, "Australia/Perth")


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None


def test_many_zones_at_one_centre_go_to_the_lowest_id(spark):
    rows = [(i, f"Z{i}", 50.0 + i, 10.0, None) for i in range(1, 36)] + [(i, f"Z{i}", 1.0, 2.0, None) for i in (44, 41, 40, 43, 42)]
    point = spark.createDataFrame([(1.1, 2.1), (1.0, 2.0)], "lat double, lon double")
    assert [r.zone_id for r in nearest_zone(point, zones(spark, rows)).collect()] == [40, 40]
    two = nearest_two_zones(point, zones(spark, rows + [(i, "far", -60.0, float(i % 180), None) for i in range(100, 700)])).collect()
    assert [(r.zone_id, r.runner_up_zone_id) for r in two] == [(40, 41), (40, 41)]


def test_equidistant_zones_go_to_lower_id(spark):
    z = zones(spark, [(2, "East", 0.0, 1.0, None), (1, "West", 0.0, -1.0, None)])
    pts = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    row = nearest_zone(pts, z).first()
    assert row["zone_id"] == 1


def test_grid_search_of_many_zones_is_exact(spark):
    import random

    rnd = random.Random(7)
    zrows = [(i, f"Z{i}", rnd.uniform(-45, -10), rnd.uniform(110, 155), None) for i in range(1, 31)]
    z = zones(spark, zrows)
    prow = [(rnd.uniform(-60, 10), rnd.uniform(90, 180)) for _ in range(400)] + [(0.0, 0.0), (-89.9, 10.0), (10.0, -179.9)]
    pts = spark.createDataFrame(prow, "lat double, lon double")
    a = sorted((r.lat, r.lon, r.zone_id, round(r.distance_km, 6)) for r in nearest_zone(pts, z).collect())
    c = sorted((r.lat, r.lon, r.zone_id, round(r.distance_km, 6)) for r in nearest_zone(pts, z, max_inline_zones=5).collect())
    assert a == c


def test_runner_up_with_single_zone_is_null(spark):
    z = zones(spark, [A])
    pts = spark.createDataFrame([(0.5, 0.5)], "lat double, lon double")
    row = nearest_two_zones(pts, z).first()
    assert row["zone_id"] == 1 and row["runner_up_zone_id"] is None and row["margin_km"] is None


def test_no_zones_gives_no_rows(spark):
    z = zones(spark, [])
    pts = spark.createDataFrame([(0.5, 0.5)], "lat double, lon double")
    out = nearest_zone(pts, z)
    assert out.count() == 0 and "zone_id" in out.columns


def test_dedupe_keeps_closest_copy_and_every_null_id(spark):
    z = zones(spark, [A, B])
    rows = [
        msg(7, 1, 0.5, 0.0, "2024-01-01", "2024-01-01 10:00:00"),
        msg(7, 1, 0.1, 0.0, "2024-01-02", "2024-01-01 10:00:00"),
        msg(None, 1, 0.0, 0.1, "2024-01-01", "2024-01-01 11:00:00"),
        msg(None, 1, 0.0, 0.1, "2024-01-01", "2024-01-01 11:00:00"),
    ]
    out = ev.geotagged_messages(events(spark, rows), z, require_sender=False).collect()
    assert len(out) == 3
    kept = [r for r in out if r.message_id == 7]
    assert len(kept) == 1 and kept[0].lat == 0.1


def test_city_file_numbers(spark, scratch):
    from geomarts.sources.cities import read_city_centres

    path = f"{scratch}/cities.csv"
    with open(path, "w") as f:
        f.write("id;city;lat;lng\n1;Made Up;-33,8688; 151,2094\n2;Blank Lat;;151,2\n3;Dots;-33.5;151.25\n4;Junk;1,2,3;abc\n")
    rows = {r.id: r for r in read_city_centres(spark, path).collect()}
    assert rows[1].lat == -33.8688 and rows[1].lng == 151.2094 and rows[1].usable
    assert rows[2].lat is None and not rows[2].usable
    assert rows[3].lat == -33.5 and rows[3].usable
    assert rows[4].lat is None and rows[4].lng is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T10:00:00+10:00", dt.datetime(2024, 1, 1, 0, 0)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01 10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01T01:00:00-02:30", dt.datetime(2024, 1, 1, 3, 30)),
        ("2024-02-30 10:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("31/12/2024 25:61", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_time_text_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_utc_time("t")).first()[0] == expected


def _msgs(spark, rows, zrows=(A, B, C)):
    return ev.geotagged_messages(events(spark, rows), zones(spark, list(zrows)))


def test_current_city_and_local_time_come_from_the_same_row(spark):
    rows = [
        msg(1, 5, 0.0, 0.0, "2024-01-15", "2024-01-15 20:00:00"),
        msg(2, 5, 2.0, 0.0, "2024-01-15", "2024-01-15 08:00:00"),
    ]
    m = _msgs(spark, rows)
    cur = mobility.current_city(m).first()
    assert cur.act_city == "Alpha"
    lt = mobility.last_local_time(m).first()
    assert lt.local_time == dt.datetime(2024, 1, 16, 6, 30)


def _stays(spark, cities_and_dates):
    place = {"Alpha": (0.0, 0.0), "Bravo": (0.0, 2.0), "Charlie": (2.0, 0.0)}
    rows = [msg(i + 1, 9, *place[c], d, f"{d} 12:00:00") for i, (c, d) in enumerate(cities_and_dates)]
    m = _msgs(spark, rows)
    return m, mobility.stays(m)


def test_silence_does_not_end_a_stay(spark):
    m, s = _stays(spark, [("Alpha", "2024-01-01"), ("Alpha", "2024-04-01")])
    rows = s.collect()
    assert len(rows) == 1 and rows[0].trip_duration_days == 91
    assert mobility.user_profile(m, s).first().home_city == "Alpha"


@pytest.mark.parametrize("last_alpha,home", [("2024-01-28", "Bravo"), ("2024-01-29", "Alpha")])
def test_long_stay_threshold_is_strict(spark, last_alpha, home):
    m, s = _stays(spark, [("Alpha", "2024-01-01"), ("Alpha", last_alpha)] + [("Bravo", "2024-02-01")] * 3)
    assert mobility.user_profile(m, s).first().home_city == home


def test_fallback_is_single_stay_with_most_messages(spark):
    seq = [("Alpha", "2024-01-01")] * 2 + [("Bravo", "2024-01-02")] * 3 + [("Alpha", "2024-01-03")] * 2
    m, s = _stays(spark, seq)
    assert mobility.user_profile(m, s).first().home_city == "Bravo"


def test_travel_history_keeps_repeats(spark):
    seq = [("Alpha", "2024-01-01"), ("Alpha", "2024-01-02"), ("Bravo", "2024-01-03"), ("Alpha", "2024-01-04"), ("Charlie", "2024-01-05")]
    m, s = _stays(spark, seq)
    row = mobility.travel_history(s).first()
    assert row.travel_count == 4 and row.travel_array == ["Alpha", "Bravo", "Alpha", "Charlie"]


def test_city_without_time_zone_gives_null_local_time(spark):
    m, _ = _stays(spark, [("Bravo", "2024-01-15")])
    assert mobility.last_local_time(m).first().local_time is None


@pytest.mark.parametrize(
    "d,cal,iso", [("2024-12-30", "2024-W01", "2025-W01"), ("2022-01-01", "2022-W52", "2021-W52")]
)
def test_week_labels(spark, d, cal, iso):
    df = spark.createDataFrame([(day(d),)], "date date")
    assert df.select(week_label("date")).first()[0] == cal
    assert df.select(week_label("date", "iso")).first()[0] == iso


def test_week_month_and_silent_rows(spark):
    z = zones(spark, [A, B])
    rows = [
        msg(1, 1, 0.0, 0.0, "2024-01-31", "2024-01-31 10:00:00"),
        msg(2, 2, 0.0, 2.0, "2024-02-01", "2024-02-01 10:00:00"),
        msg(3, None, 0.0, 2.0, "2024-02-01", "2024-02-01 11:00:00"),
        reaction(4, 0.0, 0.0, "2024-01-10"),
        reaction(4, 0.0, 2.0, "2024-03-10"),
    ]
    geo = ev.geotagged_events(events(spark, rows), z)
    mart = {(r.week, r.zone_id): r for r in activity.zone_mart(geo).collect()}
    assert mart[("2024-W05", 1)].month == "2024-01" and mart[("2024-W05", 2)].month == "2024-01"
    assert mart[("2024-W05", 2)].week_message == 2 and mart[("2024-W05", 2)].month_message == 0
    assert mart[("2024-W05", 2)].week_user == 1
    assert ("2024-W10", 2) not in mart
    silent = {(r.week, r.zone_id) for r in activity.zone_mart(geo, include_silent=True).collect()}
    assert ("2024-W10", 2) in silent


def _pairs_for(spark, points, radius=1.0, same_zone=True):
    loc = spark.createDataFrame(points, "user_id string, lat double, lon double, zone_id int")
    return {(r.user_left, r.user_right) for r in social.nearby_pairs(loc, radius, same_zone).collect()}


def test_radius_is_inclusive_and_strict_beyond(spark):
    pts = [("a", 0.0, 0.0, 1), ("b", 0.0089, 0.0, 1), ("c", 10.0, 0.0, 1), ("d", 10.009, 0.0, 1)]
    got = _pairs_for(spark, pts)
    assert ("a", "b") in got and ("c", "d") not in got


def test_pairs_across_antimeridian_and_zone_border(spark):
    pts = [("a", 0.0, 179.999, 1), ("b", 0.0, -179.999, 1), ("c", 30.0, 0.0, 1), ("d", 30.0009, 0.0, 2)]
    assert _pairs_for(spark, pts) == {("a", "b")}
    assert ("c", "d") in _pairs_for(spark, pts, same_zone=False)


def test_pair_order_compares_text(spark):
    assert _pairs_for(spark, [("9", 0.0, 0.0, 1), ("10", 0.0, 0.0001, 1)]) == {("10", "9")}


def test_recommendations_use_unlocated_channels_and_contacts(spark):
    as_of = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        msg(1, 10, 0.0, 0.0, "2024-01-01", "2024-01-01 10:00:00"),
        msg(2, 20, 0.0, 0.001, "2024-01-01", "2024-01-01 10:00:00"),
        msg(3, 30, 0.001, 0.0, "2024-01-01", "2024-01-01 10:00:00"),
        subscription(10, 5, None, None, "2024-01-01"),
        subscription(20, 5, None, None, "2024-01-01"),
        subscription(30, 5, None, None, "2024-01-01"),
        subscription(30, None, None, None, "2024-01-01"),
        msg(4, 30, None, None, "2024-01-02", "2024-01-02 10:00:00", to=20),
    ]
    raw = events(spark, rows)
    loc = mobility.last_location(ev.geotagged_messages(raw, zones(spark, [B, (1, "Alpha", 0.0, 0.0, None)])))
    cands = social.recommendation_candidates(loc, social.user_channels(raw))
    recs = social.exclude_contacts(cands, social.contact_edges(raw))
    out = social.stamp_processing_time(recs, as_of).collect()
    assert {(r.user_left, r.user_right) for r in out} == {("10", "20"), ("10", "30")}
    assert all(r.local_time == dt.datetime(2025, 2, 1) for r in out)


def test_null_sender_counts_for_zone_but_makes_no_user(spark):
    rows = [msg(1, None, 0.0, 0.0, "2024-01-02", "2024-01-02 10:00:00")]
    raw = events(spark, rows)
    z = zones(spark, [A])
    assert ev.geotagged_messages(raw, z).count() == 0
    row = activity.zone_mart(ev.geotagged_events(raw, z)).first()
    assert row.week_message == 1 and row.week_user == 0


def test_empty_input_gives_empty_marts_with_schema(spark):
    raw = events(spark, [])
    z = zones(spark, [A])
    m = ev.geotagged_messages(raw, z)
    um = mobility.user_profile(m, mobility.stays(m))
    assert um.count() == 0
    assert um.columns == ["user_id", "act_city", "act_timezone", "home_city", "travel_count", "travel_array", "local_time"]
    assert activity.zone_mart(ev.geotagged_events(raw, z)).count() == 0


def test_copies_of_a_message_from_two_senders_count_once(spark):
    rows = [msg(i, a, None, None, "2024-01-01", to=b) for i, a, b in ((1, 10, 20), (1, 11, 20), (None, 11, 12))]
    found = {r.user_id: (r.contacts, r.sent, r.received) for r in social.contact_degree(events(spark, rows)).collect()}
    assert found == {"10": (1, 1, 0), "20": (1, 0, 1), "11": (1, 1, 0), "12": (1, 0, 1)}
