"""Readers and writers round-trip, reruns touch only their dates, and plans have the intended shape."""

from __future__ import annotations

import os

import pytest

from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

import compare
from geomarts.operators import events as ev, mobility, social
from geomarts.plans import common, layer_jobs, social_jobs, user_jobs, zone_jobs
from geomarts.sources.events import read_social_events
from geomarts.sources.sinks import read_snapshot, write_snapshot


def _files(path: str) -> dict:
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[os.path.relpath(p, path)] = os.stat(p).st_mtime_ns
    return out


def test_snapshot_round_trip_and_rewrite(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    write_snapshot(df, f"{scratch}/t")
    write_snapshot(df, f"{scratch}/t")
    assert sorted(read_snapshot(spark, f"{scratch}/t").collect()) == sorted(df.collect())


def test_failed_snapshot_leaves_the_one_before(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    write_snapshot(df, f"{scratch}/t")
    with pytest.raises(Exception, match="stop here"):
        write_snapshot(df.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("stop here"))).otherwise("b")), f"{scratch}/t")
    assert sorted(read_snapshot(spark, f"{scratch}/t").collect()) == sorted(df.collect())


def test_date_without_located_events_is_emptied(spark, data_root, scratch):
    """The second folder is a copy of the log in which one day has lost its coordinates."""
    d, changed, path = f"{data_root}/sf0.001", f"{scratch}/changed", f"{scratch}/layer"
    day = common.latest_date(spark, d)
    layer_jobs.write_geo_events(spark, d, path)
    kept = layer_jobs.read_geo_events(spark, path).where(F.col("date") != day).count()
    for name in ("city_centres", "city_time_zones"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{changed}/{name}.parquet")
    log = spark.read.parquet(f"{d}/social_events.parquet")
    log.withColumn("lat", F.when(F.col("date") != day, F.col("lat"))).write.parquet(f"{changed}/social_events.parquet")
    assert layer_jobs.rerun_date(spark, changed, path, day).count() == 0
    assert layer_jobs.read_geo_events(spark, path).count() == kept


def test_date_rerun_leaves_other_dates_untouched(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    path = f"{scratch}/layer"
    layer_jobs.write_geo_events(spark, d, path)
    before = _files(path)
    day = common.latest_date(spark, d)
    first = compare.spark_rows(layer_jobs.rerun_date(spark, d, path, day))
    second = compare.spark_rows(layer_jobs.rerun_date(spark, d, path, day))
    after = _files(path)
    new = {k for k in after if k.startswith("rows") and k not in before}
    assert before.items() <= after.items() and new and all(f"date={day.isoformat()}" in k for k in new)
    assert first == second and sum(first.values()) > 0


def test_date_range_read_prunes_partitions(spark, data_root, scratch):
    raw = read_social_events(spark, f"{data_root}/sf0.001/social_events.parquet")
    raw.where(F.col("date") < "2024-02-01").write.partitionBy("date").parquet(f"{scratch}/events")
    part = read_social_events(spark, f"{scratch}/events", "2024-01-10", "2024-01-12")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert {r.date.isoformat() for r in part.select("date").distinct().collect()} == {"2024-01-10", "2024-01-11", "2024-01-12"}


def test_geotagging_neither_joins_nor_shuffles_large_inputs(spark, data_root):
    pts = ev.message_points(read_social_events(spark, f"{data_root}/sf0.001/social_events.parquet"))
    wide = pts.repartition(64)
    from geomarts.operators.geotag import nearest_zone

    plan = nearest_zone(wide, common.zones(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange") == 1  # only the repartition made by this test


def test_channel_lists_stay_out_of_the_radius_join(spark, data_root):
    d = f"{data_root}/sf0.001"
    channels = social.user_channels(common.events(spark, d))
    places = spark.createDataFrame([("1", 0.0, 0.0, 1)], "user_id string, lat double, lon double, zone_id int")
    plan = social.recommendation_candidates(places, channels)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Generate explode" in line]
    assert copied and not any("channels" in line for line in copied)


def test_marts_keep_nothing_on_executors(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", None)
    monkeypatch.setattr(DataFrame, "cache", None)
    user_jobs.user_mart(spark, f"{data_root}/sf0.001", path=f"{scratch}/um")
    zone_jobs.zone_mart(spark, f"{data_root}/sf0.001", path=f"{scratch}/zm")


def test_radius_join_is_an_equi_join(spark, data_root):
    plan = social_jobs.nearby_pairs(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stays_do_not_go_back_to_the_messages(spark, data_root):
    tagged = ev.message_points(read_social_events(spark, f"{data_root}/sf0.001/social_events.parquet"), require_sender=True)
    plan = mobility.stays(tagged.withColumn("zone_id", F.lit(1)).withColumn("city", F.lit("x")))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
