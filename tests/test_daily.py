"""The one-pass daily refresh gives the same marts as the separate jobs."""

from __future__ import annotations

import compare
from geomarts.plans import common, daily_jobs, layer_jobs, social_jobs, user_jobs, zone_jobs


def test_refresh_marts_equals_separate_jobs(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    as_of = common.logical_run_time(spark, d)
    out = daily_jobs.refresh_marts(spark, d, f"{scratch}/daily", as_of=as_of)
    pairs = [
        (out["geo_events"].select(*layer_jobs.LAYER_COLUMNS), layer_jobs.geo_events_layer(spark, d, path=f"{scratch}/layer")),
        (out["user_mart"], user_jobs.user_mart(spark, d, path=f"{scratch}/um")),
        (out["zone_mart"], zone_jobs.zone_mart(spark, d, path=f"{scratch}/zm")),
        (out["friend_recommendation_mart"], social_jobs.friend_recommendation_mart(spark, d, as_of=as_of, path=f"{scratch}/fm")),
    ]
    for got, want in pairs:
        a, b = compare.spark_rows(got), compare.spark_rows(want)
        assert a == b, compare.diff(a, b)


def test_refresh_summary_counts_stored_tables(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    found = {r.table_name: r for r in daily_jobs.refresh_summary(spark, d, f"{scratch}/daily").collect()}
    assert set(found) == {"geo_events", "user_mart", "zone_mart", "friend_recommendation_mart"}
    assert found["user_mart"].row_count == found["user_mart"].user_count and found["user_mart"].zone_count is None
    assert found["zone_mart"].user_count is None and found["zone_mart"].row_count > 0
    assert found["geo_events"].row_count == layer_jobs.geo_events_layer(spark, d, path=f"{scratch}/layer").count()
