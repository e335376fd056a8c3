"""Incrementally kept marts equal a full rebuild after every batch, and reruns change nothing."""

from __future__ import annotations

import pytest

import builders as b
import compare
from geomarts.plans import common, incremental_jobs as inc
from geomarts.plans.user_jobs import build_user_mart
from geomarts.operators import activity, events as ev


def _full_user_mart(spark, data_dir, hi):
    raw = common.events(spark, data_dir, last_date=hi)
    return build_user_mart(ev.geotagged_messages(raw, common.zones(spark, data_dir)))


def _full_zone_mart(spark, data_dir, hi):
    raw = common.events(spark, data_dir, last_date=hi)
    return activity.zone_mart(ev.geotagged_events(raw, common.zones(spark, data_dir)))


def test_user_mart_merge_tracks_full_rebuild(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    zones = common.zones(spark, d)
    mart = f"{scratch}/mart"
    batches = inc.date_batches(spark, d, 120)
    for i, (lo, hi) in enumerate(batches):
        inc.merge_user_batch(spark, common.events(spark, d, lo, hi), zones, f"{scratch}/state", mart, i)
        got = compare.spark_rows(inc.read_user_mart(spark, mart))
        assert got == compare.spark_rows(_full_user_mart(spark, d, hi))
    lo, hi = batches[-1]
    inc.merge_user_batch(spark, common.events(spark, d, lo, hi), zones, f"{scratch}/state", mart, len(batches) - 1)
    assert compare.spark_rows(inc.read_user_mart(spark, mart)) == got


def test_zone_mart_refresh_tracks_full_rebuild(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    zones = common.zones(spark, d)
    mart = f"{scratch}/mart"
    batches = inc.date_batches(spark, d, 120)
    for i, (lo, hi) in enumerate(batches):
        inc.refresh_zone_batch(spark, common.events(spark, d, lo, hi), zones, f"{scratch}/state", mart, i)
        got = compare.spark_rows(inc.read_zone_mart(spark, mart))
        assert got == compare.spark_rows(_full_zone_mart(spark, d, hi))
    lo, hi = batches[-1]
    inc.refresh_zone_batch(spark, common.events(spark, d, lo, hi), zones, f"{scratch}/state", mart, len(batches) - 1)
    assert compare.spark_rows(inc.read_zone_mart(spark, mart)) == got


@pytest.mark.parametrize("merge,module,build", [(inc.merge_user_batch, inc, "build_user_mart"), (inc.refresh_zone_batch, activity, "zone_mart")])
def test_a_mart_counts_messages_that_are_already_worked_out(spark, scratch, monkeypatch, merge, module, build):
    """Else each of its aggregates goes through the stored history again."""
    plans, original = [], getattr(module, build)

    def seen(rows, *args):
        rows.createOrReplaceTempView("batch_rows")
        plans.append(spark.sql("EXPLAIN SELECT * FROM batch_rows").first()[0])
        return original(rows, *args)

    monkeypatch.setattr(module, build, seen)
    rows = b.events(spark, [b.msg(1, 7, 0.0, 0.0, "2024-01-01"), b.msg(1, 8, 0.0, 0.1, "2024-01-02"), b.reaction(7, 0.0, 0.0, "2024-01-01")])
    merge(spark, rows, b.zones(spark, [(1, "A", 0.0, 0.0, "UTC")]), f"{scratch}/state", f"{scratch}/mart", 1)
    assert len(plans) == 1 and "Scan parquet" in plans[0]
    assert "Join" not in plans[0] and "Window" not in plans[0]
