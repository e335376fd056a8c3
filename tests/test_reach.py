"""Distinct senders over spans of months, estimated from stored sketches."""

from __future__ import annotations

import pytest

import compare
from geomarts.plans import zone_jobs
from geomarts.plans.sql_parts import MESSAGES
from geomarts.sources.parts import read_parts

EXACT = MESSAGES + """,
seen AS MATERIALIZED (SELECT DISTINCT zone_id, user_id, strftime(date, '%Y-%m') AS month FROM tagged_senders),
months AS (SELECT DISTINCT zone_id, month FROM seen)
SELECT a.zone_id, a.month, b.month, count(DISTINCT user_id)
FROM months a JOIN months b ON a.zone_id = b.zone_id AND a.month <= b.month JOIN seen s ON s.zone_id = a.zone_id AND s.month BETWEEN a.month AND b.month
GROUP BY ALL"""


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.1"])
def test_every_span_is_close_to_the_exact_count(spark, data_root, scratch, sf):
    folder = f"{data_root}/{sf}"
    found = {tuple(r)[:3]: r.approx_users for r in zone_jobs.zone_reach_sketches(spark, folder, f"{scratch}/{sf}").collect()}
    exact = {row[:3]: row[3] for row in compare.duckdb_for(folder).execute(EXACT).fetchall()}
    assert found.keys() == exact.keys() and found
    assert all(abs(found[k] - n) <= max(2 if n < 40 else 0, 0.05 * n) for k, n in exact.items())


def test_a_rerun_of_one_day_replaces_only_its_summaries(spark, data_root, scratch):
    folder, schema = f"{data_root}/sf0.001", zone_jobs.reach.SKETCH_SCHEMA
    zone_jobs.write_reach_sketches(spark, folder, scratch)
    before = {(r.date, r.zone_id): bytes(r.sketch) for r in read_parts(spark, scratch, schema, "date").collect()}
    day = max(before)[0]
    zone_jobs.write_reach_sketches(spark, folder, scratch, day, day)
    after = {(r.date, r.zone_id): bytes(r.sketch) for r in read_parts(spark, scratch, schema, "date").collect()}
    assert after == before
    versions = spark.read.parquet(f"{scratch}/rows").groupBy("version").agg({"date": "min"}).orderBy("version").collect()
    assert len(versions) == 2 and versions[1][1] == day
