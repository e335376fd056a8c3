"""Results do not depend on the session time zone or on how the input is partitioned."""

from __future__ import annotations

import compare
from geomarts.operators import events as ev, mobility
from geomarts.plans import common, user_jobs
from geomarts.sources.events import read_social_events
from geomarts.sources.layout import table_path


def test_user_mart_ignores_session_time_zone(spark, data_root):
    d = f"{data_root}/sf0.001"
    utc = compare.spark_rows(user_jobs.build_user_mart(ev.geotagged_messages(common.events(spark, d), common.zones(spark, d))))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        local = compare.spark_rows(user_jobs.build_user_mart(ev.geotagged_messages(common.events(spark, d), common.zones(spark, d))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == local


def test_stays_ignore_partitioning(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw = read_social_events(spark, table_path(d, "social_events"))
    zones = common.zones(spark, d)
    results = []
    for n in (1, 7):
        msgs = ev.geotagged_messages(raw.repartition(n), zones)
        results.append(compare.spark_rows(mobility.segment_stays(msgs)))
    assert results[0] == results[1]
