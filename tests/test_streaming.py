"""Streaming jobs, fed file by file with a restart halfway, end equal to their batch jobs."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

import compare
from geomarts.plans import geotag_jobs, layer_jobs, social_jobs, streaming_jobs, user_jobs, zone_jobs

PAIRS = [
    (streaming_jobs.streaming_geotag_events, layer_jobs.geo_events_layer),
    (streaming_jobs.streaming_contact_edges, social_jobs.contact_edges),
    (streaming_jobs.streaming_message_dedupe, geotag_jobs.dedupe_messages),
    (streaming_jobs.streaming_last_location, user_jobs.last_location),
    (streaming_jobs.streaming_zone_daily_counts, zone_jobs.zone_daily_event_counts),
]


def _split(src: str, dst: str, parts: int, take) -> None:
    table = pq.read_table(f"{src}/social_events.parquet")
    n = table.num_rows
    os.makedirs(f"{dst}/social_events", exist_ok=True)
    for k in take:
        # Interleaved rows, so each file mixes dates, copies and late rows.
        idx = list(range(k, n, parts))
        pq.write_table(table.take(idx), f"{dst}/social_events/part-{k:03d}.parquet")


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_with_restart_equals_batch(spark, data_root, scratch, stream_job, batch_job):
    src = f"{data_root}/sf0.001"
    for t in ("city_centres", "city_time_zones"):
        shutil.copy(f"{src}/{t}.parquet", f"{scratch}/{t}.parquet")
    _split(src, scratch, 4, [0, 1])
    stream_job(spark, scratch, max_files_per_trigger=1)
    _split(src, scratch, 4, [2, 3])
    got = compare.spark_rows(stream_job(spark, scratch, max_files_per_trigger=1))
    again = compare.spark_rows(stream_job(spark, scratch, max_files_per_trigger=1))
    want = compare.spark_rows(batch_job(spark, scratch))
    assert got == want, compare.diff(got, want)
    assert again == want
