"""Jobs that are stopped between two writes lose and repeat nothing when they run again.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders as b
from geomarts.plans import daily_jobs, incremental_jobs as inc, layer_jobs, streaming_jobs
from geomarts.sources import parts
from geomarts.streaming import jobs

ZONES = [(1, "Northtown", 10.0, 10.0, "UTC"), (2, "Southtown", -10.0, 10.0, "UTC")]
SCHEMA = "day string, n bigint"


class Stop(Exception):
    """Stands for a lost driver."""


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parts_are_replaced_only_by_complete_writes(spark, scratch, monkeypatch):
    def table(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    assert _rows(parts.read_parts(spark, scratch, SCHEMA, "day")) == []
    parts.write_parts(table(("mon", 1), ("tue", 2)), table(("mon", 0), ("tue", 0)), scratch, "day", 1)
    rows = table(("mon", 5))
    with pytest.raises(AttributeError):
        parts.write_parts(rows, None, scratch, "day", 2)
    assert _rows(parts.read_parts(spark, scratch, SCHEMA, "day")) == [("mon", 1), ("tue", 2)]
    assert not parts.is_written(spark, scratch, SCHEMA, "day", 2)
    parts.write_parts(rows, table(("mon", 0), ("tue", 0)), scratch, "day", 2)
    assert _rows(parts.read_parts(spark, scratch, SCHEMA, "day")) == [("mon", 5)]
    assert _rows(parts.read_parts(spark, scratch, SCHEMA, "day", before=2)) == [("mon", 1), ("tue", 2)]


@pytest.mark.parametrize("writes_before_stop", [0, 1, 2])
def test_daily_counts_after_a_stop_count_a_moved_message_once(spark, scratch, monkeypatch, writes_before_stop):
    batches = [
        [b.msg(1, 7, 10.5, 10.0, "2024-01-01"), b.reaction(7, 10.0, 10.0, "2024-01-01")],
        [b.msg(1, 7, 10.1, 10.0, "2024-01-03"), b.reaction(8, 10.0, 10.0, "2024-01-03")],
    ]
    source = f"{scratch}/in"
    zones = b.zones(spark, ZONES)

    def run():
        stream = spark.readStream.schema(b.EVENT_SCHEMA).parquet(source)
        query = jobs.zone_daily_count_stream(stream, zones, f"{scratch}/counts", f"{scratch}/progress", f"{scratch}/state")
        query.awaitTermination()

    b.events(spark, batches[0], 1).write.parquet(source)
    run()
    first = _rows(jobs.read_daily_counts(spark, f"{scratch}/counts"))
    assert first == [(b.day("2024-01-01"), 1, 1, 1, 0, 1)]

    b.events(spark, batches[1], 1).write.mode("append").parquet(source)
    done = []

    def stopping(*args):
        if len(done) == writes_before_stop:
            raise Stop
        done.append(parts.write_parts(*args))

    with monkeypatch.context() as patch:
        patch.setattr("geomarts.streaming.jobs.write_parts", stopping)
        patch.setattr("geomarts.streaming.merge.write_parts", stopping)
        with pytest.raises(Exception, match="Stop"):
            run()
    assert _rows(jobs.read_daily_counts(spark, f"{scratch}/counts")) == first
    run()
    assert _rows(jobs.read_daily_counts(spark, f"{scratch}/counts")) == [
        (b.day("2024-01-01"), 1, 0, 1, 0, 0),
        (b.day("2024-01-03"), 1, 1, 1, 0, 1),
    ]


def test_user_mart_after_a_stop_and_one_message_from_two_senders(spark, scratch, monkeypatch):
    """The closer copy of message 2 comes later and from user 8, so user 7 keeps only message 1."""
    zones = b.zones(spark, ZONES)
    one = b.events(spark, [b.msg(1, 7, 10.0, 10.0, "2024-01-01"), b.msg(2, 7, -10.5, 10.0, "2024-01-02"), b.msg(4, 9, 10.0, 10.0, "2024-01-02")])
    two = b.events(spark, [b.msg(2, 8, -10.1, 10.0, "2024-01-03"), b.msg(3, 8, 10.0, 10.0, "2023-12-31")])

    def merge(batch, number):
        inc.merge_user_batch(spark, batch, zones, f"{scratch}/state", f"{scratch}/mart", number, buckets=2)

    def cities():
        return sorted((r.user_id, r.act_city, list(r.travel_array)) for r in inc.read_user_mart(spark, f"{scratch}/mart").collect())

    merge(one, 1)
    first = [("7", "Southtown", ["Northtown", "Southtown"]), ("9", "Northtown", ["Northtown"])]
    assert cities() == first
    for writes_before_stop in (0, 1):
        done = []

        def stopping(*args):
            if len(done) == writes_before_stop:
                raise Stop
            done.append(parts.write_parts(*args))

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr("geomarts.plans.incremental_jobs.write_parts", stopping)
            merge(two, 2)
        assert cities() == first
    merge(two, 2)
    want = [("7", "Northtown", ["Northtown"]), ("8", "Southtown", ["Northtown", "Southtown"]), ("9", "Northtown", ["Northtown"])]
    assert cities() == want
    merge(two, 2)
    assert cities() == want


def test_a_stopped_layer_write_leaves_the_old_dates(spark, scratch, monkeypatch):
    old = b.folder(spark, f"{scratch}/old", ZONES, [b.msg(1, 7, 10.0, 10.0, "2024-01-01"), b.msg(2, 7, 10.0, 10.0, "2024-01-02")])
    new = b.folder(spark, f"{scratch}/new", ZONES, [b.msg(1, 8, -10.0, 10.0, "2024-01-01"), b.msg(3, 8, -10.0, 10.0, "2024-01-03")])
    path = f"{scratch}/layer"
    layer_jobs.write_geo_events(spark, old, path)
    before = _rows(layer_jobs.read_geo_events(spark, path))

    def stopped(rows, touched, *where):
        write(rows, touched.select(F.raise_error(F.lit("stop here")).cast("date").alias("date")), *where)

    write = layer_jobs.write_parts
    monkeypatch.setattr(layer_jobs, "write_parts", stopped)
    with pytest.raises(Exception, match="stop here"):
        layer_jobs.write_geo_events(spark, new, path)
    assert _rows(layer_jobs.read_geo_events(spark, path)) == before
    monkeypatch.undo()
    layer_jobs.write_geo_events(spark, new, path)
    assert [r.message_id for r in layer_jobs.read_geo_events(spark, path).orderBy("date").collect()] == [1, 3]


def test_a_log_without_located_rows_gives_empty_tables(spark, scratch):
    data = b.folder(spark, f"{scratch}/data", ZONES, [b.msg(1, 7, None, None, "2024-01-01"), b.subscription(7, 1, 5.0, None, "2024-01-01")])
    assert layer_jobs.geo_events_layer(spark, data).count() == 0
    assert layer_jobs.geo_events_date_rerun(spark, data).count() == 0
    assert streaming_jobs.streaming_geotag_events(spark, data).count() == 0
    summary = daily_jobs.refresh_summary(spark, data, f"{scratch}/daily").collect()
    assert len(summary) == 4 and all(r.row_count == 0 for r in summary)
