"""The event log as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomarts.sources.events import EVENT_SCHEMA
from geomarts.sources.layout import table_path


def event_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``social_events`` of a data folder as a stream of new files.

    A directory table (for example partitioned by ``date=``) is watched as it
    is; a single-file table is watched through its folder with a file-name
    filter. The schema is declared, never inferred.
    """
    path = table_path(data_dir, "social_events")
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not (("://" not in path) and os.path.isdir(path)):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
