"""Tables that are replaced as a whole, safe to rerun and to interrupt."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str) -> None:
    """Make ``df`` the table at ``path``, to be read with :func:`read_snapshot`.

    Every snapshot is written to a folder of its own, and its name is added to the
    small table ``published`` only when it is complete. Until then, and if the write
    fails, readers keep the snapshot before. Old snapshots stay until they are pruned.
    """
    name = f"snapshot-{time.time_ns():020d}"
    df.write.parquet(f"{path}/{name}")
    df.sparkSession.range(1).select(F.lit(name).alias("name")).coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot of the table at ``path``."""
    name = spark.read.schema("name string").parquet(f"{path}/published").agg(F.max("name")).first()[0]
    return spark.read.parquet(f"{path}/{name}")
