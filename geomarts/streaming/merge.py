"""Keyed upserts of micro-batches into tables kept in buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.sources.parts import is_written, read_parts, write_parts

BUCKET = "bucket"


def upsert_best(batch: DataFrame, path: str, schema: str, key: str, order: list[Column], version: int) -> None:
    """Merge ``batch`` into the table at ``path``, keeping one best row per ``key``.

    The column ``bucket`` of the batch assigns each row its part of the table; ``order``
    ranks the rows of one key, best first. Rows without a key are all kept and need
    buckets of their own. Only the buckets that the batch touches are merged and
    replaced, from what was stored before ``version``: a batch that is run again
    after a stop gives the same table.
    """
    spark = batch.sparkSession
    if is_written(spark, path, schema, BUCKET, version):
        return
    keyed = batch.where(F.col(key).isNotNull())
    touched = keyed.select(BUCKET).distinct()
    ends = touched.agg(F.min(BUCKET).alias("low"), F.max(BUCKET).alias("high")).first()
    stored = read_parts(spark, path, schema, BUCKET, before=version)
    # The range prunes folders; the join leaves only the buckets that are merged.
    stored = stored.where(F.col(BUCKET).between(ends["low"], ends["high"])).join(touched, BUCKET, "left_semi")
    ranked = Window.partitionBy(key).orderBy(*order)
    rows = stored.unionByName(keyed).withColumn("_rank", F.row_number().over(ranked))
    best = rows.where(F.col("_rank") == 1).drop("_rank")
    write_parts(best.unionByName(batch.where(F.col(key).isNull())), batch, path, BUCKET, version)
