"""Tables kept in parts that a job replaces one by one, safe to interrupt.

A part is a day, a week, a batch or a bucket of keys. Every write goes to a folder of
its own version and names the parts it replaces only after their rows are complete,
so a stopped write changes nothing for readers. Replaced versions stay on disk until
they are pruned.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _replaced(spark: SparkSession, path: str, part: str, schema: StructType) -> DataFrame:
    """``part, version`` of every part that a complete write has replaced."""
    return _read(spark, f"{path}/replaced", StructType([schema[part]]).add("version", LongType()))


def is_written(spark: SparkSession, path: str, schema: str, part: str, version: int) -> bool:
    """Whether the write of ``version`` is complete."""
    return not _replaced(spark, path, part, StructType.fromDDL(schema)).where(F.col("version") == version).isEmpty()


def write_parts(rows: DataFrame, touched: DataFrame, path: str, part: str, version: int) -> None:
    """Replace the parts listed in ``touched`` by ``rows``; a listed part without rows is emptied.

    The rows of one part are brought together first, so that a part has few files.
    """
    rows.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(f"{path}/rows/version={version}")
    touched.select(part).distinct().coalesce(1).write.mode("overwrite").parquet(f"{path}/replaced/version={version}")


def read_parts(spark: SparkSession, path: str, schema: str, part: str, before: int | None = None) -> DataFrame:
    """The table with the latest complete version of every part, of those ``before`` a version if given.

    A table that was never written is empty.
    """
    fields = StructType.fromDDL(schema)
    replaced = _replaced(spark, path, part, fields)
    if before is not None:
        replaced = replaced.where(F.col("version") < before)
    latest = replaced.groupBy(part).agg(F.max("version").alias("version"))
    rows = _read(spark, f"{path}/rows", StructType(fields.fields).add("version", LongType()))
    return rows.join(latest, ["version", part], "left_semi").select(*fields.names)
