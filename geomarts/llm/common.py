"""What the corpus operators share: word rules, written tables, table reading."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.sources.layout import table_path, work_dir

#: White space between words: the ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def words(text: Column) -> Column:
    """The words of a text in order, as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def key_of(*columns: Column) -> Column:
    """One text that is equal just where all ``columns`` are, nulls included.

    Rows joined by it lie together for a following grouping, so a table of long texts is shuffled once.
    """
    return F.concat_ws(" ", *(F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("null")) for c in columns))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, on the session's shared storage."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    What follows reads the written rows, so a costly step runs once and a lost
    executor costs no more than a reread.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
