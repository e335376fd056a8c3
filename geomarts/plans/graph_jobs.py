"""Jobs over the network of direct messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import graph
from geomarts.plans import common


def contact_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits in groups whose members all know many others of the group."""
    return graph.contact_cores(graph.contact_arcs(common.events(spark, data_dir)))


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each user's contacts are in contact with each other."""
    return graph.contact_triangles(graph.contact_arcs(common.events(spark, data_dir)))


def contact_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most influential users: those written to by many who are themselves much written to."""
    return graph.contact_rank(common.events(spark, data_dir))
