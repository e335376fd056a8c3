"""The city file and the time-zone table, turned into the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.numbers import decimal_comma_number

# The city file's four columns, by position.
CITY_FILE_SCHEMA = "id INT, city STRING, lat STRING, lng STRING"


def read_city_centres(spark: SparkSession, path: str) -> DataFrame:
    """Read the city file and turn its decimal-comma coordinates into doubles.

    The file is read with a fixed positional schema of four columns: a
    ``;``-separated CSV with a header when ``path`` ends in ``.csv``, otherwise
    Parquet, whose first four columns are taken by position. ``id`` and
    ``city`` are kept unchanged; ``lat`` and ``lng`` become doubles, NULL when
    the text is not a number. ``usable`` tells whether the row can be a zone.
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.csv(path, sep=";", header=True, schema=CITY_FILE_SCHEMA)
    else:
        df = spark.read.parquet(path)
        first4 = df.columns[:4]
        raw = df.select(
            F.col(first4[0]).cast("int").alias("id"),
            F.col(first4[1]).cast("string").alias("city"),
            F.col(first4[2]).cast("string").alias("lat"),
            F.col(first4[3]).cast("string").alias("lng"),
        )
    lat = decimal_comma_number("lat")
    lng = decimal_comma_number("lng")
    return raw.select(
        "id",
        "city",
        lat.alias("lat"),
        lng.alias("lng"),
        (lat.isNotNull() & lng.isNotNull()).alias("usable"),
    )


def read_city_time_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the table mapping exact city names to IANA time zones."""
    return spark.read.parquet(path).select(F.col("city").cast("string"), F.col("timezone").cast("string"))


def zone_dimension(centres: DataFrame, time_zones: DataFrame | None = None) -> DataFrame:
    """Usable zones: ``zone_id, city, lat, lng, timezone``.

    Rows whose centre is not numeric are left out. The time zone is matched on
    the exact city name (case, spaces and accents count); two zones that share
    a name get the same one. Both inputs are small dimensions, so the join is
    left to the optimizer, which broadcasts them after measuring their size.
    """
    zones = centres.where(F.col("usable")).select(
        F.col("id").alias("zone_id"), "city", "lat", "lng"
    )
    if time_zones is None:
        return zones.withColumn("timezone", F.lit(None).cast("string"))
    tz = time_zones.select(F.col("city").alias("tz_city"), "timezone")
    return zones.join(tz, zones["city"] == tz["tz_city"], "left").select(
        "zone_id", "city", "lat", "lng", "timezone"
    )
