"""Exact de-duplication of documents as a stateful stream.

Documents arrive as a stream of marks: the SHA-256 of the text, the id and where
the text is stored. A keyed state on disk (RocksDB), which never expires, keeps for
every digest the id of the document that stays, the place of its content and the
number of copies so far. Where a digest is met again, the whole texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.llm.common import key_of, new_folder, read_table, stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def marks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """``doc_id, digest, place`` of each document; works on a table and on a stream."""
    return docs.select(
        F.col(id_col).alias("doc_id"), digest(F.col(text_col)).alias("digest"), F.input_file_name().alias("place")
    )


def follow_digests(arriving: DataFrame, folder: str) -> None:
    """Take in what a stream of marks has to offer now, and record what it changes.

    ``folder`` holds the stream's progress, its state and, for each batch, the
    digests that the batch changed with their new state. A call after a stop resumes
    where the last one ended; a batch that is run again replaces its own record.
    """
    state = arriving.groupBy("digest").agg(
        F.max(F.struct("doc_id", "place")).alias("stays"), F.count(F.lit(1)).alias("copies")
    )

    def record(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    query = (
        state.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """``digest, keep_id, place, group_size`` as they stand after the last batch.

    Both the id that stays and the number of copies only grow, so the largest are the latest.
    """
    schema = "digest string, stays struct<doc_id: bigint, place: string>, copies bigint, batch int"
    changes = spark.read.schema(schema).parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(F.max("stays").alias("stays"), F.max("copies").alias("group_size")).select(
        "digest", F.col("stays.doc_id").alias("keep_id"), F.col("stays.place").alias("place"), "group_size"
    )


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose streams keep their state in RocksDB.

    Each partition has a store of its own, which would reserve several megabytes before it holds a row.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def different_texts(docs: DataFrame, found: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    """``digest, text`` of every text whose digest also belongs to another text.

    Only documents in groups of two or more are read again. Copies merge within each
    task before they are shuffled, so a very large group costs little.
    """
    hits = found.where("group_size > 1").select(F.col("doc_id").alias(id_col)).distinct()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(id_col, text_col).join(hits, id_col, "left_semi").select(digest(F.col(text_col)).alias("digest"), text.alias("text")).distinct()
    shared = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("_texts")).where("_texts > 1")
    return texts.join(shared, "digest", "left_semi")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id.

    Returns one row per row of ``docs``: ``doc_id, digest, keep_id, group_size, kept``.
    A null text equals an empty one. Of rows that repeat an id and text, one is kept.
    A null id is smaller than any other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "exact-dedup")
    arrivals = marks(docs, id_col, text_col, digest)
    arrivals.write.parquet(f"{folder}/arrivals")
    follow_digests(stateful_session(spark).readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals"), folder)

    same = Window.partitionBy("doc_id", "digest").orderBy(F.lit(0))
    arrived = spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals").select("doc_id", "digest")
    numbered = arrived.withColumn("_repeat", F.row_number().over(same))
    # Written before the join, so that the copies of one text can be dealt to several tasks.
    state = stored(latest_state(spark, folder).drop("place"), "exact-state")
    found = stored(numbered.join(state, "digest"), "exact-groups")

    clashes = stored(different_texts(docs, found, id_col, text_col, digest), "digest-clashes")
    if not clashes.isEmpty():
        found = regrouped(docs, found, clashes, id_col, text_col, digest)
    first = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1)
    return found.select("doc_id", "digest", "keep_id", "group_size", first.alias("kept"))


def regrouped(docs: DataFrame, found: DataFrame, clashes: DataFrame, id_col: str, text_col: str, digest) -> DataFrame:
    """``found`` with the documents whose digest has several texts grouped by their texts instead."""
    digests = clashes.select("digest").distinct()
    rows = docs.select(
        F.col(id_col).alias("doc_id"), digest(F.col(text_col)).alias("digest"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).join(digests, "digest", "left_semi")
    groups = rows.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    same = Window.partitionBy("doc_id", "digest", "text").orderBy(F.lit(0))
    mended = rows.withColumn("_repeat", F.row_number().over(same)).join(groups, ["digest", "text"]).drop("text")
    return found.join(digests, "digest", "left_anti").unionByName(mended)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = mark_duplicates(docs, id_col, text_col).where("kept").select(key_of(F.col("doc_id"), F.col("digest")).alias("_row"))
    keyed = docs.withColumn("_row", key_of(F.col(id_col), sha256(F.col(text_col))))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, whether it stays when only one of equal texts is kept, and which one does."""
    return mark_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
