"""From raw documents to token ids: the corpus pipeline.

Toxic documents go, then all but one of equal texts, then all but one of near
duplicates; what is left is mixed to the sources' target weights and encoded. Each
stage is written to shared storage and the next one reads it from there, so a stage
can be rerun by itself and a lost executor costs only the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import bpe, exact_dedup, mixing, simhash, toxicity
from geomarts.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones scores below 0.7."""
    return toxicity.without_toxic(docs, toxicity.learned_network(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles link at two bits or fewer."""
    return simhash.drop_near_duplicates(docs, width=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; their ids repeat."""
    return mixing.keep_mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, lang, source, token_ids, n_tokens`` of each document."""
    ids = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_file()).drop("text")
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
