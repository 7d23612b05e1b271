"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept and is written as Parquet, so a failed run
can go on from its last stage. All stages but the last return the columns they were given.
Documents without an id cannot be told apart, so no filter removes them; documents that
repeat an id share one fate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.packing import pack_documents
from marketlake.llm.passages import cut_passages, repeated_passages
from marketlake.llm.personal_data import sanitise
from marketlake.llm.quality_rules import quality_verdicts
from marketlake.llm.simhash import near_duplicates
from marketlake.llm.tasks import free_names
from marketlake.session import new_work_dir
from marketlake.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    name, = free_names(docs, "_gone")
    gone = ids.select(F.col(ids.columns[0]).alias(name)).distinct()
    return docs.join(gone, F.col("doc_id") == F.col(name), "left_anti")


def _recounted(docs: DataFrame) -> DataFrame:
    """Keep the length column true to texts that a stage has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that the quality rules reject."""
    return _without(docs, quality_verdicts(docs).where("NOT kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = near_duplicates(docs, shingle=3, radius=2)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document keeps; documents left without a word go."""
    cut = cut_passages(docs, repeated_passages(docs))
    return _recounted(cut.where(F.col("text").isNull() | F.col("text").rlike(r"\S")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that give it away."""
    return _recounted(sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
