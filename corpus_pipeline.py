"""Clean a table of documents for training and encode it.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
back as the documents of the next stage.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import credentials, decontamination, near_duplicates, tokenization, toxicity
from tripcast.llm.queries import labelled_texts, table
from tripcast.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = toxicity.score(docs, labelled_texts(spark, data_dir), ["low_quality", "toxic"])
    return scored.where(F.col("p_toxic") <= 0.5).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.where("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = decontamination.find_test_items(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return credentials.redact_credentials(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids and the text that the ids stand for."""
    return tokenization.encode_and_decode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("credentials", without_credentials),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
