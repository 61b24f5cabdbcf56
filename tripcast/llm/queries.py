"""The operators over the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import (
    alignment, chat, credentials, decontamination, lexical_search, licences, near_duplicates, neighbours,
    personal_data, scoring, sharding, tokenization, toxicity)
from tripcast.llm.storage import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text for each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenization.encode_and_decode(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with the two labels the chain predicts: of low quality, and toxic."""
    labels = table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its probability of being of low quality and of being toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, labelled_texts(spark, data_dir), ["low_quality", "toxic"])
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_test_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def count_of(spans: str, kind: int | str) -> Column:
    """How many spans of an array have this kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of each document: counts by kind, a digest of the certain spans, and all spans."""
    found = credentials.find_credentials(table(spark, data_dir, "documents"))
    counts = [count_of("base", k).alias(f"n_{name}") for k, name in enumerate(credentials.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(credentials.listed("base"), 256).alias("base_sha256"),
                        credentials.listed("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near copies."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Each document with its place in one of 16 shards of near equal bytes.

    Language and length are the dimensions: copies agree in both, so they mostly share a shard.
    """
    docs = table(spark, data_dir, "documents")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes")).first().bytes or 0
    placed = sharding.assign_shards(docs, max(1, -(-total // shards)), ("lang", "n_chars"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents carry."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the result."""
    held = chat.round_trip(turns)
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return held.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                       F.char_length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each text, with a seventh of the documents held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = scoring.score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts of the common kinds, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    common = F.filter("found", lambda s: s.kind.isin(*personal_data.COMMON))
    return found.select("doc_id", *(count_of("found", kind).alias(f"n_{kind}") for kind in personal_data.COMMON),
                        F.sha2(listed(common), 256).alias("base_sha256"), listed("found").alias("spans"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of the groups."""
    aligned = alignment.align_tokens(table(spark, data_dir, "documents"))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digested = aligned.select("doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links")
    return alignment.count_links(stored(digested, "aligned"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    index = stored(lexical_search.index_documents(table(spark, data_dir, "documents")), "lexical-index")
    return lexical_search.search(index, table(spark, data_dir, "benchmark")).select("item_id", "rank", "doc_id", "score")
