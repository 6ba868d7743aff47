"""Ready-to-run corpus jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet``), applies one operator with its standard parameters to a
whole table and returns the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import bm25, bpe, html_text, kneser_ney, mixing, multi_index, repeats, secret_scan, simhash, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row falls in, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training to measure the model on."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    both = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents")))
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds, and all spans with the linked parts."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
             for k, kind in enumerate(secret_scan.STRONG)]
    plain = F.filter("spans", lambda s: s["kind"] < len(secret_scan.STRONG))
    return found.select("doc_id", *count, F.sha2(secret_scan.listed(plain), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document."""
    return mixing.mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding, among all others."""
    return multi_index.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    model = kneser_ney.fit(docs.where(_fold("doc_id", 10) != 0))
    return kneser_ney.score(docs, model).select(
        "doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match every fiftieth document best, by BM25 over whole texts."""
    return bm25.search(_table(spark, tables_dir, "documents"), F.col("doc_id") % 50 == 0)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur in an earlier one."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
