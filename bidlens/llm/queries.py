"""The operators applied to the tables of a dataset folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import bisectors, bpe, html_text, jaccard_join, language, merkle, mixing, quality, simhash, substring_dedup, topk, toxicity
from bidlens.tables import read_table


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return bpe.token_digests(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's usual text and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding."""
    vectors = topk.quantised(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return topk.top_k(vectors, lambda i: i % 50 == 0)


def _held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out quarter are not read."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out())
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.filter(~F.col("held_out")), labels.filter(~_held_out()))
    return toxicity.score_toxicity(docs, model, keep=("doc_id", "held_out"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models of the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out())
    models = language.train(docs.filter(~F.col("held_out")))
    return language.identify(docs, models, keep=("doc_id", "held_out"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates that every document belongs to."""
    return jaccard_join.link_texts(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that an earlier document has, where they are and where they stay."""
    return substring_dedup.removals(substring_dedup.repeated_passages(read_table(spark, folder, "documents")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, probability and draw of every document for tempered source, language and topic shares."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mixing.mix(docs).drop("text")


def near_duplicate_prints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, its squared distance and the clusters' inertia."""
    return bisectors.cluster(read_table(spark, folder, "embeddings"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents, checked against a copy that was tampered with.

    In the copy, a fifth of the documents (by a checksum of their id) have
    their text's A-Z lower-cased; those that had any must fail the check.
    """
    docs = read_table(spark, folder, "documents")
    fields = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return merkle.audit(docs.select(
        "source", "doc_id", fields(F.col("text")).alias("leaf"), F.when(tampered, fields(F.translate("text", upper, lower))).alias("presented"),
    ))
