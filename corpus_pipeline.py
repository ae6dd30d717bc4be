"""From raw documents to a tokenised training corpus, in five stages.

Each stage is a function ``(spark, docs, folder) -> DataFrame``.  Its result
is written as Parquet and read again as the documents of the next one, so a
run that loses executors goes on from the last finished stage.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import bpe, jaccard_join, mixing, quality, substring_dedup
from bidlens.session import scratch_dir
from bidlens.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = quality.judge_quality(docs.select("doc_id", "lang", "text")).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = jaccard_join.link_texts(docs.select("doc_id", "text")).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    cut = substring_dedup.without_repeats(docs).filter(F.trim("text") != "")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with tempered shares of sources, languages and topics; small ones repeat their documents."""
    return mixing.sample(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    work = scratch_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
