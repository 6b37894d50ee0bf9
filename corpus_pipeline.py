"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, source_dir) and returns the documents that it leaves; the last
one returns their token ids.  :func:`run` stores what every stage returns before the next one
reads it, so a lost executor never sends the run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.llm import exact_dedup, jobs, mixing, quality_rules, simhash
from tradestar.llm.shared import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")  # the documents may have a column quality themselves
    return quality_rules.judge(rows, jobs.trusted_ids(spark, source_dir)).where("quality.kept").select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def mixed_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that the languages get their target shares."""
    labelled = read_table(spark, source_dir, "documents")
    return mixing.mixed(docs, labelled, jobs.LANGUAGE_TARGETS)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    return jobs.encoded(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("language mix", mixed_languages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
