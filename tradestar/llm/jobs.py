"""The corpus operators run over a folder of tables: each job takes (spark, source_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.llm import bpe, collocations, exact_dedup, mixing, packing, pseudonyms, quality_rules, repeats, simhash, training_order, url_rules, weak_labels
from tradestar.llm.shared import read_table


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of each group stays."""
    return exact_dedup.duplicate_groups(read_table(spark, source_dir, "documents"))


def trusted_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ids of documents labelled as good and not toxic."""
    return read_table(spark, source_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, trusted_ids(spark, source_dir)).select("doc_id", "quality.*")


def encoded(docs: DataFrame) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return bpe.round_trip_digests(docs, bpe.tokenizer_spec())


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return encoded(read_table(spark, source_dir, "documents"))


def weak_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes, probability and verdict of the quality classifier for every document."""
    return weak_labels.score(read_table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


#: Key of the training order; another one gives another order.
ORDER_KEY = 20_240


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the shards that hold all documents as token sequences in training order."""
    return training_order.materialise(read_table(spark, source_dir, "documents"), bpe.tokenizer_spec(), ORDER_KEY)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in repeated passages, and a digest of what is left."""
    found = repeats.without_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.col("text_sha256").alias("kept_sha256"))


def private_values_replaced(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document with format-preserving pseudonyms for the personal data in its text.

    The key comes from ``spark.tradestar.pseudonym.key`` unless given.  Without either, a random
    one is drawn: equal values are then linked within this result, but not with another's.
    """
    key = key or spark.conf.get("spark.tradestar.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised(read_table(spark, source_dir, "documents").select("doc_id", "text"), key)


#: Shares of the words that each language shall have in the training mix.
LANGUAGE_TARGETS = {"de": 0.15, "en": 0.55, "es": 0.15, "fr": 0.15}


def language_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate and copies of every document that bring the languages to their target shares."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return mixing.mix(docs, docs, LANGUAGE_TARGETS).select("doc.doc_id", "n_words", "posterior", "rate", "copies")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of three-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, distance=3)


#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).select("page_id", "judged.*")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 1,024 tokens, packed into as few as possible."""
    packed = packing.pack(read_table(spark, source_dir, "documents"), bpe.tokenizer_spec())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))
