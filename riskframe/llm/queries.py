"""Queries over a table folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import chat, exact_dedup, language_id, mixing, piece_sampling, secret_scan, simhash
from riskframe.llm import token_shards, url_filter, vector_search, warc
from riskframe.session import scratch_path
from riskframe.sources import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the curriculum takes of every document, in training order."""
    return mixing.curriculum(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one of equal text that stays."""
    return exact_dedup.duplicate_report(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return piece_sampling.encode_sampled(read_table(spark, folder, "documents"))


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards; returns where each sequence is."""
    return token_shards.write_training_order(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language_id.detect_languages(read_table(spark, folder, "documents"), language_id.third_held_out())


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reads its record back."""
    return warc.page_records(read_table(spark, folder, "pages"), scratch_path(spark, "web-archive"))
