"""From raw documents to sampled training pieces, in five stages.

Each stage gets the documents that the one before it kept, as a stored table, and returns
documents again; the last returns their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import exact_dedup, language_id, mixing, piece_sampling, simhash
from riskframe.llm.rows import in_file_order, stored
from riskframe.sources import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no language that the labelled documents teach."""
    return language_id.drop_unknown_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's target asks, in training order."""
    return mixing.mixed_documents(docs)


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segments every text into sampled pieces. Stored tables have no order of their own, so
    `place` tells each row's place in the training order; a document taken twice is sampled
    independently at each."""
    return piece_sampling.encode_sampled(in_file_order(docs), keep=("place",))


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_fingerprints),
    ("source mixing", weighted_sources),
    ("SentencePiece sampling", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-").lower())
    return docs
