"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints within `max_bits` differing bits agree in at least one of their segments
up to `max_bits // segments` bits. Every distinct fingerprint therefore enters a table once
per segment, and looks up the small Hamming ball around each of its segments; complete
distances then decide. Copies share a fingerprint and enter as one, so a group of copies
costs one row however large it is, and a fingerprint has no more partners than there are
values within `max_bits` of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.rows import extended, one_row_each, row_key, stored
from riskframe.operators.clusters import connected_components
from riskframe.operators.joins import skewed_lookup
from riskframe.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Two halves of 32 bits: with up to three differing bits, one half differs in one at most.
SEGMENT_BITS = 32
#: Shingle hashes counted at once, which bounds memory for very long texts.
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text over its lower-cased word shingles, repeats
    included. Fewer words than a shingle make one shingle; no words give zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    if count == 1:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SLICE):
        part = np.fromiter(hashes, np.uint64, min(SLICE, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The `keep` columns and each text's fingerprint as a signed 64-bit `bits`."""
    ship_package(docs.sparkSession)
    rows = docs.select(*keep, F.col("text").cast("binary").alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(bits.view(np.int64))], names=[*keep, "bits"]
            )

    schema = extended(rows.select(*keep), "bits long")
    return rows.mapInArrow(per_batch, schema)


def _segments() -> list[Column]:
    mask = (1 << SEGMENT_BITS) - 1
    return [
        F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit(mask)) for shift in range(0, 64, SEGMENT_BITS)
    ]


def near_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints with `max_bits` (3 at most) or fewer differing
    bits, each once.

    The ball around a segment is taken upwards only: of two segments one bit apart, the one
    with a zero there finds the other, so half the lookups reach every pair."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one flipped bit cover distances up to 3")
    rows = distinct.select("bits", F.posexplode(F.array(*_segments())).alias("segment", "value"))
    table = rows.select("segment", F.col("value").alias("probe"), F.col("bits").alias("b"))
    single_bits = F.array(*[F.lit(1 << i).cast("long") for i in range(SEGMENT_BITS)])
    flips = F.filter(single_bits, lambda bit: F.col("value").bitwiseAND(bit) == 0)
    ball = F.concat(F.array("value"), F.transform(flips, lambda bit: F.col("value").bitwiseOR(bit)))
    probes = rows.select("segment", F.col("value"), F.col("bits").alias("a"), F.explode(ball).alias("probe"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    low = F.bit_count(differing.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)))
    return (
        probes.join(table, ["segment", "probe"])
        .where(F.bit_count(differing) <= max_bits)
        # an equal segment is found from both sides, a pair near in both halves in both
        .where((F.col("value") != F.col("probe")) | (F.col("a") < F.col("b")))
        .where((F.col("segment") == 0) | (low > 1))
        .select("a", "b")
    )


def near_duplicate_groups(fingerprinted: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Per distinct fingerprint (`bits`): its `component` of links of `max_bits` or fewer
    differing bits, and `component_id`, the smallest doc_id there. Null ids count only where
    there is no other."""
    smallest = stored(fingerprinted.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-table")
    pairs = near_pairs(smallest.select("bits"), max_bits)
    groups = connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    linked = smallest.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return stored(linked.join(least, "component").select("bits", "component", "component_id"), "simhash-groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows
    each return a row. An empty table returns none."""
    prints = stored(fingerprints(docs, ["doc_id"], shingle_words), "simhash-documents")
    groups = near_duplicate_groups(prints, max_bits)
    return skewed_lookup(prints, groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents left when one of each near-duplicate group stays: the one with the
    smallest doc_id; of rows that repeat that id, the one with the smallest row key."""
    keyed = docs.select("doc_id", "text", row_key(docs).alias("row_key"))
    prints = stored(fingerprints(keyed, ["doc_id", "row_key"], shingle_words), "simhash-documents")
    groups = near_duplicate_groups(prints, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    # one row per fingerprint first, so that a group of copies costs one row in the join
    by_bits = prints.groupBy("bits").agg(first.alias("first"))
    keepers = by_bits.join(groups, "bits").groupBy("component").agg(F.min("first").alias("first"))
    return one_row_each(docs, keepers.select(F.col("first.row_key").alias("row_key")))
