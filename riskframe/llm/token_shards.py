"""Token sequences written in training order as fixed-stride binary shards.

Texts, one behind another, become sequences of equal length, numbered without gaps. A keyed Feistel network
permutes the numbers: it maps a power-of-four range onto itself, and walks on from numbers
beyond the last sequence until it lands inside. So each sequence gets its place in the
training order by itself, without a sort key to store or a global shuffle to repeat. Each
shard holds one range of places, sequence after sequence; a reader seeks to any place by
multiplication and resumes there.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.rows import stored
from riskframe.session import scratch_path, ship_package

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the rank file's tokenizer splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that long is cut out and encoded by itself: the tokenizer cannot take in runs of
#: any length. Decoding stays exact.
LONG_SPACE = re.compile(r"(\s{4096})")
SEQUENCE_TOKENS = 4096
#: Ends every document and fills up its last sequence; the first id after the ranks.
END_TOKEN = 50256
SHARD_SEQUENCES = 4096
#: Documents that follow one another in sequences.
DOCS_AT_ONCE = 512
KEY = 20_240_229
ROUNDS = 4
#: A two-byte number for each token, and a line end after each sequence.
STRIDE = 2 * SEQUENCE_TOKENS + 1


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=1)
def tokenizer(ranks: str) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if max(merges.values()) >= END_TOKEN:
        raise ValueError(f"the rank file uses {END_TOKEN}, which marks the end of documents")
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text; together they decode to exactly that text."""
    return [token for part in LONG_SPACE.split(text) if part for token in encoding.encode_ordinary(part)]


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def training_slots(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The place of each sequence number in a permutation of 0 to total - 1."""
    half = np.uint64(max(1, -(-(total - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _spread(np.uint64(key) + np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for k in keys:
            left, right = right, left ^ (_spread(right + k) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def _packed(ids: list[np.ndarray], doc_ids: pa.Array) -> pa.RecordBatch:
    """Documents behind one another, cut into sequences."""
    ends = np.cumsum([len(x) for x in ids])
    n = -(-int(ends[-1]) // SEQUENCE_TOKENS)
    tokens = np.full((n, SEQUENCE_TOKENS), END_TOKEN, "<u2")
    tokens.reshape(-1)[: ends[-1]] = np.concatenate(ids)
    starts = np.arange(n) * SEQUENCE_TOKENS
    stops = np.minimum(starts + SEQUENCE_TOKENS, ends[-1])
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, stops - 1, side="right")
    members = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    offsets = np.concatenate([[0], np.cumsum(last - first + 1)])
    pack = zstandard.ZstdCompressor(level=12)
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), doc_ids.take(pa.array(members))),
            pa.array(starts - (ends - [len(x) for x in ids])[first], pa.int64()),
            pa.array(stops - starts, pa.int64()),
            pa.array([pack.compress(row.tobytes()) for row in tokens], pa.binary()),
        ],
        names=["doc_ids", "skipped", "n_tokens", "packed"],
    )


def token_sequences(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """The tokens of all documents in sequences of SEQUENCE_TOKENS: doc_ids (the documents in
    the sequence), skipped (tokens of the first one that earlier sequences hold), n_tokens
    and packed (the tokens as 16-bit numbers, compressed).

    END_TOKEN follows every document, so a null or empty text is END_TOKEN alone. It also
    fills up the last sequence of every DOCS_AT_ONCE documents."""
    ship_package(docs.sparkSession)
    path = ranks or default_ranks()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(path)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                ids = [np.array([*encode(encoding, t.as_py() or ""), END_TOKEN], np.uint16) for t in batch.column(1)]
                yield _packed(ids, batch.column(0))

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_ids array<{kind}>, skipped long, n_tokens long, packed binary")


def write_training_order(docs: DataFrame, path: str | None = None, ranks: str | None = None, key: int = KEY) -> DataFrame:
    """Writes all sequences to `path` (a new folder; by default in the shared scratch folder)
    and returns where each is: doc_ids, skipped, n_tokens, slot (its place in the training
    order), shard (the number in the file's name) and byte_offset in that shard.

    Shard files are written by Spark's committer, so a lost task leaves nothing behind. The
    order depends on the key and on the order of the rows read. Repeated rows are each
    written; an empty table writes an empty folder."""
    spark = docs.sparkSession
    path = path or scratch_path(spark, "token-shards")
    # The row number is stored with the row: the task in the upper bits, its rows counted below.
    rows = stored(token_sequences(docs, ranks).withColumn("row_no", F.monotonically_increasing_id()), "token-sequences")
    task = F.shiftright("row_no", 33)
    sizes = rows.groupBy(task.alias("task")).count()  # one row per task
    earlier = F.sum("count").over(W.orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    starts = sizes.select("task", F.coalesce(earlier, F.lit(0)).alias("start"))
    total = rows.count()

    @F.pandas_udf("long")
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(training_slots(numbers.to_numpy(), total, key))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            tokens = pa.array([unpack.decompress(x.as_py()) for x in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([tokens], names=["tokens"])

    numbered = rows.withColumn("task", task).join(F.broadcast(starts), "task")
    number = F.col("start") + F.col("row_no").bitwiseAND(F.lit((1 << 33) - 1))
    placed = numbered.withColumn("slot", slot_of(number)).withColumn("shard", F.floor(F.col("slot") / SHARD_SEQUENCES).cast("int"))
    (
        placed.select("slot", "shard", "packed")
        .repartitionById(max(1, -(-total // SHARD_SEQUENCES)), "shard")
        .sortWithinPartitions("slot")
        .select("packed")
        .mapInArrow(unpacked, "tokens binary")
        .select(F.col("tokens").cast("string"))
        .write.option("lineSep", "\n")
        .text(path)
    )
    return placed.select(
        "doc_ids", "skipped", "n_tokens", "slot", "shard", (F.col("slot") % SHARD_SEQUENCES * STRIDE).alias("byte_offset")
    )


def read_sequences(shard: BinaryIO, start: int = 0) -> Iterator[np.ndarray]:
    """The sequences of an open shard file from place `start` on, in training order."""
    shard.seek(start * STRIDE)
    while len(row := shard.read(STRIDE)) == STRIDE:
        yield np.frombuffer(row, "<u2", SEQUENCE_TOKENS)
