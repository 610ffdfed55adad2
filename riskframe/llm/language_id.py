"""Language detection with string kernels.

Two texts are alike in as far as they hold the same character n-grams: the blended-spectrum
presence kernel counts the n-grams of one to three characters that both hold, and divides by
the geometric mean of their own numbers. A few texts serve as Nyström landmarks; kernel ridge
regression on the landmark features learns one decision function for each language against
the rest. The fit sees a bounded, seeded sample of labelled passages; every whole text is
then scored in blocks, by matrix products over the presence of the landmarks' n-grams.

The decision functions only tell the learned languages from one another; their values always
sum to the same number, so one of them claims any text. Whether a text is in a learned
language at all shows in its letters and letter trigrams: the labelled passages hold most of
them, or few. What share is usual is measured on each passage against all others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe.llm.rows import extended, whole_rows
from riskframe.session import ship_package

ORDERS = (1, 2, 3)
#: Characters scored together; a text's score is the mean over its blocks.
BLOCK = 1000
#: The fit sees one passage of up to BLOCK characters from this many texts of a language.
SAMPLE_PER_LANGUAGE = 300
TASK_GROUPS = 64
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 0.1
UNKNOWN = "und"
#: Blocks scored in one matrix product, which bounds memory for texts of any length.
BLOCKS_AT_ONCE = 512
#: A text's letters count as much as this many trigrams, so that one rare word does not decide
#: on a short text.
LETTER_WEIGHT = 20
#: A text is in a learned language from this part of the share that all but a hundredth of the
#: language's labelled passages reach.
LEEWAY = 0.65


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-grams starting at each place, as numbers: 21 bits a character."""
    n = max(0, len(codes) - order + 1)
    out = np.zeros(n, np.uint64)
    for i in range(order):
        out = (out << np.uint64(21)) | (codes[i : i + n] + np.uint64(1))
    return out


@dataclass
class KernelModel:
    """Decision functions over n-gram presence: `weights` has a row for each n-gram of the
    landmarks (`grams`, ascending) and a column for each language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        self.slots = 1 << 20
        taken = np.zeros(self.slots, bool)
        taken[self._slot(self.grams)] = True
        self.taken = taken

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def presence(self, codes: np.ndarray, blocks: int) -> np.ndarray:
        """Which n-grams each block of BLOCK characters holds."""
        held = np.zeros((blocks, len(self.grams)), bool)
        for order in ORDERS:
            grams = _grams(codes, order)
            where = np.flatnonzero(self.taken[self._slot(grams)])
            grams = grams[where]
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            real = self.grams[at] == grams
            held[where[real] // BLOCK, at[real]] = True
        return held

    def score(self, text: str) -> np.ndarray:
        """The mean decision value of each language over all blocks of a text."""
        codes, total, step = _codes(text), 0.0, BLOCK * BLOCKS_AT_ONCE
        blocks = -(-len(codes) // BLOCK)
        for start in range(0, len(codes), step):
            part = codes[start : start + step + max(ORDERS) - 1]
            count = -(-min(step, len(codes) - start) // BLOCK)
            held = self.presence(part, count + 1)[:count].astype(np.float32)
            norm = np.sqrt(np.maximum(held.sum(axis=1), 1))
            total = total + ((held @ self.weights) / norm[:, None] + self.bias).sum(axis=0)
        return total / max(blocks, 1)


def _presence_rows(texts: list[str], grams: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(texts), len(grams)), np.float32)
    for i, text in enumerate(texts):
        own = np.unique(np.concatenate([_grams(_codes(text), n) for n in ORDERS]))
        rows[i, np.isin(grams, own, assume_unique=True)] = 1
    return rows


def fit(texts: list[str], labels: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> KernelModel | None:
    """Fits the model to labelled passages; the first `landmarks` of each language are the
    landmarks. None without any passage."""
    if not texts:
        return None
    languages = sorted(set(labels))
    chosen = [i for name in languages for i in [i for i, x in enumerate(labels) if x == name][:landmarks]]
    grams = np.unique(np.concatenate([_grams(_codes(texts[i]), n) for i in chosen for n in ORDERS]))
    held = _presence_rows(texts, grams)
    held /= np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
    marks = held[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-6 * values.max()
    to_features = vectors[:, use] / np.sqrt(values[use])
    features = (held @ marks.T).astype(np.float64) @ to_features
    mean = features.mean(axis=0)
    centred = features - mean
    goals = np.array([[1.0 if x == name else -1.0 for name in languages] for x in labels])
    base = goals.mean(axis=0)
    solved = np.linalg.solve(centred.T @ centred + ridge * np.eye(len(mean)), centred.T @ (goals - base))
    weights = marks.T.astype(np.float64) @ (to_features @ solved)
    return KernelModel(languages, grams, weights.astype(np.float32), base - mean @ solved)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _letters_and_trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters, and the trigrams of nothing but letters."""
    letter = _is_letter()[codes.astype(np.int64)]
    return codes[letter], _grams(codes, 3)[letter[:-2] & letter[1:-1] & letter[2:]]


def _familiar(letters: float, of_letters: int, trigrams: float, of_trigrams: int) -> float:
    return (trigrams + LETTER_WEIGHT * letters / max(of_letters, 1)) / (of_trigrams + LETTER_WEIGHT)


@dataclass
class Vocabulary:
    """The letters and letter trigrams of labelled passages, ascending, and the lowest share
    of them that a text of each language has."""

    letters: np.ndarray
    trigrams: np.ndarray
    least: dict[str, float]

    def share(self, text: str) -> float:
        """How much of a text's letters and letter trigrams the labelled passages hold, 0 to 1."""
        codes, step, counts = _codes(text), BLOCK * BLOCKS_AT_ONCE, np.zeros(4, np.int64)
        for start in range(0, len(codes), step):
            letters, _ = _letters_and_trigrams(codes[start : start + step])
            _, trigrams = _letters_and_trigrams(codes[start : start + step + 2])
            counts += [_held(self.letters, letters), len(letters), _held(self.trigrams, trigrams), len(trigrams)]
        return _familiar(*counts.tolist())

    def holds(self, text: str, language: str) -> bool:
        return self.share(text) >= self.least[language]


def _held(known: np.ndarray, values: np.ndarray) -> int:
    """How many of the values are among the known ones."""
    if not len(known):
        return 0
    return int((known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values).sum())


def vocabulary(texts: list[str], labels: list[str]) -> Vocabulary:
    """Learns from labelled passages. Each is measured by what the other passages hold."""
    passages = [(name, *_letters_and_trigrams(_codes(text))) for text, name in sorted(set(zip(texts, labels)))]
    known, shared = [], []
    for place in (1, 2):
        values, holders = np.unique(np.concatenate([np.unique(p[place]) for p in passages]), return_counts=True)
        known.append(values)
        shared.append(values[holders > 1])
    shares: dict[str, list[float]] = {}
    for name, letters, trigrams in passages:
        share = _familiar(_held(shared[0], letters), len(letters), _held(shared[1], trigrams), len(trigrams))
        shares.setdefault(name, []).append(share)
    return Vocabulary(*known, {name: LEEWAY * float(np.quantile(x, 0.01)) for name, x in shares.items()})


def labelled_sample(docs: DataFrame, teach: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """One passage each of up to `per_language` labelled texts per language, chosen by a hash
    of the text and label."""
    rows = docs.where(teach & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("text", "lang")
    start = F.pmod(order, F.greatest(F.length("text") - BLOCK, F.lit(0)) + 1) + 1
    passages = rows.select("lang", order.alias("pick"), F.substring("text", start.cast("int"), F.lit(BLOCK)).alias("passage"))
    # Input tasks are put in groups, which choose first, so no task gathers a language from all of them.
    passages = passages.withColumn("group", F.spark_partition_id() % TASK_GROUPS)
    for keys in (["lang", "group"], ["lang"]):
        rank = F.row_number().over(W.partitionBy(*keys).orderBy("pick", "passage"))
        passages = passages.withColumn("rank", rank).where(F.col("rank") <= per_language)
    sample = passages.orderBy("lang", "rank").collect()
    return [r["passage"] for r in sample], [r["lang"] for r in sample]


def detect_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score (0 to 1).

    Learns from text and lang of the documents for which `held_out` is false, and predicts
    from the text alone. A text that is null or has no letter is `und` with score 0, as is
    every text when nothing is labelled. Repeated rows each return a row."""
    return _predict(docs.select("doc_id", held_out.alias("held_out"), "text"), fit(*labelled_sample(docs, ~held_out)))


def _predict(rows: DataFrame, model: KernelModel | None, words: Vocabulary | None = None) -> DataFrame:
    """Replaces the last column, `text`, by lang_pred and score. With a vocabulary, texts that
    it does not hold are `und` with score 0."""
    spark = rows.sparkSession
    ship_package(spark)
    # at most some ten thousand n-grams, since the landmarks are a bounded sample
    shared = spark.sparkContext.broadcast((model, words))
    names = rows.columns[:-1]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = shared.value
        for batch in batches:
            languages, scores = [], []
            for value in batch.column(len(names)):
                text = value.as_py()
                if own is None or not text or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                values = own.score(text)
                best = int(np.argmax(values))
                if known is not None and not known.holds(text, own.languages[best]):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                languages.append(own.languages[best])
                scores.append(float(np.clip((values[best] + 1) / 2, 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=[*names, "lang_pred", "score"],
            )

    return rows.mapInArrow(per_batch, extended(rows.drop("text"), "lang_pred string, score double"))


def third_held_out() -> Column:
    """A fixed third of all ids, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The documents in a language that the labelled ones teach, with all their columns.
    Texts without letters go, and those whose letters and letter trigrams the labelled texts
    hold too few of. An unlabelled table teaches nothing; all its texts with letters then stay."""
    texts, labels = labelled_sample(docs, F.lit(True))
    model = fit(texts, labels)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = whole_rows(docs).select("row", "row.text")
    return _predict(rows, model, vocabulary(texts, labels)).where(F.col("lang_pred") != UNKNOWN).select("row.*")
