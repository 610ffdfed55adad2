"""Sampled SentencePiece segmentations, and their exact decoding.

All ways to cut a text into pieces of a vocabulary form a lattice, in which a path is as
likely as the product of its pieces. A forward pass sums the probability of all paths to
each place; sampling backwards from the end then draws a whole segmentation from exactly
that distribution. Draws depend on a row's key and the place in its text alone, so every run
gives a row the same pieces, whatever partition or batch it is in.

No piece has a space after another character, so words are independent of each other: the
forward pass runs once per distinct word of a batch, for all words side by side.
Characters outside the vocabulary become byte pieces, so decoding returns every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.rows import extended
from riskframe.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 0x2581
#: Stands for a space mark that is itself part of a text; no piece holds it.
LITERAL_MARK = 0x110000
#: Characters segmented at once; longer texts are cut between words.
CHARS_AT_ONCE = 1 << 18
#: Longer words are segmented in parts of that length, side by side; no piece crosses a cut.
LONGEST_WORD = 2048
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceLattice:
    """A vocabulary with piece probabilities, ready to sample and decode.

    Unigram models store log probabilities, which are used as they are. BPE models store
    merge ranks; by Zipf's law a piece of rank r is taken to be as likely as 1 / (r + 1).
    `temperature` above 1 makes samples more varied."""

    def __init__(self, model: str, temperature: float = 1.0):
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(vocabulary.get_piece_size())
        normal = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
        pieces = [vocabulary.id_to_piece(i) for i in normal]
        scores = np.array([vocabulary.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(-scores)
        self.byte_ids = np.full(256, -1, np.int32)
        self.bytes_of: list[bytes] = [b""] * len(ids)
        for i in ids:
            if vocabulary.is_byte(i):
                value = int(vocabulary.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
        if (self.byte_ids < 0).any():
            raise ValueError("the model needs byte pieces for characters outside its vocabulary")
        for i, piece in zip(normal, pieces):
            self.bytes_of[i] = piece.replace(chr(SPACE), " ").encode()
        self.longest = max(map(len, pieces))
        self.by_word = not any(chr(SPACE) in piece.lstrip(chr(SPACE)) for piece in pieces)
        self.byte_score = float(scores.min()) / temperature
        self._powers(4096)
        digests = np.array([self._digests(np.array([*map(ord, p)], np.uint32))[-1] for p in pieces], np.uint64)
        order = np.argsort(digests)
        self.digests = digests[order]
        self.piece_ids = np.array(normal, np.int32)[order]
        self.scores = (scores / temperature)[order]
        self.taken = np.zeros(1 << 20, bool)
        slots = self.digests >> np.uint64(44)
        self.taken[slots] = True
        self.slot_start = np.searchsorted(slots, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.most_in_slot = int(np.unique(slots, return_counts=True)[1].max())

    def _powers(self, n: int) -> None:
        """Powers of an odd base and their inverses modulo 2^64."""
        base = int(_STEP)
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)
        self.inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, pow(base, -1, 1 << 64), np.uint64)]), dtype=np.uint64)

    def _digests(self, codes: np.ndarray) -> np.ndarray:
        """Digests of all prefixes; differences give the digest of any part."""
        if len(codes) >= len(self.power):
            self._powers(2 * len(codes))
        spread = _mix((codes.astype(np.uint64) + np.uint64(1)) * _STEP)
        return np.concatenate([[np.uint64(0)], np.cumsum(spread * self.power[: len(codes)], dtype=np.uint64)])

    def _forward(self, codes: np.ndarray, lengths: np.ndarray):
        """Where pieces may begin in words that lie behind one another, longest first.

        Returns a matrix with a row for each end place in each word: the cumulative
        probability of the last piece having 1, 2, ... characters; the ids of those pieces;
        and the first row of each place (rows go by place, then by word)."""
        total, most = int(lengths.sum()), int(lengths[0])
        inside = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        words_at = np.searchsorted(-lengths, -np.arange(1, most + 1), side="right")
        place_row = np.cumsum(words_at) - words_at
        row_of = place_row[inside] + np.repeat(np.arange(len(lengths)), lengths)
        digests = self._digests(codes)
        widest = min(self.longest, most)
        scores = np.full((total, widest), -np.inf, np.float32)
        ids = np.full((total, widest), -1, np.int32)
        scores[:, 0] = self.byte_score
        for size in range(1, widest + 1):
            upto = int(lengths[: words_at[size - 1]].sum())
            digest = (digests[size : upto + 1] - digests[: upto + 1 - size]) * self.inverse[: upto + 1 - size]
            slot = digest >> np.uint64(44)
            likely = np.flatnonzero(self.taken[slot] & (inside[size - 1 : upto] >= size - 1))
            digest, at = digest[likely], self.slot_start[slot[likely]]
            for _ in range(self.most_in_slot):
                real = self.digests[at] == digest
                rows = row_of[likely[real] + size - 1]
                scores[rows, size - 1] = self.scores[at[real]]
                ids[rows, size - 1] = self.piece_ids[at[real]]
                at = np.minimum(at + 1, len(self.digests) - 1)
        paths = [np.zeros(len(lengths))]  # log probability of all paths to the last places
        for place in range(1, most + 1):
            n, width = int(words_at[place - 1]), min(place, widest)
            options = scores[place_row[place - 1] : place_row[place - 1] + n]
            sums = np.stack([paths[-size][:n] for size in range(1, width + 1)], axis=1)
            sums += options[:, :width]
            top = sums.max(axis=1)
            chances = np.cumsum(np.exp((sums - top[:, None]).astype(np.float32)), axis=1)
            paths = [*paths[1 - widest :], top + np.log(chances[:, -1])] if widest > 1 else [top]
            options[:, :width] = chances / chances[:, -1:]
            options[:, width:] = 2
        return scores, ids, place_row

    def _segment(self, parts: list[tuple[str, int, int]]) -> list[np.ndarray]:
        """Piece ids of text parts, each with its row's key and its place in the text."""
        sizes = np.array([len(text) for text, _, _ in parts])
        codes = np.frombuffer("".join(text for text, _, _ in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        marks = np.where(codes == SPACE, LITERAL_MARK, np.where(codes == 32, SPACE, codes))
        bounds = np.cumsum(sizes) - sizes
        is_start = np.zeros(len(codes), bool)
        if self.by_word:
            is_start[1:] = (marks[1:] == SPACE) & (marks[:-1] != SPACE)
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(np.append(starts, len(codes)))
        if (long := lengths > LONGEST_WORD).any():
            cuts = [np.arange(a, a + n, LONGEST_WORD) for a, n in zip(starts[long], lengths[long])]
            starts = np.union1d(starts, np.concatenate(cuts))
            lengths = np.diff(np.append(starts, len(codes)))
        digests = self._digests(marks)
        own = (digests[starts + lengths] - digests[starts]) * self.inverse[starts] + lengths.astype(np.uint64)
        _, example, which = np.unique(own, return_index=True, return_inverse=True)
        order = np.argsort(-lengths[example], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        sizes_of = lengths[example[order]]
        places = np.arange(int(sizes_of.sum())) + np.repeat(starts[example[order]] - np.cumsum(sizes_of) + sizes_of, sizes_of)
        chances, ids, place_row = self._forward(marks[places], sizes_of)

        part = np.searchsorted(bounds, starts, side="right") - 1
        keys = np.array([key & (1 << 64) - 1 for _, key, _ in parts], np.uint64)[part]
        shift = (np.array([place for _, _, place in parts]) - bounds)[part]
        word, end = rank[which], lengths.copy()
        piece_at = np.full(len(codes), -2, np.int32)
        open_words = np.arange(len(starts))
        while len(open_words):
            row = place_row[end[open_words] - 1] + word[open_words]
            place = (starts + end + shift)[open_words].astype(np.uint64)
            draw = (_mix(_mix(keys[open_words] + _STEP) + place * _STEP) >> np.uint64(11)) * 2.0**-53
            size = (chances[row] <= draw[:, None]).sum(axis=1) + 1
            end[open_words] -= size
            piece_at[starts[open_words] + end[open_words]] = ids[row, size - 1]
            open_words = open_words[end[open_words] > 0]

        at = np.flatnonzero(piece_at != -2)
        pieces, outside = piece_at[at], piece_at[at] == -1
        counts = np.ones(len(at), np.int64)
        spelled = {c: chr(c).encode("utf-8", "surrogatepass") for c in np.unique(codes[at[outside]]).tolist()}
        for c, raw in spelled.items():
            counts[outside & (codes[at] == c)] = len(raw)
        out = np.repeat(pieces, counts)
        offsets = np.cumsum(counts) - counts
        for c, raw in spelled.items():
            where = offsets[outside & (codes[at] == c)]
            for i, value in enumerate(raw):
                out[where + i] = self.byte_ids[value]
        edges = np.append(offsets, len(out))[np.searchsorted(at, bounds[1:])]
        return np.split(out, edges)

    def sample(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """A segmentation of each text, drawn by the row's key."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        parts: list[tuple[str, int, int]] = []
        owners: list[int] = []

        def flush():
            for i, ids in zip(owners, self._segment(parts) if parts else []):
                found[i].append(ids)
            parts.clear()
            owners.clear()

        filled = 0
        for i, (text, key) in enumerate(zip(texts, keys)):
            if not text:
                continue
            text, start = " " + text, 0
            while start < len(text):
                stop = self._cut(text, start + CHARS_AT_ONCE)
                if filled + stop - start > CHARS_AT_ONCE:
                    flush()
                    filled = 0
                parts.append((text[start:stop], key, start))
                owners.append(i)
                filled += stop - start
                start = stop
        flush()
        return [np.concatenate(x) if x else np.zeros(0, np.int32) for x in found]

    def _cut(self, text: str, at: int) -> int:
        """The first word start at or after a place."""
        while self.by_word and 0 < at < len(text):
            at = text.find(" ", at)
            if at > 0 and text[at - 1] == " ":
                at += 1
                continue
            return at if at > 0 else len(text)
        return len(text)

    def decode(self, ids) -> str:
        """The text of a sequence of piece ids; the space put before it goes again."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def lattice(model: str, temperature: float) -> PieceLattice:
    """One lattice per worker process."""
    return PieceLattice(model, temperature)


def encode_sampled(
    docs: DataFrame, model: str | None = None, temperature: float = 1.0, seed: int = 0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per document: doc_id, the `keep` columns, pieces (the ids of a sampled segmentation),
    n_pieces, and lossless (whether the pieces decode to exactly the text).

    `model` is a SentencePiece file that every machine has at that path; by default
    piece_bpe_32k.model in the folder TOKENIZER_DIR. The row's key is its doc_id and `keep` columns. A null
    text has null pieces, an empty one none; both count as lossless. Repeated rows get equal
    pieces. An empty table returns no rows."""
    ship_package(docs.sparkSession)
    path = model or default_model()
    rows = docs.select("doc_id", *keep, F.xxhash64(F.lit(seed), "doc_id", *keep).alias("sampling_key"), "text")

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(path, temperature)
        for whole in batches:
            for start in range(0, whole.num_rows, 128):
                batch = whole.slice(start, 128)
                texts = batch.column(-1).to_pylist()
                found = pieces.sample([t or "" for t in texts], batch.column(-2).to_pylist())
                ids = [None if t is None else x for t, x in zip(texts, found)]
                lossless = [not t or pieces.decode(x.tolist()) == t for t, x in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in found], pa.int64()), pa.array(lossless)],
                    names=["doc_id", *keep, "pieces", "n_pieces", "lossless"],
                )

    schema = extended(rows.select("doc_id", *keep), "pieces array<int>, n_pieces long, lossless boolean")
    return rows.mapInArrow(per_batch, schema)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and text of encoded documents; null pieces give a null text."""
    ship_package(encoded.sparkSession)
    path = model or default_model()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(path, 1.0)
        for batch in batches:
            texts = [None if x is None else pieces.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(per_batch, extended(encoded.select("doc_id"), "text string"))
