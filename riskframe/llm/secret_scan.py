"""Secrets in texts: known forms, and strings that pass for random.

Keys and tokens are drawn at random from the alphabet of an encoding; names, paths and words
are not. Every long string in a known encoding takes three tests: a chi-squared test that
its symbols are uniform, a runs test and a test of serial correlation. Over all strings of
the corpus of like length, the Benjamini-Hochberg procedure then decides which are not
random; those are ordinary, all others are reported. Strings of a length are judged among
themselves, because the tests find structure in long strings far more easily than in short
ones. Only counts by length and p-value leave the tasks.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.rows import extended, stored
from riskframe.session import ship_package

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6
#: In this order where spans start together.
KINDS = ("assign", "access", "hex", "random")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Where a whole run is in no encoding, such as a key in a URL path, its parts are tried in
#: this order.
PARTS = tuple(re.compile(p) for p in ("[A-Za-z0-9_-]{20,}", "[A-Za-z0-9+/]{20,}", "[A-Za-z0-9]{20,}"))
#: Encodings by alphabet, smallest first, with what a string of one must hold.
ENCODINGS = (
    ("0123456789ABCDEF", ("[0-9]", "[A-F]")),
    ("0123456789abcdef", ("[0-9]", "[a-f]")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ("[A-Z]", "[2-7]")),
    ("abcdefghijklmnopqrstuvwxyz234567", ("[a-z]", "[2-7]")),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", ("[0-9]", "[A-Z]")),
    ("0123456789abcdefghijklmnopqrstuvwxyz", ("[0-9]", "[a-z]")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", ("[A-Z]", "[a-z]")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", ("[A-Z]", "[a-z]")),
)
_SYMBOLS = [({c: i for i, c in enumerate(alphabet)}, [re.compile(n) for n in needs]) for alphabet, needs in ENCODINGS]
#: Upper length of each class judged by itself; longer strings form the last class.
LENGTHS = (24, 32, 48, 64, 128)
#: Of the strings found to be ordinary, the share that may in truth be random.
FALSE_DISCOVERY_RATE = 0.05
#: p-values are counted in tenths of a power of ten, down to 1e-20.
STEPS = 200


def symbols(string: str) -> tuple[np.ndarray, int] | None:
    """The string as numbers in its encoding, and the size of the alphabet."""
    for places, needs in _SYMBOLS:
        if all(n.search(string) for n in needs) and all(c in places for c in string):
            return np.array([places[c] for c in string]), len(places)
    return None


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(values: np.ndarray, size: int) -> float:
    """The probability that random symbols look as uneven as these, over all three tests
    (the smallest of the three p-values, times three)."""
    n = len(values)
    # With five cells, those of the 64-symbol alphabets end about where its classes and half
    # classes do, which is where words and random strings differ most.
    cells = 5 if n < 80 else 16
    seen = np.bincount(values * cells // size, minlength=cells)
    expected = n * np.bincount(np.arange(size) * cells // size, minlength=cells) / size
    chi, free = float(((seen - expected) ** 2 / expected).sum()), cells - 1
    # Wilson and Hilferty's normal form of the chi-squared distribution
    uneven = _tail(((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))
    high = values * 2 >= size
    up = int(high.sum())
    down = n - up
    mean = 1 + 2 * up * down / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    runs = 2 * _tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    centred = values - (size - 1) / 2
    power = float((centred**2).sum())
    serial = 2 * _tail(abs(float((centred[1:] * centred[:-1]).sum())) / power * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uneven, runs, serial))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned secrets, access keys and hexadecimal keys."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    return sorted(spans)


def encoded(run: str) -> list[tuple[int, int, tuple[np.ndarray, int]]]:
    """(start, end, symbols) of the run if it is in a known encoding, else of its parts that are."""
    whole = symbols(run)
    if whole:
        return [(0, len(run), whole)]
    found = []
    for part in PARTS:
        for m in part.finditer(run):
            if not any(start < m.end() and m.start() < end for start, end, _ in found) and (coded := symbols(m[0])):
                found.append((m.start(), m.end(), coded))
    return sorted(found, key=lambda f: f[0])


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, length class, step of the p-value) of strings in a known encoding that
    touch no known form."""
    found = []
    for m in CANDIDATE.finditer(text):
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        for start, end, coded in encoded(m[0]):
            p = randomness(*coded)
            step = STEPS if p < 1e-20 else int(-10 * math.log10(p))
            found.append((m.start() + start, m.start() + end, int(np.searchsorted(LENGTHS, end - start)), min(step, STEPS)))
    return found


def ordinary_from(counts: dict[int, int], rate: float = FALSE_DISCOVERY_RATE) -> int:
    """The lowest step at which strings count as ordinary, given how many strings of a length
    class have each step (Benjamini-Hochberg on the counts)."""
    total, below, limit = sum(counts.values()), 0, STEPS + 1
    for step in sorted(counts, reverse=True):
        below += counts[step]
        if 10 ** (-step / 10) <= rate * below / total:
            limit = step
    return limit


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _number_of(kind: str) -> Column:
    # The function has one parameter: a second one would receive the span's place in the array.
    found = F.filter("known", lambda s: s["kind"] == KINDS.index(kind))
    return F.size(found).cast("long").alias(f"n_{kind}")


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Per document: doc_id; n_assign, n_access, n_hex and n_random; base_sha256, a digest of
    the known forms; and spans, all findings as kind:start:end in code points, end exclusive.

    A null text counts as an empty one, which has no findings. Repeated rows each return a
    row, and count each in the decision on random strings."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    known_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    other_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("length_class", pa.int32()), ("step", pa.int32())]))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = known_forms(text)
                known.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
                others.append([dict(zip(("start", "end", "length_class", "step"), s)) for s in candidates(text, spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, known_type), pa.array(others, other_type)], names=["doc_id", "known", "others"]
            )

    schema = extended(
        rows.select("doc_id"),
        "known array<struct<start:bigint,kind:int,end:bigint>>, "
        "others array<struct<start:bigint,end:bigint,length_class:int,step:int>>",
    )
    found = stored(rows.mapInArrow(per_batch, schema), "secret-candidates")
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    # at most one row per length class and step
    for r in found.select(F.inline("others")).groupBy("length_class", "step").count().collect():
        counts[r["length_class"]][r["step"]] = r["count"]
    limits = F.array(*[F.lit(ordinary_from(counts[i], rate)) for i in range(len(LENGTHS) + 1)])
    random = F.transform(
        F.filter("others", lambda s: s["step"] < F.element_at(limits, s["length_class"] + 1)),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")),
    )
    return found.withColumn("random", random).select(
        "doc_id", *[_number_of(kind) for kind in KINDS[:3]], F.size("random").cast("long").alias("n_random"),
        F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
