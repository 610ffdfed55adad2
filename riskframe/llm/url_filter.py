"""URL verdicts from a filter list held as a sorted digest array.

The list is one file: 64-bit digests of all rules in ascending order, and the rules' full
strings beside them. Tasks memory-map it, so the tasks of a machine share one copy. Every
URL probes it with each suffix of its host joined to each rule-length prefix of its path, by
vectorised binary search; a hit counts only if the stored string is equal, so a digest
collision never changes a verdict.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from riskframe.llm.rows import extended
from riskframe.session import ship_package

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or without `://`."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def write_list(rules: Iterable[tuple[str, str, str]], path: str) -> None:
    """Writes the list file: the number of rules, their digests in ascending order, the end
    of each string, then the strings themselves (verdict initial, host and path).

    A rule given twice keeps its first verdict. The list is built in the memory of one
    machine, at about 100 bytes a rule."""
    verdicts: dict[str, str] = {}
    for host, prefix, verdict in rules:
        verdicts.setdefault(host.translate(_LOWER) + prefix, verdict)
    entries = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in verdicts.items())
    strings = [(verdict[0] + rule).encode() for _, rule, verdict in entries]
    with open(path, "wb") as out:
        np.array([len(entries)], np.uint64).tofile(out)
        np.array([e[0] for e in entries], np.uint64).tofile(out)
        np.cumsum([len(s) for s in strings], dtype=np.uint64).tofile(out)
        out.write(b"".join(strings))


class DigestList:
    """A list file, memory-mapped."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, np.uint64, 1)[0])
        self.digests = np.memmap(path, np.uint64, "r", 8, (n,)) if n else np.zeros(0, np.uint64)
        self.ends = np.memmap(path, np.uint64, "r", 8 + 8 * n, (n,)) if n else self.digests
        self.strings = np.memmap(path, np.uint8, "r", 8 + 16 * n) if n else self.digests

    def entry(self, i: int) -> str:
        start = int(self.ends[i - 1]) if i else 0
        return self.strings[start : int(self.ends[i])].tobytes().decode()

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict for each key, or None where the list lacks it."""
        out: list[str | None] = [None] * len(keys)
        if not len(self.digests) or not keys:
            return out
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        near = np.minimum(at, len(self.digests) - 1)
        for k in np.flatnonzero(self.digests[near] == wanted):
            i = int(near[k])
            while i < len(self.digests) and self.digests[i] == wanted[k]:
                entry = self.entry(i)
                if entry[1:] == keys[k]:
                    out[k] = "allow" if entry[0] == "a" else "block"
                i += 1
        return out


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, otherwise: str = "allow") -> DataFrame:
    """Judges every URL: page_id, host, path, rule and verdict.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path.
    The longest fitting rule decides; a URL that the list lacks gets `otherwise`. A null URL
    or one without `://` has an empty host and path and fits no rule."""
    spark = pages.sparkSession
    ship_package(spark)
    rules = list(rules)
    name = f"url-list-{uuid.uuid4().hex[:12]}"
    local = os.path.join(tempfile.mkdtemp(prefix="url-list-"), name)
    write_list(rules, local)
    spark.sparkContext.addFile(local)  # copies it to every executor
    lengths = sorted({len(prefix) for _, prefix, _ in rules})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = DigestList(SparkFiles.get(name))
        for rows in batches:
            parts = [split_url(u) for u in rows["url"]]
            keys: list[str] = []
            owners: list[int] = []
            for i, (host, path) in enumerate(parts):
                if host:
                    starts = [0, *(m.end() for m in re.finditer(r"\.", host))]
                    found = [host[s:] + path[:n] for s in starts for n in lengths if n <= len(path)]
                    keys += found
                    owners += [i] * len(found)
            best: list[tuple[str | None, str]] = [(None, otherwise)] * len(parts)
            for key, i, verdict in zip(keys, owners, known.find(keys)):
                if verdict and len(key) > len(best[i][0] or ""):
                    best[i] = (key, verdict)
            yield pd.DataFrame({
                "page_id": rows["page_id"],
                "host": [p[0] for p in parts],
                "path": [p[1] for p in parts],
                "rule": [b[0] for b in best],
                "verdict": [b[1] for b in best],
            })

    schema = extended(pages.select("page_id"), "host string, path string, rule string, verdict string")
    return pages.select("page_id", "url").mapInPandas(judge, schema)
