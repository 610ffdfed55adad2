"""Loads that stop and run again, columns of any name, training order, and texts of extreme
shape."""

from __future__ import annotations

import os
import sys
import time

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from riskframe.llm import exact_dedup, language_id, mixing, piece_sampling, simhash, token_shards
from riskframe.llm.rows import in_file_order, stored

OWN_COLUMNS = ["row_key", "row", "score", "lang_pred", "passes", "_position", "position", "net.value", "_text"]


def documents(spark, n=40):
    words = "the cat sat on the mat and then it went to the old house by the river near a long road".split()
    rows = [(i, " ".join(words[i % 50 * j % 19] for j in range(1, 30)) + f" {i % 50}", "en", f"s{i % 3}", *[f"{c} {i}" for c in OWN_COLUMNS]) for i in range(n)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *OWN_COLUMNS])


@pytest.mark.parametrize("step", [
    exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates, mixing.mixed_documents, language_id.drop_unknown_languages,
])
def test_columns_of_any_name_keep_their_values(spark, step):
    docs = documents(spark)
    got = step(docs)
    assert got.columns == docs.columns
    before = {r.doc_id: tuple(r) for r in docs.collect()}
    rows = got.collect()
    assert rows and all(tuple(r) == before[r.doc_id] for r in rows)


def test_a_load_that_stops_keeps_the_same_documents(spark, tmp_path, monkeypatch):
    first, second = documents(spark, 20), documents(spark, 60)
    index = exact_dedup.DigestIndex(spark, "rerun_texts", str(tmp_path / "index"), buckets=2)
    assert exact_dedup.drop_exact_duplicates(first, index, "monday").count() == 20
    add, calls = exact_dedup.DigestIndex.add, []

    def stopping(self, digests, load):
        if calls:
            raise KeyboardInterrupt
        calls.append(load)
        add(self, digests, load)

    monkeypatch.setattr(exact_dedup.DigestIndex, "add", stopping)
    with pytest.raises(KeyboardInterrupt):
        exact_dedup.drop_exact_duplicates(second, index, "tuesday")
    monkeypatch.undo()
    for _ in range(2):
        kept = exact_dedup.drop_exact_duplicates(second, index, "tuesday")
        assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(20, 50))
    assert exact_dedup.drop_exact_duplicates(second, index, "wednesday").count() == 0
    index.forget()


def test_new_indexes_leave_the_catalog(spark):
    exact_dedup.duplicate_report(documents(spark)).collect()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("digest_index_")]


def test_training_order_survives_storage(spark):
    docs = documents(spark, 200)
    mixed = stored(mixing.mixed_documents(docs), "mixed")
    got = [r.doc_id for r in in_file_order(mixed).orderBy("place").collect()]
    mix = mixing.mix_sources(docs).select("doc_id", "row_key", "taken", "size", "positions").collect()
    want = sorted((p, r.row_key, r.doc_id) for r in mix if r.taken for p in r.positions[: int(r.taken / r.size + 0.5)])
    assert got == [doc for _, _, doc in want]
    pieces = corpus_pipeline.training_pieces(spark, mixed, "").collect()
    assert sorted(r.place for r in pieces) == list(range(len(got)))
    twice = {}
    for r in pieces:
        twice.setdefault(r.doc_id, []).append(tuple(r.pieces))
    repeated = [samples for samples in twice.values() if len(samples) == 2]
    assert len(repeated) > 20 and all(a != b for a, b in repeated)


def test_long_runs_of_white_space():
    encoding = token_shards.tokenizer(token_shards.default_ranks())
    for text in (" " * 5_000_000 + "end", "a" + "\n" * 1_000_000 + " b", "plain text  with spaces "):
        assert encoding.decode(token_shards.encode(encoding, text)) == text
    assert token_shards.encode(encoding, "plain  text\n") == encoding.encode_ordinary("plain  text\n")


def test_a_million_characters_without_a_space():
    pieces = piece_sampling.lattice(piece_sampling.default_model(), 1.0)
    text = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(1_000_000))
    start = time.monotonic()
    found = pieces.sample([text, "short text"], [1, 2])
    assert time.monotonic() - start < 60
    assert pieces.decode(found[0].tolist()) == text and pieces.decode(found[1].tolist()) == "short text"
