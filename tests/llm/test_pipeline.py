"""The corpus pipeline on a small made-up table."""

from __future__ import annotations

import os
import sys
import tempfile

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_documents_and_columns(spark):
    english = "the cat sat on the mat and then it went to the old house by the river"
    german = "der hund lief durch den wald und dann ging er in das alte haus am fluss"
    rows = [(i, f"{english if i % 2 else german} {i}" * 3, "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    rows += [(100, rows[0][1], "de", "s1"), (101, None, None, None), (102, "", "en", "s1"), (103, "123 456", None, "s2"), rows[0]]
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "kept") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row_key string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_key"], name
        ids.append(sorted(r.doc_id for r in docs.collect()))
    assert ids[0] == sorted([*range(60), 0, 100]) and ids[1] == list(range(60))
    assert set(ids[2]) <= set(ids[1]) and set(ids[3]) <= set(ids[2])
    pieces = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in pieces.collect()) == ids[3] and pieces.where("not lossless").count() == 0
