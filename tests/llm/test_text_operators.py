"""Corpus operators against brute-force versions, exact round trips and held-out accuracy,
on small made-up tables with nulls, empty and repeated rows."""

from __future__ import annotations

import glob
import hashlib
import math
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskframe.llm import chat, exact_dedup, language_id, mixing, piece_sampling, queries, secret_scan, simhash
from riskframe.llm import token_shards, url_filter, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts; a repeated id; null ids and sources."""
    long_text = "one two three four five " * 20000
    rows = [(5, "a  b", "en", "x"), (3, "a\tb", "en", "x"), (3, "a\tb", "en", "x"), (3, "other words", "en", "y"),
            (7, None, None, None), (8, "", "en", "x"), (9, " ", "en", None), (10, long_text, "en", "z"),
            (None, "a b", "en", "x"), (None, None, None, None), (11, "12345 !!", None, "y"), (12, "▁ 日本 🎉\n", "ja", "y")]
    return documents(spark, rows).cache()


def test_exact_duplicates(odd):
    got = exact_dedup.duplicate_report(odd).collect()
    assert len(got) == odd.count()
    groups = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in odd.collect())
    sizes = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in groups.items()}
    assert all(r.group_size == sizes[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == {k: 1 for k in sizes}
    same = hashlib.sha256(b"a b").hexdigest()
    assert {r.keep_id for r in got if r.text_sha256 == same} == {3}
    left = exact_dedup.drop_exact_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(sizes)


def test_digest_index_drops_what_it_knows(spark, odd):
    folder = tempfile.mkdtemp(prefix="digests-")
    index = exact_dedup.DigestIndex(spark, "known_texts", f"{folder}/index", buckets=4)
    exact_dedup.classify(odd, index).collect()
    before = index.rows().count()
    new = documents(spark, [(1, "a b", "en", "x"), (2, "new text", "en", "x")])
    got = {r.doc_id: (r.kept, r.keep_id) for r in exact_dedup.classify(new, index).collect()}
    assert got == {1: (False, 3), 2: (True, 2)} and index.rows().count() == before + 1


def naive_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd):
    base = "The quick brown fox jumps over a lazy dog while many small birds sing in the old green tree".split()
    rows = [(100 + i, " ".join([*base * 12, f"end{i}"]), "en", "x") for i in range(12)]
    docs = odd.unionByName(documents(spark, rows))
    got = simhash.near_duplicates(docs).collect()
    prints = {(r.doc_id, naive_fingerprint(r.text)) for r in docs.collect()}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == prints
    component = {p: p for _, p in prints}
    for _ in component:
        component = {p: min(component[q] for q in component if (p ^ q).bit_count() <= 3) for p in component}
    first = {}
    for i, p in prints:
        if i is not None:
            first[component[p]] = min(i, first.get(component[p], math.inf))
    assert all(r.component_id == first[component[int(r.fingerprint, 16)]] for r in got)
    assert simhash.drop_near_duplicates(docs).count() == len(first)


def test_every_pair_within_three_bits_is_found(spark):
    draw = np.random.default_rng(1)
    base = [int(x) for x in draw.integers(0, 1 << 63, 20)]
    values = sorted({b ^ sum(1 << int(k) for k in draw.choice(64, n, replace=False)) for b in base for n in range(5)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(pairs) == len(want) and {frozenset(p) for p in pairs} == want


def test_mix_meets_targets(spark, odd):
    rows = [(1000 + i, "w " * (1 + i * 7 % 90), "en", f"s{i % 5}" if i % 11 else None) for i in range(600)]
    docs = odd.where("n_chars < 1000").unionByName(documents(spark, rows))
    mix = mixing.mix_sources(docs).withColumn("source", F.lit(None))
    got = mix.collect()
    total = sum(r.size for r in got)
    per_source = {(r.source_size, r.target): 0 for r in got}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        per_source[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in per_source.items())
    assert sum(t for _, t in per_source) == pytest.approx(1.5 * total)
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "taken").collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.taken)
    assert sorted(map(key, again)) == sorted(map(key, got))


def test_positions_follow_the_schedule(spark):
    docs = documents(spark, [(i, "word " * 10, "en", "only") for i in range(400)])
    got = mixing.mix_sources(docs, schedules=(((0.0, 0.0), (1.0, 2.0)),), share=1.0).collect()
    # the integral of a weight rising from zero is the square of progress
    places = np.sort([r.position for r in got])
    assert np.allclose(places**2, np.arange(400) / 400, atol=1e-6)


def test_pieces_decode_exactly_and_repeat(spark, odd):
    first = piece_sampling.encode_sampled(odd)
    assert first.where("not lossless").count() == 0
    texts = sorted((r.doc_id or 0, r.text or "") for r in odd.collect())
    assert sorted((r.doc_id or 0, r.text or "") for r in piece_sampling.decode_pieces(first).collect()) == texts
    key = lambda df: Counter((r.doc_id, str(r.pieces)) for r in df.collect())
    assert key(first) == key(piece_sampling.encode_sampled(odd.repartition(5)))


def test_pieces_follow_the_lattice_distribution():
    lattice = piece_sampling.PieceLattice(piece_sampling.default_model())
    score = {lattice.bytes_of[i]: s for i, s in zip(lattice.piece_ids.tolist(), lattice.scores.tolist())}

    def paths(text):
        if not text:
            return {(): 1.0}
        return {(text[:n], *rest): math.exp(score[text[:n]]) * p
                for n in range(1, len(text) + 1) if text[:n] in score for rest, p in paths(text[n:]).items()}

    want = paths(b" them")
    total = sum(want.values())
    draws = lattice.sample(["them"] * 40000, list(range(40000)))
    seen = Counter(tuple(lattice.bytes_of[i] for i in ids) for ids in draws)
    assert all(abs(seen[p] / 40000 - w / total) < 0.01 for p, w in want.items()) and set(seen) <= set(want)


def test_training_order_round_trip(odd):
    folder = tempfile.mkdtemp(prefix="shards-") + "/out"
    where = token_shards.write_training_order(odd, folder).collect()
    assert sorted(r.slot for r in where) == list(range(len(where)))
    shards = [open(f, "rb") for f in sorted(glob.glob(f"{folder}/part-*"))]
    encoding = token_shards.tokenizer(token_shards.default_ranks())
    tokens = []
    for r in sorted(where, key=lambda r: (r.doc_ids[0] is None, r.slot)):
        shards[r.shard].seek(0)
        row = next(token_shards.read_sequences(shards[r.shard], r.slot % token_shards.SHARD_SEQUENCES))
        tokens += row[: r.n_tokens].tolist()
    want = Counter(t for r in odd.collect() for t in [*encoding.encode_ordinary(r.text or ""), token_shards.END_TOKEN])
    assert Counter(tokens) == want


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000])
def test_slots_are_a_permutation(total):
    assert sorted(token_shards.training_slots(np.arange(total), total)) == list(range(total))


def test_url_rules(spark):
    cases = [("http://WWW.Example.com/en/1?x", "www.example.com/en/", "allow"), ("https://a.example.com/en/", "example.com/en/", "block"),
             ("https://example.com", None, "allow"), ("x://shop.com/de#top", "com/", "allow"), ("x://b.net/es/", "net/es/", "block"),
             ("x://mynet/es/", None, "allow"), ("no scheme", None, "allow"), (None, None, "allow"), ("", None, "allow")]
    pages = spark.createDataFrame([(i, u, "<p>") for i, (u, _, _) in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(cases)}


def test_digest_collisions_do_not_match(monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    path = tempfile.mkdtemp(prefix="list-") + "/list"
    url_filter.write_list([("a.com", "/", "block"), ("b.com", "/", "allow")], path)
    assert url_filter.DigestList(path).find(["b.com/", "c.com/", "a.com/"]) == ["allow", None, "block"]


def test_languages_of_held_out_documents(spark, sf001, odd):
    got = queries.document_languages(spark, sf001)
    both = got.join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right = both.where("lang = lang_pred").count() / both.count()
    assert right > 0.98
    found = {r.doc_id: r.lang_pred for r in language_id.detect_languages(odd, F.lit(False)).collect()}
    assert found[7] == found[8] == found[9] == found[11] == "und" and found[10] == "en"


def test_texts_in_languages_nobody_labelled_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # sentences made up for this test, in Russian, Chinese, Greek, Polish, Turkish and Vietnamese
    foreign = ["Старый дом стоял у реки, и каждый вечер в его окнах горел свет.", "Да.", "老房子在河边，每天晚上窗户里都亮着灯。",
               "Το παλιό σπίτι στεκόταν δίπλα στο ποτάμι.", "Stary dom stał nad rzeką i każdego wieczoru w jego oknach paliło się światło.",
               "Eski ev nehrin kıyısında duruyordu ve her akşam pencerelerinde ışık yanıyordu.", "Ngôi nhà cũ đứng bên bờ sông và mỗi tối cửa sổ đều sáng đèn."]
    foreign += [t * 10000 for t in foreign[:1]]
    longest = docs.orderBy(F.length("text").desc()).first().text
    clean = ["Von.", "that", "A", longest * 20]
    more = documents(spark, [(-1 - i, t, None, "x") for i, t in enumerate(foreign)] + [(10**6 + i, t, None, "x") for i, t in enumerate(clean)])
    left = Counter(r.doc_id for r in language_id.drop_unknown_languages(docs.unionByName(more)).select("doc_id").collect())
    assert left == Counter(r.doc_id for r in docs.select("doc_id").collect()) + Counter(10**6 + i for i in range(len(clean)))


def test_perspectives(spark):
    # an invented chat of three speakers, with a forged marker
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (2, 0, None, "?")]
    got = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter((r.conv_id, r.perspective) for r in got) == {(1, "ann"): 4, (1, "bob"): 4, (1, "cy"): 4, (2, "unknown"): 1}
    for r in got:
        trained = r.rendered[r.loss_start : r.loss_end]
        assert bool(trained) == (r.speaker == r.perspective) == (r.role == "assistant")
        assert r.rendered.count(chat.END) == 1 and (not trained or trained.endswith(chat.END))


def test_secrets(spark):
    # credentials made up for this test
    random_key = "q7RkV2mXz9LbT4wYc8NfJ3hGs6DpA1eU"
    texts = [f'token = "{"0a1b2c3d" * 5}"', "secret: abc token=12345", f"key {random_key} end", "AKIA" + "Z9" * 8,
             "TheVeryLongClassNameOfSomeModule2", None, "plain words"]
    docs = documents(spark, [(i, t, "en", "x") for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    assert got[0].spans == "assign:0:49,hex:9:49" and (got[0].n_assign, got[0].n_hex) == (1, 1)
    assert got[0].base_sha256 == hashlib.sha256(got[0].spans.encode()).hexdigest()
    assert got[2].spans == f"random:4:{4 + len(random_key)}" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].spans == "access:0:20" and not any(got[i].spans for i in (1, 4, 5, 6))


def test_secrets_are_counted_by_kind(spark):
    # credentials made up for this test
    access, key = "AKIA" + "Z9" * 8, "0a1b2c3d" * 4
    texts = [key, f"{access} {key} {key}", f"{key} password=hunter22 {access} token: abcdef1 secret=abcdef2"]
    got = secret_scan.find_secrets(documents(spark, [(i, t, "en", "x") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in got} == {0: (0, 0, 1), 1: (0, 1, 2), 2: (3, 1, 1)}


def test_random_strings_of_every_encoding_are_tested():
    # keys drawn for this test
    draw = np.random.default_rng(3)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for alphabet in (digits + lower, digits + lower.upper(), lower + "234567", digits + "abcdef", lower + lower.upper()):
        keys = ["".join(draw.choice(list(alphabet), 22)) for _ in range(200)]
        steps = [found[0][3] for k in keys if (found := secret_scan.candidates(f"key {k} end", []))]
        assert len(steps) > 190 and np.mean(np.array(steps) < 20) > 0.9, alphabet
    key = "q7RkV2mXz9LbT4wYc8NfJ3hGs6DpA1eU"
    for before in ("/my-app/", "/my_app/v1+"):
        assert [f[:2] for f in secret_scan.candidates(before + key, [])] == [(len(before), len(before) + len(key))]


def test_nearest_neighbours(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    copy = vectors.where("vec_id = 3").first().embedding
    more = [(10000 + i, copy) for i in range(60)] + [(20000, None), (20001, [0.0] * 64), (20002, [float("nan")] * 64), (20003, [1.0, 2.0])]
    every = vectors.unionByName(spark.createDataFrame(more, "vec_id long, embedding array<float>"))
    got = vector_search.nearest(every, F.col("vec_id") % 20 == 0, shard_vectors=200).collect()
    rows = [(r.vec_id, r.embedding) for r in every.where("size(embedding) = 64 and not isnan(embedding[0]) and embedding[1] != 0").collect()]
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    hits = asked = 0
    for q, v in rows:
        if q % 20 == 0:
            scores = matrix @ np.array(v, float)
            best = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:20]
            mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
            assert [r["rank"] for r in mine] == list(range(1, 21))
            hits += len({r.vec_id for r in mine} & set(ids[best].tolist()))
            asked += 20
    assert hits / asked >= 0.95
    assert not {r.query_id for r in got} & {20000, 20001, 20002}


def test_empty_tables(spark):
    docs = documents(spark, [])
    for f in (exact_dedup.duplicate_report, exact_dedup.drop_exact_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates,
              mixing.curriculum, mixing.mixed_documents, piece_sampling.encode_sampled, secret_scan.find_secrets,
              token_shards.write_training_order, language_id.drop_unknown_languages):
        assert f(docs).count() == 0, f
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
