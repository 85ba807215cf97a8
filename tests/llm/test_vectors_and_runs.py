"""Vector codes, exact search and periodic runs against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from strata.llm import vector_search
from strata.llm.periodic_runs import periodic_runs
from strata.llm.vector_codes import codebook_digest, compress_vectors
from strata.llm.vector_search import top_products
from strata.workspace import Lakehouse

VECTORS = "vec_id long, embedding array<float>, label int, values string, id string, part int, length string"


def embeddings(spark, vectors, start=0):
    """Vectors with odd ones among them, and columns whose names the operators use themselves."""
    odd = [None, [1.0, None, 0.0, 0.5], [float("nan"), 0.0, 0.0, 0.0], [0.0, float("-inf"), 0.0, 0.0]]
    return spark.createDataFrame([(start + i, v, None if i % 3 else i % 2, "x", "y", 7, "z") for i, v in enumerate([*vectors, *odd])], VECTORS)


def random_vectors(seed, n, width=4):
    rng = random.Random(seed)
    return [[rng.randint(-999, 999) / 128 * 2.0 ** rng.randint(-3, 2) for _ in range(width)] for _ in range(n)]


def brute_codes(vectors, parts, entries, rounds):
    rows = [[math.floor(256 * x) for x in v] for v in vectors]
    size = len(rows[0]) // parts
    cut = [[tuple(r[p * size:(p + 1) * size]) for p in range(parts)] for r in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        gaps = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in book]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(c[p], books[p])[0], []).append(c[p])
            books[p] = [tuple(sum(xs) // len(xs) for xs in zip(*groups[e])) if e in groups else old for e, old in enumerate(books[p])]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [([k for k, _ in f], sum(e for _, e in f)) for f in found], books


@pytest.mark.parametrize("n", [3, 60])
def test_codes_match_brute_force(spark, n):
    vectors = random_vectors(n, n) + [[0.5] * 4] * 2
    want, books = brute_codes(vectors, parts=2, entries=8, rounds=2)
    coded, codebook = compress_vectors(embeddings(spark, vectors), Lakehouse.create(spark, "test"), keep=("label",), parts=2, entries=8)
    rows = {r["vec_id"]: r for r in coded.collect()}
    assert [(rows[i]["codes"], rows[i]["error"]) for i in range(len(vectors))] == want
    assert len(rows) == len(vectors) and rows[1]["label"] is None and rows[3]["label"] == 1
    assert [[tuple(e) for e in codebook[:, a:a + 2].tolist()] for a in (0, 2)] == books
    assert len(codebook_digest(codebook, 2)) == 64


def test_vectors_of_several_lengths_end_in_zeros(spark):
    coded, codebook = compress_vectors(embeddings(spark, [[1.0, 2.0], [1.0, 2.0, 0.0, 0.0], []]), Lakehouse.create(spark, "test"), parts=2)
    rows = {r["vec_id"]: r for r in coded.collect()}
    assert codebook.shape == (3, 4) and rows[0]["codes"] == rows[1]["codes"] and rows[2]["error"] == 0


def test_search_sends_no_vectors_to_every_executor(spark, monkeypatch, capsys):
    """Each part of the vectors needs a copy of the queries; all these copies together fit no single machine."""
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 50)
    table = embeddings(spark, random_vectors(6, 220))
    top_products(table, table.where("vec_id % 3 = 0"), Lakehouse.create(spark, "test"), k=5).explain()
    plan = capsys.readouterr().out
    assert "BroadcastExchange" in plan and "Generate explode" not in plan


@pytest.mark.parametrize("block, bucket, width", [(8192, 1024, 4), (50, 16, 4), (50, 16, 2)])
def test_search_matches_brute_force(spark, monkeypatch, block, bucket, width):
    """Several buckets and blocks, both ways of pruning, and many equal products."""
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BUCKET_VECTORS", bucket)
    vectors = random_vectors(5, 220, width) + [[0.0] * width, [2.0] * width, [2.0] * width, [-1.0] * width]
    table = embeddings(spark, vectors)
    found = top_products(table.union(table.where("vec_id = 221")), table.where("vec_id % 3 = 0"), Lakehouse.create(spark, "test"), k=5)
    rows = [[math.floor(64 * x) for x in v] for v in vectors]
    want = []
    for q in range(0, len(rows), 3):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], r)), i) for i, r in enumerate(rows) if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_fewer_candidates_than_asked_for(spark):
    table = embeddings(spark, [[1.0], [2.0]])
    assert sorted(map(tuple, top_products(table, table, Lakehouse.create(spark, "test")).collect())) == [(0, 1, 1, 8192), (1, 1, 0, 8192)]


def test_empty_vector_tables(spark):
    table = embeddings(spark, []).limit(0)
    assert compress_vectors(table, Lakehouse.create(spark, "test"))[0].collect() == []
    assert top_products(table, table, Lakehouse.create(spark, "test")).collect() == []


def brute_runs(words):
    found = {}
    for period in range(len(words) // 4, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found[start, end + period - start] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (0, 5, 30, 200, 400)] + ["a " * 300, "x \u00e9 \u00e9\t\u00e9 \u00e9 \n\u00e9 \u00e9 y", None, " \n "]
    for _ in range(60):
        piece = rng.choices(["one", "two", "\u4e09"], k=rng.randint(1, 7))
        texts.append(" ".join(rng.choices("xyz", k=3) + piece * rng.randint(2, 9) + piece[:2] + piece * rng.randint(0, 5)))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, id string, runs string").coalesce(2)
    rows = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words)
        assert sorted(tuple(r) for r in rows[i]["runs"]) == runs, text
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeats)
        assert [(r["start"], r["period"]) for r in rows[i]["runs"]] == sorted((r["start"], r["period"]) for r in rows[i]["runs"])


def test_a_long_text_of_one_word(spark):
    (row,) = periodic_runs(spark.createDataFrame([(1, "again " * 300_000)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1)] and row["collapsed"] == "again"
