"""Top-k search, source mixing and packing."""

from __future__ import annotations

import json
import os
import struct
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from milpa.llm import mixing, packing, topk
from milpa.llm.queries import tokenizer_path
from rows import SCHEMA, documents, words


def test_top_k_matches_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    centres = random.normal(0, 1, (8, 6))
    vectors = {i: [float(x) for x in centres[i % 8] + random.normal(0, 0.05, 6)] for i in range(700)}
    vectors |= {700: vectors[0], 701: vectors[0], 702: None, 703: [None] * 6, 704: [float("nan")] * 6,
                705: [0.0] * 6, 706: [float("inf")] + [0.0] * 5}
    rows = spark.createDataFrame(list(vectors.items()), "id long, embedding array<float>")
    rows = rows.select("id", topk.whole_vector(F.col("embedding")).alias("vector"))
    whole = {r.id: np.array(r.vector) for r in rows.collect() if r.vector is not None}
    assert set(vectors) - set(whole) == {702, 703, 704, 706}
    monkeypatch.setattr(topk, "BLOCK_ROWS", 150)
    got = {tuple(r) for r in topk.top_k(rows.filter("id % 50 = 0"), rows, 5).collect()}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected
    few = rows.filter("id < 3")
    assert topk.top_k(few, few, 5).count() == 6
    assert topk.top_k(few.limit(0), few.limit(0), 5).count() == 0


def test_search_holds_a_tile_of_scores():
    """All scores of these queries would take 128 MB at once."""
    random = np.random.default_rng(8)
    data, ids = random.integers(-99, 99, (4096, 8)).astype(float), np.arange(4096)
    tracemalloc.start()
    try:
        best = topk.search(data, ids, data, ids, 3)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
    for q in (0, 77, 4095):
        scores = data[ids != q] @ data[q]
        assert best.scores[q].tolist() == sorted(scores.tolist(), reverse=True)[:3]


def test_cover_tree_covers_its_points():
    vectors = np.repeat(np.random.default_rng(1).normal(0, 1, (12, 4)), 40, axis=0)
    vectors += np.random.default_rng(2).normal(0, 0.01, vectors.shape)
    stack, leaves = [topk.cover_tree(vectors)], 0
    while stack:
        node = stack.pop()
        assert (np.linalg.norm(vectors[node.points] - node.centre, axis=1) <= node.radius + 1e-9).all()
        if node.children:
            assert sorted(np.concatenate([c.points for c in node.children])) == sorted(node.points)
        leaves += not node.children
        stack += node.children
    assert leaves > 5


def test_apportionment_is_sainte_lague(spark):
    random = np.random.default_rng(6)
    cases = [(g, p, float(w), int(seats)) for g, seats in enumerate([0, 1, 7, 100, 5])
             for p, w in enumerate([0, *random.integers(1, 50, 6)] if g < 4 else [3, 3, 3])]
    got = {(r.g, r.p): r.quota for r in mixing.apportion(
        spark.createDataFrame(cases, "g int, p int, w double, seats long"), ["g"], ["p"], "w", "seats").collect()}
    expected = dict.fromkeys(got, 0)
    for g, seats in {(c[0], c[3]) for c in cases}:
        for _ in range(seats):
            _, p = max((w / (2 * expected[g, p] + 1), -p) for group, p, w, _ in cases if group == g)
            expected[g, -p] += 1
    assert got == expected


def test_mix_meets_targets(spark):
    docs, texts = documents(spark)
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(words(t)) for k, t in texts.items()}
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source_size, r.target].append(r)
    assert len(by_source) == 4
    for (_, target), own in by_source.items():
        assert target <= 3 * own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.02, abs=64)
    assert sum(target for _, target in by_source) == pytest.approx(sum(r.size for r in rows))
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns
    out = defaultdict(list)
    for r in mixed.collect():
        out[r.doc_id].append(r.text)
        assert texts[r.doc_id].startswith(r.text)
    assert {k: sum(len(words(t)) for t in v) for k, v in out.items()} == {r.doc_id: r.taken for r in rows if r.taken}


def test_targets_stop_at_three_passes(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 5)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (1, 2, 3)).collect()}
    # b and the documents without a source reach three times their size; a does too in the next round.
    assert got == {"a": pytest.approx(267.5), "b": 30, "c": pytest.approx(802.5), None: 15}


def test_packing_round_trip(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer_path()
    reference = tokenizers.Tokenizer.from_file(path)
    odd = ["<|endoftext|> ends<|endoftext|>", "tabs\t\t and    spaces \n\n", "it's WE'LL 12345678", "日本語 🙂 é", "a" * 9000]
    docs, texts = documents(spark, extra=odd)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, length=256).collect():
        ids = struct.unpack(f"<{r.length}I", r.tokens)
        pieces[r.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in texts.items():
        own, ids = sorted(pieces[key]), []
        for number, (piece, start, part) in enumerate(own):
            assert (piece, start) == (number, len(ids)) and (number == 0 or len(part) == 256)
            ids += part
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256


def test_best_fit_closes_the_fullest_bin():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert [bins.place(n) for n in (5, 4, 2, 1)] == [(3, 0), (3, 5), (2, 8), (3, 9)]
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (5, 6, 8, 4, 5)] == [(0, 0), (1, 0), (2, 0), (0, 5), (3, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, tokenizer_path()).count() == 0
    assert os.path.exists(tokenizer_path()) and json.load(open(tokenizer_path(), encoding="utf-8"))["model"]
