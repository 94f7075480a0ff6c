"""Common lines, phrases and tokenizer alignment against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milpa.llm import alignment, lines, phrases, queries
from milpa.llm.queries import tokenizer_path
from rows import SCHEMA, documents


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _lined(spark):
    """Documents made up for the test, with lines that some of them share."""
    pick = random.Random(4)
    stock = ["All rights reserved by the growers of the valley.", "señal " * 8, "short line", "x" * 40, "y" * 39, "",
             "The weather station reports every fifteen minutes."]
    rows = []
    for i in range(60):
        own = [pick.choice(stock) for _ in range(pick.randint(0, 9))] + [f"a line of document {i % 50} " * 3]
        pick.shuffle(own)
        rows.append("\n".join(pick.choice([line, f" \t{line}\r", line.upper() if line.isascii() else line])
                              for line in own))
    return documents(spark, extra=rows)


def _without_common_lines(texts: dict, chars: int, docs: int) -> dict:
    holders = defaultdict(set)
    split = {k: (t or "").split("\n") for k, t in texts.items()}
    for k, own in split.items():
        for line in own:
            holders[_lower(line.strip(" \t\n\v\f\r"))].add(k)
    result = {}
    for k, own in split.items():
        kept = [line for line in own if len(key := _lower(line.strip(" \t\n\v\f\r"))) < chars
                or len(holders[key]) < docs or max(holders[key]) == k]
        result[k] = ("\n".join(kept), len(own), len(own) - len(kept))
    return result


@pytest.mark.parametrize(("chars", "least"), [(40, 5), (1, 2)])
def test_common_lines_match_brute_force(spark, chars, least):
    docs, texts = _lined(spark)
    got = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in lines.drop_common_lines(docs, chars, least).collect()}
    expected = _without_common_lines(texts, chars, least)
    assert got == expected
    assert sum(n for _, _, n in expected.values()) > 20


def test_common_lines_of_rows_without_or_with_equal_ids(spark):
    shared = "the same long line in every one of these rows"
    rows = [(None, f"{shared}\na"), (None, f"b\n{shared}"), (3, f"{shared}\nc"), (3, f"{shared}\nc"), (2, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.kept_text) for r in lines.drop_common_lines(docs, 40, 3).collect())
    assert got == [("2", ""), ("3", f"{shared}\nc"), ("3", f"{shared}\nc"), ("None", "a"), ("None", "b")]
    assert all(r.n_dropped == 0 for r in lines.drop_common_lines(docs, 40, 4).collect())


def test_common_lines_use_no_python_workers(spark):
    docs, _ = _lined(spark)
    plan = lines.drop_common_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan


def test_document_of_many_lines(spark):
    """Every other one of 60,000 lines goes; a scan of all lines for each would not end in time."""
    text = "\n".join(f"{'common ' * 6}{i // 2}" if i % 2 else f"own {i}" for i in range(60_000))
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string")
    got = {r.doc_id: (r.n_dropped, r.length) for r in
           lines.drop_common_lines(docs, 40, 3).withColumn("length", F.length("kept_text")).collect()}
    kept = len("\n".join(f"own {i}" for i in range(0, 60_000, 2)))
    assert got == {0: (30_000, kept), 1: (30_000, kept), 2: (0, len(text))}


def _phrases(rows, least, absorbed, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", _lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:-1], q[1:]) and 100 * b >= absorbed * a for q, b in often.items()):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("budget", [None, 300, 20])
def test_phrases_match_brute_force(spark, budget):
    """With one group, with common words extended to pairs, and with common pairs extended too."""
    pick = random.Random(9)
    extra = ["".join(pick.choice(["New York City", "the", "rain", "de la", "niño", "a"]) + pick.choice([" ", " ", "\t ", ". ", "\n"])
                     for _ in range(pick.randint(1, 80))) for _ in range(60)]
    docs, _ = documents(spark, extra=extra)
    expected = _phrases([(r.text, r.lang) for r in docs.collect()], 10, 50, 40)
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, 10, 50, 40, budget=budget).collect())
    assert got == expected
    assert {row[0] for row in expected} == {"en", "und"} and any(row[2].count(" ") == 2 for row in expected)


def test_phrase_scores_stay_exact_beyond_64_bits(spark):
    cases = [(10**13, 10**13 + 7, 3 * 10**13), (2**40 + 1, 2**41 + 1, 2**42 - 1), (10, 10, 10)]
    df = spark.createDataFrame(cases, "a long, l long, r long")
    got = [r[0] for r in df.select(phrases._score(F.col("a"), F.col("l"), F.col("r"))).collect()]
    assert got == [1_000_000 * a * a // (left * right) for a, left, right in cases]


@lru_cache(maxsize=1)
def _encoders():
    byte = Tokenizer.from_file(tokenizer_path())
    byte.encode_special_tokens = True
    return byte, sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def _groups(text):
    """Groups of (A ids, B ids) by plain loops over the tokens' bytes; none where bytes get lost."""
    if not text:
        return []
    byte, piece = _encoders()
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    a = [(i, bytes(byte_of[c] for c in byte.id_to_token(i))) for i in byte.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode())
         for i, p in ((i, piece.id_to_piece(i)) for i in piece.encode(text))]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
        return []
    groups, own, other, ends = [], [], [], [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = 0 if ends[0] <= ends[1] and a else 1
        number, token = (a, b)[side].pop()
        (own, other)[side].append(number)
        ends[side] += len(token)
        if ends[0] == ends[1]:
            groups.append((own, other))
            own, other = [], []
    return groups


def _aligned(texts: dict) -> dict:
    groups = {k: _groups(t) for k, t in texts.items()}
    links = {k: [pair for own, other in g for pair in product(own, other)] for k, g in groups.items()}
    counts = Counter(pair for own in links.values() for pair in set(own))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {k: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[k]),
                ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g),
                sum(counts[p] == best[p[0]] for p in links[k]), sum(counts[p] for p in links[k]))
            for k, g in groups.items()}


@pytest.mark.parametrize("at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_tokenizer_alignment_matches_brute_force(spark, at_once):
    """In one pass over all pairs, and in several over a few first ids each."""
    odd = ["<|endoftext|> and </s><s>", "a▁b", "日本語のテキスト、ไทย 🌧️", "   three  \n\n\t spaces   ", "\x00\x01 nul", "<0x0A>",
           "counterrevolutionaries' naïveté", "=" * 300, "0123456789" * 20, " ", " 　"]
    docs, texts = documents(spark, extra=odd)
    found = alignment.align_tokenizers(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"), pairs_at_once=at_once)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == _aligned(texts)


def test_alignment_does_not_depend_on_chunks(monkeypatch):
    """Tokens of one or two bytes; the texts in between have none."""
    sizes = np.array([1, 2, 1, 2])
    texts = [([0, 1, 0], [1, 2, 2]), ([], []), ([1, 1], [3, 0, 2]), ([2], [0]), ([], [])]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([np.array(t[side], "<u2").tobytes() for t in texts]) for side in (0, 1)], ["a", "b"])
    seen = []
    for size in (1, 4, 100):
        monkeypatch.setattr(alignment, "CHUNK_TOKENS", size)
        found = [x for _, x in alignment._Reader((sizes, sizes)).chunks([batch])]
        seen.append([np.concatenate([getattr(x, name) for x in found]).tolist() for name in ("a", "b", "pair", "times")])
    assert seen[0] == seen[1] == seen[2] and len(seen[0][2]) == 9


def test_pair_hash_numbers_its_keys_and_no_others():
    random_ = np.random.default_rng(1)
    for size in (0, 1, 70, 20_000):
        keys = np.unique(random_.integers(0, 2**40, size))
        numbers = alignment.PairHash(keys)
        assert sorted(numbers.find(keys)) == list(range(len(keys)))
        assert (numbers.find(random_.integers(2**41, 2**42, 500)) == -1).all()


def test_jobs_return_digests_of_their_results(spark, scratch):
    docs, texts = _lined(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    kept = {r.doc_id: tuple(r)[1:] for r in queries.common_lines(spark, scratch).collect()}
    assert kept == {k: (n, gone, digest(text)) for k, (text, n, gone) in _without_common_lines(texts, 40, 5).items()}
    aligned = {r.doc_id: tuple(r)[1:] for r in queries.tokenizer_alignment(spark, scratch).collect()}
    assert aligned == {k: (*sizes, best, total, digest(groups) if groups else "")
                       for k, (*sizes, groups, best, total) in _aligned(texts).items()}
    found = sorted(tuple(r) for r in queries.collocations(spark, scratch).collect())
    assert found == _phrases([(r.text, r.lang) for r in docs.collect()], 10, 50, 2000)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lines.drop_common_lines(none).count() == 0
    assert phrases.mine_phrases(none).count() == 0
    assert alignment.align_tokenizers(none, tokenizer_path(), tokenizer_path("piece_bpe_32k.model")).count() == 0


def _peak(work) -> int:
    """Bytes held at most while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_alignment_holds_few_tokens_at_once():
    ids = np.random.default_rng(2).integers(0, 500, (600, 1000)).astype("<u2")
    cells = pa.array([row.tobytes() for row in ids], pa.binary())
    reader = alignment._Reader((np.ones(500, np.int64), np.ones(500, np.int64)))
    batch = pa.RecordBatch.from_arrays([cells, cells], ["a", "b"])
    links = []
    assert _peak(lambda: links.extend(int(found.times.sum()) for _, found in reader.chunks(iter([batch])))) < 32 << 20
    assert sum(links) == ids.size


def test_phrases_are_merged_in_small_lots():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(1000)) for i in range(1, 1201)])
    batch = pa.RecordBatch.from_arrays([texts, pa.array(["es"] * 1200)], ["text", "lang"])
    sizes = [len(lot.first) for lot in phrases._lots(iter([batch]))]
    assert sum(sizes) == 1200 * 999 and max(sizes) < 800_000
