"""WARC archives, personal data, and the trained models."""

from __future__ import annotations

import gzip
import hashlib
import io
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milpa.llm import language, personal, quality, warc
from rows import SCHEMA, documents


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 200
    html = [long, long, "x" * 999, "x" * 999, None, "", "\r\n\r\nWARC/1.1\r\n", long, "y" * 200_000]
    pages = [(i, None if i == 2 else f"http://h/{i} ü\r\n", h) for i, h in enumerate(html)]
    records = {int(r.page): r for r in warc.archive_round_trip(
        spark.createDataFrame(pages, "page_id long, url string, html string"), scratch).collect()}
    for i, text in enumerate(html):
        payload, r = (text or "").encode(), records[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        refers = "7" if text == long and i != 7 else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload == (None if refers else payload)
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_archives_are_refused():
    record = warc.format_record("1", "http://h", b"content", None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    # Damaged on purpose for this test.
    for old, new in ((b"content", b"c0ntent"), (b"content", b"content more")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(record).replace(old, new)))))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-20])))


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "card": r"[0-9]([\x20-]?[0-9])+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in text.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and personal.luhn(digits),
            "phone": lambda: 9 <= len(digits) <= 15}[kind]()


PIECES = st.sampled_from(["1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "a.b@c.d", "@", ".", " ",
                          "-", "+", "x@y", "é", "0", "00012", "4242424242424242", "(", "\n"])


@given(st.lists(PIECES, max_size=14).map("".join))
def test_basic_kinds_equal_their_patterns(text):
    found = personal.find_spans(text)
    for kind, pattern in PATTERNS.items():
        expected = [m.span() for m in re.finditer(pattern, text) if _valid(kind, m[0])]
        assert [(a, b) for k, a, b in found if k == kind] == expected


def test_further_identifiers():
    # All of these are made up for the test.
    text = ('IBAN: GB82 WEST 1234 5698 7654 32 THANKS https://ann:pw1@host.org/x http://host.org/a@b '
            'token = "0123456789abcdef0123" iban GB00WEST12345698765432')
    found = {kind: text[a:b] for kind, a, b in personal.find_spans(text) if kind not in PATTERNS}
    assert found == {"iban": "GB82 WEST 1234 5698 7654 32", "login": "ann:pw1", "secret": "0123456789abcdef0123"}


def test_secrets_of_any_length_and_case():
    # All of these are made up for the test.
    secrets = {"token": "e" * 5000, "TOKEN": "9233A8EC" * 5, "API_KEY": "k1" * 8, "SECRET_KEY": "s2" * 100 + "x",
               "password": "hunter2", "PASSWORD": "pw-1"}
    text = " ".join(f"{cue} = '{secret}'" for cue, secret in secrets.items()) + " token = 'short'"
    assert [text[a:b] for kind, a, b in personal.find_spans(text) if kind == "secret"] == list(secrets.values())


def test_very_long_runs_take_linear_time():
    for run in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "@" * 100_000, "+1" * 100_000, "1 " * 150_000,
                "token='" * 50_000, "token='" + "token=" * 50_000):
        personal.find_spans(run)


def test_personal_data_of_odd_rows(spark):
    docs, texts = documents(spark, extra=["é mail a@b.org"])
    spans = {r.doc_id: r.spans for r in personal.personal_data(docs).collect()}
    assert set(spans) == set(texts) and [tuple(s) for s in spans[max(texts)]] == [("email", 7, 14)]
    assert personal.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_languages_of_held_out_words(spark):
    random = np.random.default_rng(2)
    parts = {"en": ["th", "ing", "er", "ou", "sh"], "es": ["ción", "que", "ado", "ll", "ñ"]}
    rows = [(i, " ".join("".join(random.choice(parts[lang], 3)) for _ in range(30)), lang, None, None, "id", 0, "s", 0)
            for i in range(120) for lang in (["en", "es"][i % 2],)]
    rows += [(1000, None, "en", *rows[0][3:]), (1001, "12 — 34", None, *rows[0][3:]), (1002, "", "es", *rows[0][3:])]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language.identify_languages(docs, learn_from=docs.doc_id < 60, carry=docs.columns).collect()
    got = {r.document.doc_id: r for r in found}
    assert all(got[i].lang_pred == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(60, 120))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert language.identify_languages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_languages_are_learnt_in_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 20)
    random = np.random.default_rng(3)
    parts = {"en": ["th", "ing", "er", "ou", "sh"], "nah": ["tl", "huitz", "xoch", "cua", "tzin"]}
    rows = [(i, " ".join("".join(random.choice(parts[lang], 3)) for _ in range(30)), lang, *[None] * 6)
            for i in range(4000) for lang in ("nah" if i % 800 == 7 else "en",)]
    found = language.identify_languages(spark.createDataFrame(rows, SCHEMA)).filter("document.doc_id % 800 < 9")
    assert all(r.lang_pred == rows[r.document.doc_id][2] for r in found.collect())


def test_gradients_of_the_network():
    layer = language.Direction(np.random.default_rng(0))
    layer.inputs, layer.inner = layer.inputs.astype(np.float64), layer.inner.astype(np.float64)
    codes, trace = np.array([[1, 2, 1], [3, 1, 2]]), []
    errors = [np.ones((2, language.STATES))] * len(layer.read(codes, trace))
    for weights, gradient in zip((layer.inputs, layer.inner), layer.learn(trace, errors)):
        for place in ((1, 4), (2, 17), (3, 30)):
            before = weights[place]
            ends = []
            for step in (1e-4, -1e-4):
                weights[place] = before + step
                ends.append(sum(s.sum() for s in layer.read(codes)))
            weights[place] = before
            assert gradient[place] == pytest.approx((ends[0] - ends[1]) / 2e-4, rel=0.02, abs=2e-3)


def test_marginals_match_enumeration():
    random = np.random.default_rng(1)
    first, pull, chain = np.array([0, 3, 4, 8]), random.normal(0, 1, 8), random.normal(0, 1, (2, 2))
    good, pairs = quality.marginals(pull, first, chain)
    expected, moves = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        total, own, own_moves = 0, np.zeros(b - a), np.zeros((2, 2))
        for labels in np.ndindex(*[2] * (b - a)):
            score = np.exp(np.dot(pull[a:b], labels) + sum(chain[i, j] for i, j in zip(labels, labels[1:])))
            total += score
            own += score * np.array(labels)
            for i, j in zip(labels, labels[1:]):
                own_moves[i, j] += score
        expected[a:b] = own / total
        moves += own_moves / total
    assert np.allclose(good, expected) and np.allclose(pairs, moves)


def test_quality_tells_menus_from_prose(spark):
    random = np.random.default_rng(3)
    stock = ["rain", "fell", "on", "the", "maize", "all", "night"]
    prose = lambda: ". ".join(" ".join(random.choice(stock, 9)) for _ in range(5)) + ".\n" + "It rained.\n"
    menu = lambda: " | ".join(random.choice(stock, 30)) + "\n" + " | ".join(random.choice(stock, 9))
    rows = [(i, prose() if i % 2 else menu(), *[None] * 7) for i in range(100)] + [(500, None, *[None] * 7), (501, "", *[None] * 7)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(50, 100))
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1
    assert quality.score_quality(docs, labels.limit(0)).filter("score <> 0.5").count() == 0
