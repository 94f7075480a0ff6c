"""Documents and pages whose ids are missing or given twice."""

from __future__ import annotations

import uuid
from collections import Counter

import corpus_pipeline
from milpa.llm import exact, language, mixing, packing, personal, quality, repeats, simhash, topk, warc
from milpa.llm.queries import tokenizer_path
from milpa.llm.work import written
from rows import SCHEMA

# All texts are invented for these tests.
TEXTS = ["Rain fell on the maize all night long", "The river rose and took the old bridge",
         "Nobody had counted the boats before noon", "Seven letters arrived without any stamps"]
IDS = [None, None, 5, 5]


def _documents(spark):
    rows = [(i, t, "en", "s", None, "id", 0, "size", None) for i, t in zip(IDS, TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_operators_keep_rows_without_ids(spark):
    docs = _documents(spark)
    rows = exact.add_to_index(docs, f"test_digests_{uuid.uuid4().hex[:8]}").collect()
    assert [r.kept for r in rows] == [True] * 4
    both = docs.unionByName(docs.selectExpr("9L as doc_id", *docs.columns[1:]).filter("text like 'Rain%'"))
    rows = exact.add_to_index(both, f"test_digests_{uuid.uuid4().hex[:8]}").collect()
    assert Counter((r.doc_id, r.kept) for r in rows) == {(None, False): 1, (None, True): 1, (5, True): 2, (9, True): 1}
    labels = spark.createDataFrame([(5, 1), (None, 0)], "doc_id long, quality int")
    for result in (repeats.remove_repeats(docs), simhash.near_duplicates(docs), mixing.mix_sources(docs),
                   packing.pack_documents(docs, tokenizer_path()), quality.score_quality(docs, labels),
                   personal.personal_data(docs)):
        assert Counter(r.doc_id for r in result.collect()) == Counter(IDS)
    assert Counter(r.document.doc_id for r in language.identify_languages(docs).collect()) == Counter(IDS)


def test_vectors_without_ids_take_no_part(spark):
    rows = spark.createDataFrame([(None, [1, 2]), (1, [3, 4]), (2, [5, 6])], "id long, vector array<long>")
    assert {(r.query_id, r.id) for r in topk.top_k(rows, rows).collect()} == {(1, 2), (2, 1)}


def test_pages_without_ids_are_stored(spark, scratch):
    html = "<p>rain</p>" * 200
    pages = spark.createDataFrame([(None, None, html), (3, None, html), (None, None, "x")],
                                  "page_id long, url string, html string")
    rows = warc.archive_round_trip(pages, scratch).collect()
    assert sorted((r.page or "", r.record_type, r.payload_bytes) for r in rows) == [
        ("", "response", 1), ("", "response", len(html)), ("3", "response", len(html))]


def test_pipeline_keeps_every_text(spark):
    docs = kept = _documents(spark)
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:4]]
    for stage in stages:
        kept = written(stage(spark, kept, ""), "stage")
        assert kept.columns == docs.columns and {r.text for r in kept.collect()} <= set(TEXTS)
        if stage is not stages[-1]:
            assert sorted(r.text for r in kept.collect()) == sorted(TEXTS)


def test_repeated_rows_are_mixed_once(spark):
    docs = _documents(spark).filter("text like 'Seven%'")
    twice = docs.unionByName(docs)
    taken = mixing.mix_sources(twice)
    words = sum(len(r.text.split()) for r in mixing.mixed_documents(twice, taken).collect())
    assert words == sum(r.taken for r in taken.collect()) > 0
