"""The pipeline's stages keep columns and clean documents, and end in packed sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from milpa.llm import mixing
from milpa.llm.work import written
from rows import SCHEMA, documents, words


def test_stages_on_odd_rows(spark):
    docs, texts = documents(spark)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, kept, ""), "stage")
        assert kept.columns == docs.columns, name
    assert kept.filter("text is null").count() == 0
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0


def test_documents_without_usable_labels_stay(spark):
    docs, texts = documents(spark)
    lettered = sorted(t for t in texts.values() if t and any(map(str.isalpha, t)))
    for unlabelled in (docs.withColumn("lang", F.lit(None).cast("string")),
                       docs.withColumn("doc_id", F.when(F.col("lang").isNull(), F.col("doc_id")))):
        assert sorted(r.text for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()) == lettered


def test_found_languages_fill_labels_and_choose_documents(spark):
    """Two made-up languages; a third of the documents has no label, and one has a wrong one."""
    pick = random.Random(3)
    stock = {"aa": ["tolo", "moto", "lomo", "oto"], "bb": ["risk", "sirk", "krisi", "iski"]}
    truth = {i: ("aa", "bb")[i % 2] for i in range(120)}
    rows = [(i, " ".join(pick.choices(stock[lang], k=30)), None if i % 3 == 0 else "bb" if i == 4 else lang)
            for i, lang in truth.items()] + [(500, "42", None), (501, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert found == {**truth, 4: "bb"}
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", keep=["aa"]).collect()}
    assert kept == {i for i, lang in truth.items() if lang == "aa"}


def test_mixing_takes_documents_whole(spark):
    docs, texts = documents(spark)
    got, sizes, targets = defaultdict(int), defaultdict(list), {}
    for r in corpus_pipeline.mixed_sources(spark, docs, "").collect():
        assert r.text == texts[r.doc_id]
        got[r.source] += len(words(r.text))
    for r in mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect():
        sizes[r.source].append(r.size)
        targets[r.source] = r.target
    assert len(targets) == 4
    for source, target in targets.items():
        assert abs(got[source] - target) <= max(sizes[source]) / 2 + mixing.BLOCK_WORDS


def test_run(spark, sf_small):
    out = corpus_pipeline.run(spark, os.path.join(sf_small))
    rows = out.select("doc_id", "sequence_id", "offset", "length").collect()
    total = sum(r.length for r in rows)
    assert total > 0 and len({r.sequence_id for r in rows}) <= 1.1 * total / 1024 + 2
