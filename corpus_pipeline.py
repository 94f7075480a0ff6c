"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns the columns of
``documents``; the last returns packed pieces. Between stages the documents are
written as Parquet to the shared work folder, so a lost executor or a stage that
fails costs no more than that stage.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.llm import exact, language, mixing, packing, simhash
from milpa.llm.queries import tokenizer_path
from milpa.llm.work import written
from milpa.sources.tables import table_path


#: Names a document by its id and text, as ids can be missing or given twice.
KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of each document whose key is in ``kept``."""
    return keyed.join(kept.select(KEY), KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str,
                   keep: Collection[str] | None = None) -> DataFrame:
    """Name the language of documents that come without one, and keep those in the languages ``keep`` (all).

    A document is in the language that the network finds in its text, whatever its
    label says; ``lang`` is only filled in where it is null. Documents in no language
    go: those without a text or without a letter in it. Where labels are missing and
    no language can be learnt, all others stay as they are. Repeated rows are treated
    alike; an empty table stays empty.
    """
    found = language.identify_languages(docs, carry=docs.columns)
    named = F.col("lang_pred") != language.UNKNOWN
    wanted = named if keep is None else named & F.col("lang_pred").isin(*keep)
    lettered = language.lettered(F.col("document.text"))
    lang = F.coalesce("document.lang", F.when(named, F.col("lang_pred")))
    return (found.filter(wanted | ~named & lettered)
            .select(*[lang.alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns]))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id.

    White space counts as one space; null and empty texts are one text. Of rows that
    repeat both id and text one stays; an empty table stays empty.
    """
    keyed = _keyed(docs)
    rows = exact.deduplicate(keyed, id_col=KEY, order_col="doc_id")
    return _only(keyed, rows.filter("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Null texts and texts without words are one group. Of rows that repeat both id and
    text one stays; an empty table stays empty.
    """
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, words=3, distance=3, id_col=KEY)
    return _only(keyed, groups.filter(F.col(KEY) == F.col("component_id")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents, some of them repeatedly, so that sources come near their target weights.

    Null texts and texts without words are not taken; documents without a source form
    one of their own. Repeated rows count as one document; an empty table stays empty.
    """
    keyed = _keyed(docs)
    return mixing.mixed_documents(keyed, mixing.mix_sources(keyed, id_col=KEY, whole=True), id_col=KEY).drop(KEY)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens.

    Null and empty texts are an end token; repeated rows are packed as often as they
    occur. An empty table gives an empty result.
    """
    return packing.pack_documents(docs, tokenizer_path(), length=1024)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_documents),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
