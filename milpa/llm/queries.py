"""Jobs over a folder of landed tables, one per operator, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.llm import (
    alignment, exact, language, lines, mixing, packing, personal, phrases, quality, repeats, simhash, topk, warc,
)
from milpa.sources.tables import table_path

TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer, by default the byte-level BPE definition, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 35 words that occur more than once."""
    kept = repeats.remove_repeats(_read(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, through a digest index of their own."""
    return exact.deduplicate(_read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), words=3, distance=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every 50th embedding."""
    vectors = _read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk.whole_vector(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors.filter("id % 50 = 0"), vectors, k=5)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(_read(spark, folder, "documents"), weights=(1, 2, 3))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every tokenised piece in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_read(spark, folder, "documents"), tokenizer_path(), length=1024)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id",
                         "offset")


def _fold(folds: int) -> Column:
    """Number of the fold, 0 to folds - 1, that a document falls in by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside fold 0 of 5."""
    held_out = _fold(5) == 0
    labels = _read(spark, folder, "labels").filter(~held_out)
    scored = quality.score_quality(_read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside fold 2 of 4."""
    held_out = _fold(4) == 2
    found = language.identify_languages(_read(spark, folder, "documents"), learn_from=~held_out)
    return found.select("document.*", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                                   "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives and read back."""
    pages = _read(spark, folder, "pages")
    id_type = pages.schema["page_id"].dataType
    return warc.archive_round_trip(pages).select(
        F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the basic kinds' spans."""
    found = personal.personal_data(_read(spark, folder, "documents"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in basic]
    own = F.filter("spans", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *counts, F.sha2(listed(own), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.mine_phrases(_read(spark, folder, "documents"), least=10, absorbed=50, top=2000)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual their pairs are."""
    found = alignment.align_tokenizers(_read(spark, folder, "documents"), tokenizer_path(), tokenizer_path(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the long lines that five documents or more share."""
    kept = lines.drop_common_lines(_read(spark, folder, "documents"), least_chars=40, least_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
