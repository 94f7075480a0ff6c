"""Exact duplicate removal against a persistent index of text digests.

The index is a table of one row per distinct text: the SHA-256 digest of the
text with its white space normalised, and the id of the document that stays. It
is bucketed and sorted by digest, so a new batch meets it in a sort-merge join
that moves the batch only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milpa.llm.work import written
from milpa.session import new_work_dir

#: Buckets of a new index. Larger corpora need more: about a bucket per 10 million texts.
INDEX_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex of a text whose runs of white space became one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def add_to_index(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text",
                 buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Deduplicate a batch of documents against ``index`` and append its new texts to it.

    ``index`` names a table, created on first use below the shared work folder.
    Returns, per input row: ``id_col``, ``keep_id`` (the document that stays for
    this text, perhaps of an earlier batch), ``group_size`` (rows of this batch
    with the text), ``kept`` and ``text_sha256``. Of equal texts in one batch the
    smallest id stays; rows that repeat both id and text are kept or dropped
    together, and a row without an id stays only where no row with one has its
    text. A batch that is added again keeps the same documents. An empty
    batch gives an empty result. One writer at a time.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    _append(rows, index, buckets)
    return _looked_up(rows, index, id_col)


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order_col: str | None = None,
                buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Deduplicate a whole corpus through an index of its own, which is dropped in the end.

    The half of the documents with the smaller ids is indexed first; the other half then
    brings only texts that the index lacks. ``order_col`` is a numeric column in whose order
    the ids are, by default the id itself; rows without a value there come last. The result
    is that of ``add_to_index`` with all documents in one batch.
    """
    spark = docs.sparkSession
    index = f"text_digests_{uuid.uuid4().hex[:12]}"
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(order_col or id_col).alias("place"),
                               text_digest(F.col(text_col)).alias("digest")), "digests")
    middle = rows.approxQuantile("place", [0.5], 0.01)
    early = F.coalesce(F.col("place") <= F.lit(middle[0] if middle else None), F.lit(False))
    _append(rows.filter(early), index, buckets)
    _append(rows.filter(~early), index, buckets)
    found = written(_looked_up(rows, index, id_col), "duplicates")
    spark.sql(f"DROP TABLE {index}")
    return found


def _append(rows: DataFrame, index: str, buckets: int) -> None:
    """Add the digests that ``index`` lacks, each with the smallest id of its rows."""
    spark = rows.sparkSession
    fresh = rows.groupBy("digest").agg(F.min("id").alias("keep_id"))
    known = spark.catalog.tableExists(index)
    if known:
        fresh = fresh.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    writer = (fresh.repartition(buckets, "digest").write.format("parquet").mode("append")
              .bucketBy(buckets, "digest").sortBy("digest"))
    if not known:
        writer = writer.option("path", new_work_dir(spark, "digest-index"))
    writer.saveAsTable(index)


def _looked_up(rows: DataFrame, index: str, id_col: str) -> DataFrame:
    """Each row with the document that the index keeps for its text."""
    kept = (rows.groupBy("digest").agg(F.count("*").alias("group_size")).hint("merge")
            .join(rows.sparkSession.table(index).select("digest", "keep_id"), "digest"))
    return rows.join(kept, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
