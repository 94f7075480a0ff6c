"""Removal of lines that many documents share, with DataFrame functions only.

Lines are exploded and hashed, documents are counted per hash, and a document's common
lines are found by position. Only documents that lose lines are put together anew,
from the stretches between the lines that go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milpa.llm.work import written

#: A line on more than 1 / SHARED of all rows is looked up in a broadcast table, which has at most SHARED lines.
SHARED = 1000
WHITE_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` but for those at the ascending positions ``gone``, joined again."""
    bounds = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    # A lambda variable holds both arrays, so that the text is split once and not once a stretch.
    whole = F.array(F.struct(lines.alias("lines"), bounds.alias("bounds")))

    def join(own: Column) -> Column:
        def stretch(i: Column) -> Column:
            before, after = F.get(own["bounds"], i), F.get(own["bounds"], i + 1)
            return F.slice(own["lines"], before + 2, after - before - 1)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(own["bounds"]) - 2), stretch)), "\n")

    return F.get(F.transform(whole, join), F.lit(0))


def drop_common_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Documents without the longer lines that at least ``least_docs`` documents hold.

    Lines are compared without white space at their ends and with A-Z in lower case;
    those of fewer than ``least_chars`` characters then always stay. The document
    with the largest id keeps a common line, as often as it holds it. Returns, per
    input row: ``id_col``, ``kept_text`` (the other lines, unchanged), ``n_lines``
    (before) and ``n_dropped``.

    Null and empty texts are one empty line. Rows with equal ids count as one
    document, and so do all rows without an id, which comes before every other;
    repeated rows get equal results. Other columns are ignored. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    stripped = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    long = (rows.select("id", "text_hash", F.posexplode(stripped).alias("pos", "line"))
            .filter(F.char_length("line") >= least_chars)
            .withColumn("line", F.translate("line", _UPPER, _LOWER)))
    found = written(long.select("id", "text_hash", "pos", F.xxhash64("line").alias("h"),
                                F.xxhash64(F.lit(1), "line").alias("g")), "lines")
    # Structs make a missing id countable.
    own = F.struct("id")
    common = written(found.groupBy("h", "g").agg(F.count_distinct(own).alias("holders"), F.max(own).alias("last"))
                     .filter(F.col("holders") >= least_docs), "common-lines")
    # The rows of a line that most documents hold would otherwise all meet in one task.
    hot = F.col("holders") > found.count() / SHARED
    marked = found.join(F.broadcast(common.filter(hot).drop("holders")), ["h", "g"], "left")
    rest = marked.filter("last is null").drop("last").join(common.filter(~hot).drop("holders"), ["h", "g"])
    gone = (marked.filter("last is not null").unionByName(rest).filter(~F.col("id").eqNullSafe(F.col("last.id")))
            .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    joined = rows.alias("d").join(gone.alias("g"), F.col("d.id").eqNullSafe(F.col("g.id"))
                                  & (F.col("d.text_hash") == F.col("g.text_hash")), "left")
    lines = F.split("text", "\n")
    return joined.select(
        F.col("d.id").alias(id_col),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(lines, F.col("gone"))).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
