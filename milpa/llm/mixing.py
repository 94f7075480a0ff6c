"""Mixing of document sources to target weights.

The mix is counted in equal blocks of words. Sainte-Laguë apportionment gives
each source a whole number of blocks by its target, and then splits a source's
blocks over its shards by their size. A shard's documents stand in one line, in
an order that a seed fixes; the first blocks of that line are taken, going
round again where more is asked for than the line holds. A mix of whole documents
fills a source's shards one after the other instead, so that only one document of the
source stands where its words run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.llm.work import written

#: Words in a block, the unit that sources are given.
BLOCK_WORDS = 16
#: A source is taken at most so many times over.
MOST_PASSES = 3
#: Shards of each source at least, and documents in a shard on average at most.
LEAST_SHARDS, SHARD_ROWS = 64, 1_000_000


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str], by: list[str], weight: str, seats: str) -> DataFrame:
    """Sainte-Laguë apportionment: add ``quota``, each party's share of its group's seats.

    ``seats`` (equal in all rows of a group) go one by one to the party with the
    highest quotient weight / (2k - 1) for its k-th seat; ties go by ``by``, the
    columns that name a party. Only quotients near the last seat are compared:
    a slightly larger and a slightly smaller divisor bound every party's share.
    Parties without weight get none.
    """
    group = Window.partitionBy(*within)
    n, total = F.count("*").over(group), F.sum(weight).over(group)
    share = F.when(total > 0, F.col(weight) / total).otherwise(0.0)
    low = F.greatest(F.floor(share * (F.col(seats) - n / 2) + 0.5) - 1, F.lit(0))
    high = F.floor(share * (F.col(seats) + n / 2) + 0.5) + 1
    bounded = parties.select("*", low.cast("long").alias("_low"), high.cast("long").alias("_high"))
    bounded = bounded.withColumn("_left", F.col(seats) - F.sum("_low").over(group))
    rest = (bounded.filter(F.col(weight) > 0)
            .withColumn("_k", F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))))
            .withColumn("_place", F.row_number().over(
                group.orderBy((F.col(weight) / (2 * F.col("_k") - 1)).desc(), *by, "_k"))))
    won = rest.groupBy(*within, *by).agg(F.count_if(F.col("_place") <= F.col("_left")).alias("_won"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*within, *by]]
    return (bounded.alias("a").join(won.alias("b"), same, "left")
            .select(*[F.col(f"a.{c}") for c in parties.columns],
                    (F.col("_low") + F.coalesce("_won", F.lit(0))).alias("quota")))


def source_targets(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share the
    size of the whole corpus. No target exceeds ``MOST_PASSES`` times its source's
    size; the excess is shared among the others by weight. With the sources ordered
    by that cap per weight, the first whose cap is not reached fixes the rate for
    itself and all later ones.
    """
    every = Window.partitionBy("_all")
    named = (sources.withColumn("_all", F.lit(0))
             .withColumn("_no", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
             .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.col("_no") % len(weights) + 1).cast("int")))
             .withColumn("_cap", F.col("source_size") * float(MOST_PASSES)))
    line = every.orderBy(F.col("_cap") / F.col("_weight"), "_no")
    before = F.sum("_cap").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cap")
    onward = F.sum("_weight").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rate = (F.sum("source_size").over(every) - before) / onward
    rated = named.withColumn("_rate", rate).withColumn("_order", F.row_number().over(line))
    open_rate = F.when(F.col("_rate") <= F.col("_cap") / F.col("_weight"), F.col("_order"))
    rated = rated.withColumn("_rate", F.min_by("_rate", open_rate).over(every))
    target = F.least(F.col("_cap"), F.coalesce("_rate", F.lit(0.0)) * F.col("_weight"))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 7, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", whole: bool = False) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns, per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``taken`` (words, repeats counted, at most
    ``MOST_PASSES`` times the size). Null and empty texts have size 0 and are
    taken 0 times; documents without a source form one of their own. Rows with
    equal id and size are interchangeable. The same input and seed give the same
    mix. An empty table gives an empty result.

    With ``whole``, documents are only taken whole: ``taken`` is a multiple of the
    size, and a source's words miss its blocks by at most half a document.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                word_count(F.col(text_col)).alias("size")), "sizes")
    shards = max(LEAST_SHARDS, sized.count() // SHARD_ROWS)
    placed = F.xxhash64(F.lit(seed), F.col("id"))
    sized = sized.withColumn("shard", F.pmod(placed, F.lit(shards)).cast("int"))
    by_shard = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    targets = source_targets(by_shard.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights)
    every = Window.partitionBy("_all")
    targets = (targets.withColumn("_all", F.lit(0))
               .withColumn("blocks", F.round(F.sum("target").over(every) / BLOCK_WORDS).cast("long")))
    quotas = (apportion(targets, ["_all"], ["source"], "target", "blocks")
              .select("source", "source_size", "target", F.col("quota").alias("source_blocks")))
    parts = (by_shard.alias("s").join(quotas.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source")))
             .select("s.*", "source_size", "target", "source_blocks"))
    if whole:
        words = F.least(F.col("source_blocks") * BLOCK_WORDS, F.col("source_size") * MOST_PASSES)
        rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
        before = F.sum("shard_size").over(Window.partitionBy("source").orderBy("shard")) - F.col("shard_size")
        left = F.greatest(words - rounds * F.col("source_size") - before, F.lit(0))
        parts = parts.withColumn("asked", rounds * F.col("shard_size") + F.least(left, F.col("shard_size")))
    else:
        parts = apportion(parts, ["source"], ["shard"], "shard_size", "source_blocks")
        parts = parts.withColumn("asked", F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * MOST_PASSES))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col("id")), "id", "size")
    stood = sized.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("asked") / F.col("shard_size"))).otherwise(0).cast("long")
    joined = (stood.alias("d").join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                    & (F.col("d.shard") == F.col("p.shard")))
              .withColumn("_passes", passes)
              .withColumn("_rest", F.col("asked") - F.col("_passes") * F.col("shard_size")))
    part = F.greatest(F.least(F.col("end"), F.col("_rest")) - (F.col("end") - F.col("size")), F.lit(0))
    if whole:
        part = F.when(part * 2 >= F.col("size"), F.col("size")).otherwise(0)
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("_passes") * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mix: each repeated as often as it is taken.

    A document at the edge of a shard's last block keeps only the words taken, with
    the white space between them. Columns stay as they are; ids of repeated
    documents repeat. Rows with equal ids count as one document, which is taken as
    often as all of them together.
    """
    plan = (taken.filter(F.col("taken") > 0).groupBy(F.col(id_col).alias("id"))
            .agg(F.max("size").alias("size"), F.sum("taken").alias("taken")).select(F.struct("*").alias("p")))
    # Two struct columns keep the names of both sides apart.
    single = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("d")).dropDuplicates(["id"])
    joined = single.join(plan, F.col("id").eqNullSafe(F.col("p.id")))
    whole = F.floor(F.col("p.taken") / F.col("p.size")).cast("int")
    rest = (F.col("p.taken") % F.col("p.size")).cast("int")
    copies = F.concat(F.array_repeat(F.col("p.size").cast("int"), whole),
                      F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    copied = joined.select("d", F.col("p.size").alias("size"), F.explode(copies).alias("words"))
    text = F.col("d")[text_col]
    # Each part is a word with the white space after it; white space before the first word is a part of its own.
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.when(F.col("words") == F.col("size"), text).otherwise(
        F.array_join(F.slice(parts, F.lit(1), F.col("words") + lead), ""))
    return copied.select(*[(cut if c == text_col else F.col("d")[c]).alias(c) for c in docs.columns])
