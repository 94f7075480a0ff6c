"""Mining of phrases whose words occur together more often than apart.

Phrases are counted in a suffix tree over words that is cut off below the third word.
The tree is too large for one machine, so it is partitioned by prefix:

1. Every word is counted. A word that starts more suffixes than a group may hold is
   extended to prefixes of two words, and those that are still too frequent to three.
2. The prefixes are gathered into groups that fit the memory of a task.
3. Each group's subtrees are built by themselves. The totals of their nodes are the
   phrases' counts.

Tasks merge equal suffixes before they send them, so the commonest phrase costs one
entry for each quarter of a million words of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.llm.text import Words, binary_array, binary_parts, chunks, mix, split_words, unpacked
from milpa.llm.work import written
from milpa.session import ship_to_workers

#: Suffixes in a group, and groups at most: beyond that many, groups grow with the corpus.
GROUP_SUFFIXES, MOST_GROUPS = 2_000_000, 1 << 20
#: Suffixes that a task merges before it sends them.
LOT_SUFFIXES = 1 << 18
UNKNOWN = "und"

#: Lower case for A-Z, and a line feed for every character that ends a piece.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[np.frombuffer(b".,;:!?\v\f\r", np.uint8)] = ord("\n")


class Suffixes(NamedTuple):
    """Keys of the word at every place and of the two after it; 0 beyond the end of a piece."""

    first: np.ndarray
    second: np.ndarray
    third: np.ndarray


def _joined(*keys: np.ndarray) -> np.ndarray:
    """One key for a prefix of several words."""
    out = keys[0]
    for key in keys[1:]:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + key)
    return out


def _folded(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """Chunk by chunk: the words of the folded texts, the text each word is in, and the texts' languages."""
    data, offsets = binary_parts(batch["text"])
    langs = batch["lang"].to_pylist()
    for row, end in chunks(offsets):
        own = offsets[row:end + 1]
        words = split_words(_FOLD[data[own[0]:own[-1]]], own - own[0])
        yield words, np.repeat(np.arange(end - row), np.diff(words.first)), langs[row:end]


def _keys(words: Words, texts: np.ndarray, langs: list[str]) -> np.ndarray:
    """A key for each word that also tells its language, never 0."""
    salt = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], dtype=np.uint64)
    return np.maximum(mix(words.hashes() + salt[texts]), np.uint64(1))


def _suffixes(words: Words, texts: np.ndarray, langs: list[str]) -> Suffixes:
    keys = _keys(words, texts, langs)
    breaks = np.concatenate([[0], np.cumsum((words.data >= 0x0A) & (words.data <= 0x0D))])
    piece = breaks[words.starts]
    bound = np.zeros(len(keys) + 2, dtype=bool)
    bound[:max(len(keys) - 1, 0)] = (piece[1:] == piece[:-1]) & (texts[1:] == texts[:-1])
    later = np.append(keys, np.zeros(2, np.uint64))
    n = len(keys)
    second = np.where(bound[:n], later[1:n + 1], np.uint64(0))
    third = np.where(bound[:n] & bound[1:n + 1], later[2:n + 2], np.uint64(0))
    return Suffixes(keys, second, third)


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
    """The suffixes of two words or more, LOT_SUFFIXES or a little more at a time."""
    held, size = [], 0
    for batch in batches:
        for chunk in _folded(batch):
            own = _suffixes(*chunk)
            held.append([keys[own.second > 0] for keys in own])
            size += len(held[-1][0])
            if size >= LOT_SUFFIXES:
                yield Suffixes(*map(np.concatenate, zip(*held)))
                held, size = [], 0
    if size:
        yield Suffixes(*map(np.concatenate, zip(*held)))


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _merged(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``columns`` in order, the first column leading, with their summed counts."""
    if not len(counts):
        return columns, counts
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.add.reduceat(counts[order], starts)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``f`` of every ``word`` of each ``lang``, with the word's ``key``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, text, langs in _folded(batch):
                keys, first, counts = np.unique(_keys(words, text, langs), return_index=True, return_counts=True)
                raw = words.data.tobytes()
                own = [raw[a:b] for a, b in zip(words.starts[first], words.stops[first])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[t] for t in text[first]], pa.string()), _signed(keys),
                     pa.array(own, pa.binary()).cast(pa.string()), pa.array(counts)], ["lang", "key", "word", "f"])

    return (texts.mapInArrow(count, "lang string, key long, word string, f long")
            .groupBy("lang", "key").agg(F.min("word").alias("word"), F.sum("f").alias("f")))


_PAIRS = "a long, b long, key long, f long"


def _count_pairs(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Occurrences ``f`` and joined ``key`` of all two-word prefixes that begin with one of the ``frequent`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _lots(batches):
            chosen = _member(own.first, frequent)
            (first, second), counts = _merged([own.first[chosen], own.second[chosen]], np.ones(chosen.sum(), np.int64))
            yield pa.RecordBatch.from_arrays([_signed(first), _signed(second), _signed(_joined(first, second)),
                                              pa.array(counts)], ["a", "b", "key", "f"])

    return texts.mapInArrow(count, _PAIRS).groupBy("a", "b", "key").agg(F.sum("f").alias("f"))


class Partition(NamedTuple):
    """Which group builds the subtree of a prefix."""

    #: Words, and pairs of words by their joined key, that are too frequent to be prefixes themselves.
    words: np.ndarray
    pairs: np.ndarray
    #: Prefixes are dealt into cells by key, and successive cells gathered into groups.
    groups: np.ndarray

    def group(self, own: Suffixes) -> np.ndarray:
        prefix = own.first.copy()
        longer = np.flatnonzero(_member(own.first, self.words))
        prefix[longer] = _joined(own.first[longer], own.second[longer])
        longest = longer[_member(prefix[longer], self.pairs)]
        prefix[longest] = _joined(prefix[longest], own.third[longest])
        return self.groups[prefix.view(np.int64) % len(self.groups)]


def partition_prefixes(texts: DataFrame, words: DataFrame, budget: int | None = None) -> tuple[Partition, DataFrame]:
    """Choose prefixes and their groups; also returns the counts of the pairs that had to be extended.

    No list here is longer than about four times MOST_GROUPS: at most that many prefixes
    of a length can each hold more than a group's share of the suffixes.
    """
    total = words.agg(F.sum("f")).first()[0] or 0
    budget = budget or max(GROUP_SUFFIXES, total // MOST_GROUPS)
    loads = np.zeros(4 * (total // budget + 1), dtype=np.int64)

    def settle(prefixes: DataFrame) -> np.ndarray:
        """Deal the prefixes that fit a group into cells; returns the keys of the others."""
        fit = prefixes.filter(F.col("f") <= budget).groupBy(F.pmod("key", F.lit(len(loads))).alias("cell"))
        for cell, size in fit.agg(F.sum("f")).collect():
            loads[cell] += size
        return np.sort(np.array([key for key, in prefixes.filter(F.col("f") > budget).select("key").collect()],
                                dtype=np.int64).view(np.uint64))

    frequent, joined = settle(words), np.zeros(0, np.uint64)
    pairs = texts.sparkSession.createDataFrame([], _PAIRS)
    if len(frequent):
        pairs = written(_count_pairs(texts, frequent), "pairs")
        joined = settle(pairs)
        pairs = pairs.filter(F.col("f") > budget)
        # The keys of three words spread over all cells.
        loads += (pairs.agg(F.sum("f")).first()[0] or 0) // len(loads)
    groups = (np.cumsum(loads) - loads) // budget
    return Partition(frequent, joined, groups.astype(np.int32)), pairs


_SENT = "group int, a binary, b binary, c binary, n binary"


def count_phrases(texts: DataFrame, words: DataFrame, least: int, budget: int | None = None) -> DataFrame:
    """Occurrences ``f`` of all phrases of two (``c`` is 0) or three words that occur ``least`` times or more."""
    partition, extended = partition_prefixes(texts, words, budget)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _lots(batches):
            (group, *nodes), counts = _merged([partition.group(own), *own], np.ones(len(own.first), np.int64))
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            bounds = np.append(starts, len(group))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[starts], pa.int32()), *(binary_array(keys, bounds) for keys in nodes),
                 binary_array(counts.astype(np.uint32), bounds)], ["group", "a", "b", "c", "n"])

    def build(table: pa.Table) -> pa.Table:
        nodes = [unpacked(table[name], np.uint64)[0] for name in "abc"]
        (a, b, c), leaves = _merged(nodes, unpacked(table["n"], np.uint32)[0].astype(np.int64))
        inner = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        inner = np.concatenate([[0], inner]) if len(a) else inner
        totals = np.add.reduceat(leaves, inner) if len(a) else leaves
        # The subtree of an extended pair lies in several groups; its total is known already.
        whole = (totals >= least) & ~_member(_joined(a[inner], b[inner]), partition.pairs)
        pairs, deep = inner[whole], np.flatnonzero((c > 0) & (leaves >= least))
        chosen = np.concatenate([pairs, deep])
        last = np.concatenate([np.zeros(len(pairs), np.uint64), c[deep]])
        return pa.table({"a": _signed(a[chosen]), "b": _signed(b[chosen]), "c": _signed(last),
                         "f": np.concatenate([totals[whole], leaves[deep]])})

    built = texts.mapInArrow(send, _SENT).groupBy("group").applyInArrow(build, "a long, b long, c long, f long")
    known = extended.filter(F.col("f") >= least).select("a", "b", F.lit(0).cast("long").alias("c"), "f")
    return built.unionByName(known)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts up to 10**15."""
    a, left, right = (x.cast("decimal(16,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def mine_phrases(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang", budget: int | None = None) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    Texts are split into pieces at line ends and at ``.,;:!?``, and pieces into words
    at spaces and tabs; A-Z count as lower case. A phrase that occurs ``a`` times,
    at least ``least``, is cut in two where the parts, which occur ``l`` and ``r``
    times, explain it best, and scores a * a / (l * r) in millionths. It is left out
    if a longer phrase around it occurs at least ``absorbed`` percent as often.
    Returns up to ``top`` phrases a language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``; ties go to the higher
    ``a``, then to the first phrase by code points.

    A null language is ``und``. Null and empty texts have no words; repeated rows
    count as often as they occur; other columns are ignored. An empty table gives an
    empty result. Words are told apart by 64-bit hashes. ``budget`` overrides the
    number of suffixes in a group.
    """
    ship_to_workers(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(text_col).alias("text"))
    words = written(count_words(texts), "words")
    nodes = written(count_phrases(texts, words, least, budget), "phrases")
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    known = words.filter(F.col("f") >= least)
    first = known.select("lang", F.col("key").alias("a"), F.col("word").alias("wa"), F.col("f").alias("fa"))
    second = known.select(F.col("key").alias("b"), F.col("word").alias("wb"), F.col("f").alias("fb"))
    pairs = written(nodes.filter("c = 0").drop("c").join(first, "a").join(second, "b"), "pairs")

    ahead = pairs.select("lang", "a", "b", "wa", "wb", "fa", F.col("f").alias("fab"))
    behind = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("wb").alias("wc"),
                          F.col("fb").alias("fc"), F.col("f").alias("fbc"))
    early, late = _score(F.col("f"), F.col("fa"), F.col("fbc")), _score(F.col("f"), F.col("fab"), F.col("fc"))
    triples = (nodes.filter("c <> 0").join(ahead, ["a", "b"]).join(behind, ["b", "c"])
               .withColumn("_early", early).withColumn("_late", late))
    sooner = F.col("_early") <= F.col("_late")
    long = triples.select(
        "lang", F.concat_ws(" ", "wa", "wb", "wc").alias("phrase"), F.col("f").alias("a"),
        F.when(sooner, F.col("fa")).otherwise(F.col("fab")).alias("l"),
        F.when(sooner, F.col("fbc")).otherwise(F.col("fc")).alias("r"), F.least("_early", "_late").alias("score"))

    around = nodes.filter("c <> 0")
    around = (around.select("a", "b", "f").unionByName(around.select(F.col("b").alias("a"), F.col("c").alias("b"), "f"))
              .groupBy("a", "b").agg(F.max("f").alias("around")))
    short = (pairs.join(around, ["a", "b"], "left")
             .filter(F.coalesce(F.col("around") * 100 < F.col("f") * absorbed, F.lit(True)))
             .select("lang", F.concat_ws(" ", "wa", "wb").alias("phrase"), F.col("f").alias("a"), F.col("fa").alias("l"),
                     F.col("fb").alias("r"), _score(F.col("f"), F.col("fa"), F.col("fb")).alias("score")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = long.unionByName(short).withColumn("rank", place).filter(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
