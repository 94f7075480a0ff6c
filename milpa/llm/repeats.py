"""Removal of word passages that occur more than once in a corpus.

A passage is a window of ``window`` consecutive words. Every word covered by a
window whose word sequence also starts anywhere else, in the same document or
another, is removed. The work runs in two rounds over hashes:

1. *Anchors.* Each document is cut into non-overlapping blocks, short enough
   that every window contains a whole one. The blocks are the index; every
   rolling run of the same length, at every word of the corpus, probes it.
2. *Extension.* Where a block was hit, the full windows around it are compared
   in the same way. Adjacent repeated windows join into maximal repeats.

Documents are dealt by hash into parts of a few megabytes. A part sends each
distinct hash once, so a passage that a third of all documents share costs one
entry a part, and no pairs of places are ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.llm.text import binary_array, binary_parts, rolling, split_words, unpacked
from milpa.session import ship_to_workers

#: Bytes of text in a part, on average; hashes are dealt into as many buckets.
PART_BYTES = 4 << 20
#: Parts at least, so that small inputs also spread over a cluster.
LEAST_PARTS = 256


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct values that occur at least twice."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys ordered by bucket, and the bounds of the buckets."""
    keys = np.unique(keys)
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return keys[order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def _sent(part: int, wanted: np.ndarray, other: np.ndarray, buckets: int, dtype) -> pa.Table:
    """One row a bucket: the keys a part asks about, and those it only reports."""
    asked, ask = _dealt(wanted, buckets)
    told, tell = _dealt(other, buckets)
    table = pa.table({
        "bucket": pa.array(np.arange(buckets, dtype=np.int32)),
        "part": pa.array(np.full(buckets, part, dtype=np.int32)),
        "asked": binary_array(asked.astype(dtype), ask),
        "told": binary_array(told.astype(dtype), tell)})
    return table.filter(pa.array((np.diff(ask) + np.diff(tell)) > 0))


_SENT = "bucket int, part int, asked binary, told binary"
_ANSWER = "part int, bucket int, found binary"


def _answers(dtype):
    """Tells each part which of the keys it asked about another part has too."""
    def answer(table: pa.Table) -> pa.Table:
        asked, rows = unpacked(table["asked"], dtype)
        told, _ = unpacked(table["told"], dtype)
        known = _repeated(np.concatenate([asked, told]))
        keep = _member(asked, known)
        asked, rows = asked[keep], rows[keep]
        bounds = np.searchsorted(rows, np.arange(table.num_rows + 1))
        out = pa.table({"part": table["part"], "bucket": table["bucket"], "found": binary_array(asked, bounds)})
        return out.filter(pa.array(np.diff(bounds) > 0))
    return answer


class _Part:
    """The documents of one part with their words, runs and blocks."""

    def __init__(self, table: pa.Table, window: int, buckets: int) -> None:
        self.window, self.block, self.buckets = window, (window + 1) // 2, np.uint64(buckets)
        data, offsets = binary_parts(table["text"])
        self.words = split_words(data, offsets)
        self.hashes = self.words.hashes()
        self.texts = np.repeat(np.arange(table.num_rows), np.diff(self.words.first))

    def short(self, keys: np.ndarray) -> np.ndarray:
        """Bucket (upper half) and low half of a hash; only the low half travels, in its bucket's row."""
        return ((keys >> np.uint64(32)) % self.buckets) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and keys of all block-long runs, and which of them are blocks of the index."""
        starts, keys = rolling(self.hashes, self.words.first, self.block)
        return starts, self.short(keys), (starts - self.words.first[self.texts[starts]]) % self.block == 0

    def windows(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows around blocks that occur elsewhere."""
        starts, keys, aligned = self.runs()
        hit = np.zeros(len(self.hashes) + self.block, dtype=bool)
        blocks = keys[aligned]
        hit[starts[aligned]] = _member(blocks, found) | _member(blocks, _repeated(keys))
        at, hashes = rolling(self.hashes, self.words.first, self.window)
        begin = self.words.first[self.texts[at]]
        inner = begin + -(-(at - begin) // self.block) * self.block
        keep = hit[inner]
        return at[keep], hashes[keep]


def _found(answers: pa.Table, dtype) -> np.ndarray:
    values, rows = unpacked(answers["found"], dtype)
    if dtype == np.uint32:
        buckets = answers["bucket"].to_numpy().astype(np.uint64)
        values = buckets[rows] << np.uint64(32) | values.astype(np.uint64)
    return np.sort(values)


def _probe(window: int, buckets: int):
    def probe(table: pa.Table) -> pa.Table:
        _, keys, aligned = _Part(table, window, buckets).runs()
        blocks = np.unique(keys[aligned])
        rest = np.unique(keys)
        rest = rest[~_member(rest, blocks)]
        return _sent(table["part"][0].as_py(), blocks, rest, buckets, np.uint32)
    return probe


def _extend(window: int, buckets: int):
    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, hashes = _Part(table, window, buckets).windows(_found(answers, np.uint32))
        return _sent(table["part"][0].as_py() if table.num_rows else 0, hashes, hashes[:0], buckets, np.uint64)
    return extend


def _cut(window: int, buckets: int):
    def cut(table: pa.Table, answers: pa.Table, hits: pa.Table) -> pa.Table:
        part = _Part(table, window, buckets)
        at, hashes = part.windows(_found(answers, np.uint32))
        repeated = at[_member(hashes, _found(hits, np.uint64)) | _member(hashes, _repeated(hashes))]
        change = np.zeros(len(part.hashes) + 1, dtype=np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        words, first = part.words, part.words.first
        removed = np.concatenate([[0], np.cumsum(gone)])[first]
        kept = ~gone
        # Each kept word is copied together with one space after it; the last space is cut off.
        sizes = (words.stops - words.starts)[kept] + 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = np.full(ends[-1], 0x20, dtype=np.uint8)
        source = np.repeat(words.starts[kept] - ends[:-1], sizes) + np.arange(ends[-1])
        inside = np.ones(ends[-1], dtype=bool)
        inside[ends[1:] - 1] = False
        out[inside] = words.data[source[inside]]
        bounds = ends[np.concatenate([[0], np.cumsum(kept)])[first]]
        lengths = np.maximum(np.diff(bounds) - 1, 0)
        texts = [out[a:a + n].tobytes() for a, n in zip(bounds[:-1], lengths)]
        return pa.table({"id": table["id"], "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(removed))})
    return cut


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the passages of ``window`` words that occur more than once.

    Returns ``id_col``, ``kept_text`` (the kept words, one space between them),
    ``n_words`` and ``n_removed``, one row per input row. Null and empty texts
    have no words and an empty ``kept_text``; repeated rows count as further
    occurrences; other columns are ignored. Windows are judged on the input, not
    on what is left of it. Window hashes have 64 bits.
    """
    ship_to_workers(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(LEAST_PARTS, size // PART_BYTES)
    parts = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(buckets)).cast("int").alias("part"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    by_part = parts.groupBy("part")
    blocks = (by_part.applyInArrow(_probe(window, buckets), _SENT)
              .groupBy("bucket").applyInArrow(_answers(np.uint32), _ANSWER))
    windows = (by_part.cogroup(blocks.groupBy("part")).applyInArrow(_extend(window, buckets), _SENT)
               .groupBy("bucket").applyInArrow(_answers(np.uint64), _ANSWER))
    answers = (blocks.withColumn("full", F.lit(False))
               .unionByName(windows.withColumn("full", F.lit(True))))
    cut = _cut(window, buckets)

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        full = found["full"]
        return cut(table, found.filter(pc.invert(full)), found.filter(full))

    id_type = docs.schema[id_col].dataType.simpleString()
    done = by_part.cogroup(answers.groupBy("part")).applyInArrow(
        finish, f"id {id_type}, kept_text string, n_words long, n_removed long")
    return done.withColumnRenamed("id", id_col)
