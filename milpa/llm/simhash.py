"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints are collapsed to distinct ones and posted in an inverted index under
four of their eight byte positions at a time. Fourteen such sets of positions are
enough for distances of up to three bits: they cover every choice of three positions,
so for the bytes that a pair differs in there is always a set that avoids them. Within
a posting the shared positional bytes of each pair are counted, pairs that reach the
guaranteed minimum of ``8 - distance`` are kept, and their bit distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.llm.components import component_roots
from milpa.llm.text import binary_array, binary_parts, unpacked
from milpa.llm.work import written
from milpa.session import ship_to_workers

HASH_SEED = 42
#: Fingerprints in a bucket of postings, on average at most, and buckets per choice of positions at least.
BUCKET_ROWS, LEAST_BUCKETS = 200_000, 8
#: Fingerprints dealt into buckets at a time.
DEALT_ROWS = 1 << 20
#: Groups above this size look up changed fingerprints instead of comparing pairs.
PAIRWISE_ROWS = 4096


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's shingles of ``words`` lower-cased words; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at:at + 4096]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and SimHash as a signed long (``id``, ``fp``)."""
    ship_to_workers(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch["text"])
            raw = data.tobytes()
            found = np.array([fingerprint(raw[a:b], words) for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fp"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(scan, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def _masks(distance: int) -> list[int]:
    """Bit masks of byte positions, one of which any linked pair shares in full.

    Up to three bits apart these are the sets of four positions whose numbers cancel out
    under XOR. Any three positions lie in exactly one of them, and the other four positions
    form such a set too. Beyond that, every choice of the positions that a pair must share.
    """
    if distance <= 3:
        chosen = [four for four in combinations(range(8), 4) if reduce(xor, four) == 0]
    else:
        chosen = combinations(range(8), 8 - distance)
    return [sum(0xFF << 8 * p for p in positions) for positions in chosen]


def _linked(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Whether each pair shares the guaranteed number of positional bytes and lies within ``distance`` bits."""
    differing = a ^ b
    shared = np.count_nonzero(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1)
    found = shared >= 8 - distance
    found[found] = np.bitwise_count(differing[found]) <= distance
    return found


class _Forest:
    """Smallest member of each linked set of 0..size-1, from pairs given in blocks."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _near(prints: np.ndarray, mask: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of each posting that are connected within ``distance`` bits."""
    prints = np.unique(prints)
    prints = prints[np.argsort(prints & np.uint64(mask), kind="stable")]
    keys = prints & np.uint64(mask)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(starts[1:], len(keys))
    forest = _Forest(len(prints))
    sizes = ends - starts
    stop = np.repeat(np.where(sizes > PAIRWISE_ROWS, starts, ends), sizes)
    left, step = np.arange(len(prints)), 1
    while len(left := left[left + step < stop[left]]):
        near = left[_linked(prints[left], prints[left + step], distance)]
        forest.link(near, near + step)
        step += 1
    free = [1 << b for b in range(64) if not mask >> b & 1]
    for start, end in zip(starts[sizes > PAIRWISE_ROWS], ends[sizes > PAIRWISE_ROWS]):
        own = prints[start:end]
        for bits in range(1, distance + 1):
            for flips in combinations(free, bits):
                other = own ^ np.uint64(sum(flips))
                at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                near = np.flatnonzero(own[at] == other)
                forest.link(start + near, start + at[near])
    linked = np.flatnonzero(forest.root != np.arange(len(prints)))
    return prints[linked], prints[forest.root[linked]]


def postings(prints: DataFrame, masks: list[int], buckets: int) -> DataFrame:
    """Fingerprints ``fp`` posted under each mask: ``choice`` (of the mask), ``bucket`` and the packed ``prints``.

    Fingerprints with the same bytes under a mask share its bucket. Buckets without any have no row.
    """
    def deal(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for number, mask in enumerate(masks):
            keys = (values & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15)
            bucket = ((keys >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            filled, starts = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(filled), number, dtype=np.int32)), pa.array(filled),
                binary_array(values[order], np.append(starts, len(values)))], ["choice", "bucket", "prints"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch["fp"].to_numpy().view(np.uint64))
            rows += batch.num_rows
            if rows >= DEALT_ROWS:
                yield from deal(np.concatenate(waiting))
                waiting, rows = [], 0
        if rows:
            yield from deal(np.concatenate(waiting))

    return prints.select("fp").mapInArrow(post, "choice int, bucket int, prints binary")


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``distance`` bits of each other.

    Within a posting only a spanning set of links is returned, never all pairs.
    """
    masks = _masks(distance)

    def link(table: pa.Table) -> pa.Table:
        values, _ = unpacked(table["prints"], np.uint64)
        a, b = _near(values, masks[table["choice"][0].as_py()], distance)
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    buckets = max(LEAST_BUCKETS, prints.count() // BUCKET_ROWS)
    return postings(prints, masks, buckets).groupBy("choice", "bucket").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within ``distance`` bits.

    Returns, per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that is reachable over links, its own
    included. Texts shorter than a shingle count as one shingle; null texts and
    texts without words have fingerprint 0 and are linked like any other.
    Repeated rows fall into one component; where no row of a component has an id,
    its ``component_id`` is null. An empty table gives an empty result.
    """
    rows = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("id").alias("least"))
    roots = component_roots(near_links(prints, distance))
    rooted = prints.join(roots.withColumnRenamed("a", "fp"), "fp", "left").withColumn("root", F.coalesce("b", "fp"))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("fp", "root").join(components, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
