"""Alignment of two tokenizers, with corpus-wide counts of the ids they use for the same bytes.

A text's tokens from both vocabularies are cut into groups where tokens of both end at
the same byte; all ids of a group are linked. The distinct pairs of linked ids get a
minimal perfect hash, so a plain vector counts the documents of each pair: every task
fills one, and the vectors are summed in a tree. A second pass aligns the tokens again
and looks the counts up; the hash's own keys tell whether a pair is known.

Texts are tokenised once, as that takes the longest; the passes read the stored ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.llm.packing import SPLIT_PATTERN, byte_bpe, token_ids
from milpa.llm.text import binary_parts, chunks, mix, unpacked
from milpa.llm.work import written
from milpa.session import ship_to_workers

#: Pairs that are hashed and counted at once. More of them take further passes, a range of first ids each.
PAIRS_AT_ONCE = 1 << 22
#: Counts in a row of a summed vector, and vectors summed in a task of the tree's first level.
BLOCK_COUNTS, FAN_IN = 8192, 256
#: Tokens aligned at once; a single longer text makes a chunk of its own.
CHUNK_TOKENS = 1 << 16


class Vocabulary(NamedTuple):
    """The bytes of each id, and their lengths."""

    tokens: list[bytes]
    sizes: np.ndarray


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(tokens, np.array([len(t) for t in tokens], dtype=np.int64))


@lru_cache(maxsize=2)
def byte_vocabulary(definition: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """Encoder without special tokens for the JSON ``definition`` of a byte-level BPE tokenizer."""
    full = byte_bpe(definition)
    ranks = full._mergeable_ranks
    tokens = [b""] * full.n_vocab
    for token, number in ranks.items():
        tokens[number] = token
    return (tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}),
            _vocabulary(tokens))


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """Encoder for a serialised piece ``model``. U+2581 stands for a space, <0xHH> for a byte."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    return encoder, _vocabulary([bytes([int(p[3:5], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)])


class PairHash:
    """Minimal perfect hash: numbers ``size`` distinct keys from 0 to size - 1.

    On each level the keys left over are dealt into twice as many slots; those alone
    in a slot mark its bit and are numbered by the marked bits before it.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.size, self.levels = len(keys), []
        done, left = 0, keys.astype(np.uint64)
        while len(left):
            slots = 64 * (len(left) // 32 + 1)
            at = self._slot(left, len(self.levels), slots)
            alone = np.bincount(at, minlength=slots) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            marked = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((slots, bits, done + np.cumsum(marked) - marked))
            done += int(marked.sum())
            left = left[~alone[at]]
        self.keys = np.zeros(self.size, np.uint64)
        self.keys[self._number(keys.astype(np.uint64))] = keys

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(slots)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (slots, bits, before) in enumerate(self.levels):
            at = self._slot(keys[left], level, slots)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[hit]] = rank[hit]
            left = left[~hit]
        return numbers

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``, -1 for those it was not built from."""
        numbers = self._number(keys.astype(np.uint64))
        if self.size:
            numbers[self.keys[numbers] != keys] = -1
        return numbers


class Aligned(NamedTuple):
    """Some texts' tokens in groups, and their links.

    ``a`` and ``b`` are the ids in order, with their text (``a_text``, ``b_text``) and group
    (``a_group``, ``b_group``). Each link stands once for each text group and pair of ids, with
    its ``text``, ``pair`` (one number for both ids) and ``times``.
    """

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    group_text: np.ndarray
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def _among(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ascending ``ends`` are also in the ascending ``others``."""
    if not len(others):
        return np.zeros(len(ends), dtype=bool)
    return others[np.minimum(np.searchsorted(others, ends), len(others) - 1)] == ends


def _tallied(groups: np.ndarray, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group with their number."""
    keys, times = np.unique(groups * width + ids, return_counts=True)
    return keys // width, keys % width, times


def align(a: np.ndarray, a_text: np.ndarray, b: np.ndarray, b_text: np.ndarray, a_sizes: np.ndarray,
          b_sizes: np.ndarray) -> Aligned:
    """Group and link the tokens of texts that both vocabularies spell with the same bytes."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    a_end, b_end = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    a_last, b_last = _among(a_end, b_end), _among(b_end, a_end)
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    group_text = a_text[a_last]
    own, left, left_times = _tallied(a_group, a, len(a_sizes))
    other, right, right_times = _tallied(b_group, b, len(b_sizes))
    # Every distinct id of A meets the run of distinct ids of B in its group.
    starts = np.searchsorted(other, np.arange(len(group_text) + 1))
    runs = np.diff(starts)[own]
    i = np.repeat(np.arange(len(own)), runs)
    j = np.arange(len(i)) - np.repeat(np.cumsum(runs) - runs, runs) + starts[own[i]]
    return Aligned(a, b, a_text, b_text, a_group, b_group, group_text, group_text[own[i]],
                   left[i] * len(b_sizes) + right[j], left_times[i] * right_times[j])


def written_groups(found: Aligned, texts: int, names: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, from the ids' decimal ``names``."""
    a_count = np.bincount(found.a_group, minlength=len(found.group_text))
    b_count = np.bincount(found.b_group, minlength=len(found.group_text))
    a_before, b_before = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
    parts = np.empty(2 * (len(found.a) + len(found.b)), dtype=object)
    a_at = np.arange(len(found.a)) + b_before[found.a_group]
    b_at = np.arange(len(found.b)) + (a_before + a_count)[found.b_group]
    parts[2 * a_at], parts[2 * b_at] = names[0][found.a], names[1][found.b]
    parts[1::2] = ","
    ends = a_before + b_before + a_count
    parts[2 * ends - 1], parts[2 * (ends + b_count) - 1] = "|", ";"
    sizes = np.bincount(found.a_text, minlength=texts) + np.bincount(found.b_text, minlength=texts)
    bounds = 2 * np.concatenate([[0], np.cumsum(sizes)])
    return ["".join(parts[start:max(end - 1, start)].tolist()) for start, end in zip(bounds[:-1], bounds[1:])]


def _stored(texts: DataFrame, definition: str, model: bytes) -> DataFrame:
    """The ids of each text in both vocabularies, both empty where a vocabulary changes the text's bytes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (byte, own), (piece, other) = byte_vocabulary(definition), piece_vocabulary(model)
        kinds = [np.dtype("<u2") if len(v.tokens) <= 1 << 16 else np.dtype("<u4") for v in (own, other)]
        for batch in batches:
            # A batch may hold 10,000 texts; their ids are handed on after every 2 MB of text.
            for start, end in chunks(binary_parts(batch["text"])[1]):
                rows, cells = batch.slice(start, end - start), [[], []]
                for text in rows["text"].to_pylist():
                    whole = f" {text}" if text else ""
                    ids = [token_ids(byte, whole), piece.encode(text)] if text else [[], []]
                    raw = whole.encode()
                    if any(b"".join(map(v.tokens.__getitem__, i)) != raw for v, i in zip((own, other), ids)):
                        ids = [[], []]
                    for cell, kind, i in zip(cells, kinds, ids):
                        cell.append(np.array(i, dtype=kind).tobytes())
                yield pa.RecordBatch.from_arrays([rows["id"], *(pa.array(c, pa.binary()) for c in cells)],
                                                 ["id", "a", "b"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {id_type}, a binary, b binary").withColumn(
        "row", F.monotonically_increasing_id())


class _Reader:
    """Aligns stored ids, chunk by chunk."""

    def __init__(self, sizes: tuple[np.ndarray, np.ndarray]) -> None:
        self.sizes = sizes
        self.kinds = [np.dtype("<u2") if len(s) <= 1 << 16 else np.dtype("<u4") for s in sizes]

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
        for batch in batches:
            tokens = np.diff(binary_parts(batch["a"])[1]) // self.kinds[0].itemsize
            part = np.cumsum(tokens) // CHUNK_TOKENS
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(part))):
                rows = batch.slice(start, end - start)
                (a, a_text), (b, b_text) = (unpacked(rows[n], k) for n, k in zip("ab", self.kinds))
                yield rows, align(a, a_text, b, b_text, *self.sizes)


def _distinct_pairs(tokens: DataFrame, reader: _Reader) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in reader.chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(found.pair))], ["pair"])

    return tokens.select("a", "b").mapInArrow(collect, "pair long").distinct()


def _summed(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK_COUNTS, dtype=np.int64)
    for cell in table["counts"]:
        total += np.frombuffer(cell.as_buffer(), np.int64)
    return pa.table({"level": table["level"][:1], "block": table["block"][:1],
                     "counts": pa.array([total.tobytes()], pa.binary())})


def document_counts(tokens: DataFrame, reader: _Reader, numbers: PairHash) -> np.ndarray:
    """How many documents link each pair of ``numbers``: a vector a task, summed in a tree."""
    width = -(-numbers.size // BLOCK_COUNTS) * BLOCK_COUNTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(width, dtype=np.int64)
        for _, found in reader.chunks(batches):
            place = numbers.find(found.pair)
            known = place >= 0
            once = np.unique(found.text[known] * width + place[known]) % width
            np.add.at(own, once, 1)
        cells = own.reshape(-1, BLOCK_COUNTS)
        used = np.flatnonzero(cells.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(used), TaskContext.get().partitionId() // FAN_IN, np.int32)),
             pa.array(used.astype(np.int32)), pa.array([cells[b].tobytes() for b in used], pa.binary())],
            ["level", "block", "counts"])

    counts, schema = np.zeros(width, dtype=np.int64), "level int, block int, counts binary"
    if width:
        sums = tokens.select("a", "b").mapInArrow(count, schema)
        for keys in (["level", "block"], ["block"]):
            sums = sums.groupBy(*keys).applyInArrow(_summed, schema)
        for _, block, cell in sums.collect():
            counts[block * BLOCK_COUNTS:(block + 1) * BLOCK_COUNTS] = np.frombuffer(cell, np.int64)
    return counts[:numbers.size]


_RESULT = "row long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


def _looked_up(tokens: DataFrame, reader: _Reader, numbers: PairHash, counts: np.ndarray) -> DataFrame:
    """Groups and links of every row, and what the counts of the pairs in ``numbers`` tell about them."""
    width = len(reader.sizes[1])
    first = (numbers.keys // np.uint64(width)).astype(np.int64)
    most = np.zeros(len(reader.sizes[0]), dtype=np.int64)
    np.maximum.at(most, first, counts)
    best = counts == most[first]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = tuple(np.array([str(i) for i in range(len(s))], dtype=object) for s in reader.sizes)
        for rows, found in reader.chunks(batches):
            n = rows.num_rows
            place = numbers.find(found.pair)
            known = place >= 0
            text, place, times = found.text[known], place[known], found.times[known]
            best_links, count_sum = np.zeros(n, np.int64), np.zeros(n, np.int64)
            np.add.at(best_links, text, times * best[place])
            np.add.at(count_sum, text, times * counts[place])
            links = np.zeros(n, np.int64)
            np.add.at(links, found.text, found.times)
            sizes = [np.bincount(t, minlength=n) for t in (found.a_text, found.b_text, found.group_text)]
            yield pa.RecordBatch.from_arrays(
                [rows["id"], rows["row"], *map(pa.array, sizes), pa.array(links),
                 pa.array(written_groups(found, n, names), pa.string()), pa.array(best_links), pa.array(count_sum)],
                ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"])

    return tokens.mapInArrow(look_up, f"id {tokens.schema['id'].dataType.simpleString()}, {_RESULT}")


def _ranges(pairs: DataFrame, width: int, most: int) -> list[tuple[int, int]]:
    """Ranges of pairs, cut between first ids, of about ``most`` pairs or a single first id."""
    sizes = pairs.groupBy(F.expr(f"pair div {width}").alias("a")).count().orderBy("a").collect()
    ranges, held = [], 0
    for first, size in sizes:
        if not ranges or held + size > most:
            ranges.append([first * width, 0])
            held = 0
        held += size
        ranges[-1][1] = (first + 1) * width
    return [tuple(r) for r in ranges] or [(0, 0)]


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text", pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align each text's tokens from a byte-level BPE (A) and a piece vocabulary (B).

    ``byte_tokenizer`` and ``piece_tokenizer`` are paths of a JSON definition and a
    serialised model, read by the calling process. Both vocabularies spell the text
    with a space before it. Returns, per input row: ``id_col``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links`` (pairs of tokens in one group), ``groups``
    (ids as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose pair of ids is linked in as
    many documents as any pair with that id of A) and ``count_sum`` (those numbers of
    documents, summed over the links).

    Null and empty texts, and texts whose bytes a vocabulary cannot give back, have
    no tokens: zeros and an empty ``groups``. Repeated rows count as documents of their
    own; other columns are ignored. An empty table gives an empty result. Tasks and the
    calling process hold ``pairs_at_once`` pairs, or those of one id of A, at a time.
    """
    ship_to_workers(docs.sparkSession)
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_tokenizer, "rb") as file:
        model = file.read()
    sizes = byte_vocabulary(definition)[1].sizes, piece_vocabulary(model)[1].sizes
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = written(_stored(texts, definition, model), "tokens")
    reader = _Reader(sizes)
    pairs = written(_distinct_pairs(tokens, reader), "token-pairs")
    parts = []
    ranges = _ranges(pairs, len(sizes[1]), pairs_at_once)
    for low, high in ranges:
        keys = pairs.filter((F.col("pair") >= low) & (F.col("pair") < high)).toPandas()["pair"].to_numpy(np.int64)
        numbers = PairHash(np.sort(keys))
        part = _looked_up(tokens, reader, numbers, document_counts(tokens, reader, numbers))
        parts.append(part if len(ranges) == 1 else written(part if not parts else part.drop("groups"), "aligned"))
    whole = parts[0]
    if len(parts) > 1:
        sums = parts[0].select("row", "n_best", "count_sum")
        for part in parts[1:]:
            sums = sums.unionByName(part.select("row", "n_best", "count_sum"))
        sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        whole = whole.drop("n_best", "count_sum").join(sums, "row")
    return whole.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
