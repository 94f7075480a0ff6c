"""Packing of tokenised documents into sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of open sequences
and puts every piece into the fullest one that still has room. A bit set over
free space finds it in one step. When too many are open, the fullest closes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.llm.text import binary_parts, chunks
from milpa.session import ship_to_workers

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space from this length on are encoded apart, as the splitter's stack would overflow.
LONG_SPACE = 10_000
_SPACE = r"[\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")

#: Open sequences of a task.
OPEN_SEQUENCES = 1024


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> tiktoken.Encoding:
    """Encoder for the JSON ``definition`` of a byte-level BPE tokenizer whose ids follow the merge order.

    Such files write each byte as a printable character: printable Latin-1 bytes
    as themselves, the others as the characters from U+0100 on.
    """
    spec = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): number for token, number in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text of any length, special tokens included.

    A run of white space is one piece up to its last character, which belongs to what
    follows, unless that is a special token or the end of the text.
    """
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        whole = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() - (not whole)
        ids += encoding.encode(text[done:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


class OpenBins:
    """Best fit over a bounded number of open bins, found by a bit set over free space."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.spaces, self.open, self.made = 0, 0, 0
        self.bins: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        bins = self.bins[free]
        chosen = bins.pop()
        if not bins:
            self.spaces &= ~(1 << free)
        self.open -= 1
        return chosen

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for an item."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.capacity, self.made
            self.made += 1
        rest = free - length
        if rest:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.bins.setdefault(rest, []).append(chosen)
            self.spaces |= 1 << rest
            self.open += 1
        return chosen, self.capacity - free


_SCHEMA = "piece int, start long, length long, tokens binary, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE definition, read by the calling
    process. ``end_id`` follows each document's tokens. A longer document is cut
    into pieces of ``length`` tokens, the first of which may be shorter; other
    documents are one piece. Returns, per piece: ``id_col``, ``piece``, ``start``
    (the document's tokens before it), ``length``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (its place there).
    Null and empty texts are a single ``end_id``; repeated rows are packed as often
    as they occur. Each task packs its own documents, longest first within a few
    megabytes, so nothing is shuffled. An empty table gives an empty result.
    """
    ship_to_workers(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(definition)
        bins = OpenBins(length, OPEN_SEQUENCES)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            data, offsets = binary_parts(batch["text"])
            raw = data.tobytes()
            for row, stop in chunks(offsets):
                pieces = []
                for at in range(row, stop):
                    text = raw[offsets[at]:offsets[at + 1]].decode("utf-8", "replace")
                    ids = np.append(np.array(token_ids(encoding, text), dtype="<u4"), end)
                    first = len(ids) % length or length
                    begins = [0, *range(first, len(ids), length)]
                    for number, begin in enumerate(begins):
                        part = ids[begin:begin + length if number else first]
                        pieces.append((at, number, begin, len(part), part.tobytes()))
                pieces.sort(key=lambda piece: -piece[3])
                places = [bins.place(piece[3]) for piece in pieces]
                at, number, begin, size, tokens = zip(*pieces)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(at)), pa.array(number, pa.int32()), pa.array(begin, pa.int64()),
                    pa.array(size, pa.int64()), pa.array(tokens, pa.binary()),
                    pa.array([base + chosen for chosen, _ in places], pa.int64()),
                    pa.array([offset for _, offset in places], pa.int64())],
                    ["id", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(pack, f"id {id_type}, {_SCHEMA}").withColumnRenamed("id", id_col)
