"""Personal data in text, found by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes
and words that introduce an identifier. From each anchor a small parser expands
to the boundaries of an address or number and validates it, so text without
anchors costs one pass. No parser reads a stretch of text more than twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.session import ship_to_workers

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")

SCHEMES = ("http://", "https://", "ftp://")
IBAN_CUES = ("IBAN", "Iban", "iban")
SECRET_CUES = ("token", "Token", "TOKEN", "api_key", "API_KEY", "secret_key", "SECRET_KEY")
PASSWORD_CUES = ("password", "Password", "PASSWORD")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#-]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
_LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@[A-Za-z0-9.-]+")
# Generated keys are long; people choose passwords of a few characters.
_SECRET, _PASSWORD = (re.compile(r"\s{0,3}[=:]\s{0,3}([\"'])([^\s\"']{%d,}+)\1" % least) for least in (16, 4))


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("scheme", SCHEMES), ("iban", IBAN_CUES),
                        ("secret", SECRET_CUES), ("password", PASSWORD_CUES)):
        for word in words:
            automaton.add_word(word, kind)
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(number: str) -> bool:
    """Whether an account number without spaces passes the ISO 7064 mod 97 check."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _addresses(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Groups of four numbers joined by single dots, each at most 255, in a stretch of digits and dots."""
    runs = [m.span() for m in _DIGITS.finditer(text, start, end)]
    joined = [b[0] - a[1] == 1 for a, b in pairwise(runs)]
    at = 0
    while at + 3 < len(runs):
        if all(joined[at:at + 3]):
            parts = [text[a:b].lstrip("0") for a, b in runs[at:at + 4]]
            if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
                yield runs[at][0], runs[at + 3][1]
            at += 4
        else:
            at += 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of personal data, by kind as in ``KINDS``, then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = dotted_end = card_end = phone_end = 0
    for last, kind in _anchors().iter(text):
        if kind == "0":
            if last >= dotted_end:
                dotted_end = _DOTTED.match(text, last).end()
                found["ip"] += _addresses(text, last, dotted_end)
            if last >= card_end and (match := _CARD.match(text, last)):
                card_end = match.end()
                if len(match[0]) >= 13:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        found["card"].append(match.span())
        elif kind == "@":
            start = last
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                email_end = match.end()
                found["email"].append((start, email_end))
        elif kind == "+":
            if last >= phone_end and (match := _PHONE.match(text, last)):
                phone_end = match.end()
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    found["phone"].append(match.span())
        elif kind == "scheme":
            if match := _LOGIN.match(text, last + 1):
                found["login"].append(match.span(1))
        elif kind == "iban":
            if match := _IBAN.match(text, last + 1):
                number = match[1]
                # A following word in capitals may have been read along.
                while len(number) >= 15 and not iban_valid(number.replace(" ", "")):
                    number = number.rpartition(" ")[0]
                if len(number) >= 15:
                    found["iban"].append((match.start(1), match.start(1) + len(number)))
        elif match := (_PASSWORD if kind == "password" else _SECRET).match(text, last + 1):
            found["secret"].append(match.span(2))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every document: ``id_col`` and ``spans``, an array of (kind, start, end).

    Positions count code points, the end is exclusive. Null and empty texts have
    no spans; repeated rows are searched each; other columns are ignored.
    """
    ship_to_workers(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(text or "")]
                         for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(spans, pa.list_(span))], ["id", "spans"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (chosen.mapInArrow(search, f"id {id_type}, spans array<struct<kind:string,start:long,end:long>>")
            .withColumnRenamed("id", id_col))
