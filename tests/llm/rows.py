"""Small invented documents with the odd cases that every operator meets."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, part int, size string, key int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(spark, seed: int = 1, extra: list[str | None] = ()):
    """Documents with copies, shared passages, nulls, a long text and columns with clashing names."""
    pick = random.Random(seed)
    stock = ["alpha", "beta", "Gamma", "délta", "ñu", "the", "of", "x", "rain", "maize", "42", "—"]

    def prose(n):
        return "".join(pick.choice(stock) + pick.choice([" ", " ", " ", "\n", "\t ", "  "]) for _ in range(n))

    shared, copy = prose(50), prose(120)
    texts = [prose(pick.randint(1, 90)) for _ in range(40)]
    texts += [prose(20) + shared + prose(pick.randint(0, 30)) for _ in range(12)]
    texts += [copy] * 15 + [copy.replace(" ", "  ")] + [copy + "end", prose(6000)]
    texts += [None, None, "", "  \n", "a", "A", "a", " ".join(["again"] * 200), *extra]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "id", 0, "size", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {r[0]: r[1] for r in rows}
