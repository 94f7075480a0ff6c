"""Strict checks of JSON text, which Spark's readers take more leniently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def beside_nothing(text: Column | str) -> Column:
    """``text`` as the first element of a JSON array whose second is ``{}``.

    Readers stop after the first complete value. In this array anything that
    follows ``text`` is an error, or changes the number of elements.
    """
    return F.concat(F.lit("["), text, F.lit(",{}]"))


def valid_json(text: Column | str) -> Column:
    """Whether ``text`` is one valid JSON value and nothing else, which may repeat its keys; null is not."""
    parts = F.from_json(beside_nothing(text), "array<string>", STRICT_JSON)
    return F.coalesce(F.size(parts) == 2, F.lit(False))


def only_json(text: Column | str) -> Column:
    """Whether ``text`` is one valid JSON value without repeated keys and nothing else; null is not."""
    array = F.try_parse_json(beside_nothing(text))
    return (F.try_variant_get(array, "$[1]", "variant").isNotNull()
            & F.try_variant_get(array, "$[2]", "variant").isNull())
