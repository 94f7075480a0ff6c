"""Measure expressions: NaN handling and text-to-number coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milpa.schemas import MEASURES

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same, allowing an exponent and surrounding white space, as JSON number text reads.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN replaced by null, so aggregates skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_measures(df):
    """Replace NaN by null in every register measure column present."""
    present = [m for m in MEASURES if m in df.columns]
    return df.withColumns({m: nan_to_null(m) for m in present})


def report_cell(c: Column | str) -> Column:
    """A report cell as a number: trimmed plain decimal text, else null."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def reading_value(text: Column) -> Column:
    """A live reading given as JSON number text or numeric text, else null."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
