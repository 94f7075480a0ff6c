"""Planning of new requests for images that were asked for but never came."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.functions.images import stem_date
from milpa.functions.time import utc_date
from milpa.session import ship_to_workers

#: Days from the first to the last date of a request at most.
LONGEST_REQUEST = 12

_PAIR = ["area_id", "product_id"]


def wanted_dates(responses: DataFrame, products: DataFrame) -> DataFrame:
    """Each date that some request of a catalogued area product spans, once: area_id, product_id, day.

    Reversed dates are swapped; requests with an unreadable date take no part.
    """
    a, b = stem_date(F.col("date_from")), stem_date(F.col("date_to"))
    spans = (responses.filter(a.isNotNull() & b.isNotNull())
             .select(*_PAIR, F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
             .join(products.select(*_PAIR), on=_PAIR, how="left_semi"))
    return spans.select(*_PAIR, F.explode(F.sequence("a", "b")).alias("day")).distinct()


def request_windows(days: np.ndarray, longest: int = LONGEST_REQUEST) -> list[tuple[int, int, int]]:
    """Cover sorted day numbers by windows from the first open day on: first day, last day, days in it."""
    windows, at = [], 0
    while at < len(days):
        end = int(np.searchsorted(days, days[at] + longest, side="right"))
        windows.append((int(days[at]), int(days[end - 1]), end - at))
        at = end
    return windows


def plan_refetch(responses: DataFrame, products: DataFrame, index: DataFrame, members: DataFrame) -> DataFrame:
    """Requests that cover every wanted date without an image.

    ``members`` are archive members as ``classified_members`` gives them; the accepted
    ones count as images beside ``index``. Returns area_id, product_id, date_from,
    date_to and missing_days. A group holds each calendar day of one area product once.
    """
    ship_to_workers(responses.sparkSession)
    arrived = (index.select(*_PAIR, utc_date("date_time").alias("day"))
               .unionByName(members.filter("reason is null and member is not null")
                            .select(*_PAIR, F.col("image_date").alias("day"))))
    missing = wanted_dates(responses, products).join(arrived, on=[*_PAIR, "day"], how="left_anti")

    def cover(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        windows = request_windows(np.sort(rows["day"].to_numpy()))
        return pd.DataFrame([(*pair, *window) for window in windows], columns=[*_PAIR, "a", "b", "missing_days"])

    windows = (missing.select(*_PAIR, F.unix_date("day").alias("day")).groupBy(*_PAIR)
               .applyInPandas(cover, "area_id int, product_id int, a int, b int, missing_days int"))
    return windows.select(*_PAIR, F.date_from_unix_date("a").alias("date_from"),
                          F.date_from_unix_date("b").alias("date_to"), "missing_days")
