"""Exact top-k search by inner product, with cover trees over queries and data.

Data rows are dealt into blocks and queries into groups; every block meets every
group in one task. There both get a cover tree, and the trees are walked together:
a pair of nodes is dropped when the largest inner product that the covering radii
allow is below the worst kth score found so far for the queries of its node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.session import ship_to_workers

#: Data rows from which another core gets a block of its own.
BLOCK_ROWS = 4096
#: Components in a block of data rows or a group of queries at most: 16 MB.
MOST_COMPONENTS = 1 << 21
#: Sets of at most this size are not split further.
LEAF_ROWS = 64
#: Scores held at once: 8 MB.
TILE_SCORES = 1 << 20


class Node(NamedTuple):
    """A centre, the radius that covers all its points, and its children (none: a leaf)."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, centre: int = 0) -> Node:
    """Build a cover tree: each level's centres lie further apart than half their parent's radius.

    Where the points are too far apart to share centres, as in high dimensions, the
    set stays a leaf.
    """
    points = np.arange(len(vectors)) if points is None else points
    spread = np.linalg.norm(vectors[points] - vectors[centre], axis=1)
    radius, children, rest = float(spread.max(initial=0)), [], points
    if len(points) > LEAF_ROWS and radius > 0:
        sets = []
        while len(rest):
            near = np.linalg.norm(vectors[rest] - vectors[rest[0]], axis=1) <= radius / 2
            sets.append((rest[near], rest[0]))
            rest = rest[~near]
            if len(sets) > 16 and len(points) - len(rest) < 4 * len(sets):
                break
        if not len(rest) and len(sets) > 1:
            children = [cover_tree(vectors, own, first) for own, first in sets]
    return Node(vectors[centre], radius, points, children)


class _Best:
    """The k best data rows of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), np.iinfo(np.int64).min)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` of ``rows`` (queries) with the data rows ``ids``; -inf stands for none."""
        k = self.scores.shape[1]
        worst = self.scores[rows, -1].astype(np.float64)
        if scores.shape[1] > k:
            worst = np.maximum(worst, np.partition(scores, -k, axis=1)[:, -k])
        # What reaches the kth score, ties included, is ordered with the best so far.
        row, place = np.nonzero((scores >= worst[:, None]) & (scores > -np.inf))
        own = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
        values = np.concatenate([self.scores[rows].ravel(), scores[row, place].astype(np.int64)])
        found = np.concatenate([self.ids[rows].ravel(), ids[place]])
        order = np.lexsort((found, -values.astype(np.float64), own))
        first = np.searchsorted(own[order], np.arange(len(rows)))
        chosen = order[first[:, None] + np.arange(k)]
        self.scores[rows], self.ids[rows] = values[chosen], found[chosen]


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> _Best:
    """The ``k`` rows of ``data`` with the highest inner product for every query, its own id excepted."""
    best = _Best(len(queries), k)
    stack = [(cover_tree(queries), cover_tree(data))]
    while stack:
        q, d = stack.pop()
        reach = q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius \
            + q.radius * d.radius
        # One unit of slack covers rounding; scores are whole numbers.
        if reach + 1 < best.scores[q.points, -1].min():
            continue
        if not q.children and not d.children:
            near, near_ids = data[d.points].T, ids[d.points]
            step = max(1, TILE_SCORES // len(near_ids))
            for at in range(0, len(q.points), step):
                rows = q.points[at:at + step]
                scores = np.rint(queries[rows] @ near)
                scores[query_ids[rows][:, None] == near_ids] = -np.inf
                best.add(rows, scores, near_ids)
        elif d.children and (d.radius >= q.radius or not q.children):
            # The most promising child is taken from the stack first.
            stack += [(q, child) for child in sorted(d.children, key=lambda n: float(q.centre @ n.centre))]
        else:
            stack += [(child, d) for child in q.children]
    return best


def top_k(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` data rows with the highest inner product for every query row.

    Both frames have columns ``id`` (long) and ``vector`` (array of long); a query
    does not find the row that has its own id. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; ties go to the smaller id, and fewer than ``k`` rows come
    back if there are fewer. Null vectors take no part, shorter vectors are filled up
    with zeros. Exact while inner products stay below 2**53.

    A task holds one block, one group and a tile of their scores, whatever the number of rows.
    """
    ship_to_workers(data.sparkSession)
    queries, data = (df.filter("id is not null and vector is not null") for df in (queries, data))
    rows, width = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    most = max(1, MOST_COMPONENTS // width)
    # Few rows still make work for every core.
    blocks = max(-(-rows // most), min(-(-rows // BLOCK_ROWS), data.sparkSession.sparkContext.defaultParallelism), 1)
    groups = -(-queries.count() // most) or 1

    def spread(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other))

    def dense(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors, at = np.zeros((table.num_rows, width)), 0
        for part in table["vector"].chunks:
            sizes = part.value_lengths().to_numpy(zero_copy_only=False)
            vectors[at:at + len(part)][np.arange(width) < sizes[:, None]] = part.flatten().to_numpy()
            at += len(part)
        return vectors, table["id"].to_numpy()

    def meet(group: pa.Table, block: pa.Table) -> pa.Table:
        if not group.num_rows or not block.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})
        (q, q_ids), (d, d_ids) = dense(group), dense(block)
        best = search(q, q_ids, d, d_ids, k)
        row, place = np.nonzero(best.scores > np.iinfo(np.int64).min)
        return pa.table({"query_id": q_ids[row], "id": best.ids[row, place], "score": best.scores[row, place]})

    found = (spread(queries, "g", groups, "b", blocks).groupBy("g", "b")
             .cogroup(spread(data, "b", blocks, "g", groups).groupBy("g", "b"))
             .applyInArrow(meet, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Each component as floor(scale * x), or null if a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, scaled)
