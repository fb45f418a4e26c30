"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

A node of the tree holds a vantage point and two halves: the vectors nearer to
it and those farther off, with the range of distances of each.  The triangle
inequality bounds how near a half can be to a query; a half is skipped if that
bound, times ``relax``, exceeds the best distances so far.  With ``relax`` 1 the
search is exact; more skips more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercast.llm.vectors import finite, first_copies, pack, search

LEAF = 512
#: Candidates kept beyond ``k`` until they are scored in full precision.
SPARE = 8


class VantageTree:
    """Tree over the rows of ``points``, which have length one and stand in order of id.

    A candidate is one number, its squared distance in whole steps followed by its
    row, so that of equally near rows the one with the smallest id comes first.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.bits = len(points).bit_length()
        self.steps = 2.0 ** (60 - self.bits)
        self.order = np.arange(len(points))
        self.root = self._split(0, len(points))

    def _split(self, low: int, high: int):
        """A leaf (low, high), or vantage point, halves and the halves' distance ranges."""
        if high - low <= LEAF:
            return low, high
        vantage = self.order[low]
        rest = self.order[low + 1:high]
        away = np.linalg.norm(self.points[rest] - self.points[vantage], axis=1)
        half = len(rest) // 2
        parted = np.argpartition(away, half)
        self.order[low + 1:high] = rest[parted]
        away = away[parted]
        middle = low + 1 + half
        return (vantage, self._split(low + 1, middle), self._split(middle, high),
                away[:half].min(), away[:half].max(), away[half:].min(), away[half:].max())

    def nearest(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """Rows of the ``k`` nearest points of each query; -1 where there are fewer."""
        none = np.iinfo(np.int64).max
        best = np.full((len(queries), k), none)

        def offer(active, rows):
            away = np.clip(2 - 2 * queries[active] @ self.points[rows].T, 0, 4)
            # steps of 2^-40 are far above the rounding of a product
            found = (np.rint(away * 2.0 ** 40) * (self.steps / 2.0 ** 40)).astype(np.int64) << self.bits | rows
            best[active] = np.partition(np.hstack([best[active], found]), k - 1, axis=1)[:, :k]

        def visit(node, active):
            if not len(active):
                return
            if len(node) == 2:
                offer(active, self.order[node[0]:node[1]])
                return
            vantage, near, far, near_low, near_high, far_low, far_high = node
            away = np.linalg.norm(queries[active] - self.points[vantage], axis=1)
            offer(active, np.array([vantage]))
            to_near = np.maximum(np.maximum(away - near_high, near_low - away), 0)
            to_far = np.maximum(np.maximum(away - far_high, far_low - away), 0)
            near_first = to_near <= to_far
            visit(near, active[near_first])
            visit(far, active[~near_first])
            worst = np.sqrt((best[active].max(axis=1) >> self.bits) / self.steps) + 2e-6
            visit(far, active[near_first & (relax * to_far <= worst)])
            visit(near, active[~near_first & (relax * to_near <= worst)])

        visit(self.root, np.arange(len(queries)))
        return np.where(best == none, -1, best & (1 << self.bits) - 1)


def unit(matrix: np.ndarray) -> np.ndarray:
    # scaled first, so that squares of very large or small components stay in range
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, relax: float = 1.1,
                       rows: int = 16_384, block: int = 1_024, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine to each query row: (query_id, rank, vec_id, score).

    Every row is indexed.  A query never finds itself.  Vectors that are null,
    empty or zero, or hold a null or non-finite component, take no part; those
    of different length are not compared.  Equal scores go to the smaller id;
    scores are rounded to 12 places, so that parallel vectors are equal.  A
    repeated row is a row of its own.  Only the named columns are used, so others
    may have any name.
    """
    usable = (vectors.filter(finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)
                             & F.col(vec_id).isNotNull())
              .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"),
                      is_query.alias("asks")))

    def plain(ids, matrix):
        return ids.tobytes(), matrix.tobytes()

    index, shards = pack(first_copies(usable.drop("asks"), k), rows, plain, "nearest-index")
    queries, _ = pack(usable.filter("asks").drop("asks").dropDuplicates(["id"]), block, plain, "nearest-queries")
    held: dict = {}

    def find(ids, packed, query_ids, asked) -> pd.DataFrame:
        query_ids = np.frombuffer(query_ids, np.int64)
        if held.get("bytes") != ids:
            every = np.frombuffer(ids, np.int64)
            order = np.argsort(every, kind="stable")
            points = unit(np.frombuffer(packed).reshape(len(every), -1)[order])
            held.update(bytes=ids, ids=every[order], tree=VantageTree(points))
        ids, tree = held["ids"], held["tree"]
        questions = unit(np.frombuffer(asked).reshape(len(query_ids), -1))
        hits = tree.nearest(questions, k + 1 + SPARE, relax)
        query, at = np.nonzero((hits >= 0) & (ids[hits] != query_ids[:, None]))
        row = hits[query, at]
        score = np.round(np.einsum("ij,ij->i", questions[query], tree.points[row]), 12)
        order = np.lexsort((ids[row], -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < k]
        return pd.DataFrame({"query_id": query_ids[query[kept]], "vec_id": ids[row[kept]],
                             "score": np.clip(score[kept], -1, 1)})

    return search(index, queries, shards, k, find, "double")
