"""Exact search for the largest inner products, best first, with an M-tree per shard.

Vectors lie in pages; each page has a centre, a covering radius and the distance
to the centre of the page above.  With ``|q|`` the length of a query and ``r``
the radius, no vector of a page has a product above ``q.centre + |q| r``, and
the stored distance to the parent bounds that without computing ``q.centre``.
Pages are opened in order of their bound until none can beat the results.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercast.llm.vectors import finite, first_copies, pack, search

PAGE = 128


@dataclass
class Page:
    """Entries of a page: rows of vectors in a leaf, else pages below, with their bounds."""

    centre: np.ndarray
    away: np.ndarray
    radius: np.ndarray
    points: np.ndarray
    below: list | np.ndarray


def build_page(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Page:
    """Bulk load: vectors join the nearest of a few of them, until each group fits a page."""
    if len(rows) <= PAGE:
        away = np.linalg.norm(points[rows] - centre, axis=1)
        return Page(centre, away, np.zeros(len(rows)), points[rows], rows)
    pivots = points[rows[:: -(-len(rows) // min(PAGE, -(-2 * len(rows) // PAGE)))]]
    near = ((pivots ** 2).sum(axis=1) - 2 * points[rows] @ pivots.T).argmin(axis=1)
    groups = [rows[near == i] for i in range(len(pivots))]
    if max(map(len, groups)) > 0.9 * len(rows):
        groups = np.array_split(rows, 2)  # vectors that are (nearly) all equal
    groups = [g for g in groups if len(g)]
    centres = np.stack([points[g].mean(axis=0) for g in groups])
    radius = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centres, strict=True)])
    return Page(centre, np.linalg.norm(centres - centre, axis=1), radius, centres,
                [build_page(points, g, c) for g, c in zip(groups, centres, strict=True)])


def largest_products(root: Page, ids: np.ndarray, query: np.ndarray, own: int, k: int):
    """Ids and products of the ``k`` best, equal ones in order of id."""
    length = float(np.linalg.norm(query))
    slack = 1e-9 * (1 + length) * (1 + float(np.abs(root.points).max(initial=0)) * len(query))
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    waiting = [(-np.inf, 0, float(query @ root.centre), root)]
    count = 0
    while waiting:
        bound, _, to_centre, page = heapq.heappop(waiting)
        least = best[-1] if len(best) == k else -np.inf
        if -bound < least:
            break
        open_ = np.flatnonzero(to_centre + length * (page.away + page.radius) + slack >= least)
        if not len(open_):
            continue
        products = page.points[open_] @ query
        if isinstance(page.below, np.ndarray):
            found = ids[page.below[open_]]
            real = found != own
            best_ids, best = np.append(best_ids, found[real]), np.append(best, products[real])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            continue
        limits = products + length * page.radius[open_] + slack
        for i, product, limit in zip(open_, products, limits, strict=True):
            if limit >= least:
                count += 1
                heapq.heappush(waiting, (-limit, count, float(product), page.below[i]))
    return best_ids, best


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, rows: int = 16_384,
                 block: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest integer product with each query row: (query_id, rank, vec_id, score).

    Components become ``floor(scale * x)``; products are exact while they stay
    below 2^53.  A query never finds itself.  Vectors that are null or empty, or
    hold a null or non-finite component, take no part; those of different
    length are not compared.  Equal scores go to the smaller id.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = (vectors.filter(finite(F.col(vector)) & F.col(vec_id).isNotNull())
              .select(F.col(vec_id).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks")))

    def plain(ids, matrix):
        return ids.tobytes(), matrix.tobytes()

    index, shards = pack(first_copies(usable.drop("asks"), k), rows, plain, "products-index")
    queries, _ = pack(usable.filter("asks").drop("asks").dropDuplicates(["id"]), block, plain, "products-queries")
    held: dict = {}

    def find(ids, packed, query_ids, asked) -> pd.DataFrame:
        ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
        if held.get("ids") is not ids.base:
            points = np.frombuffer(packed).reshape(len(ids), -1)
            held.update(ids=ids.base, tree=build_page(points, np.arange(len(ids)), points.mean(axis=0)))
        found = [largest_products(held["tree"], ids, q, own, k) for own, q in
                 zip(query_ids, np.frombuffer(asked).reshape(len(query_ids), -1), strict=True)]
        return pd.DataFrame({
            "query_id": np.repeat(query_ids, [len(i) for i, _ in found]),
            "vec_id": np.concatenate([i for i, _ in found]),
            "score": np.concatenate([s for _, s in found]).astype(np.int64)})

    return search(index, queries, shards, k, find, "long")
