"""Vector searches against all products, with odd vectors and ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from powercast.llm.nearest import nearest_neighbours
from powercast.llm.products import top_products

SCHEMA = "vec_id long, embedding array<float>, id string"


def rows():
    draw = np.random.default_rng(2)
    found = [(i, draw.normal(size=8).astype(np.float32).tolist(), "extra") for i in range(1500)]
    found += [(2000 + i, found[10][1], "copy") for i in range(300)]
    return found


ODD = [(3000, None, "a"), (3050, [], "a"), (3100, [float("nan")] * 8, "a"), (3150, [None] * 8, "a"),
       (3200, [float("inf")] * 8, "a")]


@pytest.mark.parametrize("search,exact", [(nearest_neighbours, False), (top_products, True)])
def test_search_equals_all_products(spark, search, exact):
    table = rows()
    options = {} if exact else {"relax": 1.0}
    found = search(spark.createDataFrame(table + ODD, SCHEMA), F.col("vec_id") % 50 == 0, rows=600, block=16, **options)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    ids, points = np.array([r[0] for r in table]), np.array([r[1] for r in table], np.float64)
    points = np.floor(points * 256) if exact else points / np.linalg.norm(points, axis=1, keepdims=True)
    queries = np.flatnonzero(ids % 50 == 0)
    assert len(got) == 5 * len(queries)
    for q in queries:
        scores = np.round(points @ points[q], 9)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert [got[ids[q], k + 1][0] for k in range(5)] == ids[order].tolist()
        assert [got[ids[q], k + 1][1] for k in range(5)] == pytest.approx(scores[order].tolist())


@pytest.mark.parametrize("search", [nearest_neighbours, top_products])
def test_few_or_no_vectors(spark, search):
    def ask(table):
        return [(r.query_id, r["rank"], r.vec_id) for r in search(
            spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]

    assert ask([]) == ask(ODD) == ask([(0, [1.0, 2.0], "a")]) == []
    assert ask([(0, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (50, [1.0], "other length")]) == [(0, 1, 1)]


@pytest.mark.parametrize("search", [nearest_neighbours, top_products])
def test_blocks_repeated_for_every_shard_are_not_broadcast(spark, search, capsys):
    found = search(spark.createDataFrame(rows(), SCHEMA), F.col("vec_id") % 50 == 0, rows=600, block=16)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("relax", [1.0, 1.1])
def test_parallel_vectors_stand_in_order_of_id(spark, relax):
    draw = np.random.default_rng(8)
    one = draw.normal(size=8)
    table = [(i, draw.normal(size=8).tolist(), "a") for i in range(900)]
    table += [(i, (one * (1 + i % 7)).tolist(), "a") for i in range(961, 1001)]
    found = nearest_neighbours(spark.createDataFrame(table, SCHEMA), F.col("vec_id") == 1000, relax=relax)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [961, 962, 963, 964, 965]
