"""Shards of vectors and blocks of queries, for searches of a query set against all rows.

A search pairs each block of queries with each shard's index.  Both have a
bounded size, so a task holds one index and one block, however many rows there
are; nothing is broadcast, and only a few hits per query and shard leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercast.session import materialize

PACKED = "dim int, shard int, ids binary, packed binary"


def finite(vector: Column) -> Column:
    """Whether a vector has components, none of them null or not finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf"))), F.lit(False))


def first_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors, those with the ``k + 1`` smallest ids.

    The others can never be among a query's ``k`` best: each has ``k`` equals
    with smaller ids that are not the query itself.  Spark applies the limit
    before the shuffle, so a vector that a third of all rows share does no harm.
    """
    same = Window.partitionBy("vector").orderBy("id")
    return vectors.withColumn("turn", F.row_number().over(same)).filter(F.col("turn") <= k + 1).drop("turn")


def pack(vectors: DataFrame, rows: int, build: Callable[[np.ndarray, np.ndarray], tuple[bytes, bytes]],
         name: str) -> tuple[DataFrame, dict[int, int]]:
    """Deal (id, vector) into shards of about ``rows`` and build each shard's index.

    ``build`` gets the ids and the matrix and returns both as bytes.  Vectors of
    different lengths never share a shard.  Also returns the shards per length.
    """
    vectors = materialize(vectors.withColumn("dim", F.size("vector")), f"{name}-vectors")
    shards = {r.dim: -(-r["count"] // rows) for r in vectors.groupBy("dim").count().collect()}
    if not shards:
        return vectors.sparkSession.createDataFrame([], PACKED), {}
    parts = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("dim")]

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids, data = build(group["id"].to_numpy(np.int64), np.stack(group["vector"]).astype(np.float64))
        return pd.DataFrame({"dim": [key[0]], "shard": [key[1]], "ids": [ids], "packed": [data]})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), parts).cast("int"))
    return materialize(dealt.groupBy("dim", "shard").applyInPandas(packed, PACKED), name), shards


def paired(index: DataFrame, queries: DataFrame, shards: dict[int, int]) -> DataFrame:
    """Each shard's index beside every block of queries of its length, with ``query_ids`` and ``queries``.

    A block is repeated for every shard, which Spark's estimate of its size leaves
    out.  So both sides are shuffled: a broadcast of them would grow with the
    square of the rows, in the driver's memory.
    """
    parts = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("dim")]
    blocks = queries.select("dim", F.col("ids").alias("query_ids"), F.col("packed").alias("queries"),
                            F.explode(F.sequence(F.lit(0), parts - 1)).alias("shard"))
    return index.join(blocks.hint("merge"), ["dim", "shard"])


def search(index: DataFrame, queries: DataFrame, shards: dict[int, int], k: int,
           find: Callable[[bytes, bytes, bytes, bytes], pd.DataFrame], score: str) -> DataFrame:
    """The ``k`` best rows of each query: (query_id, rank, vec_id, score).

    ``find`` gets ids and index of a shard and ids and vectors of a block, and
    returns the block's best in this shard.  Equal scores go to the smaller id.
    """
    spark = index.sparkSession
    schema = f"query_id long, vec_id long, score {score}"
    if not shards:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score " + score)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                yield find(r.ids, r.packed, r.query_ids, r.queries)

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (paired(index, queries, shards).select("ids", "packed", "query_ids", "queries")
            .mapInPandas(found, schema)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
