"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor and one of its positives (near rows of the same label), a hard
negative has another label and nearly the positive's score.  Rows lie in the
boxes of one tree per shard, packed by sort and tile: label by label, then cut
along one coordinate after the other.  A box gives an interval for each product
of coordinates, and their sums bound the scores inside.  Boxes are opened best
bound first; one whose scores all miss the windows asked for, or lie strictly
below the k-th best so far, is never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercast.llm.vectors import finite, first_copies, pack, paired
from powercast.session import materialize

#: Rows of a leaf, and boxes below one box.
PAGE, FAN = 128, 16


def tiles(points: np.ndarray, rows: np.ndarray, along: list[int]) -> list[np.ndarray]:
    """``rows`` in groups of up to a page, by sorting and cutting along one coordinate after the other."""
    pages = -(-len(rows) // PAGE)
    if pages <= 1:
        return [rows]
    slabs = pages if len(along) == 1 else int(np.ceil(pages ** (1 / len(along))))
    size = PAGE * -(-pages // slabs)
    rows = rows[np.argsort(points[rows, along[0]], kind="stable")]
    return [tile for i in range(0, len(rows), size) for tile in tiles(points, rows[i:i + size], along[1:] or along)]


def pack_boxes(ids: np.ndarray, rows: np.ndarray) -> tuple[bytes, bytes]:
    """The rows in order of their leaves, as bytes; before the ids stand the number of leaves and their starts.

    The last column of ``rows`` is the label.
    """
    leaves = []
    for label in np.unique(rows[:, -1]):
        own = np.flatnonzero(rows[:, -1] == label)
        spread = np.argsort(-rows[own, :-1].var(axis=0), kind="stable")
        leaves += tiles(rows, own, spread[:max(1, int(np.log2(len(own) / PAGE + 1)))].tolist())
    order = np.concatenate(leaves)
    ends = np.cumsum([len(leaf) for leaf in leaves])
    head = np.concatenate([[len(leaves)], ends - [len(leaf) for leaf in leaves]])
    return np.concatenate([head, ids[order]]).astype(np.int64).tobytes(), rows[order].tobytes()


class Boxes:
    """Bounding boxes over packed rows, level by level."""

    def __init__(self, ids: bytes, rows: bytes):
        numbers = np.frombuffer(ids, np.int64)
        leaves = int(numbers[0])
        self.ids = numbers[1 + leaves:]
        self.rows = np.frombuffer(rows).reshape(len(self.ids), -1)
        low = high = self.rows
        starts = numbers[1:1 + leaves]
        self.levels = []
        while True:
            ends = np.append(starts[1:], len(low))
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high, starts, ends))
            if len(low) == 1:
                break
            starts = np.arange(0, len(low), FAN)

    def best(self, query: np.ndarray, own: int, same: bool, low: np.ndarray, high: np.ndarray, k: int):
        """For each window of scores, from ``low`` to ``high``: ids and scores of the ``k`` best rows.

        ``query`` ends with its label; with ``same`` only rows of this label
        count, else only the others.  Equal scores stand in order of id.
        """
        vector, label = query[:-1], query[-1]
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in low]
        least = low.astype(float)
        waiting = [(-np.inf, 0, len(self.levels), 0)]
        count = 0
        while waiting:
            bound, _, level, box = heapq.heappop(waiting)
            if -bound < least.min():
                break
            if level:
                lows, highs, _, _ = self.levels[level - 1]
                first, last = (0, 1) if level == len(self.levels) else (
                    self.levels[level][2][box], self.levels[level][3][box])
                lows, highs = lows[first:last], highs[first:last]
                most = highs[:, :-1] @ up + lows[:, :-1] @ down
                fewest = lows[:, :-1] @ up + highs[:, :-1] @ down
                labelled = ((lows[:, -1] <= label) & (label <= highs[:, -1]) if same
                            else (lows[:, -1] != label) | (highs[:, -1] != label))
                useful = labelled & ((most[:, None] >= least) & (fewest[:, None] <= high)).any(axis=1)
                for i in np.flatnonzero(useful):
                    count += 1
                    heapq.heappush(waiting, (-most[i], count, level - 1, first + i))
                continue
            part = slice(self.levels[0][2][box], self.levels[0][3][box])
            rows, ids = self.rows[part], self.ids[part]
            scores = rows[:, :-1] @ vector
            other = (ids != own) & ((rows[:, -1] == label) == same)
            for w in range(len(low)):
                more = other & (scores >= least[w]) & (scores <= high[w])
                if more.any():
                    named = np.append(found[w][0], ids[more])
                    scored = np.append(found[w][1], scores[more])
                    order = np.lexsort((named, -scored))[:k]
                    found[w] = named[order], scored[order]
                    if len(order) == k:
                        least[w] = max(least[w], scored[order[-1]])
        return found


def _ask(index: DataFrame, blocks: DataFrame, shards: dict[int, int], extra: int, same: bool, k: int,
         least: int, most: int) -> DataFrame:
    """Best rows of every shard for every query and window: (anchor_id, place, found_id, score).

    A query's vector ends with the scores of its ``extra`` positives, which set
    its windows; without them there is one window for all scores.
    """
    asked = blocks.withColumn("dim", F.col("dim") - extra).filter(F.col("dim").isin(*shards))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tree = None, None
        for batch in batches:
            for r in batch.itertuples():
                if held != (r.dim, r.shard):
                    held, tree = (r.dim, r.shard), Boxes(r.ids, r.packed)
                own = np.frombuffer(r.query_ids, np.int64)
                rows = []
                for anchor, query in zip(own.tolist(), np.frombuffer(r.queries).reshape(len(own), -1), strict=True):
                    query, scores = np.split(query, [len(query) - extra])
                    scores = scores[~np.isnan(scores)]
                    low = np.ceil(least * scores / 100) if extra else np.array([-np.inf])
                    high = np.floor(most * scores / 100) if extra else np.array([np.inf])
                    for place, (ids, found) in enumerate(tree.best(query, anchor, same, low, high, k)):
                        rows += [(anchor, place + 1, i, int(s)) for i, s in zip(ids.tolist(), found, strict=True)]
                yield pd.DataFrame(rows, columns=["anchor_id", "place", "found_id", "score"])

    return (paired(index, asked, shards).select("dim", "shard", "ids", "packed", "query_ids", "queries")
            .mapInPandas(find, "anchor_id long, place int, found_id long, score long"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least: int = 80, most: int = 100,
                   scale: int = 256, rows: int = 16_384, block: int = 128, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor row, for each of its positives.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  A score is the inner product of the vectors with components
    ``floor(scale * x)``, exact while it stays below 2^53 / 100.  The positives
    are the ``k`` other rows of the anchor's label with the highest scores, and
    the negatives of each the ``k`` rows of other labels that score highest
    between ``least`` and ``most`` percent of the positive.  Equal scores go to
    the smaller id.  Fewer rows, or none, are returned where there are fewer.

    Labels are whole numbers.  Rows with a null id, label or vector, an empty
    vector, or a null or non-finite component take no part; vectors of different
    length are not compared.  Repeated rows count once.  Only the named columns
    are used, so others may have any name.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = (vectors.filter(finite(F.col(vector)) & F.col(vec_id).isNotNull() & F.col(label).isNotNull())
              .select(F.col(vec_id).cast("long").alias("id"),
                      F.concat(whole, F.array(F.col(label).cast("double"))).alias("vector"), is_anchor.alias("asks")))

    def plain(ids, matrix):
        return ids.tobytes(), matrix.tobytes()

    usable = materialize(usable.dropDuplicates(["id", "vector"]), "negatives-rows")
    anchors = usable.filter("asks").drop("asks").dropDuplicates(["id"])
    index, shards = pack(first_copies(usable.drop("asks"), k), rows, pack_boxes, "negatives-index")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not shards:
        return vectors.sparkSession.createDataFrame([], result)

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "found_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    blocks, _ = pack(anchors, block, plain, "negatives-anchors")
    positives = materialize(ranked(_ask(index, blocks, shards, 0, True, k, least, most)).select(
        "anchor_id", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "negatives-positives")
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(*[
        F.coalesce(F.max(F.when(F.col("place") == i + 1, F.col("positive_score"))).cast("double"),
                   F.lit(float("nan"))).alias(f"score{i}") for i in range(k)])
    windows = anchors.join(scores, "id").select(
        "id", F.concat("vector", F.array(*[f"score{i}" for i in range(k)])).alias("vector"))
    blocks, _ = pack(windows, block, plain, "negatives-windows")
    negatives = ranked(_ask(index, blocks, shards, k, False, k, least, most))
    return negatives.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
