"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words.  Within a source the documents lie
end to end on a line, each as long as its expected number of copies; a ruler
with marks one apart and a random start is laid along it, and a document is
taken once for every mark that falls on it.  The documents lie in order of
size, so the words taken stay close to the target.

The line is never walked by one task.  A source is cut into cells (a size
class and a hash of the id); cell totals are pre-aggregated map-side, summed
up into the start of each cell, and documents are placed inside their own cell
only.  A source that holds a third of all rows therefore spreads over
thousands of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercast.llm.columns import unused, words_in
from powercast.session import materialize

#: Copies are counted in whole units of 2^-24, so that sums are exact.
UNIT_BITS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, weigh ``weights`` in turn and share ``share`` times
    the total.  No target exceeds ``most`` times its source; the excess goes to
    the others by weight, again and again until it fits.  The fixed point is
    ``min(most * size, level * weight)``, and ``level`` follows from one pass
    over the sources in order of the level at which they fill up.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.orderBy("fills_at", "rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("fills_at", "rank").rowsBetween(0, Window.unboundedFollowing)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("rank", F.row_number().over(in_order))
        .withColumn("weight", F.get(turns, (F.col("rank") - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    level = F.max("level").over(everything)
    return (
        ranked.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least(F.col("most"), level * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _cell(size: Column, doc_id: Column, parts: int) -> Column:
    """Cell of a document: its size to within one part in 64, then a hash of its id."""
    bits = F.length(F.bin(size))
    top = F.call_function("shiftright", size, F.greatest(bits - 7, F.lit(0)))
    return (bits * 128 + top) * parts + F.pmod(F.xxhash64(doc_id), F.lit(parts))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0, doc_id: str = "doc_id",
                source: str = "source", text: str = "text", parts: int = 32) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns every row of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``copies`` (0 to ``most`` rounded up) and
    ``taken`` (copies times size).  Columns of ``docs`` with these names keep
    their name, and the new column gets an underscore.

    A null or empty text has size 0 and can be taken without adding words; a
    source without any words has target 0 and none of it is taken.  Null is a
    source of its own.  Repeated rows are placed one after the other, so each
    is counted.  The same input gives the same mix, whatever the partitioning.
    """
    size, total, target, copies, taken = (
        unused(docs, n) for n in ("size", "source_size", "target", "copies", "taken"))
    key, cell, tie, expect, start = (unused(docs, n) for n in (
        "mix_source", "mix_cell", "mix_tie", "mix_expect", "mix_start"))
    placed = (
        docs.withColumn(size, words_in(docs[text]))
        .withColumn(cell, _cell(F.col(size), F.col(doc_id), parts))
        .withColumn(tie, F.xxhash64(F.col(text)))
        # null becomes a value of its own, so that the join is a plain equality
        .withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("null")))
    )
    cells = materialize(
        placed.groupBy(F.col(source).alias("source"), F.col(key).alias("key"),
                       F.col(cell).alias("cell"))
        .agg(F.count("*").alias("documents"), F.sum(size).alias("words")), "mix-cells")
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    unit = 1 << UNIT_BITS
    along = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cells.join(targets.withColumnRenamed("source", "named"),
                   F.col("source").eqNullSafe(F.col("named")))
        .withColumn("expect", F.when(F.col("source_size") > 0, F.floor(
            F.col("target") / F.col("source_size") * unit)).otherwise(0).cast("long"))
        .withColumn("offset", F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(unit)))
        .select(F.col("key").alias(key), F.col("cell").alias(cell),
                F.col("source_size").alias(total), F.col("target").alias(target),
                F.col("expect").alias(expect),
                (F.col("offset") + F.coalesce(
                    F.sum(F.col("documents") * F.col("expect")).over(along), F.lit(0))
                 ).alias(start))
    )
    inside = Window.partitionBy(key, cell).orderBy(size, doc_id, tie)
    end = F.col(start) + F.row_number().over(inside) * F.col(expect)
    marks = F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col(expect), UNIT_BITS)
    return (
        # every cell has a start; an outer join spares a null test of the keys, which would
        # count the words of each text again
        placed.join(starts, [key, cell], "left")
        .withColumn(copies, marks.cast("int"))
        .withColumn(taken, F.col(copies) * F.col(size))
        .drop(key, cell, tie, expect, start)
    )


def take_copies(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """The mix itself: each row as often as ``copies`` says."""
    turn = unused(mixed, "turn")
    return (mixed.filter(F.col(copies) > 0)
            .withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(turn))
