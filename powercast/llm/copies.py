"""Near copies: documents whose sets of five-word shingles are similar enough.

Candidates come from a MinHash LSH forest.  Each tree gives a document a label of
eight hash digits, and documents under one node of a tree, those whose labels
begin alike, are candidates.  The matched beginning is as long as the labels at
first.  It is shortened, digit by digit, until the candidates at hand show that
the wanted share of all similar pairs meets.  Then every candidate is verified on
the full shingle sets.

Texts with equal sets are one unit from the start, and a group of candidates is
never listed as pairs: each member links to the least one, and the comparison
of a large group is cut into cells that are multiplied as matrices.  Out come
at most one link and one count per unit and cell.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercast.llm.columns import unused
from powercast.llm.components import connected_components
from powercast.llm.words import split_words
from powercast.session import materialize

SHINGLE = 5
DIGITS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Units compared with each other in one step.
CELL = 512


def shortest_prefix(similar: float, trees: int, recall: float) -> int:
    """The longest prefix with which even pairs that are just ``similar`` meet with probability ``recall``."""
    length = DIGITS
    while length > 1 and 1 - (1 - similar ** length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of the five-word shingles of each text, in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words, places, ends = split_words(texts)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
    each = hashed[places]
    run = np.zeros(max(len(each) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        run = run * MIX + each[i:i + len(run)]
        run ^= run >> np.uint64(31)
    out, begin = [], 0
    for end in ends:
        if end - begin >= SHINGLE:
            out.append(np.unique(run[begin:end - SHINGLE + 1]))
        elif end > begin:
            out.append(np.array([xxhash.xxh64_intdigest(each[begin:end].tobytes())], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out


def unit_of(shingle_set: np.ndarray) -> bytes | None:
    """A digest that texts with equal shingle sets share; null without shingles."""
    return blake2b(shingle_set.tobytes(), digest_size=16).digest() if len(shingle_set) else None


def labels(sets: list[np.ndarray], trees: int) -> np.ndarray:
    """A label per set and tree: min-hashes of eight bits each, the first in the highest place."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), trees), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    every = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes[filled]) - sizes[filled]
    draw = np.random.default_rng(1)
    for tree in range(trees):
        label = np.zeros(len(filled), np.uint64)
        for _ in range(DIGITS):
            factor, shift = draw.integers(1 << 32, size=2, dtype=np.uint32)
            least = np.minimum.reduceat(every * (factor | np.uint32(1)) + shift, starts)
            label = label << np.uint64(8) | (least.astype(np.uint64) * MIX) >> np.uint64(56)
        out[filled, tree] = label
    return out


def _verified(group: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Compare the units of a cell, or of two: copies each is linked to, and the least of its links."""
    units = group["unit"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = often[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], column[part] - low] = 1
        common += has @ has.T
    linked = common >= similar * (sizes[:, None] + sizes - common) * (1 - 1e-6)
    np.fill_diagonal(linked, False)
    side = group["side"].to_numpy()
    if side.max() > 0:
        linked &= side[:, None] != side
    some = np.flatnonzero(linked.any(axis=1))
    # hang each unit from the least it reaches, so that one link per unit is enough
    rank = np.argsort(np.argsort(units))
    reach = rank.copy()
    while True:
        nearest = np.where(linked, reach[None, :], len(units)).min(axis=1, initial=len(units))
        lower = np.minimum(reach, nearest)
        if (lower == reach).all():
            break
        reach = lower
    by_rank = units[np.argsort(rank)]
    return pd.DataFrame({"unit": units[some], "least": by_rank[reach[some]],
                         "links": (linked[some] @ group["copies"].to_numpy(np.float64)).astype(np.int64)})


def under_one_node(tries: DataFrame, digits: int) -> DataFrame:
    """Rows (unit, tree, label) whose first ``digits`` digits others share, with the ``least`` unit of that node."""
    node = ["tree", F.shiftrightunsigned("label", 8 * (DIGITS - digits)).alias("prefix")]
    nodes = tries.groupBy(*node).agg(F.min("unit").alias("least"), F.max("unit").alias("last"))
    return (tries.select("unit", "label", *node).join(nodes.filter("least != last").drop("last"), ["tree", "prefix"])
            .drop("prefix"))


def computed_once(function):
    """The user function, run once a row even where a filter reads its result.

    Spark would run it for the filter, and again for the output: twice the time, and two
    Python workers to a task.  It leaves functions marked nondeterministic where they stand.
    """
    return function.asNondeterministic()


def likenesses(pairs: DataFrame, units: DataFrame, trees: int) -> DataFrame:
    """``like``, how similar each of the ``pairs`` (unit, least) is, as told by all trees but that in which it met."""
    @computed_once
    @F.arrow_udf("double")
    def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
        one, other = (x.flatten().to_numpy().view(np.uint8).reshape(len(x), trees * DIGITS) for x in (one, other))
        return pa.array(((one == other).sum(axis=1) - DIGITS) / max((trees - 1) * DIGITS, 1))

    labelled = (pairs.join(units.select("unit", F.col("labels").alias("one")), "unit")
                .join(units.select(F.col("unit").alias("least"), F.col("labels").alias("other")), "least"))
    return labelled.select(likeness("one", "other").alias("like"))


def share_met(pairs: DataFrame, units: DataFrame, similar: float, trees: int, digits: int) -> float:
    """Share of all similar pairs that meet at ``digits``, estimated from the ``pairs`` (unit, least) that do.

    A pair that meets with probability p stands for 1 / p pairs.  0 without similar pairs.
    """
    meets = 1 - F.pow(1 - F.pow("like", F.lit(digits)), F.lit(trees))
    found = (likenesses(pairs, units, trees).filter(F.col("like") >= similar)
             .agg(F.count("*").alias("met"), F.sum(1 / meets).alias("all")).first())
    return found["met"] / found["all"] if found["met"] else 0.0


def candidates(units: DataFrame, similar: float, trees: int, recall: float) -> DataFrame:
    """Pairs (unit, least) that link all units under one node of a tree, at the prefix the data need."""
    shortest = shortest_prefix(similar, trees, recall)
    tries = materialize(under_one_node(units.select("unit", F.posexplode("labels").alias("tree", "label")), shortest)
                        .drop("least"), "copies-tries")
    for digits in range(DIGITS, shortest - 1, -1):
        pairs = materialize(under_one_node(tries, digits).filter("unit != least").select("unit", "least").distinct(),
                            "copies-candidates")
        if digits == shortest or share_met(pairs, units, similar, trees, digits) >= recall:
            return pairs


def text_key(text: str) -> Column:
    """A digest of the text itself."""
    return F.unhex(F.md5(F.col(text)))


def _classes(docs: DataFrame, similar: float, trees: int, recall: float,
             doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(id, key, unit, labels) of every document; and of every unit its class and links.

    A unit is represented by ``first``, its least id, and ``key``, the digest of
    a text with that id: ids may be null or stand at several texts.
    """
    @F.arrow_udf("struct<unit binary, labels array<long>>")
    def sketch(column: pa.Array) -> pa.Array:
        units, found = [], []
        for i in range(0, len(column), 512):
            sets = shingles(column[i:i + 512])
            units += map(unit_of, sets)
            found.append(labels(sets, trees).view(np.int64).reshape(-1))
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        ends = pa.array(np.arange(len(units) + 1) * trees, pa.int32())
        return pa.StructArray.from_arrays([pa.array(units, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                          names=["unit", "labels"])

    @computed_once
    @F.arrow_udf("struct<digest binary, shingles binary>")
    def shingle_set(column: pa.Array) -> pa.Array:
        units, packed = [], []
        for i in range(0, len(column), 512):
            sets = shingles(column[i:i + 512])
            units += map(unit_of, sets)
            packed += [s.tobytes() for s in sets]
        return pa.StructArray.from_arrays([pa.array(units, pa.binary()), pa.array(packed, pa.binary())],
                                          names=["digest", "shingles"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketched = materialize(rows.select("id", text_key("text").alias("key"), sketch("text").alias("s"))
                           .select("id", "key", "s.*"), "copies-sketches")
    units = materialize(sketched.filter("unit is not null").groupBy("unit").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("least"),
        F.count("*").alias("copies"), F.any_value("labels").alias("labels"))
        .select("unit", F.col("least.id").alias("first"), F.col("least.key").alias("key"), "copies", "labels"),
        "copies-units")
    groups = materialize(connected_components(candidates(units, similar, trees, recall).select(
        F.col("unit").alias("a"), F.col("least").alias("b"))), "copies-groups")

    # small groups share a cell; a large one is spread over cells that are compared two by two
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    total = groups.count()
    lots = -(-total // (CELL // 2)) or 1
    cells = F.ceil(F.col("size") / CELL).cast("int")
    own = F.pmod(F.xxhash64("unit"), cells).cast("int")
    placed = (groups.withColumnRenamed("node", "unit").join(sizes, "root").join(units.drop("labels"), "unit")
              .withColumn("lot", F.when(cells == 1, F.pmod(F.xxhash64("root"), F.lit(lots)).cast("string"))
                          .otherwise(F.hex("root")))
              .select("unit", "first", "key", "copies", "lot", own.alias("own"), cells.alias("cells")))
    texts = rows.join(placed, F.col("id").eqNullSafe(F.col("first")) & (text_key("text") == F.col("key"))).select(
        "unit", "copies", "lot", "own", "cells", shingle_set("text").alias("s")).select("*", "s.*")
    # rows may be repeated
    sets = texts.filter("digest = unit").dropDuplicates(["unit"])
    pairs = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .select("unit", "copies", "shingles", "lot", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"),
                     F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side")))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        return _verified(group, similar)

    verified = materialize(pairs.groupBy("lot", "low", "high").applyInPandas(
        verify, "unit binary, least binary, links long"), "copies-links")
    classes = connected_components(verified.select(F.col("unit").alias("a"), F.col("least").alias("b")))
    named = classes.join(units.select(F.col("unit").alias("node"), "first"), "node")
    class_ids = named.groupBy("root").agg(F.min("first").alias("class"))
    counts = verified.groupBy(F.col("unit").alias("node")).agg(F.sum("links").alias("linked"))
    by_unit = (units.select(F.col("unit").alias("node"), "first", "key", "copies")
               .join(classes.join(class_ids, "root").select("node", "root", "class"), "node", "left")
               .join(counts, "node", "left")
               .select(F.col("node").alias("unit"), "first", "key", F.coalesce("root", "node").alias("root"),
                       F.coalesce("class", "first").alias("class"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("linked")))
    return sketched, materialize(by_unit, "copies-classes")


def near_copies(docs: DataFrame, similar: float = 0.8, trees: int = 24, recall: float = 0.999,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, links) for every document.

    ``class_id`` is the least id among the documents that are linked, directly
    or through others; ``links`` counts the other documents whose similarity is
    at least ``similar``, of which the share ``recall`` is expected to be found.
    Null texts and texts without words link to none, and
    such a document is its own class.  Repeated rows count as copies.
    """
    sketched, by_unit = _classes(docs, similar, trees, recall, doc_id, text)
    return (sketched.select("id", "unit").join(by_unit.select("unit", "class", "linked"), "unit", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class", "id").alias("class_id"),
                    F.coalesce("linked", F.lit(0)).alias("links")))


def drop_near_copies(docs: DataFrame, similar: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near copies: one with the least id.

    Only texts decide what is a copy, so different texts with one id, or without
    any, all stay, and so does every document without words.
    """
    sketched, by_unit = _classes(docs, similar, 24, 0.999, doc_id, text)
    key, kept_id, kept_key = (unused(docs, name) for name in ("text_key", "kept_id", "kept_key"))
    kept = by_unit.groupBy("root").agg(F.min(F.struct(
        F.col("first").isNull().alias("none"), "first", "key")).alias("least")).select(
        F.col("least.first").alias(kept_id), F.col("least.key").alias(kept_key))
    keyed = docs.withColumn(key, text_key(text))
    chosen = keyed.join(kept, F.col(doc_id).eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key)),
                        "left_semi").dropDuplicates([doc_id, key])
    wordless = sketched.filter("unit is null").select(F.col("key").alias(kept_key)).distinct()
    return chosen.union(keyed.join(wordless, F.col(key).eqNullSafe(F.col(kept_key)), "left_semi")).drop(key)
