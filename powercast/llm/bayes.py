"""Near duplicates of four-word shingle sets, verified step by step.

MinHash signatures are cut into bands, and texts that agree in a band are
candidates.  A candidate pair is judged sequentially: after each batch of
signature values the posterior distribution of its similarity is known, and the
pair is dropped once it is at least the threshold with less than a chosen
probability.  What survives is compared on the full shingle sets, so every link
is exact.

Pairs are never listed group by group.  Texts with equal sets are one unit.
First each unit meets only the least one of its buckets, which joins nearly all
copies.  Then only buckets whose units are still in several components are looked
at again, in cells of bounded size, for links between different components.
"""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.llm.components import connected_components
from powercast.session import materialize

SHINGLE = 4
#: Values of a signature, and of one of its bands.
VALUES, BAND = 160, 5
#: Signature values compared in one step.
STEP = 32
#: Units of a cell.
CELL = 512
MIX = np.uint64(0x9E3779B97F4A7C15)
UNIT = "unit binary, signature binary, shingles binary"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of the four-word shingles of each text; A to Z are lower-cased.

    Words are parted by ASCII white space.  Fewer than four words are one shingle;
    without words there is none.
    """
    # lower-cased first: Arrow garbles slices of large strings
    lower = pc.fill_null(pc.ascii_lower(texts), "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(lower)
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    hashed = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in coded.dictionary.to_pylist()),
                         np.uint64, len(coded.dictionary))
    each = hashed[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    kept = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    ends = kept[np.cumsum(pc.list_value_length(lists).to_numpy())]
    run = np.zeros(max(len(each) - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE):
        run = (run ^ each[i:i + len(run)]) * MIX
        run ^= run >> np.uint64(29)
    found, begin = [], 0
    for end in ends.tolist():
        if end - begin >= SHINGLE:
            found.append(np.unique(run[begin:end - SHINGLE + 1]))
        else:
            short = each[begin:end].tobytes()
            found.append(np.array([xxhash.xxh64_intdigest(short)] if short else [], np.uint64))
        begin = end
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of 16-bit values, one row per set; those of empty sets are zero."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.zeros((len(sets), VALUES), np.uint16)
    filled = np.flatnonzero(sizes)
    if len(filled):
        every = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[filled]) - sizes[filled]
        draws = np.random.default_rng(13).integers(1 << 32, size=(VALUES, 2), dtype=np.uint32)
        for i, (factor, shift) in enumerate(draws):
            least = np.minimum.reduceat(every * (factor | np.uint32(1)) + shift, starts)
            out[filled, i] = (least.astype(np.uint64) * MIX) >> np.uint64(48)
    return out


def fewest_matches(similar: float, miss: float) -> list[int]:
    """For each step: matches below which a pair is dropped.

    With a uniform prior and ``m`` matches in ``n`` values, the similarity is at
    least ``similar`` with the probability that of ``n + 1`` draws at most ``m``
    succeed.
    """
    least = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * similar ** m * (1 - similar) ** (n + 1 - m)
        least.append(m)
    return least


def likely(signature: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Numbers of the pairs (a, b) that no step drops."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, fewest in enumerate(least):
        part = slice(i * STEP, (i + 1) * STEP)
        matches = matches + (signature[a[alive], part] == signature[b[alive], part]).sum(axis=1)
        alive, matches = alive[matches >= fewest], matches[matches >= fewest]
    return alive


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _unpacked(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    return (group["unit"].to_numpy(), np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, VALUES),
            [np.frombuffer(s, np.uint64) for s in group["shingles"]])


def links_to_least(group: pd.DataFrame, percent: int, miss: float) -> pd.DataFrame:
    """Links (a, b) among the pairs of ``group``: rows with a ``least`` unit meet the row of that unit."""
    units, signature, sets = _unpacked(group)
    row = {u: i for i, u in enumerate(units)}
    asking = np.flatnonzero(group["least"].notna())
    to = np.array([row[u] for u in group["least"].to_numpy()[asking]], np.int64)
    kept = [i for i in likely(signature, asking, to, fewest_matches(percent / 100, miss)).tolist()
            if linked(sets[asking[i]], sets[to[i]], percent)]
    return pd.DataFrame({"a": units[asking[kept]], "b": units[to[kept]]})


def links_between(group: pd.DataFrame, percent: int, miss: float) -> pd.DataFrame:
    """Links that join components within the buckets of a cell: ``side`` 1 meets all of side 0.

    A link inside one component, or inside what other links have joined, adds
    nothing and is not looked for.
    """
    units, signature, sets = _unpacked(group)
    _, component = np.unique(group["component"].to_numpy(), return_inverse=True)
    bucket, side = group["bucket"].to_numpy(), group["side"].to_numpy()
    least = fewest_matches(percent / 100, miss)
    order = np.argsort(bucket, kind="stable")
    found = []
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        others, all_rows = rows[side[rows] == 1], rows[side[rows] == 0]
        for i in others:
            to = all_rows[component[all_rows] != component[i]]
            for j in to[likely(signature, np.full(len(to), i), to, least)]:
                if component[i] != component[j] and linked(sets[i], sets[j], percent):
                    found.append((units[i], units[j]))
                    component[component == component[j]] = component[i]
    return pd.DataFrame(found, columns=["a", "b"])


def _sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, key, unit, n_shingles, signature) of every document; ``key`` is a digest of the text."""
    @F.arrow_udf("struct<unit binary, n_shingles long, signature binary>")
    def sketch(column: pa.Array) -> pa.Array:
        units, sizes, found = [], [], []
        for i in range(0, len(column), 512):
            sets = shingle_sets(column[i:i + 512])
            units += [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            sizes += map(len, sets)
            found += [row.tobytes() for row in signatures(sets)]
        return pa.StructArray.from_arrays([pa.array(units, pa.binary()), pa.array(sizes, pa.int64()),
                                           pa.array(found, pa.binary())], names=["unit", "n_shingles", "signature"])

    return materialize(docs.select(F.col(doc_id).alias("id"), F.unhex(F.md5(F.col(text))).alias("key"),
                                   sketch(F.col(text)).alias("s")).select("id", "key", "s.*"), "duplicates-sketches")


def _full_sets(docs: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(unit, signature, shingles) of the ``wanted`` units, from one text each: (unit, signature, first, key)."""
    @F.arrow_udf("binary")
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for i in range(0, len(column), 512) for s in shingle_sets(column[i:i + 512])],
                        pa.binary())

    texts = docs.select(F.col(doc_id).alias("id"), F.unhex(F.md5(F.col(text))).alias("text_key"), F.col(text).alias("text"))
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("first")) & (F.col("text_key") == F.col("key")))
    # rows may be repeated
    return materialize(found.select("unit", "signature", shingles("text").alias("shingles"))
                       .dropDuplicates(["unit"]), "duplicates-sets")


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-6, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked if their sets of four-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the least id a document
    reaches over links, itself included, and ``kept`` marks the document with
    that id.  ``miss`` is the probability at which a pair is dropped unread.

    Null and empty texts and those without words have no shingles and link to
    nothing; such a document is its own component.  Repeated rows count as
    copies, and each row gets its result.  A null id is greater than all others;
    only what has no other id keeps it.  Texts are read whole.  Only the named
    columns are used, so others may have any name.
    """
    sketched = _sketches(docs, doc_id, text)
    units = materialize(sketched.filter("unit is not null").groupBy("unit").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("least"),
        F.any_value("signature").alias("signature"))
        .select("unit", F.col("least.id").alias("first"), F.col("least.key").alias("key"), "signature"),
        "duplicates-units")
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 2 * i + 1, 2 * BAND))
                      for i in range(0, VALUES, BAND)])
    banded = units.select("unit", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("unit").alias("least"), F.max("unit").alias("last"))
    members = materialize(banded.join(shared.filter("least != last").drop("last"), "bucket"), "duplicates-buckets")
    sets = _full_sets(docs, units.join(members.select("unit").distinct(), "unit", "left_semi"), doc_id, text)

    pairs = members.filter("unit != least").select("unit", "least").distinct()
    lots = pairs.count() // CELL + 1
    dealt = pairs.withColumn("lot", F.pmod(F.xxhash64("unit"), F.lit(lots)))
    met = (dealt.select("lot", F.col("least").alias("unit")).distinct().withColumn("least", F.lit(None).cast("binary"))
           .unionByName(dealt))

    def first_links(group: pd.DataFrame) -> pd.DataFrame:
        return links_to_least(group, percent, miss)

    links = materialize(met.join(sets, "unit").groupBy("lot").applyInPandas(first_links, "a binary, b binary"),
                        "duplicates-links")
    joined = connected_components(links)
    more = materialize(_links_of_open_buckets(members, joined, sets, percent, miss), "duplicates-more-links")
    if not more.isEmpty():
        joined = connected_components(links.union(more))

    named = units.select("unit", "first").join(joined.withColumnRenamed("node", "unit"), "unit", "left").select(
        "unit", "first", F.coalesce("root", "unit").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component"))
    by_unit = named.join(least, "root").select("unit", "component")
    component = F.coalesce("component", "id")
    return sketched.select("id", "unit", "n_shingles").join(by_unit, "unit", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def _links_of_open_buckets(members: DataFrame, joined: DataFrame, sets: DataFrame, percent: int,
                           miss: float) -> DataFrame:
    """Links (a, b) between components that meet in a bucket but not through its least unit."""
    placed = members.join(joined.withColumnRenamed("node", "unit"), "unit", "left").select(
        "bucket", "unit", "least", F.coalesce("root", "unit").alias("component"))
    heads = placed.filter("unit = least").select("bucket", F.col("component").alias("main"))
    placed = materialize(placed.drop("least").join(heads, "bucket").withColumn(
        "apart", F.col("component") != F.col("main")), "duplicates-placed")
    # two units have met already, and equal buckets need one look
    digest = F.xxhash64("unit").cast("decimal(20)")
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.count_if("apart").alias("others"),
                                         F.sum(digest).alias("digest"))
    still = (sizes.filter("size > 2 and others > 0").groupBy("size", "others", "digest")
             .agg(F.min("bucket").alias("bucket")).drop("digest"))
    cells, other_cells = (F.ceil(F.col(c) / CELL).cast("int") for c in ("size", "others"))
    own, other_own = (F.pmod(F.xxhash64("unit"), n).cast("int") for n in (cells, other_cells))
    rows = placed.join(still, "bucket").withColumns({"own": own, "other_own": other_own,
                                                     "cells": cells, "other_cells": other_cells})
    small = F.when((F.col("cells") == 1) & (F.col("other_cells") == 1), F.pmod("bucket", F.lit(4096))).otherwise(F.col("bucket"))
    keys = ["bucket", "unit", "component", "lot"]
    rows = rows.withColumn("lot", small)
    every = rows.select(*keys, F.lit(0).alias("side"), F.col("own").alias("i"),
                        F.explode(F.sequence(F.lit(0), F.col("other_cells") - 1)).alias("j"))
    others = rows.filter("apart").select(*keys, F.lit(1).alias("side"), F.explode(
        F.sequence(F.lit(0), F.col("cells") - 1)).alias("i"), F.col("other_own").alias("j"))

    def more_links(group: pd.DataFrame) -> pd.DataFrame:
        return links_between(group, percent, miss)

    return every.unionByName(others).join(sets, "unit").groupBy("lot", "i", "j").applyInPandas(
        more_links, "a binary, b binary")
