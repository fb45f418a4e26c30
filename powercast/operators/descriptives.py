"""Descriptive statistics per group: summaries and pairwise correlations."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_STATS = ("count", "mean", "std", "min", "q25", "median", "q75", "max")
SUMMARY_LABELS = {"count": "count", "mean": "mean", "std": "std", "min": "min",
                  "q25": "25%", "median": "50%", "q75": "75%", "max": "max"}


def describe(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
             exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per group and column: count of non-NULL values, mean, sample std (NULL
    below two values), min, quartiles with linear interpolation, and max.

    Columns are unpivoted to (column_name, value) and summarised by one
    grouped aggregate.  ``exact`` percentiles keep a group's values in
    memory; for very large groups use ``exact=False`` (``percentile_approx``).
    """
    keys = list(keys)
    long = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        keys, list(columns), "column_name", "_v")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile("_v", probs) if exact else F.percentile_approx("_v", probs, accuracy)
    s = long.groupBy(*keys, "column_name").agg(
        F.count("_v").alias("count"), F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"), F.min("_v").alias("min"), q.alias("_q"),
        F.max("_v").alias("max"))
    return s.select(*keys, "column_name", "count", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75"), "max")


def describe_wide(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                  names: dict[str, str] | None = None) -> DataFrame:
    """The same summaries laid out as one row per (group, statistic) with one
    column per input column (counts as doubles)."""
    keys = list(keys)
    names = names or {}
    d = describe(df, columns, keys)
    long = d.select(*keys, "column_name", *[F.col(s).cast("double").alias(s)
                                            for s in SUMMARY_STATS]).unpivot(
        [*keys, "column_name"], list(SUMMARY_STATS), "stat", "value")
    long = long.withColumn("stat", F.create_map(
        *itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in SUMMARY_LABELS.items())
    )[F.col("stat")])
    wide = long.groupBy(*keys, "stat").pivot("column_name", list(columns)).agg(F.first("value"))
    return wide.select(*keys, "stat", *[F.col(c).alias(names.get(c, c)) for c in columns])


def correlations(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                 digits: int = 2) -> DataFrame:
    """Pearson correlation of every ordered pair of columns per group, over the
    rows where both are present.

    One aggregate computes, per unordered pair, the pairwise-complete count,
    covariance and both variances; the matrix is then emitted in both
    orientations.  NULL below two pairs or for a zero variance, never an
    error.  ``corr_rounded`` rounds half to even.
    """
    keys = list(keys)
    cols = list(columns)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.count(F.when(both, F.lit(1))).alias(f"_n_{tag}"),
                     F.covar_pop(xa, xb).alias(f"_c_{tag}"),
                     F.var_pop(xa).alias(f"_va_{tag}"), F.var_pop(xb).alias(f"_vb_{tag}")]
            pairs.append((a, b, tag))
    s = df.groupBy(*keys).agg(*aggs)
    structs = []
    for a, b, tag in pairs:
        ok = (F.col(f"_n_{tag}") >= 2) & (F.col(f"_va_{tag}") > 0) & (F.col(f"_vb_{tag}") > 0)
        r = F.when(ok, F.col(f"_c_{tag}") / F.sqrt(F.col(f"_va_{tag}") * F.col(f"_vb_{tag}")))
        r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
        orient = [(a, b)] if a == b else [(a, b), (b, a)]
        for x, y in orient:
            structs.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                                    r.alias("corr"), F.col(f"_n_{tag}").alias("n_pairs")))
    out = s.select(*keys, F.inline(F.array(*structs)))
    return out.select(*keys, "col_a", "col_b", "corr", F.bround("corr", digits).alias(
        "corr_rounded"), "n_pairs")
