"""Demand forecasts per country, from models whose slopes all its areas share.

An area reports too few years to pin down its own slopes well.  Here the areas of
a country share them, and each area keeps a constant of its own for its size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.functions.columns import safe_exp
from powercast.operators.regression import complete_rows, terms_of
from powercast.plans.elasticities import moments_of, solve, square
from powercast.plans.outlook import Chain, ModelSpec
from powercast.sources.tables import Tables


def fit_shared_slopes(design: DataFrame, groups: DataFrame, target: str, regressors: Sequence[str],
                      key: str = "area_code", group: str = "country") -> DataFrame:
    """Fit ``target ~ regressors`` per ``group``, with a constant for each ``key``.

    ``groups`` names each key's group; keys without one are left out.  Subtracting
    a key's means from its rows leaves its covariances, so the rows are reduced
    to moments per key first, and these are added up per group.  Returns one row
    per key with a complete row in the design, in the form that
    :func:`~powercast.operators.regression.predict` takes: ``status`` is 'insufficient' without degrees
    of freedom and 'singular' if the slopes are not identified.
    """
    names = [*regressors, target]
    p = len(regressors)
    by_key = (design.filter(complete_rows(target, regressors)).groupBy(key).agg(*moments_of(names))
              .join(groups.select(key, group), on=key))
    cells = (p + 1) * (p + 2) // 2
    total = by_key.groupBy(group).agg(
        (F.sum("n") - F.count(F.lit(1)) - p).alias("_free"),
        F.array(*[F.sum(F.col("n") * F.col("covariances")[i]) for i in range(cells)]).alias("_moments"))

    @F.pandas_udf("array<double>")
    def slopes(moments: pd.Series) -> pd.Series:
        solved = (solve(square(np.asarray(m, float), p + 1), p) for m in moments)
        return pd.Series([None if s is None else s[0] for s in solved], dtype=object)

    fitted = total.select(group, "_free", slopes("_moments").alias("_slopes"))
    status = (F.when(F.col("_free") < 1, "insufficient").when(F.col("_slopes").isNull(), "singular")
              .otherwise("ok"))
    const = F.col("means")[p]
    for i in range(p):
        const = const - F.col("means")[i] * F.col("_slopes")[i]
    values = [const, *[F.col("_slopes")[i] for i in range(p)]]
    return by_key.join(fitted, on=group).withColumn("status", status).select(
        key, group, "status", *[F.when(F.col("status") == "ok", v).alias(f"coef__{t}")
                                for v, t in zip(values, terms_of(regressors), strict=True)])


class NationalChain(Chain):
    """The chained models with slopes shared by all areas of a country."""

    def __init__(self, tables: Tables, areas: DataFrame, **options):
        super().__init__(tables, **options)
        self.areas = areas

    def model(self, spec: ModelSpec) -> DataFrame:
        return self._keep(f"model:{spec.name}", lambda: fit_shared_slopes(
            self.design(spec), self.areas, spec.target, spec.regressors))


def national_outlook(chain: NationalChain) -> DataFrame:
    """Forecast industrial demand per country, scenario and year.

    ``n_areas`` of the country's areas are in the sum; ``n_missing`` have scenario
    rows but no forecast, as a driver or their history is incomplete.
    """
    rows = chain.demand_forecast().join(chain.areas.select("area_code", "country"), on="area_code")
    known = F.count("hat_ln_demand")
    return rows.groupBy("country", "scenario", "year").agg(
        F.sum(safe_exp("hat_ln_demand")).alias("demand_gwh"), known.alias("n_areas"),
        (F.count(F.lit(1)) - known).alias("n_missing"))
