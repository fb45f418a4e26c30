"""How each GDP release moved the demand forecast.

Every release is replayed: the models are fitted and scored again on the GDP
figures as they stood then.  An area at a release, a vintage, goes through the
chain of models as an area of its own, so all replays are one run of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercast.functions.columns import norm_code, pct_change, safe_exp
from powercast.plans.outlook import Chain
from powercast.session import materialize
from powercast.sources.tables import Tables

#: Parts an area's code from the release time, in microseconds, in a vintage's code.
MARK = "@"


def releases(macro: DataFrame) -> DataFrame:
    """(area_code, scenario, released_at): the distinct release times of GDP projections."""
    gdp = macro.filter((F.upper(F.trim("measure")) == "GDP") & F.col("scenario").isNotNull())
    return gdp.select(F.col("ref_area").alias("area_code"), norm_code("scenario").alias("scenario"),
                      F.col("last_update").alias("released_at")).distinct()


def known_at(macro: DataFrame, vintages: DataFrame) -> DataFrame:
    """The GDP rows of each vintage: of every figure, those of the latest release by then.

    A release counts until the next one of the same figure, so a vintage takes
    one release a figure however many came before.
    """
    figure = ["ref_area", "_scenario", "time_period"]
    gdp = macro.filter(F.upper(F.trim("measure")) == "GDP").withColumn("_scenario", norm_code("scenario"))
    times = gdp.select(*figure, "last_update").distinct().withColumn(
        "_until", F.lead("last_update").over(Window.partitionBy(*figure).orderBy("last_update")))
    v = vintages.select(F.col("area_code").alias("ref_area"), "released_at", "vintage")
    current = times.join(v, on="ref_area").filter(
        (F.col("last_update") <= F.col("released_at"))
        & (F.col("_until").isNull() | (F.col("_until") > F.col("released_at"))))
    g, c = gdp.alias("g"), current.alias("c")
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*figure, "last_update"]]
    return g.join(c, on=same).select(F.col("c.vintage").alias("ref_area"),
                                     *[f"g.{k}" for k in macro.columns if k != "ref_area"])


class VintageTables(Tables):
    """The input tables with every area repeated once per release, as it was known then."""

    def __init__(self, tables: Tables):
        super().__init__(tables.spark, tables.tables_dir)
        macro = tables.macro_observations
        self.releases = materialize(releases(macro).withColumn(
            "vintage", F.concat_ws(MARK, "area_code", F.unix_micros("released_at").cast("string"))), "releases")
        vintages = self.releases.drop("scenario").distinct()
        self.macro_observations = known_at(macro, vintages)
        self.market_features = self._repeat(tables.market_features, vintages, ["area_code"])
        self.demand_targets = self._repeat(tables.demand_targets, vintages, ["area_code"])
        self.scenario_features = self._repeat(
            tables.scenario_features.withColumn("scenario", norm_code("scenario")), self.releases,
            ["area_code", "scenario"])

    @staticmethod
    def _repeat(table: DataFrame, vintages: DataFrame, on: list[str]) -> DataFrame:
        return table.join(vintages.select(*on, "vintage"), on=on).select(
            *[F.col("vintage").alias(c) if c == "area_code" else c for c in table.columns])


def demand_forecast_revisions(tables: Tables) -> DataFrame:
    """Forecast demand per area, scenario, year and GDP release, beside that of the release before.

    Only figures published by a release count for it, so later releases never
    change its rows.  Prices and demand are taken as they are known now.  A
    release without a forecast has no row, and its successor no ``previous_gwh``.
    """
    replayed = VintageTables(tables)
    forecast = Chain(replayed, materialize=True).demand_forecast().select(
        F.col("area_code").alias("vintage"), "scenario", "year", safe_exp("hat_ln_demand").alias("demand_gwh"))
    rows = forecast.join(replayed.releases, on=["vintage", "scenario"])
    before = F.lag("demand_gwh").over(Window.partitionBy("area_code", "scenario", "year").orderBy("released_at"))
    return rows.withColumn("previous_gwh", before).filter("demand_gwh IS NOT NULL").select(
        "area_code", "scenario", "year", "released_at", "demand_gwh", "previous_gwh",
        pct_change("demand_gwh", "previous_gwh", 100.0).alias("revision_pct"))
