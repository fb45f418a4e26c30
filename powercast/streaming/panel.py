"""Batched upserts of annual features and targets into the panel table.

Feeds deliver market features and demand targets in batches of any split and
order.  A batch is appended in a folder of its own, so it costs what it holds,
whatever has been stored before.  Rows are merged on (area_code, year) when the
table is read: each measure comes from the newest batch that has a value for it.
Because rows of one key are copies, the table converges to the annual panel of
all rows seen, whatever the split.  Keys known only from features are kept (they
may gain targets later) but the panel shows target keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powercast.plans.panel import PANEL_KEYS, PRICES, TARGETS
from powercast.streaming.batches import Batches

MEASURES = [*PRICES, *TARGETS]
STORED = ", ".join(["area_code string", "year int", *[f"{c} double" for c in MEASURES], "has_target boolean", "batch long"])


def batch_rows(features: DataFrame | None = None, targets: DataFrame | None = None) -> DataFrame:
    """Stack a batch of feature and/or target rows into the panel's columns."""
    parts = [rows.select(*PANEL_KEYS, *[(F.col(c) if c in own else F.lit(None).cast("double")).alias(c) for c in MEASURES],
                         F.lit(own is TARGETS).alias("has_target"))
             for rows, own in ((features, PRICES), (targets, TARGETS)) if rows is not None]
    if not parts:
        raise ValueError("a batch needs features or targets")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_measures(rows: DataFrame) -> DataFrame:
    """One row per area and year, each measure from the newest batch that has it."""
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("batch"))).alias(c) for c in MEASURES]
    return rows.groupBy(*PANEL_KEYS).agg(*newest, F.max("has_target").alias("has_target"))


class PanelTable:
    """The panel table at ``path`` with idempotent batch merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.batches = Batches(spark, path, STORED)

    def merge(self, batch_id: int, features: DataFrame | None = None,
              targets: DataFrame | None = None) -> bool:
        """Merge one batch; returns False if this batch id was already merged."""
        if batch_id in self.batches.complete():
            return False
        rows = batch_rows(features, targets).withColumn("batch", F.lit(batch_id).cast("long"))
        self.batches.store(latest_measures(rows).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        return True

    def read(self) -> DataFrame:
        """The panel: target keys only, with the annual panel's columns."""
        return latest_measures(self.batches.read()).filter("has_target").select(*PANEL_KEYS, *MEASURES)
