"""Consume grid readings as a stream and keep the curated table current.

Every micro-batch is appended, without resent copies, in a folder of its own
named for the batch; a batch that Spark runs again after a failure replaces that
folder.  So a batch costs what it holds, whatever has been stored before, and no
stored file ever changes.

Readings are merged when the table is read, by the rules of the batch jobs: a
series is known by its earliest received reading, and of each interval the
reading received last is valid.  Both can change with any later batch, since
readings arrive out of order, and all that is needed to tell is still there.
From time to time the batches so far are merged into one folder, which readers
then take instead; the old ones can be deleted by whoever keeps the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from powercast.plans.grid import CURATED_COLUMNS, distinct_readings, valid_readings
from powercast.sources.tables import SCHEMAS
from powercast.streaming.batches import Batches
from powercast.streaming.files import is_file

STORED = T.StructType([f for f in SCHEMAS["grid_readings"].fields if f.name != "note"])
HOURLY_COLUMNS = ["bidding_zone", "quantity", "hour", "mean_value", "n_values"]


def _in_order(readings: DataFrame) -> DataFrame:
    """Each reading once, in order of time, so that a time range skips row groups."""
    return distinct_readings(readings).select(STORED.names).sortWithinPartitions("ts")


class ReadingsTable:
    """The distinct readings stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.batches = Batches(spark, path, STORED)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch; the same id again replaces it.  Usable as ``foreachBatch`` function."""
        self.batches.store(_in_order(batch), batch_id)

    def merge(self, after: int = 1) -> None:
        """Merge the batches into one folder if there are at least ``after`` new ones."""
        _, new = self.batches.parts()
        if len(new) >= max(after, 1):
            self.batches.store(_in_order(self.batches.read()), new[-1], "merged")

    def curated(self) -> DataFrame:
        """The valid reading of every interval, as the batch job writes them."""
        return valid_readings(self.batches.read(), few_copies=True).select(*CURATED_COLUMNS)

    def hourly(self) -> DataFrame:
        """Mean and number of the valid values per zone, quantity and UTC hour."""
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
        return self.curated().groupBy("bidding_zone", "quantity", hour.alias("hour")).agg(
            F.avg("value").alias("mean_value"), F.count("value").alias("n_values")).select(*HOURLY_COLUMNS)


def run_grid_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1000,
                    merge_after: int = 100) -> ReadingsTable:
    """Consume everything available under ``source`` and stop.

    ``root`` holds the readings and the query's checkpoint; running again resumes
    from the checkpoint and only processes new files.  A micro-batch takes at most
    ``max_files_per_trigger`` files, so a long backlog is stored in steps, and
    ``merge_after`` batches are merged into one.
    """
    reader = spark.readStream.schema(SCHEMAS["grid_readings"]).option(
        "maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        # A table stored as one file: stream its folder, filtered to that file.
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    table = ReadingsTable(spark, f"{root.rstrip('/')}/readings")
    query = (reader.parquet(source).writeStream.foreachBatch(table.append)
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table.merge(merge_after)
    return table
