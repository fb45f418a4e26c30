"""A table that grows by batches, each stored once in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from powercast.streaming.files import exists, names_in


class Batches:
    """Rows below ``path``: ``batches/<id>`` as they came, ``merged/<id>`` all up to that batch.

    Storing a batch again replaces its folder, and folders that were not written
    to the end are not read, so a failed batch can simply be run again.
    """

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def complete(self, kind: str = "batches") -> list[int]:
        """Ids of the folders that were written to the end."""
        return sorted(int(name) for name in names_in(self.spark, f"{self.path}/{kind}")
                      if exists(self.spark, f"{self.path}/{kind}/{name}/_SUCCESS"))

    def store(self, rows: DataFrame, batch_id: int, kind: str = "batches") -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{kind}/{batch_id}")

    def parts(self) -> tuple[list[int], list[int]]:
        """The newest merged folder, if any, and the batches after it."""
        merged = self.complete("merged")[-1:]
        return merged, [b for b in self.complete() if not merged or b > merged[0]]

    def read(self) -> DataFrame:
        merged, batches = self.parts()
        paths = [f"{self.path}/merged/{m}" for m in merged] + [f"{self.path}/batches/{b}" for b in batches]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
