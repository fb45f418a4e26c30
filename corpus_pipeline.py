"""Prepare documents for training a language model, stage by stage.

Each stage is written to the shared work folder and read again by the next, so
a lost executor never sets the pipeline back further than its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from powercast.llm import jobs
from powercast.session import materialize
from powercast.sources.tables import table_path

STAGES = [
    ("drop toxic texts", jobs.keep_civil),
    ("drop near copies", jobs.keep_distinct),
    ("hide personal data", jobs.hide_personal_data),
    ("mix sources", jobs.take_mix),
    ("encode pieces", jobs.encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
