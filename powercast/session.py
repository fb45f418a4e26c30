"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "powercast") -> SparkSession:
    """Return a session tuned for small local runs (tests, examples).

    On a cluster, submit with the cluster's own settings instead; the library
    never depends on any of these values being set.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Shared folder for materialised intermediates and job outputs.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or one already set on the context).  Only a local-mode session without
    one gets a fresh temporary folder, which is then also registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; name a shared folder for "
                    "checkpoints and job outputs")
            path = tempfile.mkdtemp(prefix="powercast-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder for a named output."""
    return "/".join([work_dir(spark), "outputs", *parts])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Cuts the lineage of an intermediate that several outputs reuse (a fitted
    model table, a curated panel): it is computed once, and a lost executor
    re-reads files instead of recomputing the chain.  One write job, where a
    reliable ``checkpoint`` without caching would compute the plan twice.
    """
    spark = df.sparkSession
    path = "/".join([work_dir(spark), "materialized", f"{name}-{uuid.uuid4().hex}"])
    df.write.parquet(path)
    return spark.read.parquet(path)
