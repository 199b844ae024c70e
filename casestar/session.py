"""Session-level helpers: shared work folders and table access."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/casestar/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint folder and read it back.

    The plan runs once (a plain ``checkpoint`` would run it twice unless cached),
    the result survives the loss of the executors that computed it, its lineage
    is cut, and later reads get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "materialized")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
