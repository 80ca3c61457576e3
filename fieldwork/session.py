"""Session helpers: shared durable folders and output locations.

Jobs that write tables or cut lineage use the folder named by the cluster in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). When a
session names none, the cluster's table warehouse (``spark.sql.warehouse.dir``,
the shared storage Spark itself uses for managed tables) hosts a
``fieldwork-shared`` folder instead. The library never invents a
machine-local temporary folder: every executor and the driver must see the
same path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("no shared folder: set spark.checkpoint.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/fieldwork-shared/checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for the outputs of one run of a job under the shared folder.

    ``run`` names the run; without it each call gets a fresh unique folder, so
    reruns never overwrite each other.
    """
    run = run or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/fieldwork/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable target and return it."""
    return shared_dir(spark)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and return the table read back.

    Later jobs read the files instead of repeating the work, a lost executor
    loses nothing, and joins on the result see its true size.
    """
    path = output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
