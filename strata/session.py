"""Session helpers: the shared checkpoint folder that iterative jobs cut lineage into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_root(spark: SparkSession) -> str:
    """Checkpoint folder for cutting lineage; fails clearly when the session has none."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared checkpoint folder "
            "for this session before running iterative jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def in_files(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder of the checkpoint folder and read from there.

    Loops that join their own results need this rather than ``checkpoint()``, which keeps the plan's estimated size: a join
    multiplies the estimates of its sides, so after some rounds they have millions of digits and fill the driver's
    memory. Files have their real size.
    """
    spark = rows.sparkSession
    path = f"{require_checkpoint_root(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
