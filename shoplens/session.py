"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, stream state and staged outputs below it, so
    they survive the loss of an executor. The setting belongs to the cluster;
    the library never invents one.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def checkpoint_once(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and free the disk that their shuffles took.

    Spark otherwise keeps shuffle files until the driver happens to collect garbage, so a job of
    many steps holds those of all steps at once. The setting counts when a plan is made, and only this one gets it.
    """
    conf = rows.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(DROP_SHUFFLES, before)
