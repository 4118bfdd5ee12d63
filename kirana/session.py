"""Session settings the jobs rely on.

Jobs read their locations from the session: tables and exports go under
``spark.sql.warehouse.dir``, streaming checkpoints under
``spark.checkpoint.dir``. Both must be shared storage on a cluster.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

#: Settings the library is tuned for: adaptive execution (runtime
#: coalescing, skew-join splitting, broadcast of sides that turn out small),
#: UTC timestamps, RocksDB for streaming state (the running totals keep one
#: entry per customer, which can outgrow executor memory), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


#: Additional settings for tables of many terabytes. Adaptive execution
#: can merge small shuffle partitions but not split large ones (except for
#: skewed joins), so the initial shuffle width is set high and coalesced at
#: run time to about 256 MB per task; input splits are 256 MB; a shuffle
#: partition five times the median and above 512 MB counts as skewed.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    master: str | None = None, app_name: str = "kirana", cluster: bool = False, **conf: str
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (and :data:`CLUSTER_CONF`
    with ``cluster=True``) plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Where that is unset,
    a folder in the session's warehouse, which is shared too, becomes it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """Checkpoint folder of the streaming job ``name``."""
    return posixpath.join(checkpoint_root(spark), name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to ``spark.checkpoint.dir`` and return a DataFrame
    that reads it back, so several later passes do not recompute its plan.

    A reliable checkpoint survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
