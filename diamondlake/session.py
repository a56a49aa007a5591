"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings that every job here assumes: UTC session time, AQE on so shuffle
# partitions are coalesced and skewed joins split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "diamondlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the library relies on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables written by jobs (bronze, silver, stream progress) live below it, so
    a lost executor or a restarted job finds them again. On a cluster the
    setting must be made by whoever owns it. A local session without it gets a
    temporary folder for as long as it lasts.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.match(r"local(\[|$)", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="diamondlake-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a network mount) before running table jobs")
    return value.rstrip("/")
