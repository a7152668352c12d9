"""Where jobs put the tables they write: a folder shared by the whole cluster.

The folder is the one the session names in ``spark.checkpoint.dir``. Each run
writes under a fresh, uniquely named sub-folder, so concurrent or repeated runs
never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of keys that are sent to every task at most; more are joined by shuffling both sides.
MOST_BROADCAST = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; a new one for a local session without it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        # one process only, so a folder of this machine is shared by all of it
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their tables and streaming progress there.")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    For an input that several branches of one plan read. Spark reuses a
    shuffle only between identical sub-plans, and branches that need different
    columns of the same input are pruned differently, so each would otherwise
    recompute it from the raw feed. The copy is a reliable checkpoint: it runs
    when this is called, survives the loss of executors and cuts the lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """``keys`` for the small side of a join, computed once and sent to every task unless they are many.

    Spark does not know how few rows such a copy has, and would shuffle the other side as well.
    """
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST else keys
