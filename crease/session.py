"""Spark session settings used by the jobs of this package.

Everything here is ordinary Spark configuration.  Adaptive execution stays on
so that join strategies, partition counts and skewed joins are re-planned at
run time from real sizes; broadcasts happen only through Spark's own size
check (``spark.sql.autoBroadcastJoinThreshold``).  Only where that check goes by
the size of compressed files or of texts before they are cut up, a hint says
which side is small.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.sql.maxPlanStringLength": "200000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "crease", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only
    when it is unset (a local session, as in tests) a private folder is made
    and recorded in the session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="crease-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint root for one job's state or tables."""
    root = checkpoint_root(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}/{name}"
    os.makedirs(root, exist_ok=True)
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-", dir=root), name)


def history_path(spark: SparkSession, name: str) -> str:
    """The table under the checkpoint root to which every run of a job appends, one per ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/history/{name}"


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the short-lineage copy.

    Used where one intermediate table feeds many branches of a later plan, so
    neither its computation nor its plan is repeated in every branch, and a
    lost executor recomputes from the written copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, tasks: Iterable[Callable[[], Result]], at_once: int = 8) -> list[Result]:
    """The results of independent ``tasks`` in their order, up to ``at_once`` running at a time.

    Fitting a model takes hundreds of short Spark jobs, one after the other;
    several fits together keep the executors busy.
    """
    with ThreadPool(at_once) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks], chunksize=1)
