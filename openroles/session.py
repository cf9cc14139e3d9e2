"""Session helpers: shared work folders and lineage cuts.

Intermediate tables, logs and outputs that jobs write go below the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never loses a written table. On a local
session without that setting a fresh scratch folder is taken, since there
the machine is the whole cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Scratch folders written by ``materialize`` inside each open scratch scope.
_SCOPES: list[list[str]] = []


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set for local sessions if missing."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="openroles-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir() or path
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Cuts lineage, so later stages never recompute the upstream plan, and a
    lost executor only re-reads the written files.
    """
    path = new_work_dir(spark, name)
    if _SCOPES:
        _SCOPES[-1].append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that ``materialize`` writes inside the block when it ends.

    Only folders made inside the block are removed. Use it around work whose
    results no longer read those tables, such as a run that has written
    its outputs and returns a fresh read of them.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.remove(made)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            fs = hpath.getFileSystem(conf)
            if fs.exists(hpath):
                fs.delete(hpath, True)
