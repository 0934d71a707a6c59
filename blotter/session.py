"""Where jobs keep the files they create.

Jobs that write folders, tables or streaming checkpoints put them below the
shared folder the cluster names in ``spark.checkpoint.dir``.  That folder is
read from the session; a job never falls back to a machine-local temporary
folder, because on a cluster every executor has to reach the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or fail if it is unset.

    ``DataFrame.checkpoint`` writes below the context's checkpoint folder;
    when only the session setting names one, the context is pointed at it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root:
        root = context_dir
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables, folders or "
            "stream checkpoints need a folder shared by the whole cluster"
        )
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run."""
    return f"{shared_root(spark)}/blotter-{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str, location: str) -> str:
    """Create a uniquely named catalog database stored at ``location``."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in label)
    name = f"blotter_{safe}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    After this, a lost executor re-reads the written copy instead of
    recomputing the plan from the input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
