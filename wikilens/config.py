"""Where jobs keep their own files: checkpoints, reports and derived tables.

Everything lives under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared, fault-tolerant folder. Only a single-machine session
without one gets a temporary folder of its own; on a cluster it must be set.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder the SparkContext was given with
    ``setCheckpointDir``. A single-machine (``local``) session with neither,
    such as a test or a notebook, gets a fresh temporary folder, since the
    machine's own disk is all it has. A cluster session with neither fails:
    iterative jobs and streams need a shared, reliable place to cut lineage
    and keep state.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running wikilens jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wikilens-"))
    # getCheckpointDir() returns a per-context sub-folder; use its parent so
    # that restarted contexts find the same stream checkpoints.
    return posixpath.dirname(sc.getCheckpointDir().rstrip("/"))


def job_path(spark: SparkSession, kind: str, name: str, *inputs: str) -> str:
    """A stable folder for one job's output or state, keyed by its inputs.

    The same job over the same input paths always lands in the same folder, so
    a rerun or a restarted stream resumes instead of starting over; another
    input gets another folder.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "wikilens", kind, f"{name}-{digest}")


def scratch_path(spark: SparkSession, label: str = "work") -> str:
    """A fresh folder under the checkpoint root for one intermediate result."""
    return posixpath.join(checkpoint_root(spark), "wikilens", "scratch", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str = "work") -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (an RDD checkpoint runs it a second time to write it) and keeps the
    result columnar with statistics the planner can use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    # The schema is known; passing it skips inference from file footers.
    return spark.read.schema(df.schema).parquet(path)
