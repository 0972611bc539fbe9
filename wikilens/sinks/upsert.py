"""Keyed tables updated by upsert, stored as a log of batches.

Without a transactional table format, a keyed table is kept as parquet
partitioned by ``batch_id``. Each upsert writes the incoming batch's rows
(already reduced to one per key) into its own partition with a dynamic
partition overwrite, so replaying a batch replaces exactly that batch and a
retried or restarted writer never double-counts. Readers resolve each key
across batches with the table's merge rule, for example "latest batch wins" for
running counts or "highest revision wins" for a last-editor table.

Writes cost O(batch), not O(table). To keep reads from growing with the
stream's age, ``compact`` writes the resolved table as a snapshot (under the
hidden ``_snapshots`` folder, as of a batch id); readers then take the latest
snapshot plus only the batches written after it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the log at ``path``, replacing that batch only."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


SNAPSHOTS = "_snapshots"


def _snapshots_path(path: str) -> str:
    return posixpath.join(path, SNAPSHOTS)


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The log as it matters for resolution: the latest snapshot and every later batch.

    Rows keep their ``batch_id``; snapshot rows carry the snapshot's batch id,
    so any later write of a key still wins. With ``before``, only snapshots
    and batches with a smaller id are used (the state a batch started from).
    """
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col(BATCH_COL) < before)
    try:
        snapshots = spark.read.parquet(_snapshots_path(path))
    except AnalysisException:
        return log
    if before is not None:
        snapshots = snapshots.where(F.col(BATCH_COL) < before)
    latest = snapshots.agg(F.max(BATCH_COL)).first()[0]
    if latest is None:
        return log
    base = snapshots.where(F.col(BATCH_COL) == latest)
    return base.unionByName(log.where(F.col(BATCH_COL) > latest))


def read_log_or_none(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """``read_log``, or None while nothing has been written at ``path``."""
    try:
        return read_log(spark, path, before)
    except AnalysisException:
        return None


def compact(resolved: DataFrame, path: str, upto_batch: int) -> None:
    """Store ``resolved`` (the table as of ``upto_batch``) as that batch's snapshot.

    Replaces only that snapshot, so repeating a compaction is harmless.
    """
    write_batch(resolved.drop(BATCH_COL), _snapshots_path(path), upto_batch)


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's values from the highest batch that wrote it (NULL keys are keys too)."""
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
