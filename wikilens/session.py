"""Session settings for running the jobs on a cluster.

The plans rely on adaptive execution: AQE coalesces small shuffle partitions,
splits skewed join partitions (one maintenance category or one bot can hold a
third of a table), and switches joins to broadcast when a side proves small at
run time. ``cluster_settings`` sizes the initial shuffle partition count from
the input size so each partition stays near ``target_partition_bytes``.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 256 * MIB,
    checkpoint_dir: str | None = None,
) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` on ``total_cores`` cores.

    The shuffle partition count is the larger of 3 waves of tasks and the
    input size over the target partition size; AQE then coalesces what turns
    out small. Scan splits match the target size. Pass the result to
    ``SparkSession.builder.config(map=...)``.
    """
    partitions = max(3 * total_cores, math.ceil(input_bytes / target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        # Broadcast only sides the planner measures below 64 MiB.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        # Per-group top-k keeps a partial limit before the shuffle up to this k.
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings
