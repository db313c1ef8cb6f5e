"""Session settings the jobs are designed around.

The library never creates or reconfigures a session by itself; a deployment
passes these to its session builder (or ``spark-submit --conf``). Adaptive
execution re-plans joins from real sizes (broadcasting only sides that turn
out small), coalesces small shuffle partitions and splits skewed join
partitions; the partition sizes keep each task's share of a 100 TB input in
the low hundreds of megabytes.
"""

from __future__ import annotations

CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partition count for an input size (adaptive execution coalesces from there)."""
    return max(200, -(-input_bytes // target_partition_bytes))
