"""Session settings the plans are designed around.

The jobs leave physical choices to Catalyst and adaptive execution; these
settings make sure adaptive execution is on and that shuffle partitions are
sized for the input rather than left at a fixed count.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = ADVISORY_PARTITION_BYTES) -> int:
    """Initial shuffle partitions: enough for ``target_bytes`` each, at least one per core.

    Adaptive execution coalesces small partitions afterwards, so erring high
    costs little while erring low makes tasks spill.
    """
    return max(cores, math.ceil(input_bytes / target_bytes))


def configure(builder: SparkSession.Builder, shuffle_partitions: int) -> SparkSession.Builder:
    """Apply the adaptive-execution and partition-size settings to a session builder."""
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))
        .config("spark.sql.files.maxPartitionBytes", str(ADVISORY_PARTITION_BYTES // 2))
        .config("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    )
