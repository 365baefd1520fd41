"""Size thresholds used to select execution strategies.

Each is read from the Spark session config, so it can be set with ``--conf``. They control how work
is partitioned across tasks and do not affect exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit read from the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Groups with more rows than this are treated as skewed and split across tasks.
HEAVY_GROUP_ROWS = ConfigLimit("spark.riskloom.heavyGroupRows", 50_000)

# Maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES = ConfigLimit("spark.riskloom.broadcastBytes", 32 * 1024 * 1024)

# The exact quantile search narrows its range until one task has at most this many values to sort.
QUANTILE_VALUES = ConfigLimit("spark.riskloom.quantileValues", 500_000)

# Approximate rows per block for pairwise comparison in the exact nearest-neighbour search.
NEIGHBOUR_BLOCK_ROWS = ConfigLimit("spark.riskloom.neighbourBlockRows", 2_048)

# Approximate maximum bytes of binned rows read by one tree-training task.
TRAINING_BLOCK_BYTES = ConfigLimit(
    "spark.riskloom.trainingBlockBytes", 192 * 1024 * 1024
)

# Inference runs in multiple passes when a forest's nodes exceed this many bytes.
FOREST_BYTES = ConfigLimit("spark.riskloom.forestBytes", 64 * 1024 * 1024)
