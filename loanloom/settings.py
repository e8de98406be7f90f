"""Size thresholds for choosing between a simple and a scalable strategy with identical results.

Each threshold can be overridden by setting its name in the Spark session configuration.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    """A limit defined by a Spark config key and a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Lookup tables above this in-memory size are shuffled instead of broadcast.
BROADCAST_BYTES = ConfigLimit("spark.loanloom.broadcastBytes", 64 * 1024**2)

# Groups with more aggregated rows than this are split across multiple tasks.
GROUP_ROWS_PER_TASK = ConfigLimit("spark.loanloom.groupRowsPerTask", 50_000)

# Target rows per partition for an incrementally maintained table, applied at table creation.
ROWS_PER_PART = ConfigLimit("spark.loanloom.rowsPerPart", 1_000_000)

# JSON exports above this record count are gzipped, with at most this many records per file.
PLAIN_JSON_RECORDS = ConfigLimit("spark.loanloom.plainJsonRecords", 1_000_000)

# Target rows per task when aggregating over nearly unique keys.
KEY_ROWS_PER_TASK = ConfigLimit("spark.loanloom.keyRowsPerTask", 500_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also determines salt and slice counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
