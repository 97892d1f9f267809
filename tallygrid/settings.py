"""Size thresholds for choosing physical plans. None of them affects results.

Each is read from the session configuration on use, so it can be tuned per job with
``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table. The default matches Spark's.
BROADCAST_BYTES = Setting("spark.tallygrid.broadcastBytes", 10 * 2**20)

# A join key with more rows than this is salted.
HOT_KEY_ROWS = Setting("spark.tallygrid.hotKeyRows", 20_000)

# Rows that one task or Python worker holds at a time; larger groups are split. A coreset bucket
# under this limit takes one pass instead of several, so raise it if memory allows (100 B per row).
TASK_ROWS = Setting("spark.tallygrid.taskRows", 1_000_000)

# Running totals over more rows than this are computed per range partition.
WINDOW_ROWS = Setting("spark.tallygrid.windowRows", 20_000)

# A spatial bin with more distinct locations than this is split into patches of that size.
BIN_LOCATIONS = Setting("spark.tallygrid.binLocations", 4_096)

# Center lists longer than this use a tree search instead of being sent to every task.
LISTED_CENTERS = Setting("spark.tallygrid.listedCenters", 10_000)

# Input bytes per core that a file stream reads per micro-batch, unless it has a large backlog.
BATCH_BYTES_PER_CORE = Setting("spark.tallygrid.batchBytesPerCore", 64 * 2**20)

# Number of new parts that triggers compaction of a stored table.
OPEN_PARTS = Setting("spark.tallygrid.openParts", 16)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages AQE cannot size: streaming state and CPU-heavy work.

    Uses ``spark.sql.shuffle.partitions``, or the core count if it is unset in a local session.
    """
    key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(key, None) is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return int(spark.conf.get(key))


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and limits tasks to about ``TASK_ROWS`` rows.

    AQE coalesces small partitions, but never splits those of a sort or an aggregation.
    """
    return max(shuffle_partitions(spark), -(-n_rows // TASK_ROWS.get(spark)))
