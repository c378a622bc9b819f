"""Size thresholds that control plan selection and file sizing. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer threshold that can be overridden by setting ``key`` in the Spark configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with at most this many rows are never treated as skewed, regardless of their share of the table. Processing
# one in a single task is faster than detecting and splitting it.
SMALL_GROUP_ROWS = ConfigLimit("spark.liftledger.smallGroupRows", 100_000)

# Before a join to its parent, a table is sampled for hot keys if both tables exceed this size.
SALTED_TABLE_BYTES = ConfigLimit("spark.liftledger.saltedTableBytes", 8 * 1024**2)

# Batches of up to this many rows broadcast their keys (8 bytes each) to filter stored tables at scan time.
BROADCAST_BATCH_ROWS = ConfigLimit("spark.liftledger.broadcastBatchRows", 2_000_000)
# That filter is only applied to tables larger than this.
FILTERED_TABLE_BYTES = ConfigLimit("spark.liftledger.filteredTableBytes", 2 * 1024**2)
# Larger batches broadcast a Bloom filter of at most this size, which is effective for up to two rows per byte.
BLOOM_FILTER_BYTES = ConfigLimit("spark.liftledger.bloomFilterBytes", 128 * 1024**2)
# Keys used only to pre-filter a join switch to a Bloom filter at this count. Every plan that uses them collects them
# to the driver again, and a Bloom filter is a fraction of their size.
MAX_LISTED_KEYS = ConfigLimit("spark.liftledger.listedKeys", 100_000)

# Target size for rewritten or compacted files, and therefore the write cost of updating a single row.
FILE_BYTES = ConfigLimit("spark.liftledger.fileBytes", 32 * 1024**2)
# Maximum number of rows per table file.
FILE_ROWS = ConfigLimit("spark.liftledger.fileRows", 5_000_000)

# Once a keyed streaming table has this many parts, its current rows are written as a single snapshot.
BATCHES_PER_SNAPSHOT = ConfigLimit("spark.liftledger.batchesPerSnapshot", 50)
# Any other streaming table, or a logbook partition, is compacted once it has this many small parts.
PARTS_PER_MERGE = ConfigLimit("spark.liftledger.partsPerMerge", 8)
