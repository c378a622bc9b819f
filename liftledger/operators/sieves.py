"""Map-side prefilters that pass only rows with a potentially matching key on to a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.limits import BLOOM_FILTER_BYTES, BROADCAST_BATCH_ROWS, MAX_LISTED_KEYS
from liftledger.operators.bloom import build_bloom_filter
from liftledger.operators.joins import skew_join


class ApproximateKeyFilter:
    """A membership filter for ``keys`` with false positives but no false negatives. Equal keys get the same result.

    Rows are matched on ``key_hash``, which defaults to the hash of the key columns. Small sets of hashes are broadcast
    directly, and larger ones as a Bloom filter. If the set is too large even for that, every row passes.
    """

    def __init__(
        self, keys: DataFrame, key_hash: Column | None = None, n_keys: int | None = None
    ):
        spark = keys.sparkSession
        n_keys = keys.count() if n_keys is None else n_keys
        self._hash = F.xxhash64(*keys.columns) if key_hash is None else key_hash
        self._listed = self._bloom = None
        if n_keys <= min(
            MAX_LISTED_KEYS.value(spark), BROADCAST_BATCH_ROWS.value(spark)
        ):
            self._listed = F.broadcast(keys.select(self._hash.alias("wanted_hash")))
        else:
            self._bloom = build_bloom_filter(
                keys, self._hash, n_keys, BLOOM_FILTER_BYTES.value(spark)
            )

    def passing(self, rows: DataFrame) -> DataFrame:
        if self._listed is not None:
            return rows.join(
                self._listed, self._hash == F.col("wanted_hash"), "left_semi"
            )
        return rows if self._bloom is None else self._bloom.passing(rows, self._hash)

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        if self._listed is not None:
            return rows.join(
                self._listed, self._hash == F.col("wanted_hash"), "left_anti"
            )
        return (
            rows.limit(0)
            if self._bloom is None
            else self._bloom.stopped(rows, self._hash)
        )


def prefiltered_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run an exact semi join on the columns of ``keys``, shuffling only the matches and a few false positives."""
    return skew_join(
        ApproximateKeyFilter(keys).passing(rows), keys, keys.columns, "left_semi"
    )


def prefiltered_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run an exact anti join on the columns of ``keys``, shuffling only the matches and a few false positives."""
    key_filter = ApproximateKeyFilter(keys)
    return key_filter.stopped(rows).unionByName(
        key_filter.passing(rows).join(keys, keys.columns, "left_anti")
    )
