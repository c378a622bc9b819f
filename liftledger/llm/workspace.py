"""Intermediate tables in the cluster's shared storage, deleted once they are no longer needed.

A corpus operator runs several shuffles, each about the size of its input. Deleting each step's shuffle files once its
table is written limits peak disk usage to that of the largest step rather than the sum of all steps.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from liftledger.sources.location import Location
from liftledger.sources.scratch import scratch_location, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that survives executor loss, and return that table."""
    return _write(rows, scratch_location(rows.sparkSession, "step"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables stored inside the block on exit. Yields a function that stores the result, which is kept."""
    result_location = scratch_location(spark, "result")
    with scratch_scope(spark):
        yield lambda rows: _write(rows, result_location)


def _write(rows: DataFrame, location: Location) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(location.uri, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return location.read(rows.schema)
