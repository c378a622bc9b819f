"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from liftledger.sources.location import Location

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once.

    The table survives executor loss. Unlike a checkpoint it is columnar and has a known size, so later steps
    read only the columns they need and Spark can tell whether it is small enough to broadcast.
    """
    location = scratch_location(rows.sparkSession, "step")
    rows.write.parquet(location.uri, compression="zstd")
    return location.read(rows.schema)


def output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output directory. Without ``output_dir``, the job is a dry run that writes to scratch space."""
    return (
        scratch_location(spark, "trial")
        if output_dir is None
        else Location(spark, output_dir)
    )


def scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path accessible to all executors. It is deleted when the enclosing scope or application ends."""
    return Location(spark, f"{_get_working_folder(spark)}/{prefix}-{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that they don't accumulate in long-running jobs."""
    with Location(spark, _get_working_folder(spark)).temporary_child(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir.uri)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_working_folder(spark: SparkSession) -> str:
    if scope_dir := _scope_folder.get():
        return scope_dir
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = (
            Location(spark, _get_shared_folder(spark))
            .child_until_exit("liftledger")
            .uri
        )
    return _application_folders[app_id]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
