"""Paths and atomic writes on whichever file system Spark is configured for.

Outputs are written to a hidden staging path and then renamed, so a path that exists is complete. Nothing is ever
overwritten. Like Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftledger.limits import FILE_ROWS

_RUN_FILE = "_run.json"


def plain_path(url: str) -> str:
    """Convert a percent-encoded file URL reported by Spark to the format of ``Location.uri``."""
    scheme, authority, path, *_ = urlsplit(url)
    return f"{scheme}:{authority and f'//{authority}'}{unquote(path)}"


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the directory's non-hidden entries. The list is empty if the directory does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        ]

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def child_until_exit(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a subdirectory that is deleted when the block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

    def _new_child(self, prefix: str) -> Location:
        child = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(child._path)
        return child

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden sibling path for staging, and rename it to this path if the block succeeds."""
        staging = Location(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        yield staging
        staging.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read Parquet. Passing a schema avoids a Spark job for schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.uri)

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        mode: str = "error",
        **options: Any,
    ) -> None:
        """Write Parquet files of a bounded size. Use this inside a staging directory and ``write_once`` elsewhere."""
        options = {"maxRecordsPerFile": FILE_ROWS.value(self.spark), **options}
        rows.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
            self.uri
        )

    def write_once(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write Parquet atomically, unless the path already exists."""
        if not self.exists():
            with self.staged() as staging:
                staging.write(rows, partition_by)

    def read_json(self) -> Any:
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: Any) -> None:
        with self.staged() as staging, closing(
            self._fs.create(staging._path, False)
        ) as stream:
            stream.write(json.dumps(content, indent=2).encode())

    def reserve(self, **run_params: Any) -> None:
        """Reserve this output directory for a run, so that a run with different parameters cannot reuse it."""
        marker = self / _RUN_FILE
        if not marker.exists():
            marker.write_json(run_params)
        elif marker.read_json() != run_params:
            raise FileExistsError(
                f"{self} holds the output of another run, whose parameters are in {marker}"
            )

    def reserved_for(self) -> dict[str, Any]:
        """Return the parameters of the run that reserved this output directory."""
        return (self / _RUN_FILE).read_json()
