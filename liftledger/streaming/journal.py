"""The persisted output of a streaming job, which also serves as its state between micro-batches."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from liftledger.limits import BATCHES_PER_SNAPSHOT, FILE_BYTES, PARTS_PER_MERGE
from liftledger.operators.joins import union_all
from liftledger.operators.ordered import get_last_non_null_values
from liftledger.session import run_concurrently
from liftledger.sources.files import repartition_to_file_size
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location

_BATCH_COLUMN = "batch"
_COMMITS, _MERGED = "_commits", "_merged"


@dataclass(frozen=True)
class JournalTable:
    """A journal table. With a ``key``, rows are upserted and nulls keep the old value; otherwise it is append-only."""

    name: str
    schema: StructType | str
    key: str | None = None


@dataclass(frozen=True)
class JournalEntry:
    """The output of one micro-batch: rows for each table, and JSON metadata passed to the next micro-batch."""

    rows: Mapping[JournalTable, DataFrame]
    notes: Mapping[str, Any] = field(default_factory=dict)


class JournalPart(NamedTuple):
    """A journal ``folder`` containing the rows that a micro-batch wrote or compacted from several parts."""

    folder: str
    batch: int
    n_bytes: int


@dataclass(frozen=True)
class JournalCommit:
    """A committed micro-batch: its id, each table's parts as of the commit, and its metadata."""

    batch: int = -1
    parts: Mapping[str, Sequence[JournalPart]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def n_bytes(self) -> int:
        return sum(part.n_bytes for parts in self.parts.values() for part in parts)


class Journal:
    """Append-only Parquet tables, partitioned by micro-batch as ``<table>/batch=<n>``.

    A micro-batch is committed once its commit file exists. If Spark replays it after a restart, it sees the same
    earlier batches, so it computes the same rows and writes only the partitions that are still missing.

    A micro-batch writes only the tables and keys that it changes. To limit the number of directories ``read`` opens,
    a table's small parts, or all parts of a keyed table, are periodically compacted into one part under ``_merged``.
    """

    def __init__(self, folder: Location):
        self.folder, self.last = folder, JournalCommit()
        if latest_commit := max((folder / _COMMITS).names(), key=int, default=None):
            content = (folder / f"{_COMMITS}/{latest_commit}").read_json()
            parts = {
                name: [JournalPart(*part) for part in raw_parts]
                for name, raw_parts in content["parts"].items()
            }
            self.last = JournalCommit(content["batch"], parts, content["notes"])

    def commit(self, batch_id: int, entry: JournalEntry) -> None:
        def write_table(table: JournalTable) -> tuple[str, Sequence[JournalPart]]:
            new_part = self._write(
                entry.rows[table], f"{table.name}/{_BATCH_COLUMN}={batch_id}", batch_id
            )
            return table.name, self._compacted(
                table, [*self.last.parts.get(table.name, []), new_part]
            )

        parts = {
            **self.last.parts,
            **dict(run_concurrently(self.folder.spark, write_table, entry.rows)),
        }
        commit = JournalCommit(batch_id, parts, entry.notes)
        (self.folder / f"{_COMMITS}/{batch_id}").write_json(asdict(commit))
        self.last = commit

    def read(self, table: JournalTable, since: int = 0) -> DataFrame:
        """Read a table as of the last commit. For unkeyed tables, ``since`` is the first micro-batch to include."""
        parts = [
            part for part in self.last.parts.get(table.name, []) if part.batch >= since
        ]
        rows = self._read(table, parts).filter(F.col(_BATCH_COLUMN) >= since)
        return (
            get_last_non_null_values(rows, table.key, _BATCH_COLUMN)
            if table.key and len(parts) > 1
            else rows.drop(_BATCH_COLUMN)
        )

    def _compacted(
        self, table: JournalTable, parts: Sequence[JournalPart]
    ) -> Sequence[JournalPart]:
        spark = self.folder.spark
        batch_id = parts[-1].batch
        candidates = [
            part
            for part in parts
            if table.key or part.n_bytes < FILE_BYTES.value(spark) // 2
        ]
        if len(candidates) < max(
            2, (BATCHES_PER_SNAPSHOT if table.key else PARTS_PER_MERGE).value(spark)
        ):
            return parts
        rows = self._read(table, candidates)
        if table.key:
            rows = get_last_non_null_values(rows, table.key, _BATCH_COLUMN).withColumn(
                _BATCH_COLUMN, F.lit(batch_id).cast("bigint")
            )
        rows = repartition_to_file_size(
            rows, rows.columns[0], sum(part.n_bytes for part in candidates)
        )
        # Use a unique path: a replay may run with different limits and select other parts, so it must not reuse this.
        compacted_part = self._write(
            rows, f"{_MERGED}/{table.name}/{batch_id}-{uuid4().hex}", batch_id
        )
        return [*(part for part in parts if part not in candidates), compacted_part]

    def _write(self, rows: DataFrame, folder: str, batch_id: int) -> JournalPart:
        location = self.folder / folder
        location.write_once(rows)
        return JournalPart(folder, batch_id, location.size_in_bytes())

    def _read(self, table: JournalTable, parts: Sequence[JournalPart]) -> DataFrame:
        """Read ``parts`` with each row's batch id, taken from the partition path or, if compacted, from the files."""
        spark = self.folder.spark
        data_schema = (
            StructType.fromDDL(table.schema)
            if isinstance(table.schema, str)
            else table.schema
        )
        schema = StructType([*data_schema, StructField(_BATCH_COLUMN, LongType())])
        dfs = []
        if compacted_paths := [
            f"{self.folder}/{part.folder}"
            for part in parts
            if part.folder.startswith(_MERGED)
        ]:
            dfs.append(spark.read.schema(schema).parquet(*compacted_paths))
        if batch_paths := [
            f"{self.folder}/{part.folder}"
            for part in parts
            if not part.folder.startswith(_MERGED)
        ]:
            dfs.append(
                spark.read.schema(schema)
                .option("basePath", f"{self.folder}/{table.name}")
                .parquet(*batch_paths)
            )
        return union_all(dfs) if dfs else create_literal_df(spark, [], schema)
