"""Read one version of the training log's tables.

A version has one of two directory layouts. A plain directory contains ``<table>.parquet`` for each table. The output
of a write job contains a ``version`` directory, whose manifest lists the directories and files of each table. Files
written by the job are inside that directory, and unchanged files are referenced in place.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model import tables
from liftledger.model.operations import (
    CLIENT_KEYS,
    PROCESSED_IDS,
    LINKED_LOG,
    REQUEST_LOG,
)
from liftledger.model.tables import Table
from liftledger.operators.joins import union_all
from liftledger.session import OnceCache
from liftledger.sources.bucketed import BucketedTable
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location, plain_path

VERSION_FOLDER = "version"
_MANIFEST_FILE = "_manifest.json"

# Pending inputs, located alongside the stored tables they will be applied to.
INPUT_TABLES = (REQUEST_LOG, LINKED_LOG, tables.DELIVERED_LINES)
# The contents of a version: the stored tables plus its log processing state.
VERSIONED_TABLES = (*tables.TABLES, PROCESSED_IDS, CLIENT_KEYS)
# Partition column of the monthly tables: the first day of the session's month.
MONTH = "month"


@dataclass(frozen=True)
class LogProgress:
    """A version's high-water marks for its request log. A chain of versions consumes a single log.

    Attributes:
        judged_through: the last processed log number per operation. Earlier requests are out of order.
        last_ids: the highest id ever assigned per table, so that the ids of deleted rows are not reused.
        original_ids: the highest id per table before the linked log, whose plain ids cannot reference later rows.
    """

    judged_through: Mapping[str, int] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    original_ids: Mapping[str, int] = field(default_factory=dict)


def _table_property(table: Table) -> property:
    return property(lambda db: db[table], doc=f"The rows of ``{table.name}``.")


@dataclass(frozen=True)
class Database:
    """The tables of one version, each read with its declared schema."""

    spark: SparkSession
    paths: Mapping[str, list[str]]
    progress: LogProgress = LogProgress()
    # Layouts of the sessions and records by table name, if partitioned by month and bucketed by session.
    monthly: Mapping[str, BucketedTable] = field(default_factory=dict)
    substitutes: Mapping[Table, DataFrame] = field(default_factory=dict)
    # How many bytes larger the substitute DataFrames may be than the stored files they override.
    grown_bytes: int = 0
    # Cached results per set of files. Files are immutable, so derived versions share the cache.
    once: OnceCache = field(default_factory=OnceCache, repr=False)

    goals = _table_property(tables.GOALS)
    levels = _table_property(tables.LEVELS)
    exercises = _table_property(tables.EXERCISES)
    coaches = _table_property(tables.COACHES)
    trainees = _table_property(tables.TRAINEES)
    routines = _table_property(tables.ROUTINES)
    prescriptions = _table_property(tables.PRESCRIPTIONS)
    sessions = _table_property(tables.SESSIONS)
    records = _table_property(tables.RECORDS)
    suggestions = _table_property(tables.SUGGESTIONS)
    history = _table_property(tables.HISTORY)
    request_log = _table_property(REQUEST_LOG)

    @classmethod
    def open(cls, spark: SparkSession, source: str | Database) -> Database:
        """Open the version in a plain table directory or a write job's output. A ``Database`` is returned as is."""
        if isinstance(source, Database):
            return source
        location = Location(spark, source)
        manifest_file = location / f"{VERSION_FOLDER}/{_MANIFEST_FILE}"
        if manifest_file.exists():
            manifest = manifest_file.read_json()
            paths = {
                name: [
                    f"{location}{path[1:]}" if path.startswith("./") else path
                    for path in table_paths
                ]
                for name, table_paths in manifest["paths"].items()
            }
            monthly = {
                name: BucketedTable(**layout)
                for name, layout in manifest.get("monthly", {}).items()
            }
            return cls(spark, paths, LogProgress(**manifest["progress"]), monthly)
        paths = {
            table.name: [f"{location}/{table}.parquet"]
            for table in (*tables.TABLES, *INPUT_TABLES)
        }
        return cls(spark, paths | {PROCESSED_IDS.name: [], CLIENT_KEYS.name: []})

    @classmethod
    def empty(
        cls, spark: SparkSession, included_tables: Iterable[Table] = VERSIONED_TABLES
    ) -> Database:
        """Create a version whose tables have no files."""
        return cls(spark, {table.name: [] for table in included_tables})

    def __getitem__(self, table: Table) -> DataFrame:
        return (
            self.substitutes[table] if table in self.substitutes else self.stored(table)
        )

    def stored(self, table: Table) -> DataFrame:
        """Read the table from its files, ignoring any substitute DataFrame."""
        if table.name in self.monthly:
            return self._buckets(table).drop(MONTH)
        return self.read_parts(table, self.paths[table.name])

    def by_month(self, table: Table) -> DataFrame | None:
        """Return the table with ``month`` for partition pruning, or None if it is unpartitioned or overridden."""
        return (
            self._buckets(table)
            if table.name in self.monthly and table not in self.substitutes
            else None
        )

    def _buckets(self, table: Table) -> DataFrame:
        layout = self.monthly[table.name]
        return self.once(("buckets", layout.name), lambda: layout.read(self.spark))

    def read_parts(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories of a table."""
        if not paths:
            return create_literal_df(self.spark, [], table.schema)
        return self.once(
            ("rows", table, *paths),
            lambda: self.spark.read.schema(table.schema).parquet(*paths),
        )

    def files(self, table: Table) -> list[str]:
        """List the table's data files, reusing Spark's file index."""
        paths = self.paths[table.name]
        return self.once(
            ("files", *paths),
            lambda: sorted(map(plain_path, self.read_parts(table, paths).inputFiles())),
        )

    def with_rows(
        self, substitutes: Mapping[Table, DataFrame], grown_bytes: int = 0
    ) -> Database:
        """Return a copy of this version with the given tables overridden by DataFrames."""
        substitutes = {**self.substitutes, **substitutes}
        return replace(
            self, substitutes=substitutes, grown_bytes=self.grown_bytes + grown_bytes
        )

    def with_paths(self, paths_by_table: Mapping[Table, list[str]]) -> Database:
        """Return a copy of this version that reads the given tables from other paths."""
        changed_paths = {
            table.name: paths
            for table, paths in paths_by_table.items()
            if paths != self.paths[table.name]
        }
        # Records are partitioned by their session's month, so changing either table invalidates both layouts.
        monthly = self.monthly if self.monthly.keys().isdisjoint(changed_paths) else {}
        return replace(self, paths={**self.paths, **changed_paths}, monthly=monthly)

    def with_progress(self, progress: LogProgress) -> Database:
        return replace(self, progress=progress)

    def last_ids(self, wanted: Collection[Table]) -> dict[str, int]:
        """Return the highest id ever assigned, keyed by table name; 0 for a table that has never had a row."""
        max_ids = dict(self.progress.last_ids)
        if untracked_tables := [table for table in wanted if table.name not in max_ids]:
            ids_df = union_all(
                self[table].selectExpr(f"'{table}' AS name", f"{table.id} AS id")
                for table in untracked_tables
            )
            max_ids.update(ids_df.groupBy("name").agg(F.max("id")).collect())
        return {table.name: max_ids.get(table.name, 0) for table in wanted}

    def stored_bytes(self, table: Table) -> int:
        paths = self.paths[table.name]
        return self.once(
            ("bytes", *paths),
            lambda: sum(Location(self.spark, path).size_in_bytes() for path in paths),
        )

    def write_manifest(self, version_dir: Location) -> None:
        """Write this version's files and progress to the manifest that ``open`` reads.

        Paths starting with "./" are relative to the version directory's parent, so they stay valid if it is moved.
        """
        monthly = {name: asdict(layout) for name, layout in self.monthly.items()}
        manifest = {
            "paths": self.paths,
            "progress": asdict(self.progress),
            "monthly": monthly,
        }
        (version_dir / _MANIFEST_FILE).write_json(manifest)

    def verify_schema(self, table: Table) -> None:
        """Raise ValueError if a declared column is missing from the table's files or has a different type.

        A normal read would not detect this: Spark fills a missing column with nulls and widens some types.
        """
        actual_schema = (
            self.spark.read.option("mergeSchema", True)
            .parquet(*self.paths[table.name])
            .schema
        )
        for column in table.fields:
            if column.name not in actual_schema.names:
                raise ValueError(f"{table} has no column {column.name}")
            if (actual_type := actual_schema[column.name].dataType) != column.type:
                raise ValueError(
                    f"{table}.{column.name} is {actual_type.simpleString()}, not {column.type.simpleString()}"
                )
