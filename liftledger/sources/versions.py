"""Commit table changes as a new version using copy-on-write. The input version is never modified.

Only files that contain an updated or deleted row are rewritten, together with the table's inserted rows, as
``<table>_rewritten``. If no files need rewriting, the inserted rows go to ``<table>_added``. The version's manifest
lists these along with all remaining files, which are shared with the previous version.

When a rewrite exceeds the target file size, unchanged rows are copied directly from the scan to the new files,
preserving their stored order. Only the remaining rows are shuffled, and they are written to separate files.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from liftledger.limits import FILE_BYTES
from liftledger.model.tables import Field, Table
from liftledger.operators.joins import union_all
from liftledger.operators.sieves import ApproximateKeyFilter
from liftledger.session import run_concurrently
from liftledger.sources.database import VERSION_FOLDER, Database, LogProgress
from liftledger.sources.files import (
    FileSizes,
    repartition_to_file_size,
    list_parts_excluding,
    estimate_rows_per_file,
)
from liftledger.sources.location import Location, plain_path
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize, scratch_scope

# Stored in each version directory. Lists the rewritten files and the updated and deleted row counts per table.
EDITS_FILE = "_edits.json"
_DELTA_ENCODING_MIN_FILES = 4


@dataclass(frozen=True)
class Changes:
    """The inserts, updates and deletes to apply to one table.

    Attributes:
        added: rows to insert.
        patches: partial updates with at most one row per id and a subset of the columns. A null keeps the stored value.
        removed: ids of rows to delete. Like patches, these may refer to inserted rows.
        replaced: ids of stored rows to delete before inserting, so any new rows with the same id replace them.
    """

    added: DataFrame | None = None
    patches: DataFrame | None = None
    removed: DataFrame | None = None
    replaced: DataFrame | None = None

    @property
    def only_adds(self) -> bool:
        return self.patches is None and self.removed is None and self.replaced is None

    def applied_to(self, rows: DataFrame, table: Table) -> DataFrame:
        if self.replaced is not None:
            rows = rows.join(self.replaced, table.id, "left_anti")
        if self.added is not None:
            rows = rows.unionByName(self.added)
        if self.removed is not None:
            rows = rows.join(self.removed, table.id, "left_anti")
        if self.patches is not None:
            patch_aliases = {
                name: f"new_{name}" for name in self.patches.columns if name != table.id
            }
            rows = rows.join(
                self.patches.withColumnsRenamed(patch_aliases), table.id, "left"
            )
            rows = rows.withColumns(
                {name: F.coalesce(alias, name) for name, alias in patch_aliases.items()}
            )
        return rows.select(table.columns)

    def applied_apart(
        self, rows: DataFrame, table: Table
    ) -> tuple[DataFrame, DataFrame]:
        """Return the result of ``applied_to`` split into unchanged rows that need no shuffle and all other rows."""
        change_dfs = (self.patches, self.removed, self.replaced)
        key_filter = ApproximateKeyFilter(
            union_all(
                df.select(F.col(table.id).cast("bigint"))
                for df in change_dfs
                if df is not None
            )
        )
        return key_filter.stopped(rows), self.applied_to(
            key_filter.passing(rows), table
        )


@dataclass(frozen=True)
class Revision:
    """The changes and outputs committed by a single run.

    Attributes:
        side_outputs: additional tables to write to the version directory, keyed by name.
        progress: how far the request log has been validated as of this revision.
        merged: files to compact, whether or not any of their rows change.
        verify: callback that checks the written tables before they are published. It raises to abort the commit.
    """

    changes: Mapping[Table, Changes]
    side_outputs: Mapping[str, DataFrame] = field(default_factory=dict)
    progress: LogProgress | None = None
    merged: Mapping[Table, FileSizes] = field(default_factory=dict)
    verify: Callable[[Database], None] | None = None


def commit_once(
    db: Database,
    output: Location,
    build_revision: Callable[[], Revision],
    **run_params: Any,
) -> Location:
    """Commit a revision of ``db`` to ``output`` and return the new version's directory.

    The version is published atomically with a single rename. If a run with the same ``run_params`` has already
    committed there, ``build_revision`` is not called.
    """
    output.reserve(tables=db.paths, **run_params)
    version_dir = output / VERSION_FOLDER
    if not version_dir.exists():
        with scratch_scope(db.spark):
            _commit(db, build_revision(), version_dir)
    return version_dir


def _commit(db: Database, revision: Revision, version_dir: Location) -> None:
    new_parts = {}
    shared_paths = {}
    new_part_names = {}
    edit_stats = {}
    changed_files = _find_changed_files(db, revision.changes)
    for table in {**revision.changes, **revision.merged}:
        table_files = [file for file in changed_files if file["table"] == table.name]
        files = {
            **revision.merged.get(table, {}),
            **{
                plain_path(file["file_path"]): file["file_size"] for file in table_files
            },
        }
        counts = {
            name: sum(file[name] for file in table_files)
            for name in ("n_updated", "n_deleted")
        }
        shared_paths[table], new_part_names[table] = (
            list_parts_excluding(db, table, files),
            [],
        )
        edit_stats[table.name] = {"files": sorted(files), **counts}
        changes = revision.changes.get(table, Changes())
        if files or changes.added is not None:
            name = f"{table}_rewritten" if files else f"{table}_added"
            new_parts[name], new_part_names[table] = (table, changes, files), [name]

    def get_database_at(folder: Location) -> Database:
        return db.with_paths(
            {
                tbl: shared_paths[tbl]
                + [f"{folder}/{name}" for name in new_part_names[tbl]]
                for tbl in shared_paths
            }
        )

    def write_output(name: str) -> None:
        if name in new_parts:
            _write_part(db, *new_parts[name], staging_dir / name)
        else:
            (staging_dir / name).write(revision.side_outputs[name], compression="zstd")

    with version_dir.staged() as staging_dir:
        run_concurrently(db.spark, write_output, [*revision.side_outputs, *new_parts])
        if revision.verify:
            revision.verify(get_database_at(staging_dir))
        (staging_dir / EDITS_FILE).write_json(edit_stats)
        get_database_at(version_dir).with_progress(
            revision.progress or _advance_progress(db, revision)
        ).write_manifest(staging_dir)


def _write_part(
    db: Database, table: Table, changes: Changes, files: FileSizes, target: Location
) -> None:
    """Write the rows from ``files`` and the table's inserted rows, with the changes applied to both."""
    stored_df = db.read_parts(table, sorted(files))
    n_bytes = sum(files.values())
    if not files:
        target.write(
            replace(changes, added=None, replaced=None).applied_to(changes.added, table)
        )
    elif changes.only_adds:
        target.write(
            changes.applied_to(
                repartition_to_file_size(stored_df, table.id, n_bytes), table
            )
        )
    elif n_bytes <= FILE_BYTES.value(db.spark):
        target.write(_apply_changes_sorted(stored_df, table, changes, n_bytes))
    else:
        options = {
            "maxRecordsPerFile": estimate_rows_per_file(stored_df, n_bytes),
            **_get_encoding_options(db, n_bytes),
        }
        target.write(_apply_changes_streamed(stored_df, table, changes), **options)


def _get_encoding_options(db: Database, n_bytes: int) -> dict[str, str]:
    """Return compact Parquet write options, as scattered changes make every version rewrite and retain the same rows.

    Ids are delta-encoded only in parts that span many files. Spark chooses broadcast joins by byte size, so it could
    mistake a smaller delta-encoded part for one with few enough rows to broadcast.
    """
    is_large = n_bytes > _DELTA_ENCODING_MIN_FILES * FILE_BYTES.value(db.spark)
    return {"compression": "zstd", "parquet.writer.version": "v2" if is_large else "v1"}


def _apply_changes_sorted(
    stored_df: DataFrame, table: Table, changes: Changes, n_bytes: int
) -> DataFrame:
    """Apply the changes and return the stored rows as one sorted partition, unioned with the inserted rows."""
    flagged_table = replace(
        table, fields=(*table.fields, Field("is_new", BooleanType()))
    )
    added_df = (
        None
        if changes.added is None
        else changes.added.withColumn("is_new", F.lit(True))
    )
    # Materialize first. Otherwise, reducing to a single file would run all the change joins in one task.
    updated_df = materialize(
        replace(changes, added=added_df).applied_to(
            stored_df.withColumn("is_new", F.lit(False)), flagged_table
        )
    )
    return (
        repartition_to_file_size(updated_df.filter("NOT is_new"), table.id, n_bytes)
        .union(updated_df.filter("is_new"))
        .drop("is_new")
    )


def _apply_changes_streamed(
    stored_df: DataFrame, table: Table, changes: Changes
) -> DataFrame:
    """Return the unchanged rows in scan order, unioned with the updated and inserted rows."""
    unchanged_df, changed_df = replace(changes, added=None).applied_apart(
        stored_df, table
    )
    parts = [
        unchanged_df,
        changed_df.hint("rebalance", table.id).sortWithinPartitions(table.id),
    ]
    if changes.added is not None:
        parts.append(
            replace(changes, added=None, replaced=None).applied_to(changes.added, table)
        )
    return union_all(parts)


def _find_changed_files(db: Database, changes: Mapping[Table, Changes]) -> list[Row]:
    """Return one row per file whose data actually changes, with its ``table``, ``n_updated`` and ``n_deleted``.

    A single join covers all tables. It reads only the id and patched columns, with a filter on the changed ids
    applied at the scan.
    """
    if not (
        tables := [
            table
            for table in changes
            if db.paths[table.name] and not changes[table].only_adds
        ]
    ):
        return []
    join_sides = run_concurrently(
        db.spark,
        lambda table: _get_old_and_new_values(db, table, changes[table]),
        tables,
    )
    stored_df, changes_df = map(union_all, zip(*join_sides, strict=True))
    change_flags = F.zip_with(
        "new", "old", lambda new, old: new.isNotNull() & ~new.eqNullSafe(old)
    )
    return (
        stored_df.join(changes_df, ["table", "id"])
        .filter(F.isnull("new") | F.array_contains(change_flags, True))
        .groupBy("table", "file_path", "file_size")
        .agg(
            F.count("new").alias("n_updated"),
            F.count_if(F.isnull("new")).alias("n_deleted"),
        )
        .collect()
    )


def _get_old_and_new_values(
    db: Database, table: Table, changes: Changes
) -> tuple[DataFrame, DataFrame]:
    """Return the patched columns as strings: ``old`` with each row's source file, and ``new`` (null for a delete)."""
    patched_columns = (
        []
        if changes.patches is None
        else [name for name in changes.patches.columns if name != table.id]
    )
    values = F.array(*(F.col(name).cast("string") for name in patched_columns)).cast(
        "array<string>"
    )

    def select_with_join_keys(rows: DataFrame, *columns: Column | str) -> DataFrame:
        return rows.select(
            F.lit(table.name).alias("table"), F.col(table.id).alias("id"), *columns
        )

    null_values = F.lit(None).cast("array<string>")
    edits = [
        (changes.patches, values),
        (changes.removed, null_values),
        (changes.replaced, null_values),
    ]
    changes_df = union_all(
        select_with_join_keys(df, new.alias("new"))
        for df, new in edits
        if df is not None
    )
    table_df = db.read_parts(table, db.paths[table.name])
    stored_df = select_with_join_keys(
        table_df, values.alias("old"), "_metadata.file_path", "_metadata.file_size"
    )
    return (
        KeyFilter(db, changes_df.select("id")).narrow(stored_df, table, ["id"]),
        changes_df,
    )


def _advance_progress(db: Database, revision: Revision) -> LogProgress:
    """Return the progress after changes that do not come from a request log. Only tracked ``last_ids`` can advance."""
    last_ids = dict(db.progress.last_ids)
    for table, changes in revision.changes.items():
        if changes.added is not None and table.name in last_ids:
            max_id = F.greatest(F.max(table.id), F.lit(last_ids[table.name]))
            last_ids[table.name] = changes.added.agg(max_id).first()[0]
    return replace(db.progress, last_ids=last_ids)
