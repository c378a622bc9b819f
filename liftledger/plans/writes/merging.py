"""Apply or revert a change feed on tables that have diverged from its source.

Each change is compared with the currently stored row in a column-level three-way merge. A feed is applied atomically.
Only files that contain a changed row are rewritten. In all other files, rows unrelated to the feed are filtered out at
the scan and are never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.functions.logic import all_true_names, any_of, first_true_name
from liftledger.model import rules
from liftledger.model.tables import TABLES, Table
from liftledger.operators.joins import skew_join, union_all
from liftledger.plans.audits.declared import several_open, shared_keys
from liftledger.plans.impact import rows_naming
from liftledger.plans.writes.copies import CHANGES, read_changes
from liftledger.session import run_concurrently
from liftledger.sources.database import Database, LogProgress
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location
from liftledger.sources.narrowing import KeyFilter, should_prefilter
from liftledger.sources.scratch import materialize, output_location
from liftledger.sources.versions import Changes, Revision, commit_once

VERDICTS_FOLDER = "verdicts"
_VERDICT_SCHEMA = (
    "table_name string, row_id long, change string, outcome string, detail string"
)
_APPLIED, _IN_PLACE = "applied", "in_place"


def merge_feed(
    spark: SparkSession, data_dir: str, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the output of ``change_feed`` into a target copy of the tables, preserving the target's own changes.

    Returns each change with its ``outcome``: 'applied', 'in_place' if the target already has it, or a conflict.

    - 'id_taken': the target has a different row with the id of the row to insert.
    - 'deleted_meanwhile': the row to update no longer exists.
    - 'changed_meanwhile': the target modified the row to delete, or set the columns in ``detail`` to other values.
    - 'has_children': the target added rows to the table in ``detail`` that reference the row to delete.
    - 'parent_gone': the target deleted the parent that the foreign key in ``detail`` would reference.
    - 'key_taken': another target row has the unique key in ``detail``, or is the one active row allowed for that key.

    If any change conflicts, the new version equals the old one and the other unapplied changes are 'held_back'.
    Constraint violations already present in the feed's source version are not conflicts. The target keeps its own
    record of processed requests.
    """
    return _apply_change_feed(spark, data_dir, feed_dir, output_dir, backwards=False)


def undo_feed(
    spark: SparkSession, data_dir: str, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revert an earlier run, given its change feed, while preserving all later changes.

    Deleted rows are restored with their original ids, inserted rows are removed and updated columns get their previous
    values. The outcomes are the same as for ``merge_feed``, so a run that later changes depend on is not reverted.
    The run's requests remain marked as processed.
    """
    return _apply_change_feed(spark, data_dir, feed_dir, output_dir, backwards=True)


def _apply_change_feed(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    output_dir: str | None,
    backwards: bool,
) -> DataFrame:
    db = Database.open(spark, data_dir)
    feed = Location(spark, feed_dir)
    schema = StructType.fromDDL(_VERDICT_SCHEMA)
    base_column, incoming_column, version_key = (
        ("after", "before", "old") if backwards else ("before", "after", "new")
    )
    source_db = Database(spark, feed.reserved_for()[version_key])

    def merge_table(table: Table) -> DataFrame | None:
        changes = read_changes(feed / CHANGES, table)
        changes = changes.selectExpr(
            f"row_id AS {table.id}",
            f"{base_column} AS base",
            f"{incoming_column} AS wanted",
        )
        return (
            None
            if changes.isEmpty()
            else materialize(_three_way_merge(db, table, changes))
        )

    def prepare_revision() -> Revision:
        table_results = zip(
            TABLES, run_concurrently(spark, merge_table, TABLES), strict=True
        )
        merge_results = {
            table: rows for table, rows in table_results if rows is not None
        }
        staged_changes = {
            table: rows.filter(F.col("outcome") == _APPLIED)
            for table, rows in merge_results.items()
        }
        changes = {
            table: _build_changes(table, rows) for table, rows in staged_changes.items()
        }
        merged_db = db.with_rows(
            {table: _get_merged_rows(db, table, changes[table]) for table in changes}
        )

        empty_df = create_literal_df(spark, [], schema)
        verdicts = union_all(
            [empty_df, *(rows.select(schema.names) for rows in merge_results.values())]
        )
        violations = union_all(
            [
                empty_df,
                *_find_constraint_violations(merged_db, source_db, staged_changes),
            ]
        )
        verdicts = materialize(_apply_violations(verdicts, violations))
        if verdicts.filter(~F.col("outcome").isin(_APPLIED, _IN_PLACE)).isEmpty():
            return Revision(
                changes, {VERDICTS_FOLDER: verdicts}, _record_used_ids(db, changes)
            )
        return Revision(
            {}, {VERDICTS_FOLDER: verdicts.replace(_APPLIED, "held_back", "outcome")}
        )

    output = output_location(spark, output_dir)
    version = commit_once(
        db,
        output,
        prepare_revision,
        job="undo_feed" if backwards else "merge_feed",
        feed=feed.uri,
    )
    return (version / VERDICTS_FOLDER).read(schema)


def _three_way_merge(db: Database, table: Table, changes: DataFrame) -> DataFrame:
    """Return each ``base`` to ``wanted`` change with the ``stored`` row, merged ``row`` and a preliminary outcome."""
    stored_rows = KeyFilter(db, changes.select(table.id)).stored_rows(table)
    joined = changes.join(
        stored_rows.select(table.id, F.struct(*table.columns).alias("stored")),
        table.id,
        "left",
    )
    base = F.col("base")
    incoming = F.col("wanted")
    stored = F.col("stored")
    is_insert = base.isNull()
    is_delete = incoming.isNull()
    is_changed = {
        name: is_insert | is_delete | ~base[name].eqNullSafe(incoming[name])
        for name in table.columns
    }
    merged_values = (
        F.when(is_changed[name], incoming[name]).otherwise(stored[name]).alias(name)
        for name in table.columns
    )
    column_conflicts = {
        name: is_changed[name]
        & ~stored[name].eqNullSafe(base[name])
        & (is_delete | ~stored[name].eqNullSafe(incoming[name]))
        for name in table.columns
    }
    outcome_conditions = {
        "deleted_meanwhile": stored.isNull() & ~is_insert & ~is_delete,
        _IN_PLACE: stored.eqNullSafe(F.col("row")),
        "id_taken": is_insert & stored.isNotNull(),
        "changed_meanwhile": any_of(column_conflicts.values()),
    }
    merged = joined.withColumn("row", F.when(~is_delete, F.struct(*merged_values)))
    return merged.withColumn(
        "outcome", first_true_name(outcome_conditions, otherwise=_APPLIED)
    ).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.id).alias("row_id"),
        first_true_name(
            {"inserted": is_insert, "deleted": is_delete}, otherwise="updated"
        ).alias("change"),
        "outcome",
        F.when(
            F.col("outcome") == "changed_meanwhile",
            F.array_join(all_true_names(column_conflicts), ","),
        ).alias("detail"),
        "stored",
        "row",
    )


def _build_changes(table: Table, staged_changes: DataFrame) -> Changes:
    replaced_ids = staged_changes.filter(F.isnotnull("stored")).select(
        F.col("row_id").alias(table.id)
    )
    return Changes(
        added=staged_changes.filter(F.isnotnull("row")).select("row.*"),
        replaced=replaced_ids,
    )


def _get_merged_rows(db: Database, table: Table, changes: Changes) -> DataFrame:
    """Return the merged rows. Every constraint check recomputes them, so large tables must avoid a shuffle."""
    if should_prefilter(db, table):
        return union_all(changes.applied_apart(db[table], table))
    return changes.applied_to(db[table], table)


def _record_used_ids(db: Database, changes: Mapping[Table, Changes]) -> LogProgress:
    """Return the target's progress with updated id high-water marks, so inserted or deleted ids are never reused."""
    stored_max_ids = db.last_ids(changes)
    added_max_ids = (
        Database.empty(db.spark)
        .with_rows({table: changes[table].added for table in changes})
        .last_ids(changes)
    )
    max_ids = {
        name: max(stored_max_ids[name], added_max_ids[name]) for name in stored_max_ids
    }
    return replace(db.progress, last_ids={**db.progress.last_ids, **max_ids})


def _find_constraint_violations(
    merged_db: Database, source_db: Database, staged_changes: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    """Yield the changes that violate a cross-row constraint in ``merged_db`` but not in ``source_db``."""

    def find_new_violations(check: Callable[[Database], DataFrame]) -> DataFrame:
        return check(merged_db).subtract(check(source_db))

    def label_violations(
        table: Table, rows: DataFrame, outcome: str, detail: str
    ) -> DataFrame:
        labels = {
            "table_name": F.lit(table.name),
            "outcome": F.lit(outcome),
            "detail": F.lit(detail),
        }
        return rows.select(F.col(table.id).alias("row_id")).withColumns(labels)

    def get_changed_rows(table: Table, columns: Sequence[str]) -> DataFrame:
        is_changed = any_of(
            ~F.col("row")[name].eqNullSafe(F.col("stored")[name]) for name in columns
        )
        return (
            staged_changes[table]
            .filter(F.isnotnull("row") & is_changed)
            .select("row.*")
        )

    def find_deletes_with_children(parent: Table, table: Table) -> DataFrame:
        deleted_ids = (
            staged_changes[parent]
            .filter(F.isnull("row"))
            .select(F.col("row_id").alias(parent.id))
        )
        orphans = find_new_violations(
            lambda db: rows_naming(db, table, deleted_ids).select(table.id, parent.id)
        )
        return label_violations(parent, orphans, "has_children", table.name)

    def find_orphaned_changes(table: Table, parent: Table) -> DataFrame:
        rows = get_changed_rows(table, [parent.id])
        key_filter = KeyFilter(merged_db, rows.select(parent.id))
        expected_ids, actual_ids = (
            key_filter.narrow(db[parent], parent).select(parent.id)
            for db in (source_db, merged_db)
        )
        return label_violations(
            table,
            skew_join(rows, expected_ids.subtract(actual_ids), parent.id, "left_semi"),
            "parent_gone",
            parent.id,
        )

    def find_key_conflicts(
        table: Table, rows: DataFrame, key: Sequence[str], audit: Callable, column: str
    ) -> DataFrame:
        key_filter = KeyFilter(merged_db, rows)
        return find_new_violations(
            lambda db: audit(
                db.with_rows({table: key_filter.narrow(db[table], table, key)}), table
            ).select(column)
        )

    for table in TABLES:
        yield from (
            find_deletes_with_children(parent, table)
            for parent in table.parents
            if parent in staged_changes
        )
    for table in staged_changes:
        yield from (find_orphaned_changes(table, parent) for parent in table.parents)
        if table.unique:
            rows = get_changed_rows(table, table.unique)
            duplicate_row_ids = find_key_conflicts(
                table, rows, table.unique, shared_keys, "row_id"
            ).toDF(table.id)
            yield label_violations(
                table,
                rows.join(duplicate_row_ids, table.id, "left_semi"),
                "key_taken",
                ",".join(table.unique),
            )
        if parent_key := table.single_per:
            rows = get_changed_rows(table, [parent_key, table.codes.column]).filter(
                rules.is_open(table)
            )
            conflicting_parent_ids = find_key_conflicts(
                table, rows, [parent_key], several_open, "parent_id"
            ).toDF(parent_key)
            yield label_violations(
                table,
                skew_join(rows, conflicting_parent_ids, parent_key, "left_semi"),
                "key_taken",
                parent_key,
            )


def _apply_violations(verdicts: DataFrame, violations: DataFrame) -> DataFrame:
    """Override each change's outcome with its alphabetically first constraint violation, if it has any."""
    join_keys = ["table_name", "row_id"]
    reason = F.struct("outcome", "detail")
    first_violations = violations.groupBy(join_keys).agg(F.min(reason).alias("reason"))
    joined = verdicts.join(first_violations, join_keys, "left").withColumn(
        "reason", F.coalesce("reason", reason)
    )
    return joined.select(*join_keys, "change", "reason.*")
