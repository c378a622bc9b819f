"""Incremental audit of the declared constraints, driven by a change feed.

A full audit aggregates and joins every row, and reports the same existing violations on each run. A new violation can
only occur in a changed row or in a child of a deleted row, so other rows are filtered out at scan time by changed key.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model import rules
from liftledger.model.tables import TABLES, Table
from liftledger.operators.joins import skew_join, union_all
from liftledger.plans.audits.declared import (
    find_failed_checks,
    several_open,
    shared_keys,
)
from liftledger.plans.impact import images, rows_naming
from liftledger.plans.writes.copies import open_feed, read_changes
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.location import Location
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize


def audit_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the violations introduced by the changes in a ``change_feed`` output, with their ``rule`` and ``detail``.

    - 'check': the row fails the reported check, and did not before the change.
    - 'reference': the reported column now references a missing parent or an invalid code, or its parent was deleted.
    - 'unique': the row's new unique key duplicates that of another row.
    - 'single': the row is now one of multiple active routines or pending suggestions for the same parent.

    Pre-existing violations are excluded, as is the row that already had a key which is now duplicated.
    """
    feed, db = open_feed(spark, feed_dir)
    return union_all(
        run_concurrently(
            spark,
            lambda table: materialize(union_all(_find_violations(db, feed, table))),
            TABLES,
        )
    )


def _find_violations(db: Database, feed: Location, table: Table) -> Iterator[DataFrame]:
    before, after = (
        images(read_changes(feed, table), image) for image in ("before", "after")
    )
    key_filter = KeyFilter(db, after)

    def diff_images(transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return (
            transform(after)
            .subtract(transform(before))
            .withColumnRenamed(table.id, "row_id")
        )

    def prefilter_by_key(*key_columns: str) -> Database:
        return db.with_rows({table: key_filter.stored_rows(table, key_columns)})

    def format_violations(df: DataFrame, rule: str, detail: Column | str) -> DataFrame:
        labeled = df.withColumns(
            {
                "table_name": F.lit(table.name),
                "rule": F.lit(rule),
                "detail": F.lit(detail),
            }
        )
        return labeled.select("table_name", "row_id", "rule", "detail")

    def find_orphans(parent: Table) -> DataFrame:
        new_references = diff_images(lambda df: df.select(table.id, parent.id).dropna())
        orphans = skew_join(
            new_references,
            key_filter.stored_rows(parent).select(parent.id),
            parent.id,
            "left_anti",
        )
        deleted_ids = (
            read_changes(feed, parent)
            .filter(F.isnull("after"))
            .select(F.col("row_id").alias(parent.id))
        )
        return (
            orphans.select("row_id")
            .union(rows_naming(db, table, deleted_ids).select(table.id))
            .distinct()
        )

    for parent in table.parents:
        yield format_violations(find_orphans(parent), "reference", parent.id)
    if codes := table.codes:
        invalid_codes = diff_images(
            lambda df: df.filter(~codes.is_listed()).select(table.id, codes.column)
        )
        yield format_violations(invalid_codes, "reference", codes.column)
    if table.checks:
        failed_checks = diff_images(
            lambda df: find_failed_checks(db.with_rows({table: df}), table)
        )
        yield format_violations(failed_checks, "check", F.col("check_name"))
    if table.unique:
        unique_key = rules.normalized_unique_key(table)
        new_keys = diff_images(
            lambda df: df.withColumns(unique_key).select(table.id, *unique_key)
        )
        duplicates = new_keys.join(
            shared_keys(prefilter_by_key(*table.unique), table), "row_id", "left_semi"
        )
        yield format_violations(duplicates, "unique", ",".join(table.unique))
    if parent_key := table.single_per:
        newly_open = diff_images(
            lambda df: df.filter(rules.is_open(table)).select(
                table.id, F.col(parent_key).alias("parent_id")
            )
        )
        yield format_violations(
            skew_join(
                newly_open,
                several_open(prefilter_by_key(parent_key), table),
                "parent_id",
                "left_semi",
            ),
            "single",
            parent_key,
        )
