"""Audits of the constraints declared in ``liftledger.model.tables``. New constraints are picked up automatically."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.logic import all_true_names
from liftledger.model import rules
from liftledger.model.tables import TABLES, Field, Table
from liftledger.operators.joins import skew_join, find_missing_keys, union_all
from liftledger.plans.impact import rows_naming
from liftledger.sources.database import Database
from liftledger.sources.narrowing import should_prefilter
from liftledger.sources.scratch import materialize


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with a duplicated unique key, along with the minimum id and row count for that key."""
    db = Database.open(spark, data_dir)
    return union_all(shared_keys(db, table) for table in TABLES if table.unique)


def audit_single_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trainees with multiple active routines, and prescriptions with multiple pending suggestions."""
    db = Database.open(spark, data_dir)
    return union_all(several_open(db, table) for table in TABLES if table.single_per)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reference to a missing parent or an invalid code. An invalid parent row still counts as present."""
    db = Database.open(spark, data_dir)
    return union_all(
        violations.select(
            *_row_identity_columns(table),
            F.lit(column).alias("column_name"),
            F.col(column).cast("bigint").alias("bad_value"),
        )
        for table in TABLES
        for column, violations in _find_broken_references(db, table)
    )


def audit_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate a declared range or ordering constraint, once per failed check."""
    db = Database.open(spark, data_dir)
    return union_all(find_failed_checks(db, table) for table in TABLES if table.checks)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, valid or not: null count, duplicate id count, maximum length and overlong value count."""
    db = Database.open(spark, data_dir)
    profiles = union_all(_profile_table(db, table) for table in TABLES)
    n_repeated = F.when(F.col("position") == 0, F.zeroifnull("repeated_ids")).alias(
        "n_repeated"
    )
    return profiles.join(_count_duplicate_ids(db), "table_name", "left").select(
        "table_name",
        "column_name",
        "required",
        "n_rows",
        "n_null",
        n_repeated,
        "max_length",
        "n_too_long",
    )


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _row_identity_columns(table: Table) -> list[Column]:
    return [_table_name_column(table), F.col(table.id).alias("row_id")]


def shared_keys(db: Database, table: Table) -> DataFrame:
    unique_key = rules.normalized_unique_key(table)
    row_keys = db[table].withColumns(unique_key).select(table.id, *unique_key)
    duplicates = (
        row_keys.groupBy(*unique_key)
        .agg(F.min(table.id).alias("first_id"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    return skew_join(row_keys, duplicates, unique_key, "inner").select(
        *_row_identity_columns(table), "first_id", "n_rows"
    )


def several_open(db: Database, table: Table) -> DataFrame:
    return (
        db[table]
        .filter(rules.is_open(table))
        .groupBy(_table_name_column(table), F.col(table.single_per).alias("parent_id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(table.id).alias("first_id"),
            F.max(table.id).alias("last_id"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _find_broken_references(
    db: Database, table: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each foreign key or code column of a table, with the rows whose reference is broken."""
    df = db[table]
    for parent in table.parents:
        if should_prefilter(db, table):
            # Join only the distinct keys to the parent, so that no task has to sort the table's rows.
            yield parent.id, rows_naming(
                db, table, materialize(find_missing_keys(df, db[parent], parent.id))
            )
        else:
            yield parent.id, df.filter(F.isnotnull(parent.id)).join(
                db[parent], parent.id, "left_anti"
            )
    if table.codes:
        yield table.codes.column, df.filter(~table.codes.is_listed())


def find_failed_checks(db: Database, table: Table) -> DataFrame:
    failed_checks = all_true_names(
        {name: rules.fails_check(table, name) for name in table.checks}
    )
    invalid_rows = db[table].filter(rules.fails_check(table))
    return invalid_rows.select(
        *_row_identity_columns(table), F.explode(failed_checks).alias("check_name")
    )


def _profile_table(db: Database, table: Table) -> DataFrame:
    """Profile all columns of a table in a single scan."""
    profiles = db[table].agg(
        F.array(*map(_profile_column, table.fields)).alias("profiles")
    )
    by_column = profiles.select(F.posexplode("profiles").alias("position", "profile"))
    return by_column.select(_table_name_column(table), "position", "profile.*")


def _profile_column(column: Field) -> Column:
    length_sql = f"char_length({column.name})"
    metrics = {
        "column_name": f"'{column.name}'",
        "required": column.required,
        "n_rows": "count(*)",
        "n_null": f"count_if({column.name} IS NULL)",
        "max_length": (
            f"max({length_sql})" if column.max_length else "CAST(NULL AS INT)"
        ),
        "n_too_long": (
            f"count_if({length_sql} > {column.max_length})"
            if column.max_length
            else "CAST(NULL AS BIGINT)"
        ),
    }
    return F.expr(
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in metrics.items()) + ")"
    )


def _count_duplicate_ids(db: Database) -> DataFrame:
    """Count duplicate ids per table, separately from profiling so the distinct count shuffles little besides ids."""
    ids = union_all(
        db[table].selectExpr(f"{index} AS i", f"{table.id} AS id")
        for index, table in enumerate(TABLES)
    )
    return ids.groupBy("i").agg(
        F.get(F.lit([table.name for table in TABLES]), "i").alias("table_name"),
        (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
    )
