"""Initial load of all tables, preserving source ids and enforcing the declared constraints."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of, first_true_name
from liftledger.model import rules
from liftledger.model.tables import DEPENDENCY_LEVELS, TABLES, TEXT, Table
from liftledger.operators.joins import (
    flag_matches,
    skew_join,
    find_missing_keys,
    union_all,
)
from liftledger.operators.sieves import ApproximateKeyFilter
from liftledger.plans.chains import hot_keys
from liftledger.plans.loading.bootstrap import write_code_tables
from liftledger.session import run_concurrently
from liftledger.sources.database import INPUT_TABLES, VERSION_FOLDER, Database
from liftledger.sources.location import Location
from liftledger.sources.narrowing import should_prefilter
from liftledger.sources.scratch import materialize, output_location, scratch_scope

LOADED = "loaded"


def initial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy rows that satisfy the declared constraints to ``output_dir``, parents first, and quarantine the rest.

    A rejected row goes to ``quarantine/<table>.parquet`` with the first constraint it violates as its ``outcome``:
    'required', 'length', 'check', 'reference' (also if the parent was rejected), 'unique' or 'single'. Among
    conflicting rows, the smallest id is kept. The six code tables are written too. Rerunning an interrupted job
    resumes with the unfinished tables.

    Returns the row count and id range for each table and outcome.
    """
    source = Database.open(spark, data_dir)
    run_concurrently(spark, source.verify_schema, TABLES)
    output = output_location(spark, output_dir)
    output.reserve(job="initial_load", tables=source.paths)
    loaded = Database.open(spark, output.uri)

    write_code_tables(output)
    for dependency_level in DEPENDENCY_LEVELS:
        run_concurrently(
            spark, partial(_load_table, source, loaded, output), dependency_level
        )
    # The manifest makes the output a version that still references its request log, so write jobs can build on it.
    if not (version_dir := output / VERSION_FOLDER).exists():
        with version_dir.staged() as staging_dir:
            loaded.with_paths(
                {table: source.paths[table.name] for table in INPUT_TABLES}
            ).write_manifest(staging_dir)

    return (
        union_all(_read_written_outcomes(loaded, output, table) for table in TABLES)
        .groupBy("table_name", "outcome")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _quarantine_location(output: Location, table: Table) -> Location:
    return output / f"quarantine/{table.name}.parquet"


def _load_table(
    source: Database, loaded: Database, output: Location, table: Table
) -> None:
    """Write rows partitioned by outcome, then move the loaded partition to the table and the rest to quarantine."""
    outcomes_dir = output / f"_judged/{table.name}"
    target_dir = output / f"{table.name}.parquet"
    if not target_dir.exists():
        if not outcomes_dir.exists():
            with scratch_scope(source.spark), outcomes_dir.staged() as staging_dir:
                _write_by_outcome(source, loaded, table, staging_dir)
        if (loaded_partition := outcomes_dir / f"outcome={LOADED}").exists():
            loaded_partition.move_to(target_dir)
        else:
            target_dir.write_once(source[table].limit(0))
    if outcomes_dir.exists():
        outcomes_dir.move_to(_quarantine_location(output, table))


def _write_by_outcome(
    source: Database, loaded: Database, table: Table, target_dir: Location
) -> None:
    """Write rows partitioned by outcome. In large tables, only suspect rows go through the validation joins."""
    if not should_prefilter(source, table):
        target_dir.write(_add_outcome(source, loaded, table), ["outcome"])
        return
    suspect_rows, valid_rows = _split_suspect_and_valid(source, loaded, table)
    target_dir.write(
        _add_outcome(
            source.with_rows({table: materialize(suspect_rows)}), loaded, table
        ),
        ["outcome"],
    )
    (target_dir / f"outcome={LOADED}").write(valid_rows, mode="append")


def _split_suspect_and_valid(
    source: Database, loaded: Database, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split a table into possible violations, including all rows that share a duplicated key, and known-valid rows."""
    rows = source[table].withColumns(rules.normalized_unique_key(table))
    is_invalid = any_of(
        [*rules.value_violations(table).values(), rules.has_invalid_code(table)]
    )
    suspect_dfs = [rows.filter(is_invalid)]
    valid_rows = rows.filter(~is_invalid)
    for key_filter in run_concurrently(
        source.spark,
        lambda keys: ApproximateKeyFilter(materialize(keys)),
        _find_suspect_keys(rows, loaded, table),
    ):
        suspect_dfs.append(key_filter.passing(valid_rows))
        valid_rows = key_filter.stopped(valid_rows)
    return union_all(suspect_dfs).select(table.columns), valid_rows.select(
        table.columns
    )


def _find_suspect_keys(
    rows: DataFrame, loaded: Database, table: Table
) -> Iterator[DataFrame]:
    def find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
        return (
            df.groupBy(*key_columns)
            .count()
            .filter(F.col("count") > 1)
            .select(*key_columns)
        )

    for parent in table.parents:
        yield find_missing_keys(rows, loaded[parent], parent.id)
    if table.unique:
        yield find_duplicate_keys(rows, *rules.normalized_unique_key(table))
    if table.single_per:
        yield find_duplicate_keys(rows.filter(rules.is_open(table)), table.single_per)


def _add_outcome(source: Database, loaded: Database, table: Table) -> DataFrame:
    rows = source[table]
    reference_violations = [rules.has_invalid_code(table)]
    for parent in table.parents:
        hot_parent_keys = hot_keys(source, table, parent.id)
        rows = flag_matches(
            rows,
            loaded[parent].select(parent.id),
            f"has_{parent.name}",
            hot_parent_keys,
        )
        reference_violations.append(
            F.isnotnull(parent.id) & ~F.col(f"has_{parent.name}")
        )
    rows = rows.withColumn(
        "outcome",
        first_true_name(
            {
                **rules.value_violations(table),
                "reference": any_of(reference_violations),
            },
            LOADED,
        ),
    )

    if table.unique:
        unique_key = rules.normalized_unique_key(table)
        rows = _reject_duplicates(
            rows.withColumns(unique_key), table, list(unique_key), F.lit(True), "unique"
        )
    if table.single_per:
        rows = _reject_duplicates(
            rows, table, [table.single_per], rules.is_open(table), "single"
        )
    return rows.select(*table.columns, "outcome")


def _reject_duplicates(
    rows: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    condition: Column,
    outcome: str,
) -> DataFrame:
    """Among still-valid rows that match ``condition``, reject all but the one with the smallest id for each key."""
    is_candidate = (F.col("outcome") == LOADED) & condition
    duplicate_keys = (
        rows.filter(is_candidate)
        .groupBy(*key_columns)
        .agg(F.min(table.id).alias("first_id"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .drop("n_rows")
    )
    is_duplicate = is_candidate & (F.col(table.id) > F.col("first_id"))
    validated = skew_join(rows, duplicate_keys, key_columns).withColumn(
        "outcome", F.when(is_duplicate, outcome).otherwise(F.col("outcome"))
    )
    return validated.drop("first_id")


def _read_written_outcomes(
    loaded: Database, output: Location, table: Table
) -> DataFrame:
    rejected = _quarantine_location(output, table).read(
        table.schema.add("outcome", TEXT)
    )
    rows = loaded[table].withColumn("outcome", F.lit(LOADED)).unionByName(rejected)
    return rows.select(
        F.lit(table.name).alias("table_name"), "outcome", F.col(table.id).alias("id")
    )
