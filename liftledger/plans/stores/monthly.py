"""Partition sessions and records by month and bucket them by session, for reports that join them or filter by month."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.checksums import checksum
from liftledger.functions.metrics import total_kg, volume
from liftledger.model.tables import RECORDS, SESSIONS, Table
from liftledger.operators.joins import skew_join, salted_join, union_all
from liftledger.plans import chains
from liftledger.session import run_concurrently
from liftledger.sources.bucketed import (
    BucketedTable,
    compute_bucket_count,
    write_buckets,
)
from liftledger.sources.database import MONTH, VERSION_FOLDER, Database
from liftledger.sources.location import Location
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize, output_location, scratch_scope

# Partition folder paths, keyed by table and then by the first day of the month.
PartitionFolders = Mapping[Table, Mapping[str, str]]

_PARTITIONED_TABLES = (SESSIONS, RECORDS)
# Spark's name for the null partition. It holds the records that have no session, and therefore no month.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def prepare_training_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Commit a version with sessions and records partitioned by month and identically bucketed by ``id_sesion``.

    The output can be passed to any job as ``data_dir``, including in a later Spark application. Records then join to
    sessions without a shuffle, and reports on recent sessions benefit from partition pruning. A record takes its
    session's month, or null if the session is missing. ``buckets`` defaults to the number of files the tables would
    fill, which bounds memory per task. After a write job changes either table, the new version is read without this
    layout until ``refresh_training_store`` is run. A refresh keeps the bucket count, so rebuild the store if it has
    grown substantially.

    Returns monthly session, trainee and record counts, volume and checksums, read back from the store.
    """
    db = Database.open(spark, data_dir)
    output = output_location(spark, output_dir)
    output.reserve(job="prepare_training_store", tables=db.paths, buckets=buckets)
    if not (version := output / VERSION_FOLDER).exists():
        buckets = buckets or compute_bucket_count(
            spark, sum(map(db.stored_bytes, _PARTITIONED_TABLES))
        )
        _write_store(
            db, version, buckets, shared={table: {} for table in _PARTITIONED_TABLES}
        )
    return _compute_monthly_totals(Database.open(spark, output.uri))


def refresh_training_store(
    spark: SparkSession, store_dir: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a store after write jobs, committing a version that rewrites only the affected months.

    All other partitions are reused from ``store_dir`` with their buckets, without being read. The result always holds
    the rows of ``data_dir``; if that shares no files with the store, every partition is rewritten.

    Returns the same totals as ``prepare_training_store``, for the rewritten months only.
    """
    store = Database.open(spark, store_dir)
    db = Database.open(spark, data_dir)
    if not store.monthly:
        raise ValueError(f"{store_dir} is not stored by month")
    output = output_location(spark, output_dir)
    output.reserve(job="refresh_training_store", store=store.paths, tables=db.paths)
    if not (version := output / VERSION_FOLDER).exists():
        with scratch_scope(spark):
            _write_store(
                db,
                version,
                store.monthly[SESSIONS.name].buckets,
                _find_unchanged_partitions(store, db),
            )

    refreshed = Database.open(spark, output.uri)
    reused_months = F.lit(list(refreshed.monthly[SESSIONS.name].shared)).cast(
        "array<date>"
    )
    return _compute_monthly_totals(
        refreshed, F.isnull(MONTH) | ~F.array_contains(reused_months, F.col(MONTH))
    )


def _find_unchanged_partitions(store: Database, db: Database) -> PartitionFolders:
    """Return the store's partitions for months with no files removed in ``db`` and no rows added in other files.

    The small null partition is always treated as changed, because adding or removing any session can affect which
    records have no month.
    """
    partitions = {
        table: {path.rpartition("=")[2]: path for path in store.paths[table.name]}
        for table in _PARTITIONED_TABLES
    }
    rewritten_months = {
        month
        for table in _PARTITIONED_TABLES
        for month, path in partitions[table].items()
        if path not in db.paths[table.name]
    }

    changed_db = _exclude_partitions(db, partitions)
    session_ids = materialize(changed_db.records.select(SESSIONS.id).distinct())
    sessions = skew_join(
        KeyFilter(db, session_ids).stored_rows(SESSIONS),
        session_ids,
        SESSIONS.id,
        "left_semi",
    )
    appended_months = (
        sessions.unionByName(changed_db.sessions)
        .select(F.trunc("fecha", "month").cast("string"))
        .distinct()
    )
    changed_months = {
        _NULL_PARTITION,
        *rewritten_months,
        *(month for (month,) in appended_months.collect()),
    }
    return {
        table: {
            month: path
            for month, path in partitions[table].items()
            if month not in changed_months
        }
        for table in _PARTITIONED_TABLES
    }


def _exclude_partitions(db: Database, partitions: PartitionFolders) -> Database:
    return db.with_paths(
        {
            table: sorted({*db.paths[table.name]} - {*partitions[table].values()})
            for table in _PARTITIONED_TABLES
        }
    )


def _write_store(
    db: Database, version: Location, buckets: int, shared: PartitionFolders
) -> None:
    key = SESSIONS.id
    changed_db = _exclude_partitions(db, shared)
    sessions = changed_db.sessions.withColumn(MONTH, F.trunc("fecha", "month"))
    hot_keys = chains.hot_keys(changed_db, RECORDS, key)
    records = salted_join(
        changed_db.records, sessions.select(key, MONTH), [key], hot_keys, "left"
    )
    table_dfs = {SESSIONS: sessions, RECORDS: records.select(*RECORDS.columns, MONTH)}
    with version.staged() as staging:

        def write_table(table: Table) -> tuple[str, BucketedTable]:
            layout = write_buckets(
                table_dfs[table],
                f"{staging}/{table}",
                f"{version}/{table}",
                [key],
                buckets,
                MONTH,
            )
            return table.name, replace(layout, shared=shared[table])

        def list_partitions(table: Table) -> list[str]:
            new_paths = (
                f"{version}/{table}/{name}"
                for name in sorted((staging / table.name).names())
            )
            return [*shared[table].values(), *new_paths]

        monthly = dict(run_concurrently(db.spark, write_table, _PARTITIONED_TABLES))
        replace(
            db.with_paths(
                {table: list_partitions(table) for table in _PARTITIONED_TABLES}
            ),
            monthly=monthly,
        ).write_manifest(staging)


def _compute_monthly_totals(
    store: Database, wanted: Column | str = "true"
) -> DataFrame:
    sessions, records = (
        store.by_month(table).filter(wanted) for table in _PARTITIONED_TABLES
    )
    nonempty_sessions = (
        records.select(SESSIONS.id).distinct().withColumn("is_used", F.lit(True))
    )
    session_totals = (
        sessions.join(nonempty_sessions, SESSIONS.id, "left")
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_if(F.isnull("is_used")).alias("n_empty_sessions"),
            F.count_distinct("id_alumno").alias("n_trainees"),
            checksum(SESSIONS.columns).alias("sessions_checksum"),
        )
    )
    record_totals = records.groupBy(MONTH).agg(
        F.count("*").alias("n_records"),
        total_kg(volume()).alias("volume_kg"),
        checksum(RECORDS.columns).alias("records_checksum"),
    )
    count_columns = ["n_sessions", "n_empty_sessions", "n_trainees", "n_records"]
    metric_columns = [
        *count_columns,
        "volume_kg",
        "sessions_checksum",
        "records_checksum",
    ]
    by_month = union_all([session_totals, record_totals]).groupBy(MONTH)
    return by_month.agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in metric_columns)
    )
