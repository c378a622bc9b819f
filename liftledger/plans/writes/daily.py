"""Commit one version per day of changes to sessions and records. All versions remain readable."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.functions.checksums import checksum
from liftledger.model import operations as ops
from liftledger.model.operations import PROCESSED_IDS, REQUEST_LOG, OperationKind
from liftledger.model.tables import RECORDS, SESSIONS, Table
from liftledger.operators.joins import union_all
from liftledger.plans.writes.compaction import compact_version
from liftledger.plans.writes.outcomes import is_accepted
from liftledger.plans.writes.requests import (
    LOG_NUMBER,
    VERDICT_COLUMNS,
    build_changes_by_table,
    to_table_columns,
    get_verdict_schema,
)
from liftledger.plans.writes.runs import (
    ACCEPTED,
    REJECTED,
    open_with_input,
    prepare_revision,
)
from liftledger.session import run_concurrently
from liftledger.sources.database import VERSION_FOLDER, Database, LogProgress
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location, plain_path
from liftledger.sources.scratch import materialize, output_location, scratch_scope
from liftledger.sources.versions import EDITS_FILE, Changes, Revision, commit_once

DAILY_OPERATIONS = (
    ops.INSERT_SESSION,
    ops.UPDATE_SESSION_STATE,
    ops.INSERT_RECORD,
    ops.DELETE_RECORD,
)
COMPACTED = "compacted"

_DAILY_TABLES = (SESSIONS, RECORDS)
_VERDICTS, _DAYS = "verdicts", "_days.json"
_SUMMARY_SCHEMA = (
    "version_date date, table_name string, n_inserted long, n_updated long, n_deleted long, n_rows long, "
    "checksum decimal(38,0)"
)


def commit_daily_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Apply session inserts and updates and record inserts and deletions, committing one version per day.

    ``<output_dir>/<date>`` holds the state after the last request received by that date, and the verdicts for that
    day's requests. Only files with changed rows are rewritten. ``<output_dir>/compacted`` is the last day's version
    with its small files compacted; use it as input to the next run. No suggestions are created.

    All requests are validated once, as a single batch, so ids can only reference rows in ``data_dir``. If the job is
    interrupted, a rerun resumes from the first missing day.

    Returns, per day and table, the net changes and the row count and ``checksum`` read back from storage.
    """
    db = open_with_input(spark, data_dir, REQUEST_LOG, log_path)
    output = output_location(spark, output_dir)
    output.reserve(job="commit_daily_versions", tables=db.paths)
    if not (verdicts_dir := output / _VERDICTS).exists():
        with scratch_scope(spark), verdicts_dir.staged() as staging_dir:
            _validate_daily_requests(db, staging_dir)

    daily_plans = (verdicts_dir / _DAYS).read_json()
    for day, plan in daily_plans.items():
        commit_once(
            db,
            output / day,
            partial(_build_revision, verdicts_dir / f"day={day}", plan),
            day=day,
        )
        db = Database.open(spark, f"{output}/{day}")
    compact_version(spark, db, f"{output}/{COMPACTED}")

    versions = {
        day: open_version_as_of(spark, output.uri, date.fromisoformat(day))
        for day in daily_plans
    }
    rows = []
    for table, totals in zip(
        _DAILY_TABLES,
        run_concurrently(
            spark, partial(_compute_version_checksums, versions), _DAILY_TABLES
        ),
        strict=True,
    ):
        insert_op = next(
            op
            for op in DAILY_OPERATIONS
            if op.table is table and op.kind is OperationKind.INSERT
        )
        for day, plan in daily_plans.items():
            edits = (
                (output / f"{day}/{VERSION_FOLDER}/{EDITS_FILE}")
                .read_json()
                .get(table.name, {})
            )
            change_counts = (
                plan["accepted"].get(insert_op.name, 0),
                edits.get("n_updated", 0),
                edits.get("n_deleted", 0),
            )
            rows.append(
                (
                    date.fromisoformat(day),
                    table.name,
                    *change_counts,
                    totals[day]["n_rows"],
                    totals[day]["checksum"],
                )
            )
    return create_literal_df(spark, sorted(rows), StructType.fromDDL(_SUMMARY_SCHEMA))


def open_version_as_of(spark: SparkSession, versions_dir: str, day: date) -> Database:
    """Open the latest version dated on or before ``day`` that ``commit_daily_versions`` has committed."""
    folder = Location(spark, versions_dir)
    days = list((folder / f"{_VERDICTS}/{_DAYS}").read_json())
    candidates = [name for name in days if name <= day.isoformat()]
    for name in reversed(
        [*candidates, COMPACTED] if candidates == days else candidates
    ):
        if (folder / f"{name}/{VERSION_FOLDER}").exists():
            return Database.open(spark, f"{folder}/{name}")
    raise ValueError(f"{folder} has no version as of {day}")


def table_as_of(
    spark: SparkSession, versions_dir: str, table: Table, day: date
) -> DataFrame:
    """Read a table's snapshot as of the end of ``day`` from the output of ``commit_daily_versions``."""
    return open_version_as_of(spark, versions_dir, day)[table]


def _validate_daily_requests(db: Database, folder: Location) -> None:
    """Write the verdicts partitioned by day, plus each day's log progress and accepted count per operation."""
    progress = replace(
        db.progress, last_ids={**db.progress.last_ids, **db.last_ids(_DAILY_TABLES)}
    )
    side_outputs = prepare_revision(
        db.with_progress(progress), DAILY_OPERATIONS, REQUEST_LOG
    ).side_outputs
    verdicts = materialize(union_all(side_outputs.values()))
    daily_max = verdicts.groupBy(F.to_date("recibida_en").cast("string")).agg(
        F.max(LOG_NUMBER)
    )
    max_log_numbers = dict(sorted(daily_max.collect()))

    # The server clock may move backwards, so assign each request to the first day whose cutoff covers its log number.
    cutoffs = F.lit(list(accumulate(max_log_numbers.values(), max))).cast(
        "array<bigint>"
    )
    day_index = F.size(F.filter(cutoffs, lambda cutoff: cutoff < F.col(LOG_NUMBER)))
    verdicts = verdicts.withColumn(
        "day", F.lit(list(max_log_numbers)).cast("array<string>")[day_index]
    )
    folder.write(verdicts.hint("rebalance", "day"), ["day"])

    aggregations = F.count_if(is_accepted()), F.max(LOG_NUMBER), F.max("new_id")
    stats = verdicts.groupBy("day", "operacion").agg(*aggregations).collect()
    daily_plans = {}
    table_by_operation = {
        operation.name: operation.table.name for operation in DAILY_OPERATIONS
    }
    for day in max_log_numbers:
        high_watermarks = dict(progress.judged_through)
        last_ids = dict(progress.last_ids)
        accepted_counts = {}
        for _, operation, n_accepted, max_log_number, last_id in (
            row for row in stats if row["day"] == day
        ):
            accepted_counts[operation] = n_accepted
            high_watermarks[operation] = max(
                max_log_number, high_watermarks.get(operation, max_log_number)
            )
            if last_id is not None:
                last_ids[table_by_operation[operation]] = last_id
        progress = replace(progress, judged_through=high_watermarks, last_ids=last_ids)
        daily_plans[day] = {"accepted": accepted_counts, "progress": asdict(progress)}
    (folder / _DAYS).write_json(daily_plans)


def _build_revision(folder: Location, plan: Mapping) -> Revision:
    progress = LogProgress(**plan["progress"])
    if not plan["accepted"]:
        return Revision({}, progress=progress)
    verdicts = folder.read(get_verdict_schema(REQUEST_LOG))
    accepted = verdicts.filter(is_accepted())
    operations = [
        operation
        for operation in DAILY_OPERATIONS
        if plan["accepted"].get(operation.name)
    ]
    changes = build_changes_by_table(
        operations,
        lambda operation: to_table_columns(accepted, operation, *VERDICT_COLUMNS),
    )
    changes[PROCESSED_IDS] = Changes(added=verdicts.select(LOG_NUMBER))
    return Revision(
        changes,
        {ACCEPTED: accepted, REJECTED: verdicts.filter(~is_accepted())},
        progress,
    )


def _compute_version_checksums(
    versions: Mapping[str, Database], table: Table
) -> dict[str, Counter]:
    """Compute a table's ``n_rows`` and ``checksum`` in each version. Files shared between versions are read once."""
    if not versions:
        return {}
    files_by_day = {day: db.files(table) for day, db in versions.items()}
    reader = next(iter(versions.values()))
    totals = {day: Counter() for day in versions}
    if distinct_files := sorted(set().union(*files_by_day.values())):
        by_file = reader.read_parts(table, distinct_files).groupBy(
            "_metadata.file_path"
        )
        file_stats = by_file.agg(F.count("*"), checksum(table.columns)).collect()
        file_stats = {
            plain_path(path): {"n_rows": n_rows, "checksum": int(total)}
            for path, n_rows, total in file_stats
        }
        for day in versions:
            for file in files_by_day[day]:
                totals[day].update(file_stats.get(file))
    return totals
