"""Apply write requests to one version of the tables to produce the next."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.model.operations import (
    CLIENT_KEYS,
    PROCESSED_IDS,
    REQUEST_LOG,
    SIDE_EFFECTS,
    OperationKind,
    Operation,
)
from liftledger.model.tables import TABLES, Table
from liftledger.operators.joins import union_all
from liftledger.plans.writes.batch import RequestBatch
from liftledger.plans.writes.client_keys import get_new_client_keys
from liftledger.plans.writes.judging import validate_requests
from liftledger.plans.writes.outcomes import is_accepted
from liftledger.plans.writes.requests import (
    STORED_VALUE_COLUMNS,
    LOG_NUMBER,
    VERDICT_COLUMNS,
    build_changes_by_table,
    to_log_columns,
    to_table_columns,
    get_verdict_schema,
)
from liftledger.sources.database import Database
from liftledger.sources.literals import create_literal_df
from liftledger.sources.location import Location
from liftledger.sources.scratch import output_location
from liftledger.sources.versions import Changes, Revision, commit_once

ACCEPTED, REJECTED = "accepted", "rejected"


@dataclass(frozen=True)
class WriteRunResult:
    """The output of a completed write run.

    Attributes:
        before: the input version of the tables.
        after: the version with the run's changes applied.
        accepted: the accepted requests and their side effects, with the ids of new rows in ``new_id``.
        rejected: the rejected requests, with the reason in ``outcome``.
    """

    before: Database
    after: Database
    accepted: DataFrame
    rejected: DataFrame

    def verdicts(self, operation: Operation) -> DataFrame:
        """Return all requests for an operation, with their arguments renamed to the target table's columns."""
        return to_table_columns(
            self.accepted.unionByName(self.rejected),
            operation,
            *VERDICT_COLUMNS,
            *STORED_VALUE_COLUMNS,
        )

    def applied(self, operation: Operation) -> DataFrame:
        """Like ``verdicts``, but return only the accepted requests."""
        return to_table_columns(
            self.accepted, operation, *VERDICT_COLUMNS, *STORED_VALUE_COLUMNS
        )


def run_requests(
    spark: SparkSession,
    data_dir: str,
    operations: Collection[Operation],
    output_dir: str | None = None,
    log_path: str | None = None,
) -> WriteRunResult:
    """Apply the requests for the given operations, and atomically commit the changed tables and all verdicts.

    Runs are idempotent. A rerun after an interruption restarts from the unmodified input, a rerun after success only
    reads the output, and a run that uses this output as its ``data_dir`` skips the requests processed here. If that
    run writes a table that this one wrote, it rejects requests older than the last one here as 'out_of_order'.

    Args:
        operations: the operations to run. A side effect is applied only if it is also listed.
        output_dir: the directory to commit to. If omitted, this is a dry run that writes to scratch space.
        log_path: the request log to read instead of the one that belongs to ``data_dir``.
    """
    input_db = open_with_input(spark, data_dir, REQUEST_LOG, log_path)
    return commit_run(
        input_db, operations, REQUEST_LOG, output_location(spark, output_dir)
    )


def open_with_input(
    spark: SparkSession, data_dir: str, input_table: Table, path: str | None
) -> Database:
    """Open a version of the tables, reading the input log or delivery from ``path`` if given."""
    db = Database.open(spark, data_dir)
    return (
        db
        if path is None
        else db.with_paths({input_table: [Location(spark, path).uri]})
    )


def commit_run(
    input_db: Database,
    operations: Collection[Operation],
    log: Table,
    output: Location,
    **extra_params: Any,
) -> WriteRunResult:
    """Like ``run_requests``, for an open version and either log. ``extra_params`` are part of the run's identity."""
    run_params = {
        "operations": sorted(operation.name for operation in operations),
        "log": log.name,
        **extra_params,
    }
    version = commit_once(
        input_db,
        output,
        lambda: prepare_revision(input_db, operations, log),
        **run_params,
    )
    accepted_df, rejected_df = (
        (version / name).read(get_verdict_schema(log)) for name in (ACCEPTED, REJECTED)
    )
    return WriteRunResult(
        input_db, Database.open(input_db.spark, output.uri), accepted_df, rejected_df
    )


def prepare_revision(
    db: Database, operations: Collection[Operation], log: Table
) -> Revision:
    """Validate the new requests for the given operations and return the revision to commit."""
    batch = validate_requests(db, operations, log)
    operations, pending_df, refused_df = (
        batch.operations,
        batch.arrivals.due,
        batch.arrivals.refused,
    )
    verdict_dfs = [
        # Side effects are not client requests, so one that isn't applied is not reported as rejected.
        to_log_columns(
            (
                batch.accepted(operation)
                if operation in SIDE_EFFECTS
                else batch.verdicts(operation)
            ),
            operation,
        )
        for operation in operations
    ]
    verdicts_df = (
        union_all(verdict_dfs)
        if verdict_dfs
        else create_literal_df(db.spark, [], get_verdict_schema(log))
    )
    if not batch.is_linked:
        verdicts_df = _assign_new_ids(batch, verdicts_df)
    accepted_df = verdicts_df.filter(is_accepted())
    rejected_df = verdicts_df.filter(~is_accepted())

    def get_applied_requests(operation: Operation) -> DataFrame:
        needs_ids = operation.kind is OperationKind.INSERT
        return (
            to_table_columns(accepted_df, operation, *VERDICT_COLUMNS)
            if needs_ids
            else batch.accepted(operation)
        )

    if batch.is_linked:
        changes = build_changes_by_table(operations, batch.accepted)
        if client_key_dfs := [
            keys_df for table in TABLES for keys_df in get_new_client_keys(batch, table)
        ]:
            changes[CLIENT_KEYS] = Changes(added=union_all(client_key_dfs))
        rejected_df = pending_df.join(
            rejected_df.select(LOG_NUMBER, "outcome"), LOG_NUMBER
        )
    else:
        changes = build_changes_by_table(operations, get_applied_requests)
    changes[PROCESSED_IDS] = Changes(added=batch.arrivals.ids)
    return Revision(
        changes,
        {ACCEPTED: accepted_df, REJECTED: union_all([rejected_df, refused_df])},
        batch.progress(),
    )


def _assign_new_ids(batch: RequestBatch, df: DataFrame) -> DataFrame:
    """Assign new ids for all tables in one sort, as no request depends on them. Large batches sort only new rows."""
    insert_names = [
        operation.name
        for operation in batch.operations
        if operation.kind is OperationKind.INSERT
    ]
    if not (insert_names and batch.may_be_hot(*batch.operations)):
        return batch.numbered(df, batch.operations)
    adds_row = any_of([is_accepted() & F.col("operacion").isin(insert_names)])
    return union_all(
        [batch.numbered(df.filter(adds_row), batch.operations), df.filter(~adds_row)]
    )
