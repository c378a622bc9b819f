"""Validate a batch of requests, producing the same verdicts as sequential processing in log order.

Each operation depends on only a few others: a trainee insert depends on the coach's state, and a session insert on the
trainee's. All requests for an operation are validated together with joins and windows, after its dependencies and
concurrently with unrelated operations. A request sees earlier ones through an as-of lookup on the log number.
"""

from collections.abc import Collection
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.model import operations as ops
from liftledger.model import rules
from liftledger.model.codes import ACTIVE, PENDING
from liftledger.model.operations import OperationKind, Operation
from liftledger.model.tables import PRESCRIPTIONS, SUGGESTIONS, Table
from liftledger.operators.joins import skew_join, union_all
from liftledger.plans.writes import conflicts, entangled, loops, outcomes
from liftledger.plans.writes.arrivals import NewRequests, read_new_requests
from liftledger.plans.writes.batch import RequestBatch, OperationGroup
from liftledger.plans.writes.client_keys import (
    ADDED_BY,
    AWAITED,
    resolve_client_keys,
    fill_target_ids,
)
from liftledger.plans.writes.requests import (
    ENVELOPE_COLUMNS,
    STORED_VALUE_COLUMNS,
    to_table_columns,
)
from liftledger.plans.writes.side_effects import DERIVED_REQUEST_BUILDERS
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize

# Operations that can conflict on the same keys and must be validated together.
_KEY_EXCHANGE_GROUPS = (
    (ops.INSERT_EXERCISE, ops.UPDATE_EXERCISE),
    (ops.INSERT_COACH, ops.UPDATE_COACH),
    (ops.INSERT_ROUTINE, ops.UPDATE_ROUTINE),
)
_CONFLICT_GROUPS = {
    ops.REQUEST_LOG: (
        *_KEY_EXCHANGE_GROUPS,
        (ops.INSERT_SUGGESTION, ops.AUTO_INSERT_SUGGESTION),
    ),
    ops.LINKED_LOG: (
        *_KEY_EXCHANGE_GROUPS,
        (ops.INSERT_RECORD, ops.DELETE_RECORD),
        (ops.INSERT_SUGGESTION, ops.AUTO_INSERT_SUGGESTION, ops.RESOLVE_SUGGESTION),
    ),
}

# Columns of the target row needed to validate a request or derive its side effects.
_TARGET_CONTEXT_COLUMNS = {
    ops.UPDATE_ROUTINE: ["id_alumno", "fecha_inicio"],
    ops.DELETE_RECORD: ["id_sesion", "id_rutina_ejercicio"],
    ops.RESOLVE_SUGGESTION: ["id_rutina_ejercicio", "peso_sugerido"],
}


def validate_requests(
    db: Database, operations: Collection[Operation], log: Table
) -> RequestBatch:
    """Validate the new requests for the given operations, ignoring all other requests in the log.

    The batch's ``operations`` include only those that have requests, so no work is done for the others.
    """
    if log is ops.LINKED_LOG and set(operations) != set(ops.ALL_OPERATIONS):
        raise ValueError(
            "linked requests depend on each other across operations, so all of them must be run"
        )
    for side_effect, trigger in ops.SIDE_EFFECT_TRIGGERS.items():
        if side_effect in operations and trigger not in operations:
            raise ValueError(f"the chosen operations also need {trigger}")
    new_requests = read_new_requests(db, log, operations)
    active_ops = {
        operation
        for operation in operations
        if ops.SIDE_EFFECT_TRIGGERS.get(operation, operation).name in new_requests.sizes
    }
    if log is ops.LINKED_LOG:
        active_ops |= {
            insert for insert, update in _KEY_EXCHANGE_GROUPS if update in active_ops
        }
    batch = open_batch(
        db,
        [operation for operation in operations if operation in active_ops],
        log,
        new_requests,
    )
    run_concurrently(
        db.spark,
        call,
        [batch.last_ids, *(partial(batch.verdicts, op) for op in batch.operations)],
    )
    return batch


def open_batch(
    db: Database,
    operations: Collection[Operation],
    log: Table,
    new_requests: NewRequests,
) -> RequestBatch:
    """Create a batch of new requests for the given operations without validating them yet."""
    conflict_groups = {
        operation: group for group in _CONFLICT_GROUPS[log] for operation in group
    }
    groups = {
        op: tuple(
            member for member in conflict_groups.get(op, [op]) if member in operations
        )
        for op in operations
    }
    return RequestBatch(
        db, log, new_requests, groups, _get_operation_requests, _validate_group
    )


def _get_operation_requests(batch: RequestBatch, operation: Operation) -> DataFrame:
    if operation in DERIVED_REQUEST_BUILDERS:
        return DERIVED_REQUEST_BUILDERS[operation](batch)
    return (
        resolve_client_keys(batch, operation)
        if batch.is_linked
        else to_table_columns(batch.arrivals.due, operation)
    )


def _validate_group(batch: RequestBatch, group: OperationGroup) -> DataFrame:
    table = group[0].table
    outcome = outcomes.outcome_expr(group)
    requests = _resolve_conflicts(
        batch,
        group,
        union_all(prevalidate_requests(batch, operation) for operation in group),
        outcome,
    )
    extra_columns = [
        name
        for name in (*STORED_VALUE_COLUMNS, "clave", ADDED_BY)
        if name in requests.columns
    ]
    verdicts = requests.select(
        *ENVELOPE_COLUMNS, *table.columns, *extra_columns, outcome.alias("outcome")
    )
    if batch.is_linked and group[0].kind is OperationKind.INSERT:
        return fill_target_ids(batch, group, batch.numbered(verdicts, group))
    return materialize(verdicts)


def _resolve_conflicts(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, outcome: Column
) -> DataFrame:
    """Add the columns that depend on conflicting requests."""
    if AWAITED in requests.columns:
        resolver = (
            loops.settle_suggestions
            if group[0].table is SUGGESTIONS
            else entangled.settle_rows
        )
        return resolver(batch, group, requests, outcome)
    if any(update in group for _, update in _KEY_EXCHANGE_GROUPS):
        return conflicts.resolve_update_conflicts(batch, group, requests, outcome)
    if group[0].kind is OperationKind.INSERT:
        return conflicts.resolve_insert_conflicts(batch, group, requests, outcome)
    if group[0] in conflicts.RETIRED_BY.values():
        return conflicts.resolve_retirement_conflicts(batch, group, requests, outcome)
    return requests


def prevalidate_requests(batch: RequestBatch, operation: Operation) -> DataFrame:
    """Return an operation's requests with the results of all checks that do not depend on conflicting requests."""
    requests = batch.requests(operation)
    if operation.kind is not OperationKind.INSERT and AWAITED not in requests.columns:
        requests = _join_target_row(batch, operation, requests)
    requests = _add_missing_columns(operation, requests)
    return (
        requests
        if operation in DERIVED_REQUEST_BUILDERS
        else _flag_malformed(batch, operation, requests)
    )


def _add_missing_columns(operation: Operation, requests: DataFrame) -> DataFrame:
    """Add missing table columns as nulls, which violate no rule. Inserts get the initial state in the state column."""
    table = operation.table
    existing_columns = requests.columns
    defaults = (
        {table.codes.column: ACTIVE}
        if table.codes and operation.kind is OperationKind.INSERT
        else {}
    )
    missing_exprs = (
        f"CAST({defaults.get(column.name, 'NULL')} AS {column.type.simpleString()}) AS {column.name}"
        for column in table.fields
        if column.name not in existing_columns
    )
    return requests.selectExpr("*", *missing_exprs)


def _join_target_row(
    batch: RequestBatch, operation: Operation, requests: DataFrame
) -> DataFrame:
    table = operation.table
    no_target_expr = (
        f"id_estado_sugerencia != {PENDING}"
        if operation is ops.RESOLVE_SUGGESTION
        else "false"
    )
    columns = [
        table.id,
        *_TARGET_CONTEXT_COLUMNS.get(operation, []),
        f"{no_target_expr} AS {outcomes.NO_TARGET}",
    ]
    if table.codes:
        columns.append(f"{table.codes.column} AS stored_state")
    if table is PRESCRIPTIONS:
        columns.append("peso_sugerido AS stored_weight")
    targets = batch.named_rows(table, operation).selectExpr(*columns)
    joined = skew_join(
        requests, targets, table.id, hot=batch.hot_keys(table.id, operation)
    )
    return joined.fillna({outcomes.NO_TARGET: True})


def _flag_malformed(
    batch: RequestBatch, operation: Operation, requests: DataFrame
) -> DataFrame:
    table = operation.table
    required_active_parent = outcomes.REQUIRED_ACTIVE_PARENTS.get(operation)
    violations = [
        rules.exceeds_max_length(table),
        rules.fails_check(table),
        rules.has_invalid_code(table),
    ]
    violations += [
        F.isnull(operation.columns[argument]) for argument in operation.required
    ]
    for parent in table.parents:
        if parent.id in operation.columns:
            found_column = outcomes.parent_found_column(parent)
            state_exprs = (
                [f"{parent.codes.column} AS parent_state"]
                if parent is required_active_parent
                else []
            )
            parent_rows = batch.named_rows(parent, operation).selectExpr(
                parent.id, f"true AS {found_column}", *state_exprs
            )
            requests = skew_join(
                requests,
                parent_rows,
                parent.id,
                hot=batch.hot_keys(parent.id, operation),
            )
            requests = requests.fillna({found_column: False})
            violations.append(F.isnotnull(parent.id) & ~F.col(found_column))
    if required_active_parent:
        requests = batch.as_updated(
            requests,
            operation,
            required_active_parent,
            required_active_parent.codes.column,
            "parent_state",
        )
        requests = requests.withColumn(
            outcomes.PARENT_INACTIVE, ~F.col("parent_state").eqNullSafe(ACTIVE)
        )
    return requests.withColumn(outcomes.MALFORMED, any_of(violations))
