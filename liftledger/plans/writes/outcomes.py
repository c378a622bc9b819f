"""Rejection rules for each operation. The first matching rule determines the request's outcome."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of, first_true_name
from liftledger.model import operations as ops
from liftledger.model import tables
from liftledger.model.codes import RESOLVED_STATES
from liftledger.model.operations import Operation
from liftledger.model.rules import fails_check

OK = "ok"
UNKNOWN_OPERATION = "unknown_operation"
OUT_OF_ORDER = "out_of_order"  # The request arrived after a later one that it could affect had been processed.

# Boolean validation flags, evaluated as of the request's position in the log.
MALFORMED = "malformed"  # A required argument is missing, or a length, check or foreign key constraint is violated.
NO_TARGET = "no_target"  # The target row is unknown or deleted, or the suggestion is no longer pending.
PARENT_INACTIVE = "parent_inactive"  # The parent listed in REQUIRED_ACTIVE_PARENTS is unknown or not active.
KEY_TAKEN = "key_taken"  # Another row has the same unique key.
PARENT_OCCUPIED = "parent_occupied"  # The trainee has an active routine, or the prescription has a pending suggestion.

REQUIRED_ACTIVE_PARENTS = {
    ops.INSERT_TRAINEE: tables.COACHES,
    ops.INSERT_ROUTINE: tables.TRAINEES,
    ops.INSERT_SESSION: tables.TRAINEES,
    ops.INSERT_PRESCRIPTION: tables.ROUTINES,
}


def outcome_expr(operations: Iterable[Operation]) -> Column:
    """Build an expression that computes the outcome of a request for any of the given operations."""
    return F.coalesce(
        *(
            F.when(
                F.col("operacion") == op.name,
                first_true_name(_get_rejection_rules(op), otherwise=OK),
            )
            for op in operations
        )
    )


def is_accepted() -> Column:
    return F.col("outcome") == OK


def assume_no_conflicts(requests: DataFrame, outcome: Column) -> DataFrame:
    """Set the conflict flags to false and mark requests that pass all other checks as ``sound``."""
    flags = dict.fromkeys((NO_TARGET, KEY_TAKEN, PARENT_OCCUPIED), F.lit(False))
    return requests.withColumns(flags).withColumn("sound", outcome == OK)


def _get_rejection_rules(operation: Operation) -> dict[str, Column]:
    table = operation.table
    malformed, no_target, parent_inactive, key_taken, parent_occupied = map(
        F.col, (MALFORMED, NO_TARGET, PARENT_INACTIVE, KEY_TAKEN, PARENT_OCCUPIED)
    )
    match operation:
        case ops.INSERT_GOAL | ops.INSERT_EXERCISE | ops.INSERT_COACH:
            return {"duplicate": key_taken, "constraint": malformed}
        case ops.INSERT_LEVEL:
            return {
                "bad_percentage": fails_check(table),
                "duplicate": key_taken,
                "constraint": malformed,
            }
        case ops.INSERT_TRAINEE:
            return {
                "coach_not_active": parent_inactive,
                "duplicate": key_taken,
                "constraint": malformed,
            }
        case ops.INSERT_ROUTINE:
            return {
                "trainee_not_active": parent_inactive,
                "has_active_routine": parent_occupied,
                "constraint": malformed | key_taken,
            }
        case ops.INSERT_PRESCRIPTION:
            return {
                "routine_not_active": parent_inactive,
                "duplicate": key_taken,
                "bad_targets": fails_check(
                    table, "series_objetivo", "repeticiones_objetivo"
                ),
                "negative_weight": fails_check(table, "peso_sugerido"),
                "bad_rir": fails_check(table, "rir_objetivo"),
                "constraint": malformed,
            }
        case ops.INSERT_SESSION:
            return {
                "duplicate": key_taken,
                "constraint": malformed,
                "trainee_not_active": parent_inactive,
            }
        case ops.INSERT_RECORD:
            return {
                "duplicate": key_taken,
                "negative_value": fails_check(
                    table,
                    "series_realizadas",
                    "repeticiones_realizadas",
                    "peso_utilizado",
                ),
                "bad_rir": fails_check(table, "rir_promedio"),
                "constraint": malformed,
            }
        case ops.INSERT_SUGGESTION:
            return {
                "already_pending": parent_occupied,
                "weight_decrease": fails_check(table, "incremento_real"),
                "bad_percentage": fails_check(table, "porcentaje_incremento"),
                "constraint": malformed,
            }
        case ops.INSERT_HISTORY:
            return {
                "not_found": ~F.col(parent_found_column(tables.SUGGESTIONS)),
                "duplicate": key_taken,
                "constraint": malformed,
            }
        case ops.UPDATE_LEVEL:
            return {
                "not_found": no_target,
                "bad_percentage": fails_check(table),
                "constraint": malformed,
            }
        case ops.UPDATE_EXERCISE | ops.UPDATE_COACH:
            return {
                "not_found": no_target,
                "duplicate": key_taken,
                "constraint": malformed,
            }
        case ops.UPDATE_ROUTINE:
            return {
                "not_found": no_target,
                "has_active_routine": parent_occupied,
                "constraint": malformed | key_taken,
            }
        case ops.UPDATE_TRAINEE_STATE | ops.UPDATE_SESSION_STATE:
            return {
                "not_found": no_target,
                "bad_state": ~any_of([table.codes.is_listed()]),
                "constraint": malformed,
            }
        case ops.UPDATE_WEIGHT:
            return {
                "not_found": no_target,
                "negative_weight": fails_check(table),
                "constraint": malformed,
            }
        case ops.RESOLVE_SUGGESTION:
            is_resolved_state = any_of(
                [F.col("id_estado_sugerencia").isin(*RESOLVED_STATES)]
            )
            return {"not_pending": no_target, "bad_state": ~is_resolved_state}
        case ops.DELETE_RECORD | ops.AUTO_UPDATE_WEIGHT:
            return {"not_found": no_target}
        case ops.AUTO_INSERT_SUGGESTION:
            return {"already_pending": parent_occupied}
    raise ValueError(f"no rules are defined for {operation}")


def parent_found_column(parent: tables.Table) -> str:
    """Return the name of the boolean column indicating whether a request references an existing ``parent`` row."""
    return f"found_{parent.name}"
