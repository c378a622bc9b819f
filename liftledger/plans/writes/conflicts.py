"""Detect requests that conflict with a stored row or an earlier request.

Each function takes the expression for a request's ``outcome`` and sets the boolean columns on which it depends.
A request that is rejected for another reason does not block later requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.model import rules
from liftledger.model.operations import DELETE_RECORD, RESOLVE_SUGGESTION
from liftledger.model.tables import RECORDS, SUGGESTIONS, Table
from liftledger.operators.claims import find_blocked_claims
from liftledger.operators.joins import (
    HotKeys,
    flag_matches,
    skew_join,
    composite_key_expr,
)
from liftledger.operators.ordered import MAX, fold_preceding
from liftledger.operators.walks import COMPONENT
from liftledger.plans.writes.batch import RequestBatch, OperationGroup
from liftledger.plans.writes.outcomes import KEY_TAKEN, NO_TARGET, OK, PARENT_OCCUPIED
from liftledger.plans.writes.requests import LOG_NUMBER
from liftledger.sources.scratch import materialize

# Per table, the operation that retires a stored row so that it no longer blocks inserts. It succeeds once per row.
RETIRED_BY = {RECORDS: DELETE_RECORD, SUGGESTIONS: RESOLVE_SUGGESTION}


def resolve_retirement_conflicts(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, outcome: Column
) -> DataFrame:
    """Set ``NO_TARGET`` on deletions or resolutions that follow the first valid request for the same row."""
    return flag_after_first_valid(
        requests, [group[0].table.id], NO_TARGET, outcome, batch.may_be_hot(*group)
    )


def resolve_insert_conflicts(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, outcome: Column
) -> DataFrame:
    """Flag conflicting inserts into a table whose keys no request changes. A new row never releases its key."""
    table = group[0].table
    key_filter = batch.key_filter(*group)
    if table.unique:
        key = rules.normalized_unique_key(table)
        flag = KEY_TAKEN
        existing_rows = key_filter.stored_rows(table, table.unique)
        hot_keys = batch.hot_keys(composite_key_expr(key), *group)
        requests = _flag_existing_keys(
            batch, table, requests.withColumns(key), existing_rows, key, flag, hot_keys
        )
    if table.single_per:
        # One new row per parent is the stricter constraint, so it decides between requests when a table has both.
        key = {table.single_per: F.col(table.single_per)}
        flag = PARENT_OCCUPIED
        existing_rows = key_filter.stored_rows(table, list(key)).filter(
            rules.is_open(table)
        )
        requests = _flag_existing_keys(
            batch,
            table,
            requests,
            existing_rows,
            key,
            flag,
            batch.hot_keys(table.single_per, *group),
        )
    return flag_after_first_valid(
        requests, list(key), flag, outcome, batch.may_be_hot(*group)
    )


def resolve_update_conflicts(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, outcome: Column
) -> DataFrame:
    """Flag conflicting requests when updates may release an email, a name or the active routine slot."""
    table = group[0].table
    slots = _get_exclusive_slots(table)
    exploded_slots = F.inline(F.array_compact(F.array(*slots.values())))
    stored_holder_id = F.concat(F.lit("row "), table.id)
    # Routines can only conflict with those of the same trainee.
    component_columns = (
        [F.col(table.single_per).alias(COMPONENT)] if table.single_per else []
    )
    existing_claims = (
        batch.db[table]
        .withColumn("holder", stored_holder_id)
        .select("holder", *component_columns, exploded_slots)
    )

    requests = materialize(requests)
    claims = (
        # A new row has no id yet, so identify it by its request's log number.
        requests.withColumn(
            "holder",
            F.coalesce(stored_holder_id, F.concat(F.lit("request "), LOG_NUMBER)),
        )
        .withColumns(dict.fromkeys(slots, F.lit(False)))
        .select(
            F.col(LOG_NUMBER).alias("request"),
            "holder",
            (outcome == OK).alias("binding"),
            *component_columns,
            exploded_slots
        )
    )
    blocked = find_blocked_claims(
        existing_claims, claims, batch.may_be_hot(*group)
    ).withColumnRenamed("request", LOG_NUMBER)
    for flag in slots:
        requests = flag_matches(
            requests, blocked.filter(F.col("slot") == flag).select(LOG_NUMBER), flag
        )
    return requests


def flag_after_first_valid(
    requests: DataFrame,
    key_columns: Sequence[str],
    flag: str,
    outcome: Column,
    may_be_hot: bool,
) -> DataFrame:
    """Set ``flag`` on every request that follows a valid request with the same key."""
    with_preceding = fold_preceding(
        requests,
        key_columns,
        [LOG_NUMBER],
        MAX,
        {"too_late": outcome == OK},
        may_be_hot,
    )
    return with_preceding.withColumn(
        flag, any_of([F.col(flag), F.col("too_late")])
    ).drop("too_late")


def _flag_existing_keys(
    batch: RequestBatch,
    table: Table,
    requests: DataFrame,
    existing_rows: DataFrame,
    key: dict[str, Column],
    flag: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Set ``flag`` on requests whose key matches at least one stored row that is not yet retired when they run."""
    key_columns = [column.alias(name) for name, column in key.items()]
    # In a linked batch, this only receives inserts whose key cannot be affected by a retirement.
    if batch.is_linked or RETIRED_BY.get(table) not in batch.operations:
        return flag_matches(
            requests.drop(flag),
            existing_rows.select(key_columns).distinct(),
            flag,
            hot_keys,
        )

    retired = batch.accepted(RETIRED_BY[table]).select(*key_columns, LOG_NUMBER)
    is_never_freed = F.count("*") > 2 * F.count(LOG_NUMBER)
    held_keys = (
        existing_rows.select(key_columns)
        .unionByName(retired, allowMissingColumns=True)
        .groupBy(*key)
    )
    held_keys = held_keys.agg(
        is_never_freed.alias("never_freed"), F.max(LOG_NUMBER).alias("freed_by")
    )
    is_still_held = any_of(
        [F.col("never_freed"), F.col(LOG_NUMBER) < F.col("freed_by")]
    )
    return (
        skew_join(requests, held_keys, key, hot=hot_keys)
        .withColumn(flag, is_still_held)
        .drop("never_freed", "freed_by")
    )


def _get_exclusive_slots(table: Table) -> dict[str, Column]:
    """Return, per uniqueness constraint, the slot and value that a row or request sets, or null if it sets none."""
    key_columns = list(rules.normalized_unique_key(table).values())
    slot_specs = {
        KEY_TAKEN: (
            ~any_of(column.isNull() for column in key_columns),
            F.to_json(F.struct(*key_columns)),
        )
    }
    if table.single_per:
        # An open row claims its parent's id. Any other row claims its own holder id, which cannot conflict.
        claimed_id = F.when(
            rules.is_open(table), F.col(table.single_per).cast("string")
        ).otherwise(F.col("holder"))
        slot_specs[PARENT_OCCUPIED] = (F.isnotnull(table.codes.column), claimed_id)
    return {
        flag: F.when(is_set, F.struct(F.lit(flag).alias("slot"), value.alias("value")))
        for flag, (is_set, value) in slot_specs.items()
    }
