"""Resolve conflicts among linked requests that may update or delete rows inserted by competing requests.

Whether an update finds its row depends on an insert's verdict, which may depend on an earlier update, and so on. Such
requests are connected by the rows that they reference and by their scope: the trainee or unique key for which they
compete. Inserts that no update or deletion can affect are resolved as in any other batch.

The rest use fixed-point iteration, initially assuming that every otherwise valid request succeeds. Each pass uses
window functions to re-evaluate the requests against the previous verdicts. The only fixed point is the result of serial
execution, so a connected component is resolved as soon as a pass changes none of its verdicts. That takes one pass
without conflicts, and two or three in most other cases. Any remaining long dependency chains go through a segmented
scan. Both methods handle skew by splitting a hot row, key or owner into slices.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.functions.text import key_text
from liftledger.model import rules
from liftledger.model.operations import OperationKind, Operation
from liftledger.model.tables import ROUTINES, Table
from liftledger.operators.components import connected_components
from liftledger.operators.joins import flag_matches, skew_join, union_all
from liftledger.operators.ordered import MAX, SUM, fold_preceding
from liftledger.operators.scans import CELL, GUESS, VALUE, StateStore, scan_components
from liftledger.operators.walks import COMPONENT, hub_node_id, spoke_node_id
from liftledger.plans.writes.batch import RequestBatch, OperationGroup
from liftledger.plans.writes.client_keys import ADDED_BY, row_identifier
from liftledger.plans.writes.conflicts import resolve_insert_conflicts
from liftledger.plans.writes.outcomes import (
    KEY_TAKEN,
    MALFORMED,
    NO_TARGET,
    PARENT_OCCUPIED,
    assume_no_conflicts,
)
from liftledger.plans.writes.requests import LOG_NUMBER
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize

# Sentinel log number for stored rows, which are treated as inserted before any request.
_STORED_LOG_NUMBER = -(2**63)
_GIVEN_UP, _TOO_EARLY = "", "ends_too_early"
_STEP_COLUMNS = [
    LOG_NUMBER,
    "row",
    "scope",
    "adds",
    "removes",
    "sound",
    "start",
    "end",
    "homes",
    "values",
]
_MAX_PASSES = 4


class _ExclusiveSlot(NamedTuple):
    """A key that only one row may hold, made up of a string prefix and a string value.

    Attributes:
        home: the prefix, which is fixed when the row is inserted.
        value: the part that a request sets. Null leaves the slot unchanged, and an empty string releases it.
    """

    home: Column
    value: Column


def settle_rows(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, outcome: Column
) -> DataFrame:
    """Resolve conflicts across a table's inserts and its updates or deletions together."""
    (insert_op, change_op), table = group, group[0].table
    get_hot_keys = partial(batch.hot_keys_among, group)
    is_change = F.col("operacion") == change_op.name
    requests = materialize(
        assume_no_conflicts(_add_row_and_scope(requests, table), outcome)
    )

    target_rows = requests.filter(is_change).select("row").distinct()
    rows = union_all(
        [
            requests,
            _add_row_and_scope(batch.key_filter(change_op).stored_rows(table), table),
        ]
    )
    edges = rows.select("row", "scope", *_get_scope_columns(table)).dropna()
    edges = materialize(
        skew_join(
            edges,
            target_rows,
            "row",
            "left_semi",
            get_hot_keys(requests, "row", spread_by="scope"),
        )
    )
    scopes = edges.select("scope").distinct()
    requests = flag_matches(
        requests, scopes, "is_tied", get_hot_keys(requests, "scope")
    )
    stored_rows = _add_row_and_scope(
        KeyFilter(batch.db, edges).stored_rows(table, _get_scope_columns(table)), table
    )
    stored_rows = skew_join(stored_rows, scopes, "scope", "inner")

    dependent_requests = requests.filter(F.col("is_tied") | is_change)
    slots = _get_exclusive_slots(change_op)
    results = _evaluate_steps(
        batch,
        group,
        _build_steps(union_all([dependent_requests, stored_rows]), change_op, slots),
        slots,
    )
    resolved = dependent_requests.drop(NO_TARGET, *slots).join(results, LOG_NUMBER)
    resolved = resolved.withColumn(
        MALFORMED, any_of([F.col(MALFORMED), F.col(_TOO_EARLY)])
    )
    independent_inserts = requests.filter(~F.col("is_tied") & ~is_change)
    return union_all(
        [
            resolved,
            resolve_insert_conflicts(batch, (insert_op,), independent_inserts, outcome),
        ]
    )


def _get_scope_columns(table: Table) -> Sequence[str]:
    return [table.single_per] if table.single_per else table.unique


def _add_row_and_scope(rows: DataFrame, table: Table) -> DataFrame:
    """Add the ``row`` identifier and the ``scope`` node id, which is null if any scope column is null."""
    key_columns = (
        [F.col(table.single_per)]
        if table.single_per
        else list(rules.normalized_unique_key(table).values())
    )
    scope = F.when(
        ~any_of(column.isNull() for column in key_columns), hub_node_id(*key_columns)
    )
    return rows.withColumns({"row": row_identifier(rows, table), "scope": scope})


def _get_exclusive_slots(change_op: Operation) -> dict[str, _ExclusiveSlot]:
    """Return a slot for each of the table's uniqueness constraints, keyed by its violation flag."""
    table = change_op.table

    def build_prefix(flag: str, *columns: str) -> Column:
        return F.concat(
            F.lit(f"{flag} "),
            *(F.concat(F.col(name).cast("string"), F.lit(" ")) for name in columns),
        )

    mutable_columns = [
        name for name in table.unique if name in change_op.columns.values()
    ]
    immutable_columns = [name for name in table.unique if name not in mutable_columns]
    value = F.concat(F.lit("="), *map(key_text, mutable_columns))
    if change_op.kind is OperationKind.DELETE:
        value = F.when(F.col("operacion") == change_op.name, _GIVEN_UP).otherwise(value)
    slots = {
        KEY_TAKEN: _ExclusiveSlot(build_prefix(KEY_TAKEN, *immutable_columns), value)
    }
    if table.single_per:
        state = F.when(rules.is_open(table), "open").when(
            F.isnotnull(table.codes.column), _GIVEN_UP
        )
        slots[PARENT_OCCUPIED] = _ExclusiveSlot(
            build_prefix(PARENT_OCCUPIED, table.single_per), state
        )
    return slots


def _build_steps(
    rows: DataFrame, change_op: Operation, slots: Mapping[str, _ExclusiveSlot]
) -> DataFrame:
    """Project requests and stored rows to the columns that conflict checks use. A routine cannot end before it starts."""
    is_insert = ~F.col("operacion").eqNullSafe(change_op.name)
    date_columns = {"start": "fecha_inicio", "end": "fecha_fin"}
    null_date = F.lit(None).cast("date")
    columns = {
        LOG_NUMBER: F.coalesce(LOG_NUMBER, F.lit(_STORED_LOG_NUMBER)),
        "adds": is_insert,
        "removes": ~is_insert & F.lit(change_op.kind is OperationKind.DELETE),
        "sound": F.coalesce("sound", F.lit(True)),
        **{
            name: F.unix_date(column if change_op.table is ROUTINES else null_date)
            for name, column in date_columns.items()
        },
        "homes": F.struct(*(slot.home.alias(flag) for flag, slot in slots.items())),
        "values": F.struct(*(slot.value.alias(flag) for flag, slot in slots.items())),
    }
    return rows.withColumns(columns).select(_STEP_COLUMNS)


def _evaluate_steps(
    batch: RequestBatch, group: OperationGroup, steps: DataFrame, flags: Collection[str]
) -> DataFrame:
    """Return, per request, the insert that created its target and its missing-target, end-date and conflict flags."""
    result_columns = [LOG_NUMBER, ADDED_BY, NO_TARGET, _TOO_EARLY, *flags]
    is_stored = F.col(LOG_NUMBER) == _STORED_LOG_NUMBER
    steps = steps.withColumn("ok", F.col("sound"))
    may_be_hot = batch.may_be_hot(*group)
    for _ in range(_MAX_PASSES):
        steps = materialize(
            _reevaluate_conflicts(
                _track_target_rows(steps, flags, may_be_hot), flags, may_be_hot
            )
        )
        if not steps.filter("flipped").count():
            return steps.select(result_columns)

    roots = connected_components(
        steps.select(spoke_node_id("row").alias("row"), "scope").dropna()
    )
    steps = steps.withColumn("node", F.coalesce("scope", spoke_node_id("row")))
    steps = skew_join(
        steps, roots, "node", hot=batch.hot_keys_among(group, steps, "node")
    )
    steps = materialize(steps.withColumn(COMPONENT, F.coalesce("root", "node")))
    unconverged = steps.filter("flipped").select(COMPONENT).distinct()
    steps = materialize(
        flag_matches(
            steps,
            unconverged,
            "unsettled",
            batch.hot_keys_among(group, steps, COMPONENT),
        )
    )

    remaining_steps = (
        steps.filter("unsettled")
        .select(COMPONENT, *_STEP_COLUMNS)
        .withColumnRenamed("row", CELL)
    )
    requests = remaining_steps.filter(~is_stored).withColumn(
        GUESS, F.lit(None).cast("string")
    )
    schema = steps.select(result_columns).schema.toNullable().toDDL()
    initial_state = _build_initial_state(remaining_steps.filter(is_stored), flags)
    scan_results = scan_components(
        requests, initial_state, LOG_NUMBER, _process_step, schema, may_be_hot
    )
    return (
        steps.filter(~F.col("unsettled"))
        .select(result_columns)
        .unionByName(scan_results)
    )


def _slot_key(prefix: Column, value: Column) -> Column:
    return F.when(value != _GIVEN_UP, F.concat(prefix, value))


def _track_target_rows(
    steps: DataFrame, flags: Collection[str], may_be_hot: bool
) -> DataFrame:
    """Track each row's state across ``ok`` steps, and list the keys each step acquires and releases in ``moves``."""
    is_ok, is_insert, origin, values = map(F.col, ("ok", "adds", "origin", "values"))
    # If several rows are inserted with the same client key, the key refers to the first.
    origin_candidate = F.struct(
        F.bitwise_not(LOG_NUMBER).alias("seniority"),
        LOG_NUMBER,
        "start",
        "homes",
        "values",
    )
    window_inputs = {
        "origin": F.when(is_ok & is_insert, origin_candidate),
        "gone": F.when(is_ok & F.col("removes"), True),
    }
    for flag in flags:
        window_inputs[f"last_{flag}"] = F.when(
            is_ok & ~is_insert & values[flag].isNotNull(),
            F.struct(LOG_NUMBER, "values"),
        )
    with_preceding = fold_preceding(
        steps.select(*_STEP_COLUMNS, "ok"),
        ["row"],
        [LOG_NUMBER],
        MAX,
        window_inputs,
        may_be_hot,
    )

    def build_key_event(
        key: Column, checked_flag: str | None, delta: Column, already_held: Column
    ) -> Column:
        count_fields = delta.cast("int").alias("change"), already_held.cast(
            "int"
        ).alias("own")
        return F.struct(
            key.alias("key"),
            F.lit(checked_flag).cast("string").alias("tested"),
            *count_fields,
        )

    has_target = ~is_insert & origin.isNotNull() & F.isnull("gone")
    key_events = []
    for flag in flags:
        current_value = F.coalesce(
            F.col(f"last_{flag}")["values"][flag], origin["values"][flag]
        )
        old_key = F.when(
            has_target & values[flag].isNotNull(),
            _slot_key(origin["homes"][flag], current_value),
        )
        new_key = _slot_key(
            F.when(is_insert, F.col("homes")[flag]).when(
                has_target, origin["homes"][flag]
            ),
            values[flag],
        )
        is_unchanged = any_of([old_key == new_key])
        release_event = build_key_event(
            F.when(is_ok & ~is_unchanged, old_key), None, F.lit(-1), F.lit(0)
        )
        key_events += [
            build_key_event(new_key, flag, is_ok & ~is_unchanged, is_unchanged),
            release_event,
        ]
    return with_preceding.select(
        *_STEP_COLUMNS,
        "ok",
        F.when(
            has_target, F.nullif(origin[LOG_NUMBER], F.lit(_STORED_LOG_NUMBER))
        ).alias(ADDED_BY),
        (~is_insert & ~has_target).alias(NO_TARGET),
        any_of([has_target & (F.col("end") < origin["start"])]).alias(_TOO_EARLY),
        F.filter(F.array(*key_events), lambda event: event["key"].isNotNull()).alias(
            "moves"
        ),
    )


def _reevaluate_conflicts(
    steps: DataFrame, flags: Collection[str], may_be_hot: bool
) -> DataFrame:
    """Re-evaluate each step against a running count of holders per key, setting ``flipped`` if its verdict changed."""
    step_columns = [name for name in steps.columns if name != "moves"]
    key_events = steps.select(*step_columns, F.inline_outer("moves"))
    # Steps without key events pass through under a unique placeholder key.
    key_events = key_events.withColumn(
        "key", F.coalesce("key", F.concat_ws(" ", "row", LOG_NUMBER))
    )
    key_events = fold_preceding(
        key_events, ["key"], [LOG_NUMBER], SUM, {"holders": F.col("change")}, may_be_hot
    )
    is_taken = (F.col("holders") > F.col("own")) & (
        F.col(LOG_NUMBER) != _STORED_LOG_NUMBER
    )
    conflict_aggs = (
        F.bool_or(any_of([is_taken & (F.col("tested") == flag)])).alias(flag)
        for flag in flags
    )
    is_ok = F.col("sound") & ~any_of(map(F.col, (NO_TARGET, _TOO_EARLY, *flags)))
    return (
        key_events.groupBy(step_columns)
        .agg(*conflict_aggs)
        .withColumns({"flipped": is_ok != F.col("ok"), "ok": is_ok})
    )


def _build_initial_state(stored_rows: DataFrame, flags: Collection[str]) -> DataFrame:
    """Build the initial scan state: one cell per stored row, and one per key with its holder count."""
    row_states = stored_rows.select(
        COMPONENT, CELL, F.to_json(F.struct("start", "homes", "values")).alias(VALUE)
    )
    keys = F.array_compact(
        F.array(
            *(_slot_key(F.col("homes")[flag], F.col("values")[flag]) for flag in flags)
        )
    )
    holders_by_key = stored_rows.select(COMPONENT, F.explode(keys).alias(CELL)).groupBy(
        COMPONENT, CELL
    )
    return row_states.unionByName(
        holders_by_key.agg(F.count("*").cast("string").alias(VALUE))
    )


def _process_step(step: dict, cells: StateStore) -> dict:
    """Validate one request and apply it to the scan state if it passes. A deleted row's cell holds False."""
    log_number, row_id = step[LOG_NUMBER], step[CELL]
    row = (
        {"start": step["start"], "homes": step["homes"], "values": {}}
        if step["adds"]
        else cells[row_id]
    )
    if not row:
        return {LOG_NUMBER: log_number, NO_TARGET: True}

    def get_slot_keys(values: dict) -> dict[str, str]:
        return {
            flag: row["homes"][flag] + values[flag]
            for flag in new_values
            if row["homes"][flag] and values.get(flag)
        }

    new_values = {
        flag: value for flag, value in step["values"].items() if value is not None
    }
    old_keys = get_slot_keys(row["values"])
    new_keys = get_slot_keys(new_values)
    violations = {
        flag: (cells[key] or 0) > (key == old_keys.get(flag))
        for flag, key in new_keys.items()
    }
    violations[_TOO_EARLY] = step["end"] is not None and step["end"] < row["start"]
    if step["sound"] and not any(violations.values()):
        for key in old_keys.values():
            # A slice with a mispredicted initial state may release an unheld key. Clamp to 0 so the error doesn't persist.
            cells[key] = max(0, (cells[key] or 0) - 1)
        for key in new_keys.values():
            cells[key] = 1
        if not step["adds"]:
            cells[row_id] = not step["removes"] and row | {
                "values": row["values"] | new_values
            }
        elif cells[row_id] is None:
            cells[row_id] = row | {"values": new_values, ADDED_BY: log_number}
    return {LOG_NUMBER: log_number, ADDED_BY: row.get(ADDED_BY)} | violations
