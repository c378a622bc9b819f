"""Validate suggestions in a linked batch, where resolving one can unblock the next for the same prescription.

Resolutions of stored suggestions do not depend on new suggestions, so window functions give each new suggestion its
prescription's state after those resolutions and any manual weight updates. This is sufficient for prescriptions with
no new suggestion resolved in the batch. For the others, each weight depends on the previous one, so their remaining
requests go through a segmented scan.
"""

from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.functions.metrics import next_progression_weight
from liftledger.model import rules
from liftledger.model.codes import APPLIED
from liftledger.model.operations import (
    AUTO_INSERT_SUGGESTION,
    RESOLVE_SUGGESTION,
    UPDATE_WEIGHT,
)
from liftledger.model.tables import PRESCRIPTIONS, SUGGESTIONS
from liftledger.operators.components import connected_components
from liftledger.operators.joins import flag_matches, skew_join, union_all
from liftledger.operators.ordered import MAX, SUM, fold_preceding
from liftledger.operators.scans import CELL, GUESS, StateStore, scan_components
from liftledger.operators.walks import COMPONENT, hub_node_id, spoke_node_id
from liftledger.plans.writes.batch import RequestBatch, OperationGroup
from liftledger.plans.writes.client_keys import ADDED_BY, AWAITED, row_identifier
from liftledger.plans.writes.conflicts import (
    flag_after_first_valid,
    resolve_retirement_conflicts,
)
from liftledger.plans.writes.outcomes import (
    NO_TARGET,
    OK,
    PARENT_OCCUPIED,
    assume_no_conflicts,
)
from liftledger.plans.writes.requests import LOG_NUMBER
from liftledger.sources.scratch import materialize

_PRESCRIPTION_ID = PRESCRIPTIONS.id
_RAISE = AUTO_INSERT_SUGGESTION.name
_RESOLVE = RESOLVE_SUGGESTION.name
_SCAN_RESULT_SCHEMA = (
    f"{LOG_NUMBER} long, {ADDED_BY} long, {NO_TARGET} boolean, {PARENT_OCCUPIED} boolean, {_PRESCRIPTION_ID} long, "
    "peso_actual decimal(6,2), peso_sugerido decimal(6,2)"
)


def settle_suggestions(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, outcome: Column
) -> DataFrame:
    """Resolve conflicts among suggestion inserts and resolutions. The resolve operation must be last in ``group``."""
    get_hot_keys = partial(batch.hot_keys_among, group)
    may_be_hot = batch.may_be_hot(*group, UPDATE_WEIGHT)
    requests = materialize(
        assume_no_conflicts(
            requests.withColumn(CELL, row_identifier(requests, SUGGESTIONS)), outcome
        )
    )
    is_resolution = F.col("operacion") == _RESOLVE
    stored_resolutions = _validate_stored_resolutions(
        batch, requests.filter(is_resolution & F.isnull(AWAITED)), outcome
    )
    proposals = _add_point_in_time_state(
        batch,
        group,
        requests.filter(~is_resolution),
        stored_resolutions.filter(outcome == OK),
    )

    is_candidate = F.col("sound") & ~F.col(PARENT_OCCUPIED)
    dependent_resolutions = requests.filter(F.isnotnull(AWAITED))
    referenced_keys = dependent_resolutions.select(CELL).distinct()
    targets = materialize(
        skew_join(
            proposals.filter(is_candidate),
            referenced_keys,
            CELL,
            "left_semi",
            get_hot_keys(proposals, CELL),
        )
    )
    results = [stored_resolutions]
    if targets.count():
        proposals = flag_matches(
            proposals,
            targets.select(_PRESCRIPTION_ID).distinct(),
            "loops",
            get_hot_keys(proposals, _PRESCRIPTION_ID),
        )
        dependent_resolutions = skew_join(
            dependent_resolutions,
            _guess_targets(targets),
            CELL,
            hot=get_hot_keys(dependent_resolutions, CELL),
        )
        is_cyclic = F.col("loops") & ~F.col(PARENT_OCCUPIED)
        has_target = F.isnotnull(GUESS)
        cyclic_requests = union_all(
            [proposals.filter(is_cyclic), dependent_resolutions.filter(has_target)]
        )
        results.append(_scan_cyclic_requests(batch, group, cyclic_requests, targets))
        proposals = proposals.filter(~is_cyclic)
        dependent_resolutions = dependent_resolutions.filter(~has_target)

    proposals = proposals.filter(
        (F.col("operacion") != _RAISE) | F.isnotnull("peso_sugerido")
    )
    proposals = flag_after_first_valid(
        proposals, [_PRESCRIPTION_ID], PARENT_OCCUPIED, outcome, may_be_hot
    )
    return union_all(
        [*results, proposals, dependent_resolutions.withColumn(NO_TARGET, F.lit(True))]
    )


def _validate_stored_resolutions(
    batch: RequestBatch, resolutions: DataFrame, outcome: Column
) -> DataFrame:
    pending = (
        batch.key_filter(RESOLVE_SUGGESTION)
        .stored_rows(SUGGESTIONS)
        .filter(rules.is_open(SUGGESTIONS))
    )
    targets = pending.select(SUGGESTIONS.id, _PRESCRIPTION_ID, "peso_sugerido")
    hot_keys = batch.hot_keys(SUGGESTIONS.id, RESOLVE_SUGGESTION)
    joined = skew_join(
        resolutions.drop(_PRESCRIPTION_ID, "peso_sugerido"),
        targets,
        SUGGESTIONS.id,
        hot=hot_keys,
    )
    joined = joined.withColumn(NO_TARGET, F.isnull(_PRESCRIPTION_ID))
    return materialize(
        resolve_retirement_conflicts(batch, (RESOLVE_SUGGESTION,), joined, outcome)
    )


def _add_point_in_time_state(
    batch: RequestBatch,
    group: OperationGroup,
    proposals: DataFrame,
    resolutions: DataFrame,
) -> DataFrame:
    """Flag proposals blocked by a stored suggestion, and base automatic ones on the last weight set outside the scan.

    ``set_by`` is the log number of the request that set it: a manual update or the resolution of a stored suggestion.
    """
    pending = (
        batch.key_filter(*group[:-1])
        .stored_rows(SUGGESTIONS, [_PRESCRIPTION_ID])
        .filter(rules.is_open(SUGGESTIONS))
    )
    applied_weight = F.when(
        F.col("id_estado_sugerencia") == APPLIED, F.col("peso_sugerido")
    )
    events = [
        pending.groupBy(_PRESCRIPTION_ID).agg(F.count("*").alias("change")),
        resolutions.select(
            _PRESCRIPTION_ID,
            LOG_NUMBER,
            F.lit(-1).alias("change"),
            applied_weight.alias("weight"),
        ),
    ]
    if UPDATE_WEIGHT in batch.operations:
        events.append(
            batch.accepted(UPDATE_WEIGHT).selectExpr(
                _PRESCRIPTION_ID, LOG_NUMBER, "peso_sugerido AS weight"
            )
        )

    agg_preceding = partial(
        fold_preceding,
        keys=[_PRESCRIPTION_ID],
        order=[LOG_NUMBER],
        may_be_hot=batch.may_be_hot(*group, UPDATE_WEIGHT),
    )
    timeline = agg_preceding(
        union_all([proposals, *events]), fold=SUM, values={"n_pending": F.col("change")}
    )
    weight_update = F.when(F.isnotnull("weight"), F.struct(LOG_NUMBER, "weight"))
    timeline = agg_preceding(
        timeline, fold=MAX, values={"setting": weight_update}
    ).filter(F.isnotnull("operacion"))

    is_automatic = F.col("operacion") == _RAISE
    weight = F.coalesce("setting.weight", "peso_actual")
    weight_exprs = {
        "peso_actual": weight,
        "peso_sugerido": next_progression_weight(
            weight, F.col("porcentaje_incremento")
        ),
    }
    columns = {
        name: F.when(is_automatic, value).otherwise(F.col(name))
        for name, value in weight_exprs.items()
    }
    timeline = timeline.withColumns(
        columns | {PARENT_OCCUPIED: any_of([F.col("n_pending") > 0])}
    )
    return materialize(
        timeline.select(
            *proposals.columns, F.col("setting")[LOG_NUMBER].alias("set_by")
        )
    )


def _guess_targets(targets: DataFrame) -> DataFrame:
    """Build a speculative state (``guess``) for each client key, assuming its first proposal was accepted.

    This usually holds because coaches resolve suggestions they can already see.
    """
    weight = F.coalesce("peso_sugerido", "peso_actual").cast("string")
    state_json = F.format_string('[%d, %d, "%s"]', LOG_NUMBER, _PRESCRIPTION_ID, weight)
    return targets.groupBy(CELL).agg(F.min_by(state_json, LOG_NUMBER).alias(GUESS))


def _scan_cyclic_requests(
    batch: RequestBatch, group: OperationGroup, requests: DataFrame, targets: DataFrame
) -> DataFrame:
    """Run a segmented scan over requests for prescriptions with a suggest-resolve cycle in this batch.

    A reused client key can link several prescriptions into one connected component.
    """
    may_be_hot = batch.may_be_hot(*group)
    roots = connected_components(
        targets.select(
            spoke_node_id(CELL).alias("row"),
            hub_node_id(_PRESCRIPTION_ID).alias("scope"),
        )
    )
    requests = materialize(
        requests.withColumn(
            "node",
            F.when(F.isnull(_PRESCRIPTION_ID), spoke_node_id(CELL)).otherwise(
                hub_node_id(_PRESCRIPTION_ID)
            ),
        )
    )
    steps = skew_join(
        requests, roots, "node", hot=batch.hot_keys_among(group, requests, "node")
    ).select(
        F.coalesce("root", "node").alias(COMPONENT),
        *(LOG_NUMBER, CELL, GUESS, "operacion", "sound", "id_estado_sugerencia"),
        *(
            _PRESCRIPTION_ID,
            "peso_actual",
            "peso_sugerido",
            "porcentaje_incremento",
            "set_by",
        ),
    )

    # Among consecutive records with the same inputs, only the first can trigger a suggestion. Deduplicating them leaves
    # a hot prescription, such as a shared warm-up, with only slightly more steps than resolutions.
    dedup_key = F.when(
        F.col("operacion") == _RAISE,
        F.struct(_PRESCRIPTION_ID, "porcentaje_incremento", "set_by"),
    )
    previous = {"previous": F.struct(LOG_NUMBER, dedup_key.alias("terms"))}
    steps = fold_preceding(steps, [COMPONENT], [LOG_NUMBER], MAX, previous, may_be_hot)
    steps = steps.filter(~any_of([dedup_key == F.col("previous.terms")])).drop(
        "previous"
    )

    scan_results = scan_components(
        steps, None, LOG_NUMBER, _process_step, _SCAN_RESULT_SCHEMA, may_be_hot
    )
    return requests.drop(*scan_results.columns[1:]).join(scan_results, LOG_NUMBER)


def _process_step(step: dict, cells: StateStore) -> dict | None:
    """Process one proposal or resolution.

    A suggestion's state is ``[insert log number, prescription id, weight]`` while pending, and False once resolved.
    """
    return (
        _process_resolution if step["operacion"] == _RESOLVE else _process_proposal
    )(step, cells)


def _process_resolution(step: dict, cells: StateStore) -> dict:
    log_number = step[LOG_NUMBER]
    if not (target := cells[step[CELL]]):
        return {LOG_NUMBER: log_number, NO_TARGET: True}
    added_by, prescription_id, weight = target
    if step["sound"]:
        cells[step[CELL]] = cells[f"pending {prescription_id}"] = False
        if step["id_estado_sugerencia"] == APPLIED:
            cells[f"weight {prescription_id}"] = [log_number, weight]
    return {
        LOG_NUMBER: log_number,
        ADDED_BY: added_by,
        _PRESCRIPTION_ID: prescription_id,
        "peso_sugerido": Decimal(weight),
    }


def _process_proposal(step: dict, cells: StateStore) -> dict | None:
    log_number, prescription_id, weight, next_weight = (
        step[name]
        for name in (LOG_NUMBER, _PRESCRIPTION_ID, "peso_actual", "peso_sugerido")
    )
    has_pending = bool(cells[f"pending {prescription_id}"])
    if step["operacion"] == _RAISE and not has_pending:
        applied_by, applied_weight = cells[f"weight {prescription_id}"] or (None, None)
        if applied_weight and (step["set_by"] is None or step["set_by"] < applied_by):
            weight = Decimal(applied_weight)
            next_weight = compute_next_weight(weight, step["porcentaje_incremento"])
        if next_weight is None:
            return None
    if step["sound"] and not has_pending:
        cells[f"pending {prescription_id}"] = True
        if cells[step[CELL]] is None:
            cells[step[CELL]] = [log_number, prescription_id, str(next_weight)]
    suggestion_values = {
        _PRESCRIPTION_ID: prescription_id,
        "peso_actual": weight,
        "peso_sugerido": next_weight,
    }
    return {LOG_NUMBER: log_number, PARENT_OCCUPIED: has_pending} | suggestion_values


def compute_next_weight(weight: Decimal, percentage: Decimal) -> Decimal | None:
    """Compute ``next_progression_weight`` in Python, for weights that are only known during the scan."""
    next_weight = (weight * (100 + percentage) / 100).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return next_weight if 0 < weight < next_weight < 10_000 else None
