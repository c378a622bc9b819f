"""Resolve uniqueness conflicts between ordered requests that acquire and release exclusive values.

A holder (e.g. a coach) has one value in each of its slots (e.g. email). A request claims new values for some slots of
one holder. The whole request is rejected if another holder has any of those values at that point; otherwise it
releases the old values for later requests. An outcome can therefore depend on a chain of earlier outcomes, which no
single aggregation can express.

Each pass resolves, in parallel, every claim whose outcome is independent of the unresolved ones: a claim is blocked if
another holder definitely has the value at that point, and conflict-free if no other holder can have it. Passes repeat
while they keep reducing the skew from a hot holder or value. The remaining dependency chains are processed
sequentially within each connected component of competing claims.
"""

from collections import Counter
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.functions.logic import any_of
from liftledger.operators.joins import skew_join, union_all
from liftledger.operators.ordered import MAX, MIN, fold_preceding, has_hot_group
from liftledger.operators.walks import (
    COMPONENT,
    StepIterator,
    hub_node_id,
    spoke_node_id,
    process_components,
    assign_components,
)
from liftledger.sources.scratch import materialize

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1
_PLACE = ["holder", "slot"]
_VALUE = ["slot", "value"]
# Stop after this many consecutive passes that each resolve less than 10% of the unresolved claims.
_MAX_INITIAL_PASSES = 2


def find_blocked_claims(
    holdings: DataFrame, claims: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Return the ``request`` and ``slot`` of each claim whose value belonged to another holder at the time.

    Args:
        holdings: the initial ``holder``, ``slot`` and ``value`` (strings). Holders may already share a value.
        claims: one row per slot that a request sets: ``request`` (a bigint giving the execution order),
            ``holder``, ``slot``, ``value`` and ``binding`` (false if the request fails for another reason, in which
            case it is checked but not applied). To only release a value, claim one that no other holder can claim.
            If conflicts are known to occur only within a component, both DataFrames may include a ``circle``
            column that identifies it.
    """
    # Each interval is a holding or a claim. It is ``open`` until resolved, and ends by request ``until`` at the latest.
    granted_columns = {
        "request": F.lit(_BEFORE_ALL),
        "binding": F.lit(True),
        "open": F.lit(False),
    }
    initial_holdings = _filter_claimed_values(holdings, claims, may_be_hot).withColumns(
        granted_columns
    )
    intervals = union_all([claims.withColumn("open", F.lit(True)), initial_holdings])
    intervals = intervals.withColumn("until", F.lit(_AFTER_ALL))

    blocked_dfs = []
    n_unresolved = claims.count() if may_be_hot else 0
    passes_left = _MAX_INITIAL_PASSES
    while True:
        pass_result = materialize(_run_resolution_pass(intervals, may_be_hot))
        blocked_dfs.append(pass_result.filter("blocked").select("request", "slot"))
        intervals = pass_result.filter("in_play").select(intervals.columns)
        unresolved = intervals.filter("open")
        if unresolved.isEmpty():
            return union_all(blocked_dfs)
        if not (
            may_be_hot
            and any(has_hot_group(unresolved, key) for key in (_PLACE, _VALUE))
        ):
            break
        n_previous = n_unresolved
        n_unresolved = unresolved.count()
        passes_left = (
            passes_left - 1 if n_unresolved > 0.9 * n_previous else _MAX_INITIAL_PASSES
        )
        if not passes_left:
            break
    return union_all(
        [
            *blocked_dfs,
            _find_blocked_sequentially(
                _filter_claimed_values(
                    _with_interval_ends(intervals, may_be_hot), unresolved, may_be_hot
                ),
                may_be_hot,
            ),
        ]
    )


def _filter_claimed_values(
    intervals: DataFrame, claims: DataFrame, may_be_hot: bool
) -> DataFrame:
    """Keep the intervals of claimed values. Deduplicating the claims is only worth a shuffle if a value may be hot."""
    values = claims.select(_VALUE)
    return skew_join(
        intervals, values.distinct() if may_be_hot else values, _VALUE, "left_semi"
    )


def _run_resolution_pass(intervals: DataFrame, may_be_hot: bool) -> DataFrame:
    """Run one pass. ``in_play`` flags unresolved claims, new grants, and earlier grants whose end is uncertain."""
    flagged = _flag_contested(
        _flag_definitely_blocked(
            _with_interval_ends(intervals, may_be_hot), may_be_hot
        ),
        may_be_hot,
    )
    is_unresolved = F.col("open") & F.col("contested") & ~F.col("blocked")
    request_window = Window.partitionBy("holder", "request")
    binding = F.col("binding") & ~F.max("blocked").over(request_window)
    is_retained = F.when(F.col("open"), binding | is_unresolved).otherwise(
        F.col("surely_until") < F.col("until")
    )
    outcome_columns = {
        "binding": binding,
        "open": F.max(is_unresolved).over(request_window),
        "in_play": is_retained,
    }
    return flagged.withColumns(outcome_columns).select(
        *intervals.columns, "blocked", "in_play"
    )


def _with_interval_ends(intervals: DataFrame, may_be_hot: bool) -> DataFrame:
    """Bound each interval's end: at latest the holder's next granted claim to the slot, at earliest its next claim."""
    next_columns = {
        "next_claim": F.col("request"),
        "next_grant": F.when(~F.col("open"), F.col("request")),
    }
    return (
        fold_preceding(
            intervals, _PLACE, [F.desc("request")], MIN, next_columns, may_be_hot
        )
        .withColumn("until", F.least("until", "next_grant"))
        .withColumn(
            "surely_until", F.when(~F.col("open"), F.least("until", "next_claim"))
        )
        .drop(*next_columns)
    )


def _flag_definitely_blocked(intervals: DataFrame, may_be_hot: bool) -> DataFrame:
    """Add ``blocked``, and ``longest``: the preceding interval for the same value with the latest possible end."""
    preceding_columns = {
        "taken_until": F.col("surely_until"),
        "longest": F.when(F.col("binding"), F.struct("until", "holder")),
    }
    intervals = fold_preceding(
        intervals, _VALUE, ["request"], MAX, preceding_columns, may_be_hot
    )
    return intervals.withColumn(
        "blocked", any_of([F.col("open") & (F.col("request") < F.col("taken_until"))])
    )


def _flag_contested(intervals: DataFrame, may_be_hot: bool) -> DataFrame:
    """Add ``contested``: whether another holder may have the value at the time of the claim.

    If ``longest`` belongs to the claimant, use the latest point at which two different holders' intervals may overlap.
    """
    is_other_holder = F.col("longest.holder") != F.col("holder")
    overlap_end = F.when(
        F.col("binding") & is_other_holder, F.least("until", "longest.until")
    )
    intervals = fold_preceding(
        intervals, _VALUE, ["request"], MAX, {"shared_until": overlap_end}, may_be_hot
    )
    contested_until = F.when(is_other_holder, F.col("longest.until")).otherwise(
        F.col("shared_until")
    )
    return intervals.withColumn(
        "contested", any_of([F.col("request") < contested_until])
    )


def _find_blocked_sequentially(intervals: DataFrame, may_be_hot: bool) -> DataFrame:
    """Return the unresolved claims that are blocked, by processing each connected component's claims in order.

    Two values are connected if a request claims both, or if a slot may change from one to the other. A granted claim
    releases the slot's previous value, so a holder only connects the values that it claims between two grants.
    """
    if COMPONENT not in intervals.columns:
        intervals = materialize(intervals)
        spoke_ids = F.array_compact(
            F.array(
                spoke_node_id(*_PLACE, "until"),
                F.when(F.col("open"), spoke_node_id("request")),
            )
        )
        node_pairs = intervals.select(
            F.explode(spoke_ids).alias("spoke"), hub_node_id(*_VALUE).alias("hub")
        )
        if may_be_hot:
            edges = skew_join(
                node_pairs,
                node_pairs.groupBy("spoke").agg(F.min("hub").alias("first")),
                "spoke",
            )
        else:
            edges = node_pairs.withColumn(
                "first", F.min("hub").over(Window.partitionBy("spoke"))
            )
        intervals = assign_components(
            intervals, hub_node_id(*_VALUE), edges.select("hub", "first")
        )
    acquire_step = F.struct("request", F.col("open").alias("tested"), "value")
    release_step = F.struct(
        F.col("until").alias("request"),
        F.lit(False).alias("tested"),
        F.lit(None).alias("value"),
    )
    steps = intervals.select(
        COMPONENT,
        *_PLACE,
        "until",
        "binding",
        F.inline(F.array(acquire_step, release_step))
    )
    return process_components(
        steps,
        ["request", "tested"],
        _process_claims_in_order,
        "request bigint, slot string",
    )


def _process_claims_in_order(all_steps: StepIterator) -> StepIterator:
    current_values = {}
    holder_counts = Counter()
    get_slot_key = itemgetter(*_PLACE, "until")

    def is_blocked(step: dict) -> bool:
        return holder_counts[step["slot"], step["value"]] > (
            current_values.get(get_slot_key(step)) == step["value"]
        )

    for (_, needs_check), request_steps in groupby(
        all_steps, itemgetter("request", "tested")
    ):
        steps = list(request_steps)
        blocked_steps = [step for step in steps if needs_check and is_blocked(step)]
        yield from blocked_steps
        if not needs_check or (steps[0]["binding"] and not blocked_steps):
            for step in steps:
                holder_counts[step["slot"], current_values.get(get_slot_key(step))] -= 1
                holder_counts[step["slot"], step["value"]] += 1
                current_values[get_slot_key(step)] = step["value"]
