"""Read a request log once and separate new requests from duplicate and out-of-order ones."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.model.operations import (
    SIDE_EFFECT_TRIGGERS,
    ALL_OPERATIONS,
    PROCESSED_IDS,
    OPERATIONS,
    REQUEST_LOG,
    Operation,
)
from liftledger.model.tables import Table
from liftledger.operators.sieves import ApproximateKeyFilter
from liftledger.plans.writes.outcomes import OUT_OF_ORDER, UNKNOWN_OPERATION
from liftledger.plans.writes.requests import ENVELOPE_COLUMNS, LOG_NUMBER
from liftledger.sources.database import Database
from liftledger.sources.narrowing import KeyFilter, should_prefilter
from liftledger.sources.scratch import materialize


@dataclass(frozen=True)
class NewRequests:
    """Deduplicated requests that have not been processed yet.

    Attributes:
        due: requests to validate.
        refused: requests rejected before validation, with their ``outcome``.
        sizes: the number of due requests per operation.
        judged_through: the high-water mark (last processed log number) per operation, including these requests.
    """

    due: DataFrame
    refused: DataFrame
    sizes: Mapping[str, int]
    judged_through: Mapping[str, int]

    @property
    def ids(self) -> DataFrame:
        return self.due.select(LOG_NUMBER).union(self.refused.select(LOG_NUMBER))


def read_new_requests(
    db: Database, log: Table, operations: Collection[Operation]
) -> NewRequests:
    requests = select_requests_for(db[log], operations)
    is_large = log not in db.substitutes and should_prefilter(db, log)
    requests = _deduplicate_requests(requests) if is_large else requests.distinct()
    requests = materialize(requests.sortWithinPartitions("operacion"))
    is_known = F.col("operacion").isin([operation.name for operation in OPERATIONS])
    operation_name = F.when(is_known, F.col("operacion")).otherwise(UNKNOWN_OPERATION)
    is_late = _is_out_of_order(db.progress.judged_through, operations)
    summary = (
        requests.groupBy(operation_name, is_late)
        .agg(F.count("*"), F.max(LOG_NUMBER))
        .collect()
    )

    rejected = requests.filter(~is_late & ~is_known).withColumn(
        "outcome", F.lit(UNKNOWN_OPERATION)
    )
    if any(late for _, late, _, _ in summary):
        late_df = requests.filter(is_late)
        unprocessed = late_df.join(
            KeyFilter(db, late_df).stored_rows(PROCESSED_IDS), LOG_NUMBER, "left_anti"
        )
        rejected = rejected.unionByName(
            materialize(unprocessed).withColumn("outcome", F.lit(OUT_OF_ORDER))
        )
    high_water_marks = {
        name: max_log_number for name, late, _, max_log_number in summary if not late
    }
    for side_effect, trigger in SIDE_EFFECT_TRIGGERS.items():
        if side_effect in operations and trigger.name in high_water_marks:
            high_water_marks[side_effect.name] = high_water_marks[trigger.name]
    return NewRequests(
        due=requests.filter(~is_late & is_known),
        refused=rejected,
        sizes={name: count for name, late, count, _ in summary if not late},
        judged_through={**db.progress.judged_through, **high_water_marks},
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. For requests with a unique log number, only that number is shuffled."""
    duplicate_keys = (
        requests.groupBy(LOG_NUMBER)
        .count()
        .filter(F.col("count") > 1)
        .select(LOG_NUMBER)
    )
    duplicate_filter = ApproximateKeyFilter(materialize(duplicate_keys))
    return duplicate_filter.stopped(requests).unionByName(
        duplicate_filter.passing(requests).distinct()
    )


def _is_out_of_order(
    high_water_marks: Mapping[str, int], operations: Collection[Operation]
) -> Column:
    """Return whether a request is at or below the high-water mark, and so could undo or contradict a later one.

    Ordering is enforced across operations that run together, and across all operations that write the same table.
    """
    target_tables = {operation.table for operation in operations}
    related_operations = {
        operation.name
        for operation in ALL_OPERATIONS
        if operation.table in target_tables
    }
    if set(OPERATIONS) <= set(operations):
        related_operations.add(UNKNOWN_OPERATION)
    related_marks = [
        mark for name, mark in high_water_marks.items() if name in related_operations
    ]
    return F.col(LOG_NUMBER) <= max(related_marks) if related_marks else F.lit(False)


def select_requests_for(log: DataFrame, operations: Collection[Operation]) -> DataFrame:
    """Select the log rows and columns for the given operations. Selecting all operations also keeps unknown ones."""
    selected = [operation for operation in OPERATIONS if operation in operations]
    if len(selected) == len(OPERATIONS):
        return log
    unused = set(REQUEST_LOG.columns).difference(
        ENVELOPE_COLUMNS, *(operation.columns for operation in selected)
    )
    return log.filter(
        F.col("operacion").isin([operation.name for operation in selected])
    ).drop(*unused)
