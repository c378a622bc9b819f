"""Validation state for a batch of write requests."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.limits import SMALL_GROUP_ROWS
from liftledger.model.operations import (
    SIDE_EFFECT_TRIGGERS,
    LINKED_LOG,
    OperationKind,
    Operation,
)
from liftledger.model.rules import normalized_unique_key
from liftledger.model.tables import TABLES, Table
from liftledger.operators.joins import (
    HotKeys,
    hot_keys_in,
    union_all,
    composite_key_expr,
)
from liftledger.operators.ordered import as_of_join, number_series
from liftledger.plans.writes.arrivals import NewRequests
from liftledger.plans.writes.outcomes import is_accepted
from liftledger.plans.writes.requests import LOG_NUMBER, inserted_row
from liftledger.session import OnceCache
from liftledger.sources.database import Database, LogProgress
from liftledger.sources.narrowing import KeyFilter

OperationGroup = tuple[Operation, ...]


@dataclass(frozen=True)
class RequestBatch:
    """A version of the tables and the validation results for the new requests in its log.

    Results are computed lazily, once, by whichever thread asks first. Each operation group is therefore validated
    as soon as its dependencies have been.
    """

    db: Database
    log: Table
    arrivals: NewRequests
    group_of: Mapping[Operation, OperationGroup]
    find_requests: Callable[[RequestBatch, Operation], DataFrame]
    judge_group: Callable[[RequestBatch, OperationGroup], DataFrame]
    once: OnceCache = field(default_factory=OnceCache)
    _given_ids: dict[str, int] = field(default_factory=dict)

    @property
    def operations(self) -> Collection[Operation]:
        return self.group_of.keys()

    @property
    def is_linked(self) -> bool:
        """Whether requests can reference rows inserted by earlier requests."""
        return self.log is LINKED_LOG

    def requests(self, operation: Operation) -> DataFrame:
        """Return an operation's requests, with arguments renamed to their target columns."""
        return self.once(
            ("requests", operation), lambda: self.find_requests(self, operation)
        )

    def verdicts(self, operation: Operation) -> DataFrame:
        """Return an operation's requests with their ``outcome`` and, in a linked batch, their ``new_id``."""
        group = self.group_of[operation]
        verdicts = self.once(("verdicts", group), lambda: self.judge_group(self, group))
        return verdicts.filter(F.col("operacion") == operation.name)

    def accepted(self, operation: Operation) -> DataFrame:
        return self.verdicts(operation).filter(is_accepted())

    def writers(self, table: Table, kind: OperationKind) -> list[Operation]:
        return [
            operation
            for operation in self.operations
            if operation.table is table and operation.kind is kind
        ]

    def added(self, table: Table) -> list[DataFrame]:
        """Return the rows inserted into a table that later requests in this batch can reference."""
        inserts = self.writers(table, OperationKind.INSERT) if self.is_linked else []
        return [
            self.accepted(operation).select(inserted_row(operation))
            for operation in inserts
        ]

    def named_rows(self, table: Table, operation: Operation) -> DataFrame:
        """Return a superset of the rows in a table referenced by an operation's requests, before any updates."""
        return union_all(
            [self.key_filter(operation).stored_rows(table), *self.added(table)]
        )

    def key_filter(self, *operations: Operation) -> KeyFilter:
        return self.once(
            ("keys", operations),
            lambda: KeyFilter(self.db, union_all(map(self.requests, operations))),
        )

    def hot_keys(self, column: str, *operations: Operation) -> HotKeys:
        """Find hot keys in the operations' requests, by column or by an insert's unique ``composite_key_expr``."""

        def find_hot_keys(operation: Operation) -> Sequence[int]:
            unique_key = (
                normalized_unique_key(operation.table)
                if operation.kind is OperationKind.INSERT
                else {}
            )
            requests = self.requests(operation).withColumns(unique_key)
            return hot_keys_in(
                requests, self._size(operation), column, LOG_NUMBER
            ).values

        hot_values = (
            self.once(("hot", op, column), partial(find_hot_keys, op))
            for op in operations
            if self.may_be_hot(op)
        )
        return HotKeys(column, sorted(set().union(*hot_values)), LOG_NUMBER)

    def hot_keys_among(
        self,
        group: OperationGroup,
        rows: DataFrame,
        column: str,
        spread_by: str = LOG_NUMBER,
    ) -> HotKeys:
        """Find hot keys, including null, in a column of rows derived from a group's requests."""
        return hot_keys_in(
            rows, sum(map(self._size, group)), composite_key_expr([column]), spread_by
        )

    def may_be_hot(self, *operations: Operation) -> bool:
        """Return whether the operations have more requests than a single task should process."""
        return sum(map(self._size, operations)) > SMALL_GROUP_ROWS.value(self.db.spark)

    def as_updated(
        self,
        requests: DataFrame,
        operation: Operation,
        table: Table,
        column: str,
        alias: str,
    ) -> DataFrame:
        """Update ``alias``, a copy of ``column`` from the referenced ``table`` row, to its value as of each request."""
        if not (updates := self.writers(table, OperationKind.UPDATE)):
            return requests
        value = F.col(column).alias("updated")
        changes = union_all(
            self.accepted(update).select(table.id, LOG_NUMBER, value)
            for update in updates
        ).dropna()
        requests = as_of_join(
            requests,
            changes,
            [table.id],
            LOG_NUMBER,
            may_be_hot=self.may_be_hot(operation, *updates),
        )
        return requests.withColumn(alias, F.coalesce("updated", alias)).drop("updated")

    def last_ids(self) -> dict[str, int]:
        """Return each table's last assigned id, after which new rows are numbered."""
        tables = {
            operation.table
            for operation in self.operations
            if operation.kind is not OperationKind.UPDATE
        }
        return self.once(
            "last_ids", lambda: self.db.last_ids(TABLES if self.is_linked else tables)
        )

    def original_ids(self) -> Mapping[str, int]:
        return self.db.progress.original_ids or (
            self.last_ids() if self.is_linked else {}
        )

    def numbered(
        self,
        verdicts: DataFrame,
        operations: Collection[Operation],
        order: Sequence[str] = (LOG_NUMBER,),
    ) -> DataFrame:
        """Assign a sequential ``new_id`` to the operations' accepted inserts, per table and in the given order."""
        inserts = [
            operation
            for operation in operations
            if operation.kind is OperationKind.INSERT
        ]
        if not inserts:
            return verdicts.withColumn("new_id", F.lit(None).cast("bigint"))
        table_names = sorted({operation.table.name for operation in inserts})
        table_indexes = (
            F.when(F.col("operacion") == op.name, table_names.index(op.table.name))
            for op in inserts
        )
        series = F.when(is_accepted(), F.coalesce(*table_indexes))
        last_ids = [*(self.last_ids()[name] for name in table_names), 0]
        df, last_ids = number_series(
            verdicts,
            F.coalesce(series, F.lit(len(table_names))),
            last_ids,
            order,
            "new_id",
        )
        self._given_ids.update(zip(table_names, last_ids))
        return df.withColumn("new_id", F.when(series.isNotNull(), F.col("new_id")))

    def progress(self) -> LogProgress:
        """Return the log progress to commit with this batch. All inserts must already have their ids assigned."""
        last_ids = {**self.db.progress.last_ids, **self.last_ids(), **self._given_ids}
        return LogProgress(self.arrivals.judged_through, last_ids, self.original_ids())

    def _size(self, operation: Operation) -> int:
        return self.arrivals.sizes.get(
            SIDE_EFFECT_TRIGGERS.get(operation, operation).name, 0
        )
