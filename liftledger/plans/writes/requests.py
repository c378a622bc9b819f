"""Convert write requests between the log and table schemas, and build table changes from accepted requests.

In the log, arguments have generic names such as ``peso`` and ``texto``. During validation they are renamed to their
target columns, so that the table's declared constraints can be applied directly.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.model.codes import ACTIVE
from liftledger.model.operations import REQUEST_LOG, OperationKind, Operation
from liftledger.model.tables import CODE, DATE, ID, KG, TEXT, Field, Table
from liftledger.operators.joins import union_all
from liftledger.operators.ordered import get_last_non_null_values
from liftledger.sources.versions import Changes

LOG_NUMBER = REQUEST_LOG.id
ENVELOPE_COLUMNS = [LOG_NUMBER, "id_lote", "operacion", "recibida_en", "emitida_en"]
VERDICT_COLUMNS = ["outcome", "new_id"]
# The target row's state and prescribed weight before the run.
STORED_VALUE_COLUMNS = ["stored_state", "stored_weight"]


def get_verdict_schema(log: Table) -> StructType:
    """Return the schema of a log's requests after validation."""
    schema = log.schema.add("outcome", TEXT).add("new_id", ID)
    return schema.add("stored_state", CODE).add("stored_weight", KG)


def to_table_columns(
    log: DataFrame, operation: Operation, *extra_columns: str
) -> DataFrame:
    """Filter the log to one operation and rename its arguments to their target table columns."""
    arguments = (
        f"{argument} AS {column}" for argument, column in operation.columns.items()
    )
    return log.filter(F.col("operacion") == operation.name).selectExpr(
        *ENVELOPE_COLUMNS, *arguments, *extra_columns
    )


def to_log_columns(verdicts: DataFrame, operation: Operation) -> DataFrame:
    """Restore the log's argument names on validated requests, so that they can be corrected and resubmitted.

    Deletes also include the unique key that they release.
    """
    arguments = (
        f"{column} AS {argument}" for argument, column in operation.columns.items()
    )
    released_key_columns = (
        operation.table.unique if operation.kind is OperationKind.DELETE else ()
    )
    result_columns = (
        name
        for name in (*VERDICT_COLUMNS, *STORED_VALUE_COLUMNS, "clave")
        if name in verdicts.columns
    )
    return verdicts.selectExpr(
        *ENVELOPE_COLUMNS, *arguments, *released_key_columns, *result_columns
    )


def inserted_value(operation: Operation, column: Field) -> Column:
    """Return a column's value for an accepted insert. States default to 1, and required dates to the date received."""
    table = operation.table
    if column.name == table.id:
        return F.col("new_id").alias(column.name)
    value = (
        F.col(column.name) if column.name in operation.columns.values() else F.lit(None)
    )
    if table.codes and column.name == table.codes.column:
        value = F.coalesce(value, F.lit(ACTIVE))
    elif column.type == DATE and column.required:
        value = F.coalesce(value, F.to_date("recibida_en"))
    return value.cast(column.type).alias(column.name)


def inserted_row(operation: Operation) -> list[Column]:
    return [inserted_value(operation, column) for column in operation.table.fields]


def build_changes_by_table(
    operations: Iterable[Operation], get_accepted: Callable[[Operation], DataFrame]
) -> dict[Table, Changes]:
    """Build each table's changes from the accepted requests for the given operations."""
    ops_by_table: dict[Table, list[Operation]] = {}
    for operation in operations:
        ops_by_table.setdefault(operation.table, []).append(operation)
    return {
        table: _build_table_changes(table, table_ops, get_accepted)
        for table, table_ops in ops_by_table.items()
    }


def _build_table_changes(
    table: Table,
    operations: list[Operation],
    get_accepted: Callable[[Operation], DataFrame],
) -> Changes:
    def union_accepted(
        kind: OperationKind, get_columns: Callable[[Operation], Iterable[Column | str]]
    ) -> DataFrame | None:
        dfs = [
            get_accepted(operation).select(*get_columns(operation))
            for operation in operations
            if operation.kind is kind
        ]
        return union_all(dfs) if dfs else None

    updates = union_accepted(
        OperationKind.UPDATE,
        lambda operation: [LOG_NUMBER, *operation.columns.values()],
    )
    return Changes(
        added=union_accepted(OperationKind.INSERT, inserted_row),
        patches=(
            None
            if updates is None
            else get_last_non_null_values(updates, table.id, LOG_NUMBER)
        ),
        removed=union_accepted(OperationKind.DELETE, lambda operation: [table.id]),
    )
