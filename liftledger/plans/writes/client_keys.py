"""Resolve client keys in the linked log to row ids.

A client key refers to the first row inserted into a table with that key, from that request onward. A rejected insert
does not reserve its key. An explicit id can only reference a row stored before the linked log began.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.model.operations import (
    CLIENT_KEYS,
    OperationKind,
    Operation,
    client_key_argument,
)
from liftledger.model.tables import Table
from liftledger.operators.joins import skew_join, union_all
from liftledger.plans.writes.batch import RequestBatch, OperationGroup
from liftledger.plans.writes.requests import LOG_NUMBER, to_table_columns
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize

# Sentinel id for an unresolved reference. It is the maximum bigint, so no table can use it and still grow.
MISSING_ROW_ID = 2**63 - 1
# Column holding an unresolved client key whose row another request in the same operation group may still insert.
AWAITED = "awaited"
# Column identifying the request in the same batch that inserted the target row.
ADDED_BY = "added_by"


def resolve_client_keys(batch: RequestBatch, operation: Operation) -> DataFrame:
    """Map an operation's requests to its table's columns, resolving each row reference to an id."""
    referenced_tables = [
        table
        for table in (operation.table, *operation.table.parents)
        if table.id in operation.columns
    ]
    insert_key = ["clave"] if operation.kind is OperationKind.INSERT else []
    raw_requests = requests = to_table_columns(
        batch.arrivals.due,
        operation,
        *insert_key,
        *(client_key_argument(table.id) for table in referenced_tables),
    )
    for table in referenced_tables:
        explicit_id = F.col(table.id)
        key_column = client_key_argument(table.id)
        inserted_in_group = any(
            insert in batch.group_of[operation]
            for insert in batch.writers(table, OperationKind.INSERT)
        )
        hot_keys = batch.hot_keys_among((operation,), raw_requests, key_column)
        columns = {
            table.id: F.when(
                explicit_id <= batch.original_ids()[table.name], explicit_id
            )
            .when(
                explicit_id.isNull() & (F.col("since") < F.col(LOG_NUMBER)),
                F.col("row_id"),
            )
            .when(F.isnotnull(F.coalesce(explicit_id, key_column)), MISSING_ROW_ID)
        }
        if inserted_in_group:
            columns[AWAITED] = F.when(
                explicit_id.isNull() & F.isnull("row_id"), F.col(key_column)
            )
        requests = skew_join(
            requests,
            _build_client_key_lookup(batch, table, not inserted_in_group),
            key_column,
            hot=hot_keys,
        )
        requests = requests.withColumns(columns).drop(key_column, "row_id", "since")
    return materialize(requests) if referenced_tables else requests


def row_identifier(rows: DataFrame, table: Table) -> Column:
    """Build the key that matches requests to stored rows: an id, a client key, or else the request's log number."""
    id_key = F.concat(F.lit("id "), F.nullif(table.id, F.lit(MISSING_ROW_ID)))
    if AWAITED not in rows.columns:
        return id_key
    return F.coalesce(
        F.concat(F.lit("key "), F.coalesce(AWAITED, "clave")),
        id_key,
        F.col(LOG_NUMBER).cast("string"),
    )


def fill_target_ids(
    batch: RequestBatch, group: OperationGroup, verdicts: DataFrame
) -> DataFrame:
    """Fill in the ids of target rows inserted by other requests in ``verdicts``, which must already have ``new_id``."""
    if ADDED_BY not in verdicts.columns:
        return verdicts
    key = group[0].table.id
    new_ids = verdicts.selectExpr(
        f"{LOG_NUMBER} AS {ADDED_BY}", "new_id AS target_id"
    ).dropna()
    joined = skew_join(
        verdicts, new_ids, ADDED_BY, hot=batch.hot_keys_among(group, verdicts, ADDED_BY)
    )
    return materialize(
        joined.withColumn(key, F.coalesce("target_id", key)).drop(ADDED_BY, "target_id")
    )


def get_new_client_keys(batch: RequestBatch, table: Table) -> list[DataFrame]:
    """Return the client keys and assigned ids of accepted inserts into a table, as one DataFrame per operation."""
    columns = "clave", f"'{table}' AS table_name", "new_id AS row_id", LOG_NUMBER
    inserts = batch.writers(table, OperationKind.INSERT)
    return [
        batch.accepted(insert).selectExpr(*columns).filter(F.isnotnull("clave"))
        for insert in inserts
    ]


def _build_client_key_lookup(
    batch: RequestBatch, table: Table, include_new: bool
) -> DataFrame:
    """Map a table's client keys to their ``row_id`` and the log number that first assigned it (``since``)."""

    def build_lookup() -> DataFrame:
        key_column = client_key_argument(table.id)
        key_filter = KeyFilter(
            batch.db,
            batch.arrivals.due.select(F.col(key_column).alias("clave")).dropna(),
        )
        keys = key_filter.stored_rows(CLIENT_KEYS).filter(
            F.col("table_name") == table.name
        )
        keys = (
            union_all([keys, *get_new_client_keys(batch, table)])
            if include_new
            else keys
        )
        aggregates = F.min("row_id").alias("row_id"), F.min(LOG_NUMBER).alias("since")
        return keys.groupBy(F.col("clave").alias(key_column)).agg(*aggregates)

    return batch.once(("client keys", table, include_new), build_lookup)
