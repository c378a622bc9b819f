"""Validated writes from a live stream of requests, under the same rules as the batch jobs.

First deliveries must arrive in log order, though order within a micro-batch does not matter. Redeliveries are
deduplicated no matter how late they arrive. A request first delivered out of order is rejected as 'out_of_order'.
"""

from dataclasses import asdict, fields
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.model import operations as ops
from liftledger.model.codes import PENDING
from liftledger.model.operations import (
    CLIENT_KEYS,
    PROCESSED_IDS,
    LINKED_LOG,
    REQUEST_LOG,
    Operation,
)
from liftledger.model.tables import CODE, TABLES, Table
from liftledger.operators.joins import union_all
from liftledger.plans.writes.arrivals import select_requests_for
from liftledger.plans.writes.requests import (
    LOG_NUMBER,
    to_table_columns,
    get_verdict_schema,
)
from liftledger.plans.writes.runs import ACCEPTED, REJECTED, prepare_revision
from liftledger.sources.database import Database, LogProgress
from liftledger.sources.location import Location
from liftledger.sources.versions import Changes, Revision, commit_once
from liftledger.streaming.job import StreamJob
from liftledger.streaming.journal import JournalEntry, JournalTable


class RequestStream(StreamJob):
    """Validates requests for the configured ``operations`` as they arrive.

    Each micro-batch writes its ``accepted`` and ``rejected`` requests, plus the changes to each table they target as
    ``<table>_added``, ``<table>_patches`` and ``<table>_removed``. It reads only the earlier changes within its own
    key range and takes the next ids from the journal. No stored file is rewritten until ``save_version`` is
    called.
    """

    source = REQUEST_LOG
    operations: ClassVar[tuple[Operation, ...]]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_requests_for(stream, self.operations)

    def process(self, batch_df: DataFrame) -> JournalEntry:
        revision = prepare_revision(
            self.current_tables().with_rows({self.source: batch_df}),
            self.operations,
            self.source,
        )
        outputs = {
            JournalTable(name, get_verdict_schema(self.source)): df
            for name, df in revision.side_outputs.items()
        }
        changed_columns = dict(self.journal.last.notes.get("changed_columns", {}))
        for table, changes in revision.changes.items():
            change_dfs = {
                field.name: df
                for field in fields(changes)
                if (df := getattr(changes, field.name)) is not None
            }
            outputs |= {
                _get_change_table(table, change_type, df.columns): df
                for change_type, df in change_dfs.items()
            }
            changed_columns[table.name] = changed_columns.get(table.name, {}) | {
                change_type: df.columns for change_type, df in change_dfs.items()
            }
        return JournalEntry(
            outputs,
            {"progress": asdict(revision.progress), "changed_columns": changed_columns},
        )

    def current_tables(self) -> Database:
        """Return the stored tables with all committed requests applied."""
        revision = self._revision_so_far()
        updated_tables = {
            table: changes.applied_to(self.db[table], table)
            for table, changes in revision.changes.items()
        }
        return self.grown_tables(updated_tables).with_progress(revision.progress)

    def save_version(self, output_dir: str) -> None:
        """Commit the current tables as a version that batch jobs or a new stream can resume from."""
        run_params = {
            "journal": self.journal.folder.uri,
            "last_batch": self.journal.last.batch,
        }
        commit_once(
            self.db,
            Location(self.spark, output_dir),
            self._revision_so_far,
            **run_params,
        )

    def accepted(self) -> DataFrame:
        return self.journal.read(
            JournalTable(ACCEPTED, get_verdict_schema(self.source))
        )

    def rejected(self) -> DataFrame:
        return self.journal.read(
            JournalTable(REJECTED, get_verdict_schema(self.source))
        )

    def _revision_so_far(self) -> Revision:
        if not (metadata := self.journal.last.notes):
            return Revision({}, progress=self.db.progress)

        def read_changes(table: Table) -> Changes:
            columns_by_type = metadata["changed_columns"][table.name].items()
            return Changes(
                **{
                    change_type: self.journal.read(
                        _get_change_table(table, change_type, columns)
                    )
                    for change_type, columns in columns_by_type
                }
            )

        changed_tables = (
            table
            for table in (*TABLES, PROCESSED_IDS, CLIENT_KEYS)
            if table.name in metadata["changed_columns"]
        )
        return Revision(
            {table: read_changes(table) for table in changed_tables},
            progress=LogProgress(**metadata["progress"]),
        )


def _get_change_table(
    table: Table, change_type: str, columns: list[str]
) -> JournalTable:
    """Return the journal table that stores one field of ``Changes``. Patches to the same row are merged."""
    schema = StructType([table.schema[name] for name in columns])
    return JournalTable(
        f"{table}_{change_type}",
        schema,
        key=table.id if change_type == "patches" else None,
    )


class RecordIntake(RequestStream):
    """Validates and stores logged exercises. The result is the accepted requests with the ids of their records."""

    operations = (ops.INSERT_RECORD,)

    def result(self) -> DataFrame:
        return self.accepted().select(LOG_NUMBER, "new_id", *ops.INSERT_RECORD.required)


class SessionIntake(RequestStream):
    """Accepts sessions only while their trainee is active, applying trainee state changes from the same stream.

    The result is the outcome of every session request.
    """

    operations = (ops.UPDATE_TRAINEE_STATE, ops.INSERT_SESSION)

    def result(self) -> DataFrame:
        sessions = (
            self.accepted()
            .unionByName(self.rejected())
            .filter(F.col("operacion") == ops.INSERT_SESSION.name)
        )
        return sessions.select(LOG_NUMBER, "id_alumno", "fecha", "outcome")


class WeightUpdates(RequestStream):
    """Updates prescribed weights from resolutions and manual adjustments.

    The result has one row per updated prescription, with its current weight, its update count and the log number
    of its latest update.
    """

    operations = (ops.RESOLVE_SUGGESTION, ops.AUTO_UPDATE_WEIGHT, ops.UPDATE_WEIGHT)

    def result(self) -> DataFrame:
        weight_updates = self.accepted().filter(
            F.col("operacion").isin(ops.AUTO_UPDATE_WEIGHT.name, ops.UPDATE_WEIGHT.name)
        )
        return weight_updates.groupBy("id_rutina_ejercicio").agg(
            F.max_by("peso", LOG_NUMBER).alias("peso_sugerido"),
            F.count("*").alias("n_changes"),
            F.max(LOG_NUMBER).alias(LOG_NUMBER),
        )


class ProgressionCycle(RequestStream):
    """Streams the linked log: records trigger suggestions, and resolving one unblocks the next for its prescription.

    The result has one row per suggestion added by the stream, with its current state and the requests that resolved it
    and inserted its history entry.
    """

    source = LINKED_LOG
    operations = ops.ALL_OPERATIONS

    def result(self) -> DataFrame:
        accepted_df = self.accepted()
        key = "id_sugerencia"
        insert_ops = (ops.INSERT_SUGGESTION, ops.AUTO_INSERT_SUGGESTION)
        suggestions = union_all(
            to_table_columns(accepted_df, operation, "new_id")
            for operation in insert_ops
        )
        resolutions = to_table_columns(
            accepted_df, ops.RESOLVE_SUGGESTION
        ).withColumnRenamed(LOG_NUMBER, "resolved_by")
        history_entries = to_table_columns(
            accepted_df, ops.INSERT_HISTORY
        ).withColumnRenamed(LOG_NUMBER, "filed_by")
        return (
            suggestions.withColumnRenamed("new_id", key)
            .join(
                resolutions.select(key, "id_estado_sugerencia", "resolved_by"),
                key,
                "left",
            )
            .join(history_entries.select(key, "filed_by"), key, "left")
            .select(
                LOG_NUMBER,
                key,
                "id_rutina_ejercicio",
                (F.col("operacion") == ops.AUTO_INSERT_SUGGESTION.name).alias(
                    "automatic"
                ),
                F.to_date("recibida_en").alias("fecha_sugerencia"),
                "peso_actual",
                "peso_sugerido",
                "porcentaje_incremento",
                F.coalesce("id_estado_sugerencia", F.lit(PENDING).cast(CODE)).alias(
                    "id_estado_sugerencia"
                ),
                "resolved_by",
                "filed_by",
            )
        )
