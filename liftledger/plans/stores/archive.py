"""Archive departed trainees and their dependent rows, removing them from the live tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model.codes import DEPARTED
from liftledger.model.tables import (
    HISTORY,
    PRESCRIPTIONS,
    RECORDS,
    ROUTINES,
    SESSIONS,
    SUGGESTIONS,
    TRAINEES,
    Table,
)
from liftledger.operators.joins import flag_matches, salted_join, union_all
from liftledger.plans import chains
from liftledger.sources.database import Database
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize, output_location
from liftledger.sources.versions import Changes, Revision, commit_once

ARCHIVED_TABLES = (
    TRAINEES,
    ROUTINES,
    PRESCRIPTIONS,
    SESSIONS,
    RECORDS,
    SUGGESTIONS,
    HISTORY,
)


def archive_departed_trainees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit a version that moves the rows of departed trainees to ``version/archive/<table>.parquet``.

    Archiving cascades to a trainee's sessions and records, and to their routines, prescriptions, suggestions and
    history. A prescription still referenced by a live record is retained, along with its descendants, routine and
    trainee. The archive and the live tables are committed atomically, after checking that no live row is orphaned.
    Archived ids are never reused, and rerunning on the output archives nothing.

    Returns every row owned by a departed trainee, with the trainee's id and an ``archived`` flag.
    """
    db = Database.open(spark, data_dir)

    def build_revision() -> Revision:
        owned_rows = materialize(_owned_rows(db))
        moved = owned_rows.filter("archived")
        changes = {}
        outputs = {"owned": owned_rows}
        for table in ARCHIVED_TABLES:
            ids = moved.filter(F.col("table_name") == table.name).select(
                F.col("row_id").alias(table.id)
            )
            changes[table] = Changes(removed=ids)
            outputs[f"archive/{table}.parquet"] = (
                KeyFilter(db, ids).stored_rows(table).join(ids, table.id, "left_semi")
            )
        progress = replace(
            db.progress,
            last_ids={**db.progress.last_ids, **db.last_ids(ARCHIVED_TABLES)},
        )
        return Revision(
            changes, outputs, progress, verify=partial(_check_no_orphans, moved)
        )

    version = commit_once(
        db,
        output_location(spark, output_dir),
        build_revision,
        job="archive_departed_trainees",
    )
    return (version / "owned").read(
        "table_name string, row_id long, id_alumno long, archived boolean"
    )


def _owned_rows(db: Database) -> DataFrame:
    def get_children(parents: DataFrame, parent: Table, table: Table) -> DataFrame:
        """Return the ids of the rows in ``table`` that reference ``parents``, with the parents' columns."""
        return chains.join_parents(
            db,
            table,
            prefilter(parents, parent, table, table.id),
            **{parent.id: parents},
        )

    def prefilter(
        parents: DataFrame, parent: Table, table: Table, *columns: str
    ) -> DataFrame:
        """Return a superset of the rows that reference ``parents``. Nearly all others are dropped at the scan."""
        return (
            KeyFilter(db, parents.select(parent.id))
            .stored_rows(table, [parent.id])
            .select(*columns, parent.id)
        )

    def flag_retained(
        df: DataFrame, key: str, retained_children: DataFrame
    ) -> DataFrame:
        return flag_matches(df, retained_children.select(key).distinct(), "stays")

    trainees = db.trainees.filter(F.col("id_estado_alumno") == DEPARTED).select(
        TRAINEES.id
    )
    routines = get_children(trainees, TRAINEES, ROUTINES)
    sessions = materialize(get_children(trainees, TRAINEES, SESSIONS))
    hot_keys = chains.hot_keys(db, RECORDS, SESSIONS.id)
    prescriptions = materialize(get_children(routines, ROUTINES, PRESCRIPTIONS))
    candidate_records = prefilter(
        prescriptions, PRESCRIPTIONS, RECORDS, RECORDS.id, SESSIONS.id
    )
    remaining_records = salted_join(
        candidate_records, sessions, [SESSIONS.id], hot_keys, "left_anti"
    )
    prescriptions = materialize(
        flag_retained(prescriptions, PRESCRIPTIONS.id, remaining_records)
    )
    suggestions = materialize(get_children(prescriptions, PRESCRIPTIONS, SUGGESTIONS))
    sessions = sessions.withColumn("stays", F.lit(False))
    owned_by_table = {
        TRAINEES: flag_retained(trainees, TRAINEES.id, prescriptions.filter("stays")),
        ROUTINES: flag_retained(routines, ROUTINES.id, prescriptions.filter("stays")),
        PRESCRIPTIONS: prescriptions,
        SESSIONS: sessions,
        RECORDS: get_children(sessions, SESSIONS, RECORDS),
        SUGGESTIONS: suggestions,
        HISTORY: get_children(suggestions, SUGGESTIONS, HISTORY),
    }
    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"{table.id} AS row_id",
            TRAINEES.id,
            "NOT stays AS archived",
        )
        for table, df in owned_by_table.items()
    )


def _check_no_orphans(moved: DataFrame, live: Database) -> None:
    references = union_all(
        live[table].selectExpr(
            f"'{table}' AS child", f"'{parent}' AS table_name", f"{parent.id} AS row_id"
        )
        for table in ARCHIVED_TABLES
        for parent in table.parents
        if parent in ARCHIVED_TABLES
    )
    if (
        orphan := references.distinct()
        .join(moved, ["table_name", "row_id"], "left_semi")
        .first()
    ):
        raise ValueError(
            f"a row of {orphan['child']} would lose row {orphan['row_id']} of {orphan['table_name']}"
        )
