"""Join paths and pre-aggregations shared by multiple jobs.

Parent tables are joined to each other before being joined to a large table. The large table is then shuffled once, and
skew on a prescription key doesn't propagate to the downstream routine, trainee and level joins.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.functions.metrics import TOTAL_KG_TYPE, is_completed, total_kg, volume
from liftledger.functions.text import full_name
from liftledger.limits import SALTED_TABLE_BYTES
from liftledger.model.codes import APPLIED, PENDING
from liftledger.model.tables import (
    ID,
    LEVELS,
    PRESCRIPTIONS,
    RECORDS,
    ROUTINES,
    SESSIONS,
    TRAINEES,
    Field,
    Table,
)
from liftledger.operators.joins import HotKeys, find_hot_values, salted_join, union_all
from liftledger.sources.database import MONTH, Database
from liftledger.sources.narrowing import KeyFilter
from liftledger.sources.scratch import materialize

_SAMPLE_BYTES = 256 * 1024
_SESSION_VOLUMES = Table(
    "session_volumes", (Field("id_sesion", ID), Field("volume", TOTAL_KG_TYPE))
)
_LOGGED_WORK = Table("logged_work", RECORDS.fields)
_WORK_IN_ROUTINES = Table("work_in_routines", RECORDS.fields)


def hot_keys(db: Database, table: Table, column: str) -> HotKeys:
    """Return the foreign key values that account for a large share of a stored table's rows, such as a shared warm-up.

    The result is empty if the table or its parent is small, since Spark then broadcasts one side of the join.
    """
    parent = next(parent for parent in table.parents if parent.id == column)
    hot_values = (
        _get_hot_values(db, table, column)
        if _is_large_table(db, table) and _is_large_table(db, parent)
        else []
    )
    return HotKeys(column, hot_values, spread_by=table.id)


def may_be_skewed(db: Database, foreign_keys: Mapping[Table, str]) -> bool:
    """Return whether a join path may be skewed: at least one table is large and at least one column has hot keys."""
    has_large_table = any(_is_large_table(db, table) for table in foreign_keys)
    return has_large_table and any(
        _get_hot_values(db, table, column) for table, column in foreign_keys.items()
    )


def _is_large_table(db: Database, table: Table) -> bool:
    return db.stored_bytes(table) > SALTED_TABLE_BYTES.value(db.spark)


def _get_hot_values(db: Database, table: Table, column: str) -> list[int]:
    """Sample a column for hot values. The result is cached per column and database version."""
    sample_fraction = _SAMPLE_BYTES / max(_SAMPLE_BYTES, db.stored_bytes(table))
    return db.once(
        ("hot", column, *db.paths[table.name]),
        lambda: find_hot_values(db.stored(table), column, sample_fraction),
    )


def join_parents(
    db: Database, table: Table, rows: DataFrame | None = None, **parents: DataFrame
) -> DataFrame:
    """Inner-join a table, or ``rows`` derived from it, to each parent on the given join key. Hot keys are salted."""
    rows = db[table] if rows is None else rows
    for join_key, parent in parents.items():
        rows = salted_join(rows, parent, [join_key], hot_keys(db, table, join_key))
    return rows


def get_coaches_with_names(db: Database) -> DataFrame:
    return db.coaches.select(
        "id_coach",
        full_name().alias("coach"),
        F.col("apellido").alias("apellido_coach"),
        "especialidad",
    )


def get_exercises_with_names(db: Database) -> DataFrame:
    return db.exercises.withColumnRenamed("nombre", "ejercicio").drop("descripcion")


def get_goal_names(db: Database) -> DataFrame:
    return db.goals.select("id_objetivo_entrenamiento", "nombre_objetivo")


def get_trainees_with_level(db: Database) -> DataFrame:
    """Inner-join trainees to levels, adding the full name (``alumno``), ``nivel`` and ``pct_incremento_base``."""
    levels = db.levels.select(
        "id_nivel_alumno",
        F.col("nombre_nivel").alias("nivel"),
        F.col("porcentaje_incremento_base").alias("pct_incremento_base"),
    )
    return (
        db.trainees.withColumn("alumno", full_name())
        .drop("nombre")
        .join(levels, "id_nivel_alumno")
    )


def get_trainees_with_coach(db: Database) -> DataFrame:
    """Inner-join ``get_trainees_with_level`` to ``get_coaches_with_names``."""
    return join_parents(
        db, TRAINEES, get_trainees_with_level(db), id_coach=get_coaches_with_names(db)
    )


def get_prescription_targets(db: Database) -> DataFrame:
    """Return prescriptions with the weight as ``peso_objetivo``, avoiding name clashes with records and suggestions."""
    return db.prescriptions.withColumnRenamed("peso_sugerido", "peso_objetivo").drop(
        "observaciones"
    )


def get_prescriptions_with_routine(db: Database) -> DataFrame:
    """Inner-join prescriptions to routines. ``rutina`` is the routine's name and ``id_alumno`` its owner."""
    routines = db.routines.withColumnRenamed("nombre", "rutina")
    return join_parents(
        db, PRESCRIPTIONS, get_prescription_targets(db), id_rutina=routines
    )


def get_prescriptions_with_trainee(db: Database) -> DataFrame:
    """Inner-join prescriptions to routines and trainees, adding the trainee's ``id_coach`` and ``id_nivel_alumno``."""
    trainees = db.trainees.select("id_alumno", "id_coach", "id_nivel_alumno")
    return get_prescriptions_for_trainees(db, trainees)


def get_prescriptions_for_trainees(db: Database, trainees: DataFrame) -> DataFrame:
    """Like ``get_prescriptions_with_routine``, but restricted to the given trainees and including their columns."""
    routines = join_parents(
        db,
        ROUTINES,
        db.routines.withColumnRenamed("nombre", "rutina"),
        id_alumno=trainees,
    )
    return join_parents(
        db, PRESCRIPTIONS, get_prescription_targets(db), id_rutina=routines
    )


def get_progression_inputs(
    db: Database,
    records: DataFrame,
    added: Callable[[Table], list[DataFrame]] = lambda table: [],
) -> DataFrame:
    """Return the targets, ``peso_actual`` and level's ``porcentaje_incremento`` for the prescriptions in ``records``.

    Each table on the join path is prefiltered to the keys the previous one references, then unioned with ``added`` rows.
    """
    rows, filtered_tables = records, {}
    for table in (PRESCRIPTIONS, ROUTINES, TRAINEES, LEVELS):
        key_filter = KeyFilter(db, rows.select(table.id))
        stored_rows = (
            materialize(key_filter.stored_rows(table))
            if key_filter.applies_to(table)
            else db[table]
        )
        rows = filtered_tables[table] = union_all([stored_rows, *added(table)])
    return get_all_progression_inputs(db.with_rows(filtered_tables))


def get_all_progression_inputs(db: Database) -> DataFrame:
    """Like ``get_progression_inputs``, but for every prescription that has a routine, a trainee and a level."""
    trainees = join_parents(db, TRAINEES, id_nivel_alumno=db.levels)
    trainees = trainees.selectExpr(
        TRAINEES.id, LEVELS.id, "porcentaje_incremento_base AS porcentaje_incremento"
    )
    return get_prescriptions_for_trainees(db, trainees).withColumnRenamed(
        "peso_objetivo", "peso_actual"
    )


def get_sessions_between(
    db: Database, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Return the sessions in an inclusive date range, pruning partitions if the table is partitioned by month."""
    sessions = db.sessions
    if (partitioned := db.by_month(SESSIONS)) is not None:
        sessions = partitioned.filter(
            F.col(MONTH).between(start_date.replace(day=1), end_date)
        ).drop(MONTH)
    return sessions.filter(F.col("fecha").between(start_date, end_date))


def prune_records_by_sessions(db: Database, sessions: DataFrame) -> DataFrame:
    """Return a superset of the given sessions' records, reading only their months if records are partitioned by month.

    Uses dynamic partition pruning. The broadcast size is bounded by the number of calendar months.
    """
    if (partitioned := db.by_month(RECORDS)) is None:
        return db.records
    months = sessions.select(F.trunc("fecha", "month").alias(MONTH)).distinct()
    return partitioned.join(F.broadcast(months), MONTH, "left_semi").drop(MONTH)


def get_records_with_session(db: Database) -> DataFrame:
    """Inner-join records to sessions, adding ``fecha`` and ``id_alumno``, the trainee who performed the session."""
    return join_parents(db, RECORDS, id_sesion=db.sessions)


def logged_work(db: Database) -> DataFrame:
    """Inner-join records to sessions and prescriptions, returning the columns of all three."""
    if has_materialized_logged_work(db):
        return db[_LOGGED_WORK]
    return join_parents(
        db,
        RECORDS,
        id_sesion=db.sessions,
        id_rutina_ejercicio=get_prescription_targets(db),
    )


def work_in_routines(db: Database) -> DataFrame:
    """Like ``logged_work``, but restricted to records whose prescription belongs to an existing routine."""
    if has_materialized_logged_work(db):
        return db[_WORK_IN_ROUTINES]
    prescriptions = get_prescriptions_with_routine(db).drop("id_alumno")
    return join_parents(
        db, RECORDS, id_sesion=db.sessions, id_rutina_ejercicio=prescriptions
    )


def materialize_logged_work(db: Database) -> Database:
    """Return a database with the record joins materialized, for jobs that need only a session's trainee and date."""
    routine_counts = db.routines.groupBy(ROUTINES.id).agg(
        F.count("*").cast("int").alias("n_routines")
    )
    hot_routines = hot_keys(db, PRESCRIPTIONS, ROUTINES.id)
    prescriptions = salted_join(
        get_prescription_targets(db),
        routine_counts,
        [ROUTINES.id],
        hot_routines,
        "left",
    )
    sessions = db.sessions.select(SESSIONS.id, TRAINEES.id, "fecha")
    joined = materialize(
        join_parents(db, RECORDS, id_sesion=sessions, id_rutina_ejercicio=prescriptions)
    )
    in_routines = joined.withColumn(
        "n_routines", F.explode(F.array_repeat("n_routines", "n_routines"))
    )
    return db.with_rows(
        {
            _LOGGED_WORK: joined.drop("n_routines"),
            _WORK_IN_ROUTINES: in_routines.drop("n_routines"),
        }
    )


def has_materialized_logged_work(db: Database) -> bool:
    return _LOGGED_WORK in db.substitutes


def get_logged_exercises(db: Database) -> DataFrame:
    """Inner-join ``logged_work`` to exercises, adding the exercise name and muscle group."""
    return logged_work(db).join(get_exercises_with_names(db), "id_ejercicio")


def session_volumes(db: Database) -> DataFrame:
    """Return the exact total load (``volume``) for each session id that has records."""
    if _SESSION_VOLUMES in db.substitutes:
        return db[_SESSION_VOLUMES]
    return db.records.groupBy("id_sesion").agg(F.sum(volume()).alias("volume"))


def materialize_session_volumes(db: Database) -> Database:
    """Return a database with ``session_volumes`` materialized for reuse across jobs."""
    return db.with_rows({_SESSION_VOLUMES: materialize(session_volumes(db))})


def get_sessions_with_volume(db: Database) -> DataFrame:
    """Return every session with its ``volume``, which is 0 if it has no records."""
    return db.sessions.join(session_volumes(db), "id_sesion", "left").withColumn(
        "volume", F.zeroifnull("volume")
    )


def compute_session_totals(records_with_targets: DataFrame, db: Database) -> DataFrame:
    """Compute ``n_records``, ``n_completed`` and ``volume_kg`` for each session in the given records.

    Records are aggregated before the join to sessions, so the join shuffles one row per session.
    """
    totals = records_with_targets.groupBy("id_sesion").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_completed()).alias("n_completed"),
        total_kg(volume()).alias("volume_kg"),
    )
    return totals.join(
        db.sessions.select("id_sesion", "id_alumno", "fecha"), "id_sesion"
    )


def get_pending_suggestions(db: Database) -> DataFrame:
    return db.suggestions.filter(F.col("id_estado_sugerencia") == PENDING)


def get_applied_suggestions(db: Database) -> DataFrame:
    return db.suggestions.filter(F.col("id_estado_sugerencia") == APPLIED)
