"""Reports on weight suggestions and their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.metrics import percentage
from liftledger.functions.text import note_label
from liftledger.model import codes
from liftledger.model.tables import HISTORY, PRESCRIPTIONS, ROUTINES, SUGGESTIONS
from liftledger.operators.ordered import add_group_row_number
from liftledger.plans import chains
from liftledger.plans.reports.views import pending_in_context
from liftledger.sources.database import Database

_STATE_COUNT_COLUMNS = {
    "pendientes": codes.PENDING,
    "aprobadas": codes.APPROVED,
    "rechazadas": codes.REJECTED,
    "aplicadas": codes.APPLIED,
}
_CHANGE_COLUMNS = ["peso_anterior", "peso_nuevo", "diferencia_kg", "observaciones"]
_JOIN_PATH_TO_TRAINEE = {
    HISTORY: "id_sugerencia",
    SUGGESTIONS: "id_rutina_ejercicio",
    PRESCRIPTIONS: "id_rutina",
    ROUTINES: "id_alumno",
}


def pending_suggestions_by_coach_name(
    spark: SparkSession, data_dir: str, search: str = "Ana"
) -> DataFrame:
    """Return pending suggestions for coaches whose name starts with ``search`` (literal, case-insensitive match)."""
    return (
        pending_in_context(Database.open(spark, data_dir))
        .filter(F.lower("coach").startswith(F.lower(F.lit(search))))
        .select(
            "id_sugerencia",
            "coach",
            "alumno",
            "nivel_alumno",
            "ejercicio",
            "fecha_sugerencia",
            "peso_actual",
            "peso_sugerido",
        )
    )


def suggestion_outcomes_by_level(
    spark: SparkSession, data_dir: str | Database
) -> DataFrame:
    """Count suggestions by state for each trainee level. The acceptance rate includes approved and applied ones."""
    db = Database.open(spark, data_dir)
    state = F.col("id_estado_sugerencia")
    state_counts = (
        F.count_if(state == code).alias(name)
        for name, code in _STATE_COUNT_COLUMNS.items()
    )
    per_level = (
        db.suggestions.groupBy("id_rutina_ejercicio")
        .agg(F.count("*").alias("total_sugerencias"), *state_counts)
        .join(chains.get_prescriptions_with_trainee(db), "id_rutina_ejercicio")
        .groupBy("id_nivel_alumno")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_sugerencias", *_STATE_COUNT_COLUMNS)
            )
        )
    )
    return (
        db.levels.select("id_nivel_alumno", F.col("nombre_nivel").alias("nivel"))
        .join(per_level, "id_nivel_alumno")
        .withColumn(
            "pct_aprobacion",
            percentage(
                F.col("aprobadas") + F.col("aplicadas"), F.col("total_sugerencias")
            ),
        )
        .orderBy("id_nivel_alumno")
    )


def progression_history(spark: SparkSession, data_dir: str | Database) -> DataFrame:
    """Return all recorded suggestion resolutions with their trainee, exercise and weight change, newest first."""
    db = Database.open(spark, data_dir)
    trainees = chains.get_trainees_with_level(db).select(
        "id_alumno", "alumno", "apellido", "nivel"
    )
    return (
        _get_history_entries(db, chains.get_prescriptions_for_trainees(db, trainees))
        .orderBy(F.desc("fecha_resolucion"), "apellido", "id_historial")
        .select(
            "id_historial",
            "fecha_resolucion",
            "accion",
            "alumno",
            "nivel",
            "ejercicio",
            "grupo_muscular",
            *_CHANGE_COLUMNS,
        )
    )


def trainee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progression history of every trainee; ``seq`` numbers each trainee's entries, newest first."""
    db = Database.open(spark, data_dir)
    return build_trainee_history(db, chains.may_be_skewed(db, _JOIN_PATH_TO_TRAINEE))


def history_of_trainee(
    spark: SparkSession, data_dir: str, trainee_id: int
) -> DataFrame:
    """Return one trainee's progression history, newest first. The result is empty for an unknown id.

    This scans the tables. For frequent lookups, build logbooks and use ``logbook_history``.
    """
    db = Database.open(spark, data_dir)
    trainee_db = db.with_rows(
        {ROUTINES: db.routines.filter(F.col("id_alumno") == trainee_id)}
    )
    return build_trainee_history(
        trainee_db, chains.may_be_skewed(db, _JOIN_PATH_TO_TRAINEE)
    ).orderBy("seq")


def _get_history_entries(db: Database, prescriptions: DataFrame) -> DataFrame:
    """Return history entries with a valid action code, joined to their suggestion, prescription and exercise."""
    suggestions = chains.join_parents(
        db, SUGGESTIONS, id_rutina_ejercicio=prescriptions
    )
    display_columns = {
        "accion": codes.HISTORY_ACTIONS.label(),
        "diferencia_kg": F.col("peso_nuevo") - F.col("peso_anterior"),
        "observaciones": note_label(),
    }
    return (
        chains.join_parents(db, HISTORY, id_sugerencia=suggestions)
        .filter(codes.HISTORY_ACTIONS.is_listed())
        .join(chains.get_exercises_with_names(db), "id_ejercicio")
        .withColumns(display_columns)
    )


def build_trainee_history(db: Database, may_be_hot: bool) -> DataFrame:
    """Build the ``trainee_history`` report from an open database version."""
    detail_columns = [
        "fecha_resolucion",
        "accion",
        "ejercicio",
        "grupo_muscular",
        "rutina",
        *_CHANGE_COLUMNS,
    ]
    entries = _get_history_entries(
        db, chains.get_prescriptions_with_routine(db)
    ).select("id_historial", "id_alumno", *detail_columns)
    newest_first = [F.desc("fecha_resolucion"), F.desc("id_historial")]
    numbered = add_group_row_number(
        entries, ["id_alumno"], newest_first, "seq", may_be_hot
    )
    return numbered.select("id_historial", "id_alumno", "seq", *detail_columns)
