"""Coach dashboard: a summary card, a trainee follow-up list and session statistics.

All three are computed for every coach at once. A single coach's panel runs the same plan on filtered tables.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from liftledger.defaults import RUN_DATE
from liftledger.functions.metrics import exact_ratio, total_kg
from liftledger.functions.text import full_name
from liftledger.model.codes import ACTIVE, COACH_STATES, SESSION_STATES
from liftledger.model.tables import (
    COACHES,
    PRESCRIPTIONS,
    RECORDS,
    ROUTINES,
    SESSIONS,
    SUGGESTIONS,
    TRAINEES,
)
from liftledger.operators.ordered import add_group_row_number
from liftledger.plans import chains
from liftledger.plans.reports.people import count_active_trainees
from liftledger.plans.reports.views import trainee_profiles
from liftledger.session import run_concurrently
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize, output_location, scratch_scope

# Descendants of the trainees table that the panel reads, keyed by parent table.
_CHILD_TABLES = {
    TRAINEES: [SESSIONS, ROUTINES],
    SESSIONS: [RECORDS],
    ROUTINES: [PRESCRIPTIONS],
    PRESCRIPTIONS: [SUGGESTIONS],
}


class CoachPanel(NamedTuple):
    card: DataFrame
    followup: DataFrame
    session_stats: DataFrame


def coach_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write every coach's panel and return the cards.

    ``cards``, ``followup`` and ``session_stats`` are staged and then published together to ``<output_dir>/panel``.
    """
    db = Database.open(spark, data_dir)
    output = output_location(spark, output_dir)
    output.reserve(job="coach_panel", tables=db.paths, run_date=run_date.isoformat())
    builders = {
        "cards": lambda: _build_coach_cards(db),
        "followup": lambda: _build_followup_list(db, run_date),
        "session_stats": lambda: _compute_session_stats(db),
    }
    panel_dir = output / "panel"
    if not panel_dir.exists():
        with scratch_scope(spark), panel_dir.staged() as staging_dir:
            run_concurrently(
                spark,
                lambda name: (staging_dir / name).write_once(builders[name]()),
                builders,
            )
    return (panel_dir / "cards").read()


def build_coach_panel(
    spark: SparkSession, data_dir: str, coach_id: int, run_date: date = RUN_DATE
) -> CoachPanel:
    """Build the panel for a single coach. Raises LookupError if the coach does not exist.

    Tables are filtered to the coach before aggregation. The parent ids are materialized first, so that Spark knows
    their size and can broadcast them when they are small enough.
    """
    db = Database.open(spark, data_dir)
    db = db.with_rows(
        {
            table: db[table].filter(F.col("id_coach") == coach_id)
            for table in (COACHES, TRAINEES)
        }
    )
    if db.coaches.isEmpty():
        raise LookupError(f"there is no coach with id {coach_id}")
    for parent, children in _CHILD_TABLES.items():
        parent_ids = materialize(db[parent].select(parent.id))
        db = db.with_rows(
            {
                child: db[child].join(parent_ids, parent.id, "left_semi")
                for child in children
            }
        )
    return CoachPanel(
        _build_coach_cards(db),
        _build_followup_list(db, run_date).orderBy("place"),
        _compute_session_stats(db),
    )


def coach_trainee_followup(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    never_trained_first: bool = False,
) -> DataFrame:
    """Return each coach's active trainees with their pending suggestion counts.

    ``place`` ranks them by days since their last session, descending. Trainees with no sessions rank last, or first
    if ``never_trained_first`` is set.
    """
    return _build_followup_list(
        Database.open(spark, data_dir), run_date, never_trained_first
    )


def coach_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count, total volume and average volume by coach and session state."""
    return _compute_session_stats(Database.open(spark, data_dir))


def _build_coach_cards(db: Database) -> DataFrame:
    return (
        db.coaches.filter(COACH_STATES.is_listed())
        .join(count_active_trainees(db), "id_coach", "left")
        .select(
            "id_coach",
            full_name().alias("coach"),
            "email",
            "especialidad",
            COACH_STATES.label().alias("estado_coach"),
            F.zeroifnull("alumnos_activos").alias("total_alumnos_activos"),
        )
    )


def _build_followup_list(
    db: Database, run_date: date, never_trained_first: bool = False
) -> DataFrame:
    last_sessions = db.sessions.groupBy("id_alumno").agg(
        F.max("fecha").alias("ultima_sesion")
    )
    pending_counts = (
        chains.get_pending_suggestions(db)
        .groupBy("id_rutina_ejercicio")
        .count()
        .join(chains.get_prescriptions_with_routine(db), "id_rutina_ejercicio")
        .groupBy("id_alumno")
        .agg(F.sum("count").alias("pending"))
    )
    trainees = (
        trainee_profiles(db)
        .filter(F.col("id_estado_alumno") == ACTIVE)
        .join(last_sessions, "id_alumno", "left")
        .join(pending_counts, "id_alumno", "left")
        .select(
            "id_alumno",
            "id_coach",
            "alumno",
            "nivel",
            "objetivo",
            F.zeroifnull("pending").alias("sugerencias_pendientes"),
            "ultima_sesion",
            F.datediff(F.lit(run_date), "ultima_sesion")
            .cast("bigint")
            .alias("dias_sin_sesion"),
        )
    )
    idle_days_desc = (F.desc_nulls_first if never_trained_first else F.desc_nulls_last)(
        "dias_sin_sesion"
    )
    is_skewed = chains.may_be_skewed(db, {TRAINEES: "id_coach"})
    return add_group_row_number(
        trainees, ["id_coach"], [idle_days_desc, "id_alumno"], "place", is_skewed
    ).select(
        "id_alumno",
        "id_coach",
        "place",
        "alumno",
        "nivel",
        "objetivo",
        "sugerencias_pendientes",
        "ultima_sesion",
        "dias_sin_sesion",
    )


def _compute_session_stats(db: Database) -> DataFrame:
    mean_volume = exact_ratio(
        F.col("volumen_total_kg"), F.col("total_sesiones"), DecimalType(10, 2)
    )
    return (
        chains.join_parents(
            db, SESSIONS, chains.get_sessions_with_volume(db), id_alumno=db.trainees
        )
        .filter(SESSION_STATES.is_listed())
        .groupBy("id_coach", "id_estado_sesion")
        .agg(
            F.count("*").alias("total_sesiones"),
            total_kg("volume").alias("volumen_total_kg"),
        )
        .join(db.coaches.select("id_coach"), "id_coach")
        .select(
            "id_coach",
            SESSION_STATES.label().alias("estado_sesion"),
            "total_sesiones",
            "volumen_total_kg",
            mean_volume.alias("volumen_promedio_kg"),
        )
        .orderBy("id_coach", F.desc("total_sesiones"), "estado_sesion")
    )
