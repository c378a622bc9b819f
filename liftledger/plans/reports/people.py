"""Reports on coach assignments and trainee inactivity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import IDLE_DAYS, RUN_DATE
from liftledger.model.codes import ACTIVE
from liftledger.plans import chains
from liftledger.plans.reports.views import trainee_profiles
from liftledger.sources.database import Database


def trainee_directory(spark: SparkSession, data_dir: str | Database) -> DataFrame:
    """Return all trainees with their state, level, goal and coach, ordered by coach and then trainee last name."""
    return (
        trainee_profiles(Database.open(spark, data_dir))
        .orderBy("apellido_coach", "apellido", "id_alumno")
        .select(
            "id_alumno",
            "alumno",
            "estado",
            "nivel",
            "objetivo",
            "coach",
            "especialidad",
            "fecha_alta",
        )
    )


def active_trainees_per_coach(
    spark: SparkSession, data_dir: str | Database
) -> DataFrame:
    """Return coaches who have active trainees, ordered by active trainee count descending."""
    db = Database.open(spark, data_dir)
    return (
        chains.get_coaches_with_names(db)
        .join(count_active_trainees(db), "id_coach")
        .select("id_coach", "coach", "especialidad", "alumnos_activos")
        .orderBy(F.desc("alumnos_activos"), "id_coach")
    )


def inactive_trainees(
    spark: SparkSession,
    data_dir: str | Database,
    run_date: date = RUN_DATE,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return active trainees with no session since ``idle_days`` before the run date, ordered by last name.

    Any session counts as activity, including cancelled and future-dated ones.
    """
    db = Database.open(spark, data_dir)
    recently_active = (
        chains.get_sessions_between(db, run_date - timedelta(idle_days))
        .select("id_alumno")
        .distinct()
    )
    return (
        chains.get_trainees_with_coach(db)
        .filter(F.col("id_estado_alumno") == ACTIVE)
        .join(recently_active, "id_alumno", "left_anti")
        .orderBy("apellido", "id_alumno")
        .select("id_alumno", "alumno", "nivel", "coach")
    )


def count_active_trainees(db: Database) -> DataFrame:
    """Count active trainees per coach id as ``alumnos_activos``, omitting coaches with none."""
    active_trainees = db.trainees.filter(F.col("id_estado_alumno") == ACTIVE)
    return active_trainees.groupBy("id_coach").agg(
        F.count("*").alias("alumnos_activos")
    )
