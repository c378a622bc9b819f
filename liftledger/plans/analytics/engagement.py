"""Engagement metrics: routine adherence, cohort retention and coach response times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftledger.functions.metrics import percentage
from liftledger.model.codes import TRAINED_STATES
from liftledger.model.tables import PRESCRIPTIONS, SUGGESTIONS
from liftledger.operators.joins import skew_join, union_all
from liftledger.operators.quantiles import histogram_quantiles
from liftledger.plans import chains
from liftledger.sources.database import Database


def routine_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each prescription, count the trainee's sessions during its routine (``n_due``) and those that included it."""
    db = Database.open(spark, data_dir)
    sessions = _get_trained_sessions(db)
    in_routine_period = (F.col("fecha") >= F.col("fecha_inicio")) & (
        F.col("fecha") <= F.coalesce("fecha_fin", "fecha")
    )
    session_prescriptions = (
        db.records.select("id_sesion", "id_rutina_ejercicio")
        .distinct()
        .join(sessions, "id_sesion")
    )
    done_counts = (
        skew_join(
            session_prescriptions,
            chains.get_prescriptions_with_routine(db),
            ["id_rutina_ejercicio", "id_alumno"],
            "inner",
        )
        .filter(in_routine_period)
        .groupBy("id_rutina_ejercicio")
        .agg(F.count("*").alias("n_done"))
    )
    return (
        chains.join_parents(
            db,
            PRESCRIPTIONS,
            id_rutina=_count_sessions_per_routine(db.routines, sessions),
        )
        .join(done_counts, "id_rutina_ejercicio", "left")
        .select(
            "id_rutina_ejercicio",
            "id_alumno",
            "n_due",
            F.zeroifnull("n_done").alias("n_done"),
        )
        .withColumn("pct_done", percentage(F.col("n_done"), F.col("n_due")))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that trained in that month and in each later month."""
    db = Database.open(spark, data_dir)
    cohort_members = db.trainees.select(
        "id_alumno", F.trunc("fecha_alta", "month").alias("cohort")
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        _get_trained_sessions(db)
        .select("id_alumno", F.trunc("fecha", "month").alias("month"))
        .distinct()
        .join(cohort_members, "id_alumno")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("n_training"))
        .join(cohort_sizes, "cohort")
        .select("cohort", "months_since", "cohort_size", "n_training")
        .withColumn(
            "pct_training", percentage(F.col("n_training"), F.col("cohort_size"))
        )
    )


def coach_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th percentile and maximum number of days each coach takes to resolve a suggestion.

    The earliest history entry gives the resolution date. If it predates the suggestion, that is a data error and the
    suggestion is excluded.
    """
    db = Database.open(spark, data_dir)
    response_times = (
        db.history.groupBy("id_sugerencia")
        .agg(F.min("fecha_resolucion").alias("resolved_on"))
        .join(db.suggestions, "id_sugerencia")
        .withColumn("days", F.datediff("resolved_on", "fecha_sugerencia"))
        .filter(F.col("days") >= 0)
    )
    response_times = chains.join_parents(
        db,
        SUGGESTIONS,
        response_times,
        id_rutina_ejercicio=chains.get_prescriptions_with_trainee(db),
    )
    percentiles = {"median_days": 50, "p90_days": 90, "max_days": 100}
    return histogram_quantiles(
        response_times, ["id_coach"], "days", percentiles, count="n_resolved"
    )


def _get_trained_sessions(db: Database) -> DataFrame:
    return db.sessions.filter(F.col("id_estado_sesion").isin(*TRAINED_STATES))


def _count_sessions_per_routine(routines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute ``n_due`` per routine as the change in the trainee's running session count from its start to its end.

    This avoids a many-to-many join between each trainee's sessions and routines.
    """
    bounds = F.array("fecha_inicio", F.coalesce("fecha_fin", F.lit(date.max)))
    endpoints = routines.select(
        "id_rutina", "id_alumno", F.posexplode(bounds).alias("end", "fecha")
    )
    running_counts = (
        union_all(
            [
                sessions.select("id_alumno", "fecha", "id_sesion"),
                endpoints.select("id_alumno", "fecha"),
            ]
        )
        .groupBy("id_alumno", "fecha")
        .agg(
            F.count("id_sesion").alias("that_day"),
            F.max(F.isnull("id_sesion")).alias("is_end"),
        )
        .withColumn(
            "so_far",
            F.sum("that_day").over(Window.partitionBy("id_alumno").orderBy("fecha")),
        )
        .filter("is_end")
    )
    prior_count = F.col("so_far") - F.col("that_day")
    signed_count = F.when(F.col("end") == 0, -prior_count).otherwise(F.col("so_far"))
    return (
        skew_join(endpoints, running_counts, ["id_alumno", "fecha"], "inner")
        .groupBy("id_rutina", "id_alumno")
        .agg(F.greatest(F.sum(signed_count), F.lit(0)).alias("n_due"))
    )
