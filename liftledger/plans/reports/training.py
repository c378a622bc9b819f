"""Reports on training sessions and exercise records."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import IDLE_DAYS, RUN_DATE
from liftledger.functions.metrics import is_completed, percentage, total_kg, volume
from liftledger.functions.text import full_name, key_text, note_label
from liftledger.model.codes import SESSION_STATES
from liftledger.model.tables import RECORDS, SESSIONS
from liftledger.operators.ordered import add_global_row_number, add_group_row_number
from liftledger.plans import chains
from liftledger.plans.reports.views import register_session_volume
from liftledger.sources.database import Database

_POINT_COLUMNS = ["fecha", "peso_kg", "series", "reps", "rir", "observaciones"]


def session_volume(spark: SparkSession, data_dir: str | Database) -> DataFrame:
    """Return the volume lifted in each session, newest first. Sessions without records have a volume of 0."""
    db = Database.open(spark, data_dir)
    return (
        chains.join_parents(
            db, SESSIONS, chains.get_sessions_with_volume(db), id_alumno=db.trainees
        )
        .filter(SESSION_STATES.is_listed())
        .select(
            "id_sesion",
            "fecha",
            full_name().alias("alumno"),
            SESSION_STATES.label().alias("estado_sesion"),
            F.col("volume").try_cast("decimal(12,2)").alias("volumen_kg"),
        )
        .orderBy(F.desc("fecha"), "id_sesion")
    )


def session_volume_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored volume of each session in the request log using the ``session_volume_kg`` SQL function."""
    register_session_volume(spark, data_dir)
    session_ids = (
        Database.open(spark, data_dir)
        .request_log.select("id_sesion")
        .dropna()
        .distinct()
    )
    return session_ids.selectExpr(
        "id_sesion", "session_volume_kg(id_sesion) AS volumen_kg"
    )


def recent_training_load(
    spark: SparkSession,
    data_dir: str | Database,
    run_date: date = RUN_DATE,
    days: int = IDLE_DAYS,
) -> DataFrame:
    """Return session count, record count and volume per trainee id from ``run_date - days`` through ``run_date``.

    On the output of ``prepare_training_store``, this reads only the matching month partitions and shuffles neither
    table.
    """
    db = Database.open(spark, data_dir)
    sessions = chains.get_sessions_between(db, run_date - timedelta(days), run_date)
    per_session = chains.prune_records_by_sessions(db, sessions).groupBy("id_sesion")
    per_session = per_session.agg(
        F.count("*").alias("n_records"), F.sum(volume()).alias("volume")
    )
    return (
        sessions.join(per_session, "id_sesion", "left")
        .groupBy("id_alumno")
        .agg(
            F.count("*").alias("n_sessions"),
            F.zeroifnull(F.sum("n_records")).alias("n_records"),
            total_kg("volume").alias("volume_kg"),
        )
    )


def completion_by_trainee(spark: SparkSession, data_dir: str | Database) -> DataFrame:
    """Return the percentage of each trainee's records that met the prescribed sets and repetitions, highest first."""
    db = Database.open(spark, data_dir)
    trainees = db.trainees.select("id_alumno", full_name().alias("alumno"))
    if chains.has_materialized_logged_work(db):
        count_columns = {
            "n_records": F.lit(1),
            "n_completed": F.when(is_completed(), 1).otherwise(0),
        }
        partial_counts = chains.work_in_routines(db).withColumns(count_columns)
    else:
        records = chains.join_parents(
            db, RECORDS, id_rutina_ejercicio=chains.get_prescriptions_with_routine(db)
        )
        partial_counts = chains.compute_session_totals(records, db)
    counts = partial_counts.groupBy("id_alumno").agg(
        F.sum("n_records").alias("total_registros"),
        F.sum("n_completed").alias("registros_completados"),
    )
    return (
        trainees.join(counts, "id_alumno")
        .withColumn(
            "pct_cumplimiento",
            percentage(F.col("registros_completados"), F.col("total_registros")),
        )
        .orderBy(F.desc("pct_cumplimiento"), "id_alumno")
    )


def trainee_volume_ranking(spark: SparkSession, data_dir: str | Database) -> DataFrame:
    """Rank all trainees by total volume lifted, breaking ties by lowest id."""
    db = Database.open(spark, data_dir)
    totals = (
        chains.get_sessions_with_volume(db)
        .groupBy("id_alumno")
        .agg(F.count("*").alias("sessions"), F.sum("volume").alias("volume"))
    )
    trainees = (
        chains.get_trainees_with_level(db)
        .join(totals, "id_alumno", "left")
        .select(
            "id_alumno",
            "alumno",
            "nivel",
            F.zeroifnull("sessions").alias("total_sesiones"),
            F.zeroifnull("volume").cast("decimal(38,6)").alias("volumen_total_kg"),
        )
    )
    return (
        add_global_row_number(
            trainees, [F.desc("volumen_total_kg"), "id_alumno"], "ranking"
        )
        .select(
            "id_alumno",
            "ranking",
            "alumno",
            "nivel",
            "total_sesiones",
            "volumen_total_kg",
        )
        .orderBy("ranking")
    )


def weight_evolution(spark: SparkSession, data_dir: str | Database) -> DataFrame:
    """Return the weight time series for each trainee and exercise; ``seq`` numbers its rows chronologically."""
    db = Database.open(spark, data_dir)
    is_skewed = chains.may_be_skewed(db, {RECORDS: "id_sesion", SESSIONS: "id_alumno"})
    return build_weight_evolution(chains.get_logged_exercises(db), is_skewed)


def build_weight_evolution(records: DataFrame, may_be_hot: bool) -> DataFrame:
    """Build the ``weight_evolution`` report from records enriched with their trainee, date and exercise."""
    partition_by = ["id_alumno", "id_ejercicio"]
    order_by = ["fecha", "id_registro"]
    numbered = add_group_row_number(
        _select_weight_points(records), partition_by, order_by, "seq", may_be_hot
    )
    return numbered.select(
        "id_registro", "id_alumno", "id_ejercicio", "ejercicio", "seq", *_POINT_COLUMNS
    )


def weight_series(
    spark: SparkSession, data_dir: str, trainee_id: int, exercise: str
) -> DataFrame:
    """Return one trainee's records for the given exercise name (case-insensitive), oldest first."""
    return (
        _select_weight_points(
            chains.get_logged_exercises(Database.open(spark, data_dir))
        )
        .filter(
            (F.col("id_alumno") == trainee_id)
            & (key_text("ejercicio") == key_text(F.lit(exercise)))
        )
        .orderBy("fecha", "id_registro")
        .select("id_registro", *_POINT_COLUMNS)
    )


def _select_weight_points(records: DataFrame) -> DataFrame:
    return records.select(
        "id_registro",
        "id_alumno",
        "id_ejercicio",
        "ejercicio",
        "fecha",
        F.col("peso_utilizado").alias("peso_kg"),
        F.col("series_realizadas").alias("series"),
        F.col("repeticiones_realizadas").alias("reps"),
        F.col("rir_promedio").alias("rir"),
        note_label().alias("observaciones"),
    )
