"""Training load aggregated by trainee, coach and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftledger.functions.logic import first_true_name
from liftledger.functions.metrics import TOTAL_KG_TYPE, total_kg, volume
from liftledger.model.tables import RECORDS
from liftledger.plans import chains
from liftledger.sources.database import Database


def rolling_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rolling 7-day and 28-day load for each trainee and session day.

    ``load_ratio`` is 1 when the week matches the four-week average, and well above 1 after a spike.
    """
    day_window = Window.partitionBy("id_alumno").orderBy(F.unix_date("fecha"))
    rolling_sums = {
        f"last{days}_kg": F.sum("day_kg").over(day_window.rangeBetween(1 - days, 0))
        for days in (7, 28)
    }
    return (
        chains.get_sessions_with_volume(Database.open(spark, data_dir))
        .groupBy("id_alumno", "fecha")
        .agg(total_kg("volume").alias("day_kg"))
        .withColumns(rolling_sums)
        .withColumn(
            "load_ratio",
            F.try_divide(
                F.col("last7_kg").cast("double") * 4, F.col("last28_kg").cast("double")
            ),
        )
    )


def weekly_muscle_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets, load and week-over-week load change per trainee, muscle group and week (starting Monday)."""
    db = Database.open(spark, data_dir)
    week_window = Window.partitionBy("id_alumno", "grupo_muscular").orderBy(
        "week_start"
    )
    trained_last_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    last_week_kg = F.zeroifnull(
        F.when(trained_last_week, F.lag("volume_kg").over(week_window))
    )
    return (
        chains.get_logged_exercises(db)
        .groupBy(
            "id_alumno", F.trunc("fecha", "week").alias("week_start"), "grupo_muscular"
        )
        .agg(
            F.sum("series_realizadas").alias("n_sets"),
            total_kg(volume()).alias("volume_kg"),
        )
        .withColumn(
            "change_kg", (F.col("volume_kg") - last_week_kg).cast(TOTAL_KG_TYPE)
        )
    )


def monthly_top_trainees_per_coach(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return each coach's top trainees by monthly load, breaking ties by the lowest trainee id.

    Spark keeps only the top ``places`` rows per coach and month in each task before the shuffle.
    """
    db = Database.open(spark, data_dir)
    rank_window = Window.partitionBy("id_coach", "month_start").orderBy(
        F.desc("volume_kg"), "id_alumno"
    )
    return (
        chains.session_volumes(db)
        .join(db.sessions, "id_sesion")
        .groupBy("id_alumno", F.trunc("fecha", "month").alias("month_start"))
        .agg(total_kg("volume").alias("volume_kg"))
        .join(db.trainees, "id_alumno")
        .select(
            "id_coach",
            "month_start",
            F.row_number().over(rank_window).alias("place"),
            "id_alumno",
            "volume_kg",
        )
        .filter(F.col("place") <= places)
    )


def coach_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records, trainees, completions and load by coach, level and month, with subtotals and a grand total.

    ``grain`` names the finest dimension that a row is grouped by. Records are pre-aggregated to one row per trainee
    and month before the rollup expands them.
    """
    db = Database.open(spark, data_dir)
    grain_cols = {
        "month": "month_start",
        "level": "id_nivel_alumno",
        "coach": "id_coach",
    }
    grain = first_true_name(
        {name: F.grouping(column) == 0 for name, column in grain_cols.items()},
        otherwise="total",
    )
    rollup_keys = ["id_coach", "id_nivel_alumno", "month_start"]
    sums = [
        F.sum(name).alias(name) for name in ("n_records", "n_completed", "volume_kg")
    ]
    records = chains.join_parents(
        db, RECORDS, id_rutina_ejercicio=chains.get_prescription_targets(db)
    )
    return (
        chains.compute_session_totals(records, db)
        .groupBy("id_alumno", F.trunc("fecha", "month").alias("month_start"))
        .agg(*sums)
        .join(db.trainees, "id_alumno")
        .rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.count_distinct("id_alumno").alias("n_trainees"),
            *sums,
        )
        .select(
            "grain", *rollup_keys, "n_records", "n_trainees", "n_completed", "volume_kg"
        )
    )
