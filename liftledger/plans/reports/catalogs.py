"""Reports on the goal and exercise catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from liftledger.functions.metrics import exact_ratio, volume
from liftledger.model.codes import ACTIVE
from liftledger.operators.joins import union_all
from liftledger.operators.ordered import get_top_n_rows
from liftledger.plans import chains
from liftledger.sources.database import Database


def goals(spark: SparkSession, data_dir: str, goal_id: int | None = None) -> DataFrame:
    """Return the training goal with the given id, or all goals ordered by id if none is given."""
    all_goals = Database.open(spark, data_dir).goals
    selected_goals = (
        all_goals
        if goal_id is None
        else all_goals.filter(F.col("id_objetivo_entrenamiento") == goal_id)
    )
    return selected_goals.orderBy("id_objetivo_entrenamiento")


def read_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both forms of ``goals``: all goals (``call_name`` 'all') and the goal with the highest id ('one')."""
    all_goals = goals(spark, data_dir)
    max_id = all_goals.agg(F.max("id_objetivo_entrenamiento")).first()[0]
    results = {"all": all_goals, "one": goals(spark, data_dir, max_id)}
    labelled = union_all(
        df.select(F.lit(name).alias("call_name"), "*") for name, df in results.items()
    )
    return labelled.orderBy("call_name", "id_objetivo_entrenamiento")


def top_exercises_by_average_volume(
    spark: SparkSession, data_dir: str | Database, places: int = 5
) -> DataFrame:
    """Return the exercises with the highest average volume per record, breaking ties by lowest id."""
    db = Database.open(spark, data_dir)
    per_prescription = db.records.groupBy("id_rutina_ejercicio").agg(
        F.count("*").alias("records"), F.sum(volume()).alias("volume")
    )
    per_exercise = (
        per_prescription.join(db.prescriptions, "id_rutina_ejercicio")
        .groupBy("id_ejercicio")
        .agg(
            F.sum("records").alias("veces_registrado"), F.sum("volume").alias("volume")
        )
        .withColumn(
            "volumen_promedio_kg",
            exact_ratio(F.col("volume"), F.col("veces_registrado"), DecimalType(10, 2)),
        )
        .join(chains.get_exercises_with_names(db), "id_ejercicio")
    )
    return get_top_n_rows(
        per_exercise,
        [F.desc_nulls_last("volumen_promedio_kg"), "id_ejercicio"],
        places,
        "place",
    ).select(
        "id_ejercicio",
        "place",
        "ejercicio",
        "grupo_muscular",
        "veces_registrado",
        "volumen_promedio_kg",
    )


def top_prescribed_exercises(
    spark: SparkSession, data_dir: str | Database, places: int = 5
) -> DataFrame:
    """Return the exercises prescribed most often in active routines, breaking ties by lowest id."""
    db = Database.open(spark, data_dir)
    per_exercise = (
        chains.get_prescriptions_with_routine(db)
        .filter(F.col("id_estado_rutina") == ACTIVE)
        .groupBy("id_ejercicio")
        .agg(F.count("*").alias("veces_prescripto"))
        .join(chains.get_exercises_with_names(db), "id_ejercicio")
    )
    return get_top_n_rows(
        per_exercise, [F.desc("veces_prescripto"), "id_ejercicio"], places, "place"
    ).select(
        "id_ejercicio",
        "place",
        "ejercicio",
        "grupo_muscular",
        "tipo_ejercicio",
        "veces_prescripto",
    )
