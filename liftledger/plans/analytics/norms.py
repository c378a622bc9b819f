"""Distinct trainee counts and weight percentiles per exercise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.model.tables import RECORDS, SESSIONS
from liftledger.operators.quantiles import histogram_quantiles
from liftledger.plans import chains
from liftledger.sources.database import Database

# Keeping the 2 ** 14 smallest hashes is exact up to that many trainees, and has a standard error of 0.8 percent beyond.
_LOG_SKETCH_SIZE = 14


def approx_exercise_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trainees who did each exercise, per month and over all time ('all').

    Records are sketched per month, and the monthly sketches are merged for the total. Unlike Spark's mergeable
    HyperLogLog sketches, theta sketches give the same estimate regardless of row order or duplicates.
    """
    monthly_sketches = (
        chains.logged_work(Database.open(spark, data_dir))
        .groupBy("id_ejercicio", F.trunc("fecha", "month").alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_agg("id_alumno", _LOG_SKETCH_SIZE).alias("trainees"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "month_label",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("id_ejercicio", "month_label")
        .agg(
            F.sum("records").alias("n_records"),
            F.theta_sketch_estimate(
                F.theta_union_agg("trainees", _LOG_SKETCH_SIZE)
            ).alias("n_trainees"),
        )
    )


def approx_weight_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 50th and 90th percentiles of weight used, per exercise and level, as a guide for prescribing.

    Weights have low cardinality, so their histogram is exact and as compact as a quantile sketch.
    """
    db = Database.open(spark, data_dir)
    sessions = chains.join_parents(db, SESSIONS, id_alumno=db.trainees)
    records = chains.join_parents(
        db, RECORDS, id_sesion=sessions, id_rutina_ejercicio=db.prescriptions
    )
    records_with_weight = records.filter(F.col("peso_utilizado") > 0)
    percentiles = {"p10_kg": 10, "p50_kg": 50, "p90_kg": 90}
    return histogram_quantiles(
        records_with_weight,
        ["id_ejercicio", "id_nivel_alumno"],
        "peso_utilizado",
        percentiles,
        "n_records",
    )
