"""Trainee segmentation and exercise recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftledger.defaults import HOLDOUT_START
from liftledger.operators.learning import cluster_by_category_shares
from liftledger.operators.ordered import add_group_row_number
from liftledger.plans import chains
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize

NUM_SEGMENTS = 5


def trainee_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster trainees with k-means by the share of their records in each muscle group."""
    records = chains.get_logged_exercises(Database.open(spark, data_dir))
    return cluster_by_category_shares(
        records, "id_alumno", "grupo_muscular", segments
    ).toDF("id_alumno", "n_records", "segment")


def exercise_recommendations(
    spark: SparkSession,
    data_dir: str,
    split_date: date = HOLDOUT_START,
    places: int = 5,
) -> DataFrame:
    """Recommend the most popular exercises in each trainee's cluster, excluding those already prescribed to them.

    Uses only routines that started before ``split_date``. Trainees are clustered with k-means by the muscle groups
    of their exercises, which avoids pairwise trainee comparisons and a cross join with the exercise catalog.
    """
    db = Database.open(spark, data_dir)
    prescribed = materialize(
        chains.get_prescriptions_with_routine(db)
        .filter(F.col("fecha_inicio") < split_date)
        .select("id_alumno", "id_ejercicio")
        .distinct()
        .join(db.exercises.select("id_ejercicio", "grupo_muscular"), "id_ejercicio")
    )
    # The square-root transform prevents a single muscle group from dominating the distance.
    trainees = materialize(
        cluster_by_category_shares(
            prescribed, "id_alumno", "grupo_muscular", NUM_SEGMENTS, power=0.5
        )
    )
    ranked_exercises = _rank_exercises_by_cluster(
        prescribed.join(trainees, "id_alumno"), db.exercises
    )

    # A trainee with n prescribed exercises has at most n candidates excluded, so the top n + places are enough.
    candidate_ranks = F.sequence(F.lit(1).cast("bigint"), F.col("n_rows") + places)
    rank_window = Window.partitionBy("id_alumno").orderBy("rank")
    return (
        trainees.withColumn("rank", F.explode(candidate_ranks))
        .join(ranked_exercises, ["cluster", "rank"])
        .join(prescribed, ["id_alumno", "id_ejercicio"], "left_anti")
        .select(
            "id_alumno", F.row_number().over(rank_window).alias("place"), "id_ejercicio"
        )
        .filter(F.col("place") <= places)
    )


def _rank_exercises_by_cluster(known: DataFrame, exercises: DataFrame) -> DataFrame:
    """Rank all exercises per cluster by trainee count within the cluster, then by overall trainee count."""
    cluster_counts = F.array(
        *(F.count_if(F.col("cluster") == cluster) for cluster in range(NUM_SEGMENTS))
    )
    scores = (
        known.unionByName(exercises.select("id_ejercicio"), allowMissingColumns=True)
        .groupBy("id_ejercicio")
        .agg(
            F.count("cluster").alias("all_fans"),
            F.posexplode(cluster_counts).alias("cluster", "fans"),
        )
    )
    return add_group_row_number(
        scores,
        ["cluster"],
        [F.desc("fans"), F.desc("all_fans"), "id_ejercicio"],
        "rank",
    )
