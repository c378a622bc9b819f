"""Predict which trainees are at risk of becoming inactive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import IDLE_DAYS, RUN_DATE
from liftledger.operators.learning import fit_probability
from liftledger.sources.database import Database
from liftledger.sources.scratch import materialize

_LOOKBACK_DAYS = (7, 14, 30, 90)


def inactivity_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = RUN_DATE - timedelta(IDLE_DAYS)
) -> DataFrame:
    """Predict ``p_idle``, the probability that a trainee has no session in the 30 days starting at ``cutoff``.

    Only trainees with a session in the previous 30 days are scored. Fits a logistic regression on snapshots taken
    every 30 days over the full history, using only recency and frequency features. ``went_idle`` is the actual outcome.
    """
    db = Database.open(spark, data_dir)
    # A session determines the label for the latest cutoff on or before its date, and contributes to the features of
    # later cutoffs whose lookback windows include it.
    label_cutoff = F.date_sub(
        "fecha", F.pmod(F.datediff("fecha", F.lit(cutoff)), F.lit(IDLE_DAYS))
    )
    cutoffs = F.array(
        *(
            F.date_add(label_cutoff, days)
            for days in range(0, max(_LOOKBACK_DAYS) + IDLE_DAYS, IDLE_DAYS)
        )
    )
    age_days = F.datediff("cutoff", "fecha")
    log_counts = {
        f"days_of_last_{days}": F.log1p(F.count_if(age_days.between(1, days)))
        for days in _LOOKBACK_DAYS
    }
    snapshots = materialize(
        db.sessions.select("id_alumno", "fecha")
        .distinct()
        .withColumn("cutoff", F.explode(cutoffs))
        .filter(F.col("cutoff") <= cutoff)
        .groupBy("id_alumno", "cutoff")
        .agg(
            (F.count_if(age_days.between(1 - IDLE_DAYS, 0)) == 0).alias("went_idle"),
            F.min(F.when(age_days > 0, age_days)).alias("days_away"),
            *(log_count.alias(name) for name, log_count in log_counts.items()),
        )
        .filter(F.col("days_away") <= IDLE_DAYS)
        # Interaction term: a gap is a stronger signal for someone who usually trains often.
        .withColumn("unusual_pause", F.col("days_away") * F.col("days_of_last_90"))
        .join(db.trainees.select("id_alumno"), "id_alumno")
    )
    feature_columns = ["days_away", "unusual_pause", *log_counts]
    p_idle = fit_probability(
        snapshots.filter(F.col("cutoff") < cutoff), feature_columns, "went_idle"
    )
    return snapshots.filter(F.col("cutoff") == cutoff).select(
        "id_alumno", "went_idle", p_idle.alias("p_idle")
    )
