"""Estimate the weight increase that trainees at each level can sustain."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.defaults import HOLDOUT_START
from liftledger.functions.logic import any_of
from liftledger.functions.metrics import is_completed
from liftledger.model.tables import HISTORY, PERCENT, RECORDS, SUGGESTIONS
from liftledger.operators.ordered import as_of_join
from liftledger.plans import chains
from liftledger.sources.database import Database

# Critical value of the standard normal distribution for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def learn_level_percentages(
    spark: SparkSession,
    data_dir: str,
    target_share: float = 0.7,
    min_increases: int = 100,
    split_date: date = HOLDOUT_START,
) -> DataFrame:
    """Estimate, for each level, the percentage increase that is sustained at a rate of ``target_share``.

    An applied increase is sustained if the prescription's trainee completed the exercise with at least the new weight
    on the next day they performed it. Using a lower weight counts as a failure. A linear regression of success on
    increase size, fitted on increases before ``split_date``, gives ``learned_pct`` and its 95% confidence interval
    from ``low_pct`` to ``high_pct``; ``change_per_point`` is the slope. ``held_out_gain`` is the reduction in mean
    squared error on the holdout set compared with a constant baseline.

    A level keeps its current percentage unless it has at least ``min_increases`` training samples, the slope is
    significantly negative, the model is no worse than the baseline on the holdout set, and the estimate is within
    the range of the training data.
    """
    db = Database.open(spark, data_dir)
    is_training_row = F.col("applied_on") < split_date
    level_stats = _get_increase_outcomes(db).groupBy("id_nivel_alumno")
    level_stats = level_stats.agg(
        _compute_moments(is_training_row).alias("early"),
        _compute_moments(~is_training_row).alias("late"),
    )

    train, holdout = F.col("early"), F.col("late")
    slope = F.try_divide(train.xy, train.xx)
    residual_std = F.sqrt(
        F.try_divide(
            F.greatest(train.yy - slope * train.xy, F.lit(0)),
            F.greatest(train.n - 2, F.lit(0)),
        )
    )
    estimate = train.x + F.try_divide(target_share - train.y, slope)
    leverage = F.try_divide(F.lit(1), train.n) + F.try_divide(
        (estimate - train.x) ** 2, train.xx
    )
    margin = _Z_SCORE_95 * F.try_divide(residual_std, F.abs(slope)) * F.sqrt(leverage)

    def compute_holdout_mse(coefficient: Column) -> Column:
        variance = F.try_divide(
            holdout.yy - 2 * coefficient * holdout.xy + coefficient**2 * holdout.xx,
            holdout.n,
        )
        return (
            variance + (holdout.y - train.y - coefficient * (holdout.x - train.x)) ** 2
        )

    mse_reduction = compute_holdout_mse(F.lit(0)) - compute_holdout_mse(slope)
    is_significantly_negative = slope * F.sqrt(train.xx) < -_Z_SCORE_95 * residual_std
    has_data_support = (train.n >= min_increases) & estimate.between(
        train.smallest, train.largest
    )
    is_learned = any_of(
        [
            has_data_support
            & is_significantly_negative
            & (F.zeroifnull(mse_reduction) >= 0)
        ]
    )
    return (
        db.levels.join(level_stats, "id_nivel_alumno", "left")
        .select(
            "id_nivel_alumno",
            F.col("nombre_nivel").alias("nivel"),
            F.col("porcentaje_incremento_base").alias("current_pct"),
            F.zeroifnull(train.n).alias("n_increases"),
            (100 * train.y).cast(PERCENT).alias("pct_sustained"),
            F.round(slope, 6).alias("change_per_point"),
            F.zeroifnull(holdout.n).alias("n_held_out"),
            F.round(mse_reduction, 6).alias("held_out_gain"),
            is_learned.alias("is_learned"),
            F.coalesce(
                F.when(is_learned, estimate).cast(PERCENT), "porcentaje_incremento_base"
            ).alias("learned_pct"),
            F.when(is_learned, F.greatest(estimate - margin, F.lit(0)))
            .cast(PERCENT)
            .alias("low_pct"),
            F.when(is_learned, F.least(estimate + margin, F.lit(100)))
            .cast(PERCENT)
            .alias("high_pct"),
        )
        .orderBy("id_nivel_alumno")
    )


def _compute_moments(condition: Column) -> Column:
    """Aggregate regression statistics for increase size (x) and success (y) over rows matching ``condition``.

    Returns a struct with the count, means, centred sums of squares and cross-products, and the range of x.
    """
    x = F.when(condition, F.col("increase_pct"))
    y = F.col("sustained").cast("double")
    aggs = {
        "n": F.regr_count,
        "x": F.regr_avgx,
        "y": F.regr_avgy,
        "xx": F.regr_sxx,
        "xy": F.regr_sxy,
        "yy": F.regr_syy,
    }
    bounds = F.min(x).alias("smallest"), F.max(x).alias("largest")
    return F.struct(
        *(aggregate(y, x).alias(name) for name, aggregate in aggs.items()), *bounds
    )


def _get_increase_outcomes(db: Database) -> DataFrame:
    """Return applied increases of up to 100% with a later record by the same trainee, labelled with ``sustained``."""
    join_key = "id_rutina_ejercicio"
    old_weight = F.col("peso_anterior")
    new_weight = F.col("peso_nuevo")
    prescriptions = chains.get_prescriptions_with_trainee(db).withColumnRenamed(
        "id_alumno", "owner"
    )
    daily_results = (
        chains.join_parents(
            db, RECORDS, id_sesion=db.sessions, id_rutina_ejercicio=prescriptions
        )
        .filter(F.col("id_alumno") == F.col("owner"))
        .groupBy(join_key, "fecha", "id_nivel_alumno")
        .agg(
            F.max(F.when(is_completed(), F.col("peso_utilizado"))).alias("completed_kg")
        )
    )
    increases = (
        chains.join_parents(
            db, HISTORY, id_sugerencia=chains.get_applied_suggestions(db)
        )
        .filter(
            (old_weight > 0)
            & (new_weight > old_weight)
            & (new_weight <= 2 * old_weight)
        )
        .groupBy(join_key, F.col("fecha_resolucion").alias("applied_on"), new_weight)
        .agg(
            F.min(100 * (new_weight / old_weight - 1))
            .cast("double")
            .alias("increase_pct")
        )
        # Match from the next day onward, because same-day records may predate the change.
        .withColumn("fecha", F.date_add("applied_on", 1))
    )
    is_skewed = chains.may_be_skewed(
        db, {HISTORY: "id_sugerencia", SUGGESTIONS: join_key}
    )
    attempts = as_of_join(
        increases,
        daily_results,
        [join_key],
        "fecha",
        forward=True,
        may_be_hot=is_skewed,
    ).dropna(subset="id_nivel_alumno")
    return attempts.withColumn(
        "sustained", any_of([F.col("completed_kg") >= new_weight])
    )
